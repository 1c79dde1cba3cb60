"""Structured Streaming jobs over a folder where delivery files arrive.

Exactly-once comes from Spark's own machinery: every query keeps its progress in a checkpoint
folder, file sinks commit each micro-batch through their metadata log (readers see only committed
files), and ``foreachBatch`` writers tag rows with the batch id so that a batch replayed after a
failure writes identical rows that readers collapse. All jobs run with ``availableNow`` by default,
processing what has arrived and stopping, so they can be scheduled; pass ``trigger`` for a
continuously running query.

Design notes for large inputs:

* Payment deduplication keeps one state entry per payment id (no watermark, because late rows must
  be kept and a copy may arrive at any time).
* State grows with everything that ever arrived, so it is kept in RocksDB, on disk. A checkpoint begun with
  another state store keeps that one.
* A batch takes up to ``BATCH_BYTES`` of new files per source, so a large backlog becomes more batches, not
  longer tasks.
* The rental upsert keeps the current version per rental id as aggregation state and writes only
  the keys a batch changed. ``compact_rentals`` merges them into a table with one row per rental, and
  readers then merge only the batches after it.
* Daily store revenue joins the stream of payments with the stream of rentals. Whichever of the two
  comes first waits in state, so a payment counts as soon as both are there, in its own day. Each batch
  writes one partial sum per (copy, day); stores are looked up when the totals are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.integrity import failing
from marquee.sources.schemas import comment_rules, table_specs


BATCH_BYTES = 64 << 20
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _source(spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(table_specs()[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Settings for queries started meanwhile; a query keeps those that it was started with."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    trig = trigger if trigger is not None else {"availableNow": True}
    with _state_on_disk(spark):
        return writer.trigger(**trig).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def payments_dedup_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each newly arriving payment once to a Parquet table at ``sink_dir``."""
    stream = _source(spark, "payment", source_dir, files_per_batch).dropDuplicates(["payment_id"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint))
    return _start(spark, writer, trigger)


def read_payments(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The deduplicated payment table written by ``payments_dedup_stream`` (committed files only)."""
    return spark.read.schema(table_specs()["payment"].schema).parquet(sink_dir)


def comment_moderation_streams(spark: SparkSession, source_dir: str, passed_dir: str,
                               quarantine_dir: str, checkpoint: str,
                               files_per_batch: int | None = None,
                               trigger: dict | None = None) -> list[StreamingQuery]:
    """Screen arriving comments against the declared rules: passing rows go unchanged to
    ``passed_dir``, failing rows to ``quarantine_dir``, once each, with the names of the rules they
    fail in ``rule``."""
    rules = comment_rules()
    stream = _source(spark, "post_comment", source_dir, files_per_batch)
    cols = stream.columns
    bad = F.lit(False)
    for r in rules:
        bad = bad | failing(r)
    passed = stream.where(~bad)
    failed = F.concat_ws(", ", *[F.when(failing(r), F.lit(r.name)) for r in rules])
    rejected = stream.where(bad).select(*cols, failed.alias("rule"))
    queries = []
    for df, path, name in ((passed, passed_dir, "passed"), (rejected, quarantine_dir, "quarantine")):
        writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(_start(spark, writer, trigger))
    return queries


def read_comments(spark: SparkSession, passed_dir: str) -> DataFrame:
    return spark.read.schema(table_specs()["post_comment"].schema).parquet(passed_dir)


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function appending ``transform(batch)`` tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode(
            "append").parquet(path)

    return write


def rental_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current version of every rental (greatest last_update) from arriving rows.

    The aggregation state holds the winning version per rental id; each batch appends the versions
    it changed to ``table_dir``, tagged with the batch id.
    """
    stream = _source(spark, "rental", source_dir, files_per_batch)
    cols = stream.columns
    packed = F.struct(*[F.col(c) for c in ["last_update"] + [c for c in cols if c != "last_update"]])
    latest = stream.groupBy("rental_id").agg(F.max(packed).alias("_v"))

    def flat(df: DataFrame) -> DataFrame:
        return df.select(*[F.col("_v")[c].alias(c) for c in cols])

    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(table_dir, flat)))
    return _start(spark, writer, trigger)


def _latest_versions(rows: DataFrame) -> DataFrame:
    cols = table_specs()["rental"].columns
    packed = F.struct(*[F.col(c) for c in ["last_update"] + [c for c in cols if c != "last_update"]])
    return rows.groupBy("rental_id").agg(F.max(packed).alias("_v")).select(*[F.col("_v")[c].alias(c) for c in cols])


def _versions(spark: SparkSession, table_dir: str, base: str | None) -> DataFrame:
    """The rows of ``base``, if given, and of all batches written after it."""
    changes = spark.read.parquet(table_dir)
    if base is None:
        return changes
    merged = spark.read.parquet(base)
    through = merged.agg(F.max("_batch")).first()[0]
    return merged.unionByName(changes if through is None else changes.where(F.col("_batch") > through))


def read_rentals(spark: SparkSession, table_dir: str, base: str | None = None) -> DataFrame:
    """The current rental table: the latest version per rental id.

    With ``base``, a folder written by ``compact_rentals``, only later batches are merged into it.
    """
    return _latest_versions(_versions(spark, table_dir, base))


def compact_rentals(spark: SparkSession, table_dir: str, out: str, base: str | None = None) -> DataFrame:
    """Write the current rental table, one row per rental, to the new folder ``out`` and return it.

    Run it now and then, each time with the folder of the last run as ``base``, so that nobody merges the
    whole history. The stream goes on appending to ``table_dir`` meanwhile; its later batches are left out.
    """
    versions = _versions(spark, table_dir, base)
    through = versions.agg(F.max("_batch")).first()[0]
    current = _latest_versions(versions.where(F.col("_batch") <= F.lit(through)))
    current.withColumn("_batch", F.lit(through).cast("bigint")).write.mode("errorifexists").parquet(out)
    return spark.read.schema(current.schema).parquet(out)


def daily_store_revenue_stream(spark: SparkSession, payments_dir: str, rentals_dir: str, totals_dir: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Revenue per (copy, day) of each batch, appended to ``totals_dir``.

    ``payments_dir`` is the deduplicated payment table, ``rentals_dir`` the folder in which rentals arrive.
    A payment counts in the batch in which both it and its rental have arrived. Both wait in state for good,
    as either may come late.
    """
    payments = _source(spark, "payment", payments_dir, files_per_batch).where(F.col("rental_id").isNotNull())
    rentals = _source(spark, "rental", rentals_dir, files_per_batch).select("rental_id", "inventory_id")
    paid = payments.select("rental_id", "payment_date", "amount").join(rentals.dropDuplicates(["rental_id"]), "rental_id")

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("inventory_id", F.to_date("payment_date").alias("day")).agg(
            F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))

    writer = (paid.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(totals_dir, partial)))
    return _start(spark, writer, trigger)


def read_daily_store_revenue(spark: SparkSession, totals_dir: str, inventory: DataFrame) -> DataFrame:
    """Revenue and payments per (store, day): the sum of the batches' partial sums.

    A batch that was written twice counts once. Copies missing from ``inventory`` count as soon as it has them.
    """
    partials = spark.read.parquet(totals_dir).dropDuplicates(["_batch", "inventory_id", "day"])
    return partials.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "day").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"))
