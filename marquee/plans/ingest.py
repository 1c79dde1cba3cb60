"""Ingest jobs: read raw deliveries with their declared schema, collapse delivered copies, route
invalid rows to a quarantine table with the reason, and write the clean table.

Each run writes its clean and quarantine tables into one new folder, computed in full from the
delivery, so a rerun or a restart after a failed run yields the same table with no row twice. Runs into
one folder ``out`` are listed there once complete, and ``current_run`` names the latest.
``validated_write`` checks a set of changed tables before writing any of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.integrity import check_foreign_key, check_primary_key, failing
from marquee.plans.common import job_dir
from marquee.session import new_run_dir
from marquee.sources.schemas import MONEY, RATINGS, comment_rules, table_specs
from marquee.sources.tables import read_table, table_path, write_table

WIDE_MONEY = T.DecimalType(38, 10)


@dataclass
class Screened:
    clean: DataFrame
    quarantine: DataFrame


def _known(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Tag rows of ``df`` with ``flag`` = TRUE when ``column`` matches a ``parent_column`` value."""
    keys = parent.select(F.col(parent_column).alias(f"_{flag}_k")).distinct().withColumn(
        flag, F.lit(True))
    return df.join(keys, df[column] == keys[f"_{flag}_k"], "left").drop(f"_{flag}_k")


def screen(df: DataFrame, checks: list[tuple[str, Column]], key: str) -> Screened:
    """Split rows by named checks (a check fails where its expression is TRUE).

    Clean rows keep their columns, one per ``key`` (copies are identical); quarantined rows keep
    their columns plus ``reason`` (the first failed check) and ``reasons`` (all of them).
    """
    cols = [c for c in df.columns if not c.startswith("_")]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                        for n, c in checks]))
    tagged = df.withColumn("reasons", reasons)
    clean = tagged.where(F.size("reasons") == 0).select(*cols).dropDuplicates([key])
    quarantine = tagged.where(F.size("reasons") > 0).select(
        *cols, F.col("reasons")[0].alias("reason"), "reasons")
    return Screened(clean, quarantine)


def _tagged_once(df: DataFrame, table: str) -> DataFrame:
    """Store rows that joins have tagged, so that clean and quarantined ones do not repeat the joins."""
    return write_table(df, new_run_dir(df.sparkSession, f"tagged_{table}"))


def current_run(spark: SparkSession, out: str, table: str) -> str:
    """The folder of the latest complete ingest of ``table`` into ``out``; it can be the root of other jobs."""
    runs = spark.read.parquet(table_path(out, f"{table}_runs"))
    return runs.agg(F.max(F.struct("finished", "folder"))["folder"]).first()[0]


def _store(spark: SparkSession, name: str, table: str, screened: Screened, out: str | None) -> DataFrame:
    folder = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else new_run_dir(spark, name)
    write_table(screened.quarantine, table_path(folder, f"{table}_quarantine"))
    stored = write_table(screened.clean, table_path(folder, table))
    if out:
        done = spark.range(1).select(F.current_timestamp().alias("finished"), F.lit(folder).alias("folder"))
        done.write.mode("append").parquet(table_path(out, f"{table}_runs"))
    return stored


def screen_rentals(rental: DataFrame, inventory: DataFrame) -> Screened:
    tagged = _known(rental, "inventory_id", inventory, "inventory_id", "_inv_ok")
    return screen(_tagged_once(tagged, "rental"), [
        ("rental_date_missing", F.col("rental_date").isNull()),
        ("customer_missing", F.col("customer_id").isNull()),
        ("inventory_missing", F.col("inventory_id").isNull()),
        ("returned_before_rented", F.col("return_date") < F.col("rental_date")),
        ("unknown_inventory", F.col("inventory_id").isNotNull() & F.col("_inv_ok").isNull()),
    ], "rental_id")


def ingest_rental_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean rental table: one row per valid rental_id; invalid rows quarantined with a reason."""
    screened = screen_rentals(read_table(spark, root, "rental"), read_table(spark, root, "inventory"))
    return _store(spark, "ingest_rental_feed", "rental", screened, out)


INGEST_RENTAL_FEED_SQL = """
SELECT DISTINCT r.* FROM rental r
WHERE r.rental_date IS NOT NULL AND r.customer_id IS NOT NULL AND r.inventory_id IS NOT NULL
  AND NOT coalesce(r.return_date < r.rental_date, false)
  AND EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
"""


def screen_payments(payment: DataFrame, rental: DataFrame, renter: DataFrame) -> Screened:
    tagged = _known(payment, "customer_id", renter, "customer_id", "_cust_ok")
    tagged = _known(tagged, "rental_id", rental, "rental_id", "_rent_ok")
    return screen(_tagged_once(tagged, "payment"), [
        ("amount_missing", F.col("amount").isNull()),
        ("payment_date_missing", F.col("payment_date").isNull()),
        ("unknown_renter", F.col("_cust_ok").isNull()),
        ("unknown_rental", F.col("rental_id").isNotNull() & F.col("_rent_ok").isNull()),
    ], "payment_id")


def ingest_payment_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean payment table: one row per valid payment_id; payments naming an unknown renter or
    rental (or lacking amount or date) quarantined with a reason. Refunds and zero amounts stay."""
    screened = screen_payments(read_table(spark, root, "payment"), read_table(spark, root, "rental"),
                               read_table(spark, root, "renter"))
    return _store(spark, "ingest_payment_feed", "payment", screened, out)


INGEST_PAYMENT_FEED_SQL = """
SELECT DISTINCT p.* FROM payment p
WHERE p.amount IS NOT NULL AND p.payment_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = p.customer_id)
  AND (p.rental_id IS NULL OR EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id))
"""


def load_film_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Films with an allowed rating (exactly), a title, and money columns fitting decimal(18,2);
    other rows quarantined with the failing rule. Titles are kept as delivered."""
    spec = table_specs()["film"]
    # Money is read wider than declared, so that a value too large for its column is seen and not cut.
    wide = T.StructType([T.StructField(f.name, WIDE_MONEY if f.dataType == MONEY else f.dataType) for f in spec.schema.fields])
    raw = spark.read.schema(wide).parquet(table_path(root, "film"))
    money_ok = {c: F.col(c).try_cast(MONEY) for c in ("rental_rate", "replacement_cost")}
    screened = screen(raw, [
        ("rating_not_allowed", ~F.coalesce(F.col("rating").isin(*RATINGS), F.lit(False))),
        ("title_missing", F.col("title").isNull()),
        ("rental_rate_out_of_range", F.col("rental_rate").isNotNull() & money_ok["rental_rate"].isNull()),
        ("replacement_cost_out_of_range",
         F.col("replacement_cost").isNotNull() & money_ok["replacement_cost"].isNull()),
    ], "film_id")
    typed = Screened(
        screened.clean.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]),
        screened.quarantine)
    stored = _store(spark, "load_film_catalog", "film", typed, out)
    return stored.select("film_id", "title", "release_year", "rental_duration", "rental_rate", "rating")


LOAD_FILM_CATALOG_SQL = """
SELECT film_id, title, release_year, rental_duration, rental_rate, rating FROM film
WHERE rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17') AND title IS NOT NULL
"""


def screen_comments(comments: DataFrame) -> Screened:
    return screen(comments, [(r.name, failing(r)) for r in comment_rules()], "comment_id")


def ingest_comment_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Comments passing the declared rules (content not blank after trimming spaces, created in
    2000 or later; a NULL content passes); failing rows quarantined with the rule."""
    screened = screen_comments(read_table(spark, root, "post_comment"))
    return _store(spark, "ingest_comment_export", "post_comment", screened, out)


INGEST_COMMENT_EXPORT_SQL = """
SELECT * FROM post_comment
WHERE NOT coalesce(length(trim(content, ' ')) = 0, false)
  AND NOT coalesce(created_at < TIMESTAMP '2000-01-01 00:00:00', false)
"""


def batch_violations(tables: dict[str, DataFrame], context: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations of the declared keys, references and rules within a set of tables.

    References are checked against the batch's own tables first and ``context`` tables second;
    references to tables in neither are skipped. One row per (table, rule) with a count > 0.
    """
    specs = table_specs()
    lookup = {**(context or {}), **tables}
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        parts.append(check_primary_key(df, name, spec.key).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "n"))
        for ref in spec.references:
            if ref.parent not in lookup:
                continue
            orphans = check_foreign_key(df, name, spec.columns[0], ref.columns[0],
                                        lookup[ref.parent], ref.parent_columns[0])
            parts.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(ref.name).alias("rule"), "n"))
        for rule in spec.rules:
            parts.append(df.where(failing(rule)).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(rule.name).alias("rule"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def validated_write(spark: SparkSession, tables: dict[str, DataFrame],
                    context: dict[str, DataFrame] | None = None, out: str | None = None,
                    label: str = "batch") -> tuple[bool, int, DataFrame]:
    """Check every table of a batch, then write all of them only if none has a violation.

    Returns (passed, tables_written, violations). A failing batch writes nothing. This keeps bad
    data out; it does not isolate concurrent writers, and a crash during the writes can leave some
    tables written, each in its own new folder.
    """
    violations = batch_violations(tables, context)
    found = violations.collect()
    if found:
        return False, 0, spark.createDataFrame(found, violations.schema)
    folder = job_dir(spark, f"validated_write/{label}", out)
    for name, df in tables.items():
        write_table(df, table_path(folder, name))
    return True, len(tables), violations
