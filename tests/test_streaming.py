"""Streaming jobs: results over the whole input equal the batch answer, and a restart in the
middle of the input neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.sources.tables import read_table
from marquee.streaming import jobs


def _arrivals(spark, root, table, folder, parts=4):
    df = read_table(spark, root, table).withColumn("_pos", F.monotonically_increasing_id())
    ranged = df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos")
    ranged.write.parquet(f"{folder}/all")
    return spark.read.parquet(f"{folder}/all")


def _deliver(df, dest, part):
    df.where(F.spark_partition_id() == part).coalesce(1).write.mode("append").parquet(dest)


def test_payment_dedup_survives_restart(spark, odd, tmp_path):
    staged = _arrivals(spark, odd, "payment", str(tmp_path / "staged"), parts=4)
    src, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for p in (0, 1):
        _deliver(staged, src, p)
    jobs.run_to_end(jobs.payments_dedup_stream(spark, src, sink, ck))
    for p in (2, 3):
        _deliver(staged, src, p)
    jobs.run_to_end(jobs.payments_dedup_stream(spark, src, sink, ck))
    jobs.run_to_end(jobs.payments_dedup_stream(spark, src, sink, ck))
    got = jobs.read_payments(spark, sink)
    want = read_table(spark, odd, "payment").dropDuplicates(["payment_id"])
    assert got.count() == want.count() == got.select("payment_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_rental_upsert_keeps_latest_version_across_restarts(spark, odd, tmp_path):
    staged = _arrivals(spark, odd, "rental", str(tmp_path / "staged"), parts=4)
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    for p in (3, 2):
        _deliver(staged, src, p)
    jobs.run_to_end(jobs.rental_upsert_stream(spark, src, table, ck))
    for p in (1, 0):
        _deliver(staged, src, p)
    jobs.run_to_end(jobs.rental_upsert_stream(spark, src, table, ck))
    got = jobs.read_rentals(spark, table)
    rental = read_table(spark, odd, "rental")
    latest = rental.groupBy("rental_id").agg(F.max("last_update").alias("last_update"))
    want = rental.join(latest, ["rental_id", "last_update"]).dropDuplicates(["rental_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_daily_revenue_and_comment_screening(spark, odd, tmp_path):
    staged = _arrivals(spark, odd, "payment", str(tmp_path / "staged"), parts=3)
    rentals = _arrivals(spark, odd, "rental", str(tmp_path / "rstaged"), parts=3)
    src, rsrc = str(tmp_path / "in"), str(tmp_path / "rin")
    for p in range(3):
        _deliver(staged, src, p)
        _deliver(rentals, rsrc, 2 - p)
        jobs.run_to_end(jobs.payments_dedup_stream(spark, src, str(tmp_path / "pay"), str(tmp_path / "ck1")))
        jobs.run_to_end(jobs.daily_store_revenue_stream(
            spark, str(tmp_path / "pay"), rsrc, str(tmp_path / "tot"), str(tmp_path / "ck2")))
    got = {(r.store_id, r.day): (r.revenue, r.payments) for r in jobs.read_daily_store_revenue(
        spark, str(tmp_path / "tot"), read_table(spark, odd, "inventory")).collect()}
    from marquee.plans.analytics import daily_store_revenue

    want = {(r.store_id, r.day): (r.revenue, r.payments) for r in daily_store_revenue(
        read_table(spark, odd, "payment"), read_table(spark, odd, "rental"),
        read_table(spark, odd, "inventory")).collect()}
    assert got == want

    comments = _arrivals(spark, odd, "post_comment", str(tmp_path / "cstaged"), parts=2)
    csrc = str(tmp_path / "cin")
    for p in range(2):
        _deliver(comments, csrc, p)
        for q in jobs.comment_moderation_streams(spark, csrc, str(tmp_path / "ok"), str(tmp_path / "bad"),
                                                 str(tmp_path / "ck3")):
            jobs.run_to_end(q)
    passed = jobs.read_comments(spark, str(tmp_path / "ok"))
    rejected = spark.read.parquet(str(tmp_path / "bad"))
    total = read_table(spark, odd, "post_comment").count()
    assert passed.count() + rejected.count() == total
    assert passed.select("comment_id").distinct().count() == passed.count()


def test_a_comment_failing_two_rules_is_quarantined_once(spark, tmp_path):
    # A made-up comment that is blank and dated before 2000.
    spark.sql("""SELECT 1L AS comment_id, 1L AS post_id, 1L AS user_id, CAST(NULL AS BIGINT) AS parent_comment_id,
        ' ' AS content, TIMESTAMP_NTZ '1999-01-01 00:00:00' AS created_at""").write.parquet(str(tmp_path / "in"))
    for q in jobs.comment_moderation_streams(spark, str(tmp_path / "in"), str(tmp_path / "ok"),
                                             str(tmp_path / "bad"), str(tmp_path / "ck")):
        jobs.run_to_end(q)
    row, = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert len(row.rule.split(", ")) == 2


def test_compacted_upserts_equal_the_merged_view(spark, odd, tmp_path):
    staged = _arrivals(spark, odd, "rental", str(tmp_path / "staged"), parts=3)
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    for p in range(3):
        _deliver(staged, src, p)
        jobs.run_to_end(jobs.rental_upsert_stream(spark, src, table, ck))
    merged = jobs.read_rentals(spark, table)
    compacted = jobs.compact_rentals(spark, table, str(tmp_path / "compacted"))
    assert compacted.count() == merged.count() == compacted.select("rental_id").distinct().count()
    assert compacted.exceptAll(merged).count() == 0
    _deliver(staged.withColumn("last_update", F.col("last_update") + F.expr("INTERVAL 900 DAYS")), src, 1)
    jobs.run_to_end(jobs.rental_upsert_stream(spark, src, table, ck))
    onto = jobs.read_rentals(spark, table, str(tmp_path / "compacted"))
    assert sorted(onto.collect(), key=str) == sorted(jobs.read_rentals(spark, table).collect(), key=str)
    again = jobs.compact_rentals(spark, table, str(tmp_path / "again"), str(tmp_path / "compacted"))
    assert sorted(again.collect(), key=str) == sorted(onto.collect(), key=str)


def test_a_payment_counts_once_its_rental_arrives(spark, tmp_path):
    pay, rent, totals, ck = (str(tmp_path / n) for n in ("pay", "rent", "totals", "ck"))
    row = "CAST({} AS BIGINT) AS {}"
    moment = "TIMESTAMP_NTZ '2020-05-01 10:00:00'"

    def arrive(rental_id: int, copy: int) -> None:
        spark.sql(f"""SELECT {row.format(rental_id, 'rental_id')}, {moment} AS rental_date, {row.format(copy, 'inventory_id')},
            1L AS customer_id, CAST(NULL AS TIMESTAMP_NTZ) AS return_date, 1 AS staff_id, {moment} AS last_update
            """).write.mode("append").parquet(rent)

    def revenue() -> list[tuple]:
        jobs.run_to_end(jobs.daily_store_revenue_stream(spark, pay, rent, totals, ck))
        copies = spark.createDataFrame([(7, 3), (8, 4)], "inventory_id long, store_id int")
        return sorted((r.store_id, float(r.revenue), r.payments) for r in jobs.read_daily_store_revenue(spark, totals, copies).collect())

    spark.sql(f"""SELECT id + 1 AS payment_id, 1L AS customer_id, 1 AS staff_id, id + 1 AS rental_id,
        CAST(5 AS DECIMAL(18,2)) AS amount, {moment} AS payment_date FROM range(2)""").write.parquet(pay)
    arrive(1, 7)
    assert revenue() == [(3, 5.0, 1)]
    arrive(2, 8)
    assert revenue() == [(3, 5.0, 1), (4, 5.0, 1)]
    arrive(2, 8)
    assert revenue() == [(3, 5.0, 1), (4, 5.0, 1)]
    spark.read.parquet(totals).write.mode("append").parquet(str(tmp_path / "twice"))
    spark.read.parquet(totals).write.mode("append").parquet(str(tmp_path / "twice"))
    copies = spark.createDataFrame([(7, 3), (8, 4)], "inventory_id long, store_id int")
    assert jobs.read_daily_store_revenue(spark, str(tmp_path / "twice"), copies).agg(F.sum("payments")).first()[0] == 2


def test_a_backlog_becomes_more_batches_and_state_stays_on_disk(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    _arrivals(spark, odd, "payment", str(tmp_path), parts=3)
    spark.conf.set(provider, in_memory)
    try:
        query = jobs.run_to_end(jobs.payments_dedup_stream(spark, str(tmp_path / "all"), str(tmp_path / "out"), str(tmp_path / "ck")))
        assert spark.conf.get(provider) == in_memory
    finally:
        spark.conf.set(provider, before)
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert len(batches) == 3
    assert all("rocksdbPutCount" in p.stateOperators[0].customMetrics for p in batches)
    got = jobs.read_payments(spark, str(tmp_path / "out"))
    assert got.count() == read_table(spark, odd, "payment").select("payment_id").distinct().count()
