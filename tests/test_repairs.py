"""Reports and jobs on hand-built rows where a small slip changes the answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.plans import ingest, threads
from marquee.plans.maintenance import add_audit_column
from marquee.sources.tables import read_table

NOW = dt.datetime(2020, 1, 1)


def _film(i, title, year, rate):
    return (i, title, None, year, 1, 3, Decimal(rate), 90, Decimal("9.99"), "PG", None, NOW)


def _catalog(spark, root, read_like):
    film = spark.read.parquet(f"{read_like}/film.parquet").schema
    rows = [_film(1, "B", 2018, "0.99"), _film(2, "A", 2018, "0.98"), _film(3, "C", 2016, "4.99"), _film(4, "A", 2019, "2.99")]
    spark.createDataFrame(rows, film).write.parquet(f"{root}/film.parquet")
    spark.createDataFrame([(7, "aniMATION", NOW), (8, "Drama", NOW)], "category_id int, name string, last_update timestamp_ntz").write.parquet(f"{root}/category.parquet")
    links = [(1, 7, NOW), (2, 7, NOW), (3, 7, NOW), (4, 8, NOW)]
    spark.createDataFrame(links, "film_id bigint, category_id int, last_update timestamp_ntz").write.parquet(f"{root}/film_category.parquet")


def test_audit_column_keeps_stamps_that_exist(spark, tmp_path, small):
    _catalog(spark, tmp_path / "in", small)
    old = dt.datetime(2001, 2, 3)
    stamped = spark.read.parquet(str(tmp_path / "in/category.parquet")).withColumn(
        "record_ts", F.when(F.col("category_id") == 7, F.lit(old).cast("timestamp_ntz"))
    )
    stamped.write.parquet(str(tmp_path / "next/category.parquet"))
    add_audit_column(spark, str(tmp_path / "next"), tables=["category"], out=str(tmp_path / "out")).collect()
    found = {r["category_id"]: r["record_ts"] for r in spark.read.parquet(str(tmp_path / "out/category.parquet")).collect()}
    assert found[7] == old and found[8] is not None


def test_ingest_can_be_repeated_into_one_folder_and_feeds_other_jobs(spark, odd, tmp_path):
    out = str(tmp_path)
    first = ingest.ingest_rental_feed(spark, odd, out)
    again = ingest.ingest_rental_feed(spark, odd, out)
    assert first.count() == again.count() == first.select("rental_id").distinct().count()
    root = ingest.current_run(spark, out, "rental")
    stored = read_table(spark, root, "rental")
    assert stored.exceptAll(again).isEmpty() and again.exceptAll(stored).isEmpty()
    assert set(stored.inputFiles()) == set(again.inputFiles())


def test_cascade_on_its_own_output_deletes_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "threads")
    first = threads.delete_cascade_tree(spark, odd, out=out)
    again = threads.delete_cascade_tree(spark, out, out=str(tmp_path / "again"))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
