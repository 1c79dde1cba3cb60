"""Compaction, footprint, truncation and the bulk generate / delete / compact / truncate cycle."""

from __future__ import annotations

import os

from marquee.plans import maintenance
from marquee.sources.tables import read_table


def test_compaction_keeps_rows_and_reduces_files(spark, medium, tmp_path):
    fragmented = str(tmp_path / "rental.parquet")
    read_table(spark, medium, "rental").repartition(24).write.parquet(fragmented)
    out = maintenance.compact_table(spark, str(tmp_path), "rental", out=str(tmp_path / "out")).first()
    assert out.rows_before == out.rows_after == read_table(spark, medium, "rental").count()
    assert out.files_before == 24 and 1 <= out.files_after <= out.files_before
    before = read_table(spark, str(tmp_path), "rental").groupBy(*read_table(spark, medium, "rental").columns).count()
    after = spark.read.parquet(str(tmp_path / "out" / "rental.parquet")).groupBy(*before.columns[:-1]).count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_footprint_counts_files_rows_and_bytes(spark, medium):
    rows = {r.table_name: r for r in maintenance.table_footprint(spark, medium).collect()}
    for name in ("rental", "payment", "film"):
        path = f"{medium}/{name}.parquet"
        assert rows[name].files == 1
        assert rows[name].bytes == os.path.getsize(path)
        assert rows[name].rows == spark.read.parquet(path).count()


def test_truncate_keeps_schema(spark, small, tmp_path):
    out = maintenance.truncate_table(spark, small, "payment", out=str(tmp_path)).first()
    stored = spark.read.parquet(str(tmp_path / "payment.parquet"))
    assert out.rows_after == 0 and stored.count() == 0
    assert stored.schema == read_table(spark, small, "payment").schema


def test_schema_load_registers_typed_tables_and_replaces_on_rerun(spark, small, tmp_path):
    from marquee.sources.schemas import RENTAL_TABLES, table_specs

    summary = {r.table_name: r.row_count
               for r in maintenance.load_rental_schema(spark, small, namespace="loadtest",
                                                       out=str(tmp_path / "one")).collect()}
    specs = table_specs()
    for name in RENTAL_TABLES:
        table = spark.table(f"loadtest.{name}")
        assert summary[name] == table.count() == read_table(spark, small, name).count()
        assert [f.name for f in table.schema.fields] == specs[name].columns + ["record_ts"]
        assert table.where("record_ts IS NULL").count() == 0
    findings = spark.read.parquet(str(tmp_path / "one" / "_validation"))
    assert findings.count() > 0
    maintenance.load_rental_schema(spark, small, namespace="loadtest", out=str(tmp_path / "two"))
    assert spark.table("loadtest.rental").count() == read_table(spark, small, "rental").count()


def test_create_table_as_replaces_the_named_table(spark, small, tmp_path):
    first = maintenance.create_table_as(spark, small, 2017, namespace="ctas", out=str(tmp_path / "a"))
    n = first.count()
    maintenance.create_table_as(spark, small, 2017, namespace="ctas", out=str(tmp_path / "b"))
    assert spark.table("ctas.rentals_2017").count() == n
    assert spark.table("ctas.rentals_2017").schema == read_table(spark, small, "rental").schema


def test_registration_never_replaces_a_managed_table(spark, small, tmp_path):
    import pytest

    from marquee.sources.tables import register_table

    spark.sql("CREATE NAMESPACE IF NOT EXISTS owned")
    spark.range(3).write.saveAsTable("owned.keep_me")
    with pytest.raises(RuntimeError):
        register_table(spark, "owned", "keep_me", str(tmp_path / "elsewhere"))
    assert spark.table("owned.keep_me").count() == 3


def test_sorted_compaction_gives_disjoint_file_ranges(spark, medium, tmp_path):
    import pyarrow.parquet as pq

    fragmented = str(tmp_path / "payment.parquet")
    read_table(spark, medium, "payment").repartition(12).write.parquet(fragmented)
    out = maintenance.compact_table(spark, str(tmp_path), "payment", file_size=100_000,
                                    out=str(tmp_path / "out"), sort_by="payment_date").first()
    assert out.rows_after == out.rows_before and 1 < out.files_after <= 12
    ranges = []
    for f in sorted((tmp_path / "out" / "payment.parquet").glob("*.parquet")):
        md = pq.ParquetFile(f).metadata
        col = [md.schema.column(i).name for i in range(md.num_columns)].index("payment_date")
        stats = [md.row_group(g).column(col).statistics for g in range(md.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
