"""Table maintenance jobs: truncate, create-table-as, append, dedupe, compaction, footprint,
NULL backfill, audit columns, defaults, key assignment, upserts, and loading the rental schema.

Every job writes into its own new folder (``out``, or a fresh folder under the shared checkpoint
folder) and never deletes what an earlier run wrote; catalog names, where used, are external
tables re-pointed at the newest folder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import size_pretty, ts_literal, year_bounds
from marquee.operators.changes import (
    add_audit_column as _audit,
    apply_defaults as _defaults,
    assign_keys as _assign,
    backfill_nulls as _backfill,
    insert_on_conflict as _on_conflict,
    merge_by_key,
    next_id,
)
from marquee.operators.integrity import validate_tables
from marquee.plans.common import DEFAULT_AS_OF, job_dir
from marquee.sources.schemas import RENTAL_TABLES, table_specs
from marquee.sources.tables import (
    read_table,
    register_table,
    store_change,
    table_path,
    write_table,
)


def _one_row(spark: SparkSession, values: tuple, schema: str) -> DataFrame:
    return spark.createDataFrame([values], schema)


# --------------------------------------------------------------------------------------------
# Whole-table operations
# --------------------------------------------------------------------------------------------


def truncate_table(spark: SparkSession, root: str, table: str = "payment",
                   out: str | None = None) -> DataFrame:
    """Store an empty copy of ``table`` with the same columns and types; return rows_before and
    rows_after (0, counted on the stored copy)."""
    df = read_table(spark, root, table)
    before = df.count()
    folder = job_dir(spark, "truncate_table", out)
    stored = write_table(df.limit(0), table_path(folder, table))
    return _one_row(spark, (before, stored.count()), "rows_before bigint, rows_after bigint")


def create_table_as(spark: SparkSession, root: str, year: int = 2017, namespace: str = "marquee",
                    out: str | None = None) -> DataFrame:
    """Store the rentals dated in ``year`` (every column, repeats kept) as a new table, registered
    as ``namespace.rentals_<year>`` in place of any earlier one; return the stored rows."""
    lo, hi = year_bounds(year)
    rows = read_table(spark, root, "rental").where(
        (F.col("rental_date") >= lo) & (F.col("rental_date") < hi))
    folder = job_dir(spark, "create_table_as", out)
    path = f"{folder}/rentals_{year}"
    stored = write_table(rows, path)
    register_table(spark, namespace, f"rentals_{year}", path)
    return stored


CREATE_TABLE_AS_SQL = """
SELECT * FROM rental WHERE rental_date >= TIMESTAMP '2017-01-01 00:00:00'
  AND rental_date < TIMESTAMP '2018-01-01 00:00:00'
"""


def append_rows(spark: SparkSession, target: DataFrame, batch: DataFrame,
                out: str | None = None) -> DataFrame:
    """Store ``target`` and then append ``batch`` to it by column name, keeping every row; return
    rows_before, rows_appended and rows_after counted on the stored table."""
    folder = job_dir(spark, "insert_append", out)
    path = f"{folder}/table"
    before = write_table(target, path).count()
    appended = batch.select(*target.columns)
    appended.write.mode("append").parquet(path)
    after = spark.read.schema(target.schema).parquet(path).count()
    return _one_row(spark, (before, after - before, after),
                    "rows_before bigint, rows_appended bigint, rows_after bigint")


DEDUPE_PAYMENTS_SQL = """
SELECT (SELECT count(*) FROM payment) AS rows_before,
       (SELECT count(DISTINCT payment_id) FROM payment) AS rows_after,
       (SELECT count(*) FROM payment) - (SELECT count(DISTINCT payment_id) FROM payment) AS removed
"""


def dedupe_payments(spark: SparkSession, root: str, out: str | None = None,
                    payment: DataFrame | None = None) -> DataFrame:
    """Keep one row per payment_id (copies are identical); store the result and return
    rows_before, rows_after and removed."""
    df = payment if payment is not None else read_table(spark, root, "payment")
    before = df.count()
    folder = job_dir(spark, "dedupe_payments", out)
    stored = write_table(df.dropDuplicates(["payment_id"]), table_path(folder, "payment"))
    after = stored.count()
    return _one_row(spark, (before, after, before - after),
                    "rows_before bigint, rows_after bigint, removed bigint")


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet data files of a table (a file or a folder): path and length in bytes.

    Listed with the binary-file source, selecting only metadata so no file content is read.
    Files without rows are included.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(path).select("path", "length"))


def compact_table(spark: SparkSession, root: str, table: str = "rental",
                  file_size: int = 128 * 1024 * 1024, out: str | None = None,
                  source_path: str | None = None, sort_by: str | None = None) -> DataFrame:
    """Rewrite a table into about ``file_size``-byte files in a new folder, never more files than
    the source; rows are unchanged (repeats kept). Returns row and file counts before and after.

    By default neighbouring input splits are merged without a shuffle. With ``sort_by`` the rows
    are range-partitioned and sorted on that column instead, so each file covers one range of it
    and filters on it skip files and row groups.
    """
    src = source_path or table_path(root, table)
    spec = table_specs().get(table)
    reader = spark.read.schema(spec.schema) if spec else spark.read
    df = reader.parquet(src)
    files = data_files(spark, src).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("length").alias("b")).first()
    files_before, bytes_before = int(files["n"]), int(files["b"] or 0)
    rows_before = df.count()
    target = max(1, min(files_before, math.ceil(bytes_before / file_size)))
    target = min(target, max(rows_before, 1))
    folder = job_dir(spark, "compact_table", out)
    dest = table_path(folder, table)
    if sort_by:
        laid_out = df.repartitionByRange(target, sort_by).sortWithinPartitions(sort_by)
    else:
        # coalesce merges neighbouring input splits into ``target`` write tasks without a shuffle
        laid_out = df.coalesce(target)
    write_table(laid_out, dest)
    rows_after = reader.parquet(dest).count()
    files_after = data_files(spark, dest).count()
    return _one_row(spark, (rows_before, rows_after, files_before, files_after),
                    "rows_before bigint, rows_after bigint, files_before bigint, files_after bigint")


def table_footprint(spark: SparkSession, root: str,
                    tables: Sequence[str] = ("rental", "payment", "film")) -> DataFrame:
    """Files (empty ones included), rows, stored bytes and a human-readable size per table."""
    rows = []
    for name in tables:
        path = table_path(root, name)
        stats = data_files(spark, path).agg(F.count(F.lit(1)).alias("files"),
                                            F.sum("length").alias("bytes")).first()
        rows.append((name, int(stats["files"]), spark.read.parquet(path).count(),
                     int(stats["bytes"] or 0)))
    out = spark.createDataFrame(rows, "table_name string, files bigint, rows bigint, bytes bigint")
    return out.withColumn("pretty", size_pretty("bytes"))


# --------------------------------------------------------------------------------------------
# Column changes
# --------------------------------------------------------------------------------------------

BACKFILL_NULLS_SQL = "SELECT customer_id, coalesce(address2, '') AS address2 FROM renter"


def backfill_nulls(spark: SparkSession, root: str, table: str = "renter", column: str = "address2",
                   value="", out: str | None = None) -> DataFrame:
    """Replace NULLs in ``column`` by ``value`` (other values kept); store the table and return
    its first column with the filled column."""
    df = read_table(spark, root, table)
    folder = job_dir(spark, "backfill_nulls", out)
    stored = write_table(_backfill(df, column, value), table_path(folder, table))
    return stored.select(df.columns[0], column)


AUDITED_TABLES = ("category", "store", "staff", "film", "renter")


def add_audit_column(spark: SparkSession, root: str, tables: Sequence[str] = AUDITED_TABLES,
                     as_of=DEFAULT_AS_OF, column: str = "record_ts",
                     out: str | None = None, inputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add a non-NULL ``column`` = ``as_of`` to every row of each table (existing values kept,
    NULLs filled); store each widened table; return per table the rows and NULL audit values."""
    folder = job_dir(spark, "add_audit_column", out)
    parts = []
    for name in tables:
        df = (inputs or {}).get(name)
        if df is None:
            df = read_table(spark, root, name, declared=False)
        stored = write_table(_audit(df, column, ts_literal(as_of)), table_path(folder, name))
        parts.append(stored.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.when(F.col(column).isNull(), 1).otherwise(0)).alias("null_record_ts"),
        ).select(F.lit(name).alias("table_name"), "row_count",
                 F.coalesce(F.col("null_record_ts"), F.lit(0)).cast("bigint").alias("null_record_ts")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


ADD_AUDIT_COLUMN_SQL = """
SELECT 'category' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS null_record_ts FROM category
UNION ALL SELECT 'store', count(*), 0 FROM store
UNION ALL SELECT 'staff', count(*), 0 FROM staff
UNION ALL SELECT 'film', count(*), 0 FROM film
UNION ALL SELECT 'renter', count(*), 0 FROM renter
"""


def staff_defaults(as_of) -> dict:
    """Declared defaults of a staff row: active, and the update time of the load."""
    return {"active": F.lit(True), "last_update": ts_literal(as_of)}


def apply_staff_defaults(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Complete new staff rows with the declared defaults for the columns they leave out."""
    columns = table_specs()["staff"].columns
    return _defaults(rows, staff_defaults(as_of), columns)


def assign_new_keys(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Give ``rows`` consecutive ``id_col`` values above the target's maximum (from 1 when the
    target is empty), in ``order``; stable across recomputation."""
    return _assign(rows, id_col, order, start=next_id(target, id_col))


def insert_renters_on_conflict(spark: SparkSession, target: DataFrame, batch: DataFrame,
                               out: str | None = None, append_to: str | None = None) -> DataFrame:
    """Insert batch renters unless their email is already present or repeated earlier in the
    batch (by customer_id); NULL emails never conflict. Stores the new renter table (or appends
    the inserted rows to the owned renter folder ``append_to``, which ``target`` should be read
    from) and returns the inserted rows."""
    change = _on_conflict(target, batch, "email", ["customer_id"], "customer_id")
    folder = None if append_to else job_dir(spark, "insert_on_conflict", out)
    return store_change(change, folder, "renter", append_to)


def merge_rentals(spark: SparkSession, target: DataFrame, batch: DataFrame,
                  out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of rentals by rental_id, the greater last_update winning (target on a tie).

    Stores the merged table and a summary of inserted and updated keys; returns both.
    """
    merged, actions = merge_by_key(target, batch, "rental_id", "last_update")
    folder = job_dir(spark, "merge_rental_corrections", out)
    stored = write_table(merged, table_path(folder, "rental"))
    counts = actions.groupBy("action").agg(F.count(F.lit(1)).alias("keys"))
    write_table(counts, f"{folder}/_merge_counts")
    return stored, counts


# --------------------------------------------------------------------------------------------
# Schema load
# --------------------------------------------------------------------------------------------


# Time columns the large tables are laid out by when loaded: range-partitioned and sorted on
# them, so Parquet min/max statistics let period filters skip whole files and row groups.
LOAD_LAYOUT = {"rental": "rental_date", "payment": "payment_date", "post_comment": "created_at"}


def load_rental_schema(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       namespace: str = "rental", out: str | None = None,
                       layout: dict[str, str] | None = None) -> DataFrame:
    """Load every delivered table with its declared types into ``namespace``, stamp each row with
    ``record_ts`` = ``as_of``, write validation findings beside the tables (they never block the
    load) and return per table the rows loaded. A rerun replaces the catalog entries.

    Tables named in ``layout`` (default ``LOAD_LAYOUT``) are stored range-partitioned and sorted on
    the given column; rows and schema are unchanged, later period filters prune far more.
    """
    folder = job_dir(spark, "load_rental_schema", out)
    specs = table_specs()
    layout = LOAD_LAYOUT if layout is None else layout
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    loaded: dict[str, DataFrame] = {}
    summary = []
    for name in RENTAL_TABLES:
        df = read_table(spark, root, name)
        if name in layout:
            df = df.repartitionByRange(parts, layout[name]).sortWithinPartitions(layout[name])
        path = table_path(folder, name)
        stored = write_table(_audit(df, "record_ts", ts_literal(as_of)), path)
        register_table(spark, namespace, name, path)
        loaded[name] = stored.drop("record_ts")
        summary.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", ts_literal(as_of).alias("record_ts")))
    write_table(validate_tables(loaded, specs), f"{folder}/_validation")
    out_df = summary[0]
    for p in summary[1:]:
        out_df = out_df.unionByName(p)
    return out_df


LOAD_RENTAL_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"TIMESTAMP '2021-01-01 00:00:00' AS record_ts FROM {t}" for t in RENTAL_TABLES)
