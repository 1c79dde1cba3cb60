"""Change a stored table by adding files to it and rewriting only those that hold changed rows.

A table is a list of Parquet files and folders. Nothing is overwritten: a change writes a new folder and
returns the list that makes up the new table, and the old list still reads as before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.changes import delete_where, update_where
from marquee.sources.tables import write_table


def read_files(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


def add_rows(paths: list[str], rows: DataFrame, out: str) -> tuple[list[str], int]:
    """Write ``rows`` to the new folder ``out``; returns the table's list with it and the number of rows."""
    added = write_table(rows, out).count()
    return ([*paths, out] if added else paths), added


def rewrite_matching(spark: SparkSession, schema: T.StructType, paths: list[str], tag: Callable[[DataFrame], DataFrame],
                     assignments: dict[str, Column] | None, out: str) -> tuple[list[str], int]:
    """Update the rows that ``tag`` marks, or delete them if there are no ``assignments``.

    ``tag`` adds a boolean column ``hit``, by an expression or a join that multiplies no rows. Only files
    with a hit are read in full and written anew, to the new folder ``out``; all others stay. One row per
    file reaches the driver. Returns the new table's list and the number of hits. Files without any row
    are left out of the list.
    """
    table = read_files(spark, schema, paths)
    with_file = tag(table.withColumn("_file", table.metadataColumn("_metadata")["file_path"]))
    files = with_file.groupBy("_file").agg(F.count_if(F.coalesce("hit", F.lit(False))).alias("hits")).collect()
    touched = [f["_file"] for f in files if f["hits"]]
    if not touched:
        return paths, 0
    rows = tag(read_files(spark, schema, touched))
    changed = update_where(rows, F.col("hit"), assignments) if assignments else delete_where(rows, F.col("hit"))
    write_table(changed.table.select(*schema.fieldNames()), out)
    return [f["_file"] for f in files if not f["hits"]] + [out], sum(f["hits"] for f in files)
