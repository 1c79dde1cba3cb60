"""Typed readers and run-scoped writers for Parquet tables.

A table named ``name`` under a root folder lives at ``{root}/{name}.parquet`` (a file or a folder of
part files). Jobs store their tables the same way, so the folder a job wrote can be the root of the next.
Readers apply the declared schema so every job sees the same types whatever the file
says; column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import table_specs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``root``, with its declared schema when one is known."""
    reader = spark.read
    spec = table_specs().get(name)
    if declared and spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored table read back.

    The write refuses an existing path: callers give every run its own folder, so nothing earlier
    is overwritten or deleted. Reading back pins the result, so later steps see exactly the stored
    rows rather than a recomputation.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Point catalog table ``namespace.name`` at the Parquet folder ``path``.

    The table is external: re-registering replaces the catalog entry and never deletes data. An
    existing table of that name that is not external (its data owned by the catalog) is left alone
    and an error is raised instead, since dropping it would delete data this job did not write.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"{namespace}.{name}"
    if spark.catalog.tableExists(qualified):
        existing = spark.catalog.getTable(qualified)
        if (existing.tableType or "").upper() != "EXTERNAL":
            raise RuntimeError(f"{qualified} exists and is not an external table; not replacing it")
        spark.sql(f"DROP TABLE `{namespace}`.`{name}`")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    return qualified


def store_change(change, folder: str | None, name: str, append_to: str | None = None) -> DataFrame:
    """Store the result of an insert and return the inserted rows.

    Without ``append_to`` the whole new table is written to ``{folder}/{name}.parquet``. With it, only the
    inserted rows are appended as new files to the existing table folder ``append_to`` (one the
    caller owns and reads the current table from): the write costs the size of the batch, not of
    the table, and removes nothing. The inserted rows are checkpointed before the append, so what
    is returned is exactly what was appended, not a recomputation against the grown folder.
    """
    if append_to:
        from marquee.session import cut_lineage

        pinned = cut_lineage(change.affected)
        pinned.write.mode("append").parquet(append_to)
        return pinned
    write_table(change.table, table_path(folder, name))
    return change.affected
