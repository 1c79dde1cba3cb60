"""Screen tables that refer to each other: a row is rejected with the rows that refer to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.graph import DANGLING, walk_to_root
from marquee.operators.integrity import failing, reference_rule, unique_rule
from marquee.sources.schemas import TableSpec


def _also(df: DataFrame, broken: Column, reason: str) -> DataFrame:
    """Rows keep the first reason they were given."""
    return df.withColumn("reason", F.coalesce("reason", F.when(broken, reason)))


def own_faults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reason``: the first required column, rule or unique value that a row breaks by itself.

    Of rows with the same unique value, the one with the lowest key is right, even if it is rejected.
    """
    df = df.withColumn("reason", F.lit(None).cast("string"))
    for column in spec.required:
        df = _also(df, F.col(column).isNull(), f"{column}_missing")
    for rule in spec.rules:
        df = _also(df, failing(rule), rule.name)
    for columns in spec.unique:
        names = [f"_u{i}" for i in range(len(columns))]
        first = df.groupBy(*[F.col(c).alias(n) for c, n in zip(columns, names)]).agg(F.min(spec.key[0]).alias("_first"))
        same = [F.col(c) == F.col(n) for c, n in zip(columns, names)]
        df = _also(df.join(first, same, "left"), F.col(spec.key[0]) > F.col("_first"), unique_rule(columns)).drop("_first", *names)
    return df


def screen_rows(df: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the ``reason`` why a row cannot be loaded, NULL if it can.

    ``loaded`` has the rows kept of the tables that this one refers to. Where a table refers to itself, a
    rejected row takes along all rows that lead to it; rows that refer to each other in a loop stay. Of
    rows that are right but have the same key, one is kept.
    """
    df = own_faults(df, spec)
    for ref in spec.references:
        if ref.parent != spec.name:
            known = loaded[ref.parent].select(F.col(ref.parent_columns[0]).alias("_known")).distinct()
            column = F.col(ref.columns[0])
            df = _also(df.join(known, column == F.col("_known"), "left"), column.isNotNull() & F.isnull("_known"),
                       reference_rule(ref)).drop("_known")
    for ref in spec.references:
        if ref.parent == spec.name:
            chains = walk_to_root(df, spec.key[0], ref.columns[0], F.col("reason").isNotNull())
            lost = chains.where(F.col("reaches_marked") | (F.col("status") == DANGLING)).select(F.col("id").alias("_lost"))
            df = _also(df.join(lost, F.col(spec.key[0]) == F.col("_lost"), "left"), F.col("_lost").isNotNull(),
                       reference_rule(ref)).drop("_lost")
    others = [c for c in spec.columns if c not in spec.key]
    repeat = F.row_number().over(Window.partitionBy(*spec.key, F.isnull("reason")).orderBy(*(others or spec.key)))
    return _also(df.withColumn("_repeat", repeat), F.col("_repeat") > 1, "repeated_key").drop("_repeat")
