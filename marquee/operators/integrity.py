"""Key, reference, rule and limit checks over whole tables.

Parquet tables enforce no constraint, so each declared constraint is a job that returns the
offending rows. NULL handling follows the declared semantics: a NULL reference passes, a rule that
is unknown because of a NULL passes, and rows with a NULL are exempt from uniqueness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.schemas import Limit, Rule, TableSpec


def _key_text(cols: Sequence[str]) -> Column:
    """Key parts joined by '|' (a NULL part is skipped)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_not_null(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """One row (id, column_name) per input row and required column that is NULL in it.

    All columns are tested in one pass over the table.
    """
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.select(F.col(id_col), F.explode(F.array_compact(flags)).alias("column_name"))


def check_primary_key(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (with the row count), plus one row per input row
    with a NULL key part (rows = 1). Counts are partially aggregated before the shuffle."""
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    dupes = (
        df.where(~any_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), _key_text(cols).alias("key_value"), "rows")
    )
    nulls = df.where(any_null).select(
        F.lit(table).alias("table_name"), _key_text(cols).alias("key_value"),
        F.lit(1).cast("bigint").alias("rows"))
    return dupes.unionByName(nulls)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` held by two or more rows, compared exactly; rows with a NULL are exempt."""
    cols = list(cols)
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return (
        df.where(keep).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(_key_text(cols).alias("value"), "rows")
    )


def check_foreign_key(
    child: DataFrame,
    child_table: str,
    id_col: str,
    column: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` value (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    refs = child.where(F.col(column).isNotNull()).select(
        F.col(id_col).alias("child_id"), F.col(column).alias("missing_value"))
    orphans = refs.join(keys, refs["missing_value"] == keys["_pk"], "left_anti")
    return orphans.select(F.lit(child_table).alias("child_table"),
                          F.col("child_id").cast("bigint"),
                          F.col("missing_value").cast("bigint"))


def count_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``violations``: how many child rows ``check_foreign_key`` would return.

    Rows are counted per value first, so the shuffle carries each value once and no value is hot.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_rows"))
    missing = values.join(parent.select(F.col(parent_column).alias("_pk")), F.col("_ref") == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))


def failing(rule: Rule) -> Column:
    """TRUE only where the rule is FALSE; an unknown (NULL) rule passes."""
    return ~F.coalesce(rule.expr, F.lit(True))


def check_predicate(df: DataFrame, table: str, id_col: str, rules: Sequence[Rule]) -> DataFrame:
    """One row (table, rule, row_id) per row and rule that evaluates to FALSE, in one pass."""
    flags = F.array(*[F.when(failing(r), F.lit(r.name)) for r in rules])
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array_compact(flags)).alias("rule"),
        F.col(id_col).cast("bigint").alias("row_id"),
    )


def limit_broken(limit: Limit) -> Column:
    """TRUE where a non-NULL value breaks the limit."""
    c = F.col(limit.column)
    if limit.kind == "length":
        broken = F.char_length(F.rtrim(c)) > F.lit(limit.value[0])
    elif limit.kind == "enum":
        broken = ~c.isin(*limit.value)
    elif limit.kind == "decimal":
        precision, scale = limit.value
        broken = F.abs(c) >= F.lit(10 ** (precision - scale))
    elif limit.kind == "int_range":
        lo, hi = limit.value
        broken = (c < F.lit(lo)) | (c > F.lit(hi))
    else:
        raise ValueError(f"unknown limit kind {limit.kind!r}")
    return c.isNotNull() & broken


def check_column_types(df: DataFrame, table: str, id_col: str, limits: Sequence[Limit]) -> DataFrame:
    """One row (table, column, row_id, value as text) per row and column breaking its limit."""
    entries = F.array(*[
        F.when(limit_broken(lim), F.struct(F.lit(lim.column).alias("column_name"),
                                           F.col(lim.column).cast("string").alias("value")))
        for lim in limits
    ])
    exploded = df.select(F.col(id_col).cast("bigint").alias("row_id"),
                         F.explode(F.array_compact(entries)).alias("_e"))
    return exploded.select(F.lit(table).alias("table_name"), F.col("_e.column_name"),
                           "row_id", F.col("_e.value"))


def primary_key_rule(spec: TableSpec) -> str:
    return "primary_key(" + ",".join(spec.key) + ")"


def unique_rule(columns: Sequence[str]) -> str:
    return "unique(" + ",".join(columns) + ")"


def reference_rule(ref) -> str:
    return ("foreign_key(" + ",".join(ref.columns) + ")->" + ref.parent + "("
            + ",".join(ref.parent_columns) + ")")


def validate_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Violation counts per (table, rule) for every declared key, unique key, reference and row rule.

    Keys count offending key values (as ``check_primary_key`` and ``check_unique`` report them), references count
    orphan child rows, rules count rows where the rule is FALSE. Rules without violations appear
    with 0. All row rules of a table are counted in one aggregate.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        spec = specs[name]
        pk = check_primary_key(df, name, spec.key).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(pk.select(F.lit(name).alias("table_name"),
                               F.lit(primary_key_rule(spec)).alias("rule"), "violations"))
        for columns in spec.unique:
            repeated = check_unique(df, columns).agg(F.count(F.lit(1)).alias("violations"))
            parts.append(repeated.select(F.lit(name).alias("table_name"),
                                         F.lit(unique_rule(columns)).alias("rule"), "violations"))
        for ref in spec.references:
            if ref.parent not in tables:
                continue
            parts.append(count_orphans(df, ref.columns[0], tables[ref.parent], ref.parent_columns[0]).select(
                F.lit(name).alias("table_name"), F.lit(reference_rule(ref)).alias("rule"),
                "violations"))
        if spec.rules:
            counts = df.agg(*[F.sum(F.when(failing(r), 1).otherwise(0)).alias(f"r{i}")
                              for i, r in enumerate(spec.rules)])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(r.name).alias("rule"),
                         F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("violations"))
                for i, r in enumerate(spec.rules)]))
            parts.append(counts.select(stacked.alias("_s")).select(
                F.lit(name).alias("table_name"), F.col("_s.rule"), F.col("_s.violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint"))
