"""Set-based table changes on immutable tables.

Parquet tables cannot be updated in place, so every change returns a ``Change``: the new state of
the table and the rows touched (inserted, updated or deleted), both lazy DataFrames. The caller
writes the new state to a new location. Inserts are repeatable: running one again against its own
result inserts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage


@dataclass
class Change:
    table: DataFrame
    affected: DataFrame


def _norm(c: str, ignore_case: bool) -> Column:
    return F.lower(F.col(c)) if ignore_case else F.col(c)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                     ignore_case: bool = False) -> Change:
    """Insert the ``rows`` whose ``keys`` are not in ``target`` (optionally ignoring case).

    Rows repeating a key within the batch all go in.
    """
    new = absent_rows(target, rows, keys, ignore_case)
    return Change(target.unionByName(new.select(*target.columns)), new)


def absent_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                ignore_case: bool = False) -> DataFrame:
    """The ``rows`` whose ``keys`` match no row of ``target``; an anti join, so its cost is one
    shuffle of each side (or a broadcast of the batch) whatever the sizes."""
    existing = target.select(*[_norm(k, ignore_case).alias(f"_k{i}") for i, k in enumerate(keys)])
    existing = existing.distinct()
    cond = None
    for i, k in enumerate(keys):
        c = _norm(k, ignore_case) == existing[f"_k{i}"]
        cond = c if cond is None else cond & c
    return rows.join(existing, cond, "left_anti")


@dataclass
class Lookup:
    """How rows find an id: ``match`` maps their columns to columns of ``table``, whose column ``id``
    becomes ``name``. Rows without a match get NULL if the lookup is ``optional`` and are dropped if not."""

    table: DataFrame
    match: dict[str, str]
    id: str
    name: str
    optional: bool = False


def resolve_names(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add the ids that ``lookups`` find for ``rows``."""
    for lookup in lookups:
        found = lookup.table.select(F.col(lookup.id).alias("_id"), *[
            F.col(c).alias(f"_m{i}") for i, c in enumerate(lookup.match.values())])
        cond = F.lit(True)
        for i, c in enumerate(lookup.match):
            cond = cond & (F.col(c) == F.col(f"_m{i}"))
        joined = rows.join(found, cond, "left" if lookup.optional else "inner")
        rows = joined.withColumn(lookup.name, F.col("_id")).drop(*found.columns)
    return rows


def insert_resolved_links(target: DataFrame, rows: DataFrame, lookups: Sequence[Lookup],
                          keys: Sequence[str]) -> Change:
    """Resolve natural keys to ids and insert the rows whose ``keys`` are not in ``target``.

    Rows go in once per key. A NULL key equals a NULL here, so that rows with an unresolved optional
    id are not inserted again by a later run. Columns of ``target`` that nothing gives are NULL.
    """
    rows = resolve_names(rows, lookups)
    new = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields]).dropDuplicates(list(keys))
    existing = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    new = new.join(existing, cond, "left_anti")
    return Change(target.unionByName(new), new)


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row per non-NULL ``key`` by ``order`` (which should end with a unique column).

    Done as a ``min`` over a struct of the order and all columns, which aggregates partially on
    every mapper, so a key repeated by a large share of the batch costs no single-task sort.
    """
    cols = rows.columns
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in cols])
    firsts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_p"))
    return firsts.select(*[F.col("_p")[c].alias(c) for c in cols])


def insert_on_conflict(target: DataFrame, rows: DataFrame, key: str, order: Sequence[str],
                       row_id: str) -> Change:
    """Insert ``rows`` unless their ``key`` is in ``target`` or in an earlier row of the batch
    (by ``order``). Rows with a NULL key never conflict; all are inserted whose ``row_id`` an earlier
    run has not put into ``target`` yet."""
    firsts = first_per_key(rows, key, order)
    existing = target.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct()
    fresh = firsts.join(existing, firsts[key] == existing["_k"], "left_anti")
    keyless = target.where(F.col(key).isNull())
    new = fresh.unionByName(absent_rows(keyless, rows.where(F.col(key).isNull()), [row_id]))
    return Change(target.unionByName(new.select(*target.columns)), new)


def assign_keys(rows: DataFrame, id_col: str, order: Sequence[str], start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Number ``rows`` consecutively by ``order`` into ``id_col``, the first getting ``start``.

    ``order`` must be a total order (end it with a unique column); the numbers are then the global
    rank, so recomputation gives the same ids. The rows are range-partitioned on ``order`` and
    sorted within partitions; each row's position in its partition plus the count of rows in
    earlier partitions is its rank. The sorted rows are checkpointed first so positions and counts
    come from the same stored rows. Only one count per partition is gathered and broadcast.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pinned = cut_lineage(ordered).withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_part", "_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = pinned.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_off") + F.col("_pos")).cast("bigint"))
    return numbered.drop("_mid", "_part", "_pos", "_off")


def next_id(target: DataFrame, id_col: str) -> Column:
    """The id after the current maximum of ``target`` (1 for an empty target), as a literal."""
    current = target.agg(F.max(id_col)).first()[0]
    return F.lit((current or 0) + 1).cast("bigint")


def insert_with_keys(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> Change:
    """Append ``rows`` with ids above the target's current maximum, numbered by ``order``."""
    numbered = assign_keys(rows, id_col, order, start=next_id(target, id_col))
    new = numbered.select(*target.columns)
    return Change(target.unionByName(new), new)


def apply_defaults(rows: DataFrame, defaults: dict[str, Column], columns: Sequence[str]) -> DataFrame:
    """Add the ``columns`` that ``rows`` leave out, filled with their ``defaults`` (typed
    literals); a column the rows do give, even as NULL, is kept as given."""
    missing = {c: defaults[c] for c in columns if c not in rows.columns}
    return rows.withColumns(missing).select(*columns)


def update_where(target: DataFrame, match: Column, assignments: dict[str, Column]) -> Change:
    """Set ``assignments`` on the rows where ``match`` is TRUE; every value is computed from the
    old row. Returns the new table and the updated rows (new values)."""
    hit = F.coalesce(match, F.lit(False))
    tagged = target.withColumn("_hit", hit)
    new = tagged.select(*[
        F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType)
        .alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ], "_hit")
    return Change(new.drop("_hit"), new.where(F.col("_hit")).drop("_hit"))


def delete_where(target: DataFrame, pred: Column) -> Change:
    """Delete rows where ``pred`` is TRUE; a NULL predicate keeps the row."""
    hit = F.coalesce(pred, F.lit(False))
    return Change(target.where(~hit), target.where(hit))


def delete_keys(target: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> Change:
    """Delete the rows of ``target`` whose ``on`` columns match a row of ``keys``."""
    return Change(target.join(keys, on, "left_anti"), target.join(keys, on, "left_semi"))


def backfill_nulls(target: DataFrame, column: str, value) -> DataFrame:
    """Replace NULLs in ``column`` by ``value``; other values, empty strings included, stay."""
    dtype = target.schema[column].dataType
    return target.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def add_audit_column(target: DataFrame, name: str, as_of: Column) -> DataFrame:
    """Add a non-NULL audit timestamp: existing values are kept, NULLs and new columns get
    ``as_of``."""
    if name in target.columns:
        return target.withColumn(name, F.coalesce(F.col(name), as_of))
    return target.withColumn(name, as_of)


def merge_by_key(target: DataFrame, batch: DataFrame, key: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``target`` by ``key``: the row with the greater ``version`` wins and
    the target wins a tie. Repeated rows count once.

    Returns the merged table and a per-key summary ``(key, action)`` with action ``insert``,
    ``update`` or ``keep``. The winner per key is a ``max`` over a struct, aggregated partially on
    every mapper.
    """
    cols = target.columns
    tagged = target.select(*cols, F.lit(1).alias("_src_rank")).unionByName(
        batch.select(*cols, F.lit(0).alias("_src_rank")))
    packed = F.struct(F.col(version).alias("_ver"), F.col("_src_rank"),
                      *[F.col(c) for c in cols])
    winners = tagged.groupBy(key).agg(
        F.max(packed).alias("_w"),
        F.max(F.col("_src_rank")).alias("_in_target"),
        F.min(F.col("_src_rank")).alias("_in_batch_flag"),
    )
    merged = winners.select(*[F.col("_w")[c].alias(c) for c in cols])
    actions = winners.select(
        key,
        F.when(F.col("_in_target") == 0, F.lit("insert"))
        .when((F.col("_in_batch_flag") == 0) & (F.col("_w._src_rank") == 0), F.lit("update"))
        .otherwise(F.lit("keep")).alias("action"))
    return merged, actions
