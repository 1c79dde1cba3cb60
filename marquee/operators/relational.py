"""Relational building blocks shared by the reports and jobs.

Design notes for large inputs:

* "first/latest row per key" is a ``min``/``max`` over a struct, a hash aggregate with a map-side
  partial step, so a key holding a third of all rows is reduced on every mapper before the
  shuffle instead of being sorted in one task (as a ``row_number`` window would be).
* The gap search splits every key into time buckets and only stitches bucket summaries per key,
  so a hot key is spread over many tasks.
* Deduplication of delivered copies aggregates map-side before its shuffle, so a key delivered
  very many times is collapsed on every mapper.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def dedupe_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` where repeated rows are identical copies.

    Copies collapse in an aggregate with a map-side partial step, so even a group of copies holding
    a large share of all rows is reduced before the shuffle.
    """
    return df.dropDuplicates(_cols(key))


def dedupe_in_join_order(df: DataFrame, on: str, key: str) -> DataFrame:
    """Keep one row per ``key`` of a large table that is then joined on ``on``, where repeated rows are identical copies.

    Copies agree in ``on``, so they stand next to each other in rows sorted by ``on`` and ``key``. The join uses
    the same shuffle and order. No task keeps a hash table of the rows, which few copies would hardly shrink.
    """
    order = Window.partitionBy(on).orderBy(key)
    seen = df.withColumn("_nth", F.row_number().over(order)).withColumn("_before", F.lag(key).over(order))
    return seen.where((F.col("_nth") == 1) | ~F.col(key).eqNullSafe(F.col("_before"))).drop("_nth", "_before")


def pick_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or least ``order`` tuple.

    ``order`` should end with a unique column so ties are resolved deterministically. Returns the
    keys, the ``order`` columns and ``values``. Rows whose first ``order`` column is NULL are ignored.
    """
    keys = _cols(keys)
    fields = list(dict.fromkeys(list(order) + list(values)))
    packed = F.struct(*[F.col(c) for c in fields])
    agg = F.max(packed) if latest else F.min(packed)
    picked = (
        df.where(F.col(order[0]).isNotNull())
        .groupBy(*keys)
        .agg(agg.alias("_pick"))
    )
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in fields])


def rows_at_max(df: DataFrame, keys: str | Sequence[str], column: str) -> DataFrame:
    """All rows whose ``column`` equals the greatest one of their key; ties are kept.

    NULL is a key like any other. Keys whose values are all NULL have no such row.
    """
    keys = _cols(keys)
    top = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.max(column).alias("_top"))
    cond = F.col(column) == F.col("_top")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return df.join(top, cond, "left_semi")


def latest_match(df: DataFrame, other: DataFrame, key: str, at: str, found: Sequence[str],
                 part: Callable[[Column], Column]) -> DataFrame:
    """Add to each row of ``df`` the latest row of ``other`` with its ``key`` that is not after ``at``.

    ``found`` names the columns of ``other`` to add: first its time, then columns that decide ties, the
    greatest winning. They are NULL if nothing matches. Both tables are sorted together, once, within
    parts of time (``part`` makes them from a time), so that a key with very many rows is spread over
    tasks. What a part has found last is carried on to the later parts of its key.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*df.columns).alias("_row"))
    matches = other.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(found[0]).alias("_at"), F.struct(*found).alias("_match"))
    both = rows.unionByName(matches, allowMissingColumns=True).withColumn("_part", part(F.col("_at")))
    inside = both.withColumn("_match", F.max("_match").over(Window.partitionBy("_key", "_part").orderBy("_at")))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = matches.groupBy("_key", part(F.col("_at")).alias("_part")).agg(F.max("_match").alias("_match"))
    parts = last.unionByName(rows.select("_key", part(F.col("_at")).alias("_part")), allowMissingColumns=True)
    carried = parts.groupBy("_key", "_part").agg(F.max("_match").alias("_match")).select(
        "_key", "_part", F.max("_match").over(before).alias("_carried"))
    result = F.coalesce("_match", "_carried")
    return inside.where(F.col("_row").isNotNull()).join(carried, ["_key", "_part"], "left").select(
        "_row.*", *[result[c].alias(c) for c in found])


def join_spread(df: DataFrame, other: DataFrame, key: str, rows: int = 100_000, tasks: int | None = None) -> DataFrame:
    """Inner join on ``key`` in which keys with more than ``rows`` rows of ``df`` are cut into parts.

    The rows that ``other`` has for such a key go to each of its parts, so ``other`` should have few per key.
    ``tasks`` sets the number of tasks of a join whose result is far larger than its two tables.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count("*") / rows).cast("int").alias("_parts"))
    large = counts.where("_parts > 1")
    mine = df.join(large, F.col(key) == F.col("_key"), "left").drop("_key").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(*df.columns), "_parts"), F.lit(0))).drop("_parts")
    theirs = other.join(large, F.col(key) == F.col("_key"), "left").drop("_key").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    theirs = theirs.withColumn("_part", F.col("_part").cast("long"))
    if tasks:
        mine, theirs = (side.repartition(tasks, key, "_part") for side in (mine, theirs))
    return mine.join(theirs, [key, "_part"]).drop("_part")


def join_lookup(df: DataFrame, lookup: DataFrame, chosen: Column, how: str = "left") -> DataFrame:
    """Join every row to the ``chosen`` rows of a small ``lookup`` table.

    Several chosen rows multiply the rows of ``df``. Without any, ``left`` gives NULLs and ``inner``
    no rows.
    """
    return df.join(lookup.where(chosen), F.lit(True), how)


def max_step(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    step: Callable[[Column, Column], Column] | None = None,
    bucket: Column | None = None,
    out: str = "max_step",
) -> DataFrame:
    """Largest step between neighbouring distinct ``value``s per key (0 for one distinct value).

    NULL values are ignored; keys whose values are all NULL get 0. ``step(prev, cur)`` turns two
    neighbours into a number (default ``cur - prev``). With ``bucket`` (an expression coarser than
    ``value``, e.g. the day of a timestamp) the neighbours are found inside each (key, bucket) first
    and the buckets are stitched per key afterwards, so one key with very many rows is spread over
    many tasks. Without it the distinct (key, value) pairs are windowed per key, which suits values
    with few distinct members per key (years).
    """
    keys = _cols(keys)
    step = step or (lambda prev, cur: cur - prev)
    extra = [] if bucket is None else [
        (bucket if isinstance(bucket, Column) else F.col(bucket)).alias("_b")]
    base = df.select(*keys, F.col(value).alias("_v"), *extra)
    if bucket is None:
        # one distinct over (key, value) feeds both the keys present and the values to scan
        pairs = base.distinct()
        present = pairs.select(*keys).distinct()
        d = pairs.where(F.col("_v").isNotNull())
        w = Window.partitionBy(*keys).orderBy("_v")
        gaps = d.withColumn("_g", step(F.lag("_v").over(w), F.col("_v")))
        best = gaps.groupBy(*keys).agg(F.max("_g").alias("_g"))
    else:
        present = base.select(*keys).distinct()
        b = base.where(F.col("_v").isNotNull())
        w1 = Window.partitionBy(*keys, "_b").orderBy("_v")
        inner = b.withColumn("_g", step(F.lag("_v").over(w1), F.col("_v")))
        summary = inner.groupBy(*keys, "_b").agg(
            F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.max("_g").alias("_gi")
        )
        w2 = Window.partitionBy(*keys).orderBy("_b")
        stitched = summary.withColumn("_gc", step(F.lag("_hi").over(w2), F.col("_lo")))
        best = stitched.groupBy(*keys).agg(
            F.greatest(F.max("_gi"), F.max("_gc")).alias("_g")
        )
    return (
        present.join(best, keys, "left")
        .select(*keys, F.coalesce(F.col("_g"), F.lit(0)).alias(out))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties cut); planned as a per-partition top-k merge."""
    return df.orderBy(*order).limit(k)


def pairs_in_list(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple]) -> DataFrame:
    """Rows whose ``cols`` tuple equals one of ``pairs`` exactly; NULL never matches.

    The parameter list is turned into a tiny DataFrame and semi-joined; its size is the size of the
    argument, so the planner broadcasts it.
    """
    spark = df.sparkSession
    fields = [df.schema[c] for c in cols]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])
    wanted = spark.createDataFrame([tuple(p) for p in pairs], schema)
    cond = [df[c] == wanted[c] for c in cols]
    return df.join(wanted, cond, "left_semi")


def scalar_value(df: DataFrame):
    """The single value of a one-column result: None when there is no row, an error when there
    are several (the rules of a scalar subquery). At most two rows are fetched."""
    rows = df.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("scalar result has more than one row")
    return rows[0][0] if rows else None
