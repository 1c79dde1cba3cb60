"""Deal documents out to shards of near equal bytes that hold similar documents.

A k-d tree over metadata: every node is cut at the weighted median of its widest dimension until its
documents fill one shard. All nodes of a level are cut together, by sums over bins of ranks, so cutting
moves sums and not documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.rows import read, stage

DIMENSIONS = ("source", "lang", "n_chars")
TARGET_BYTES = 1 << 30
OVERHEAD = 8
BINS = 4096


def shard_documents(docs: DataFrame, dimensions=DIMENSIONS, shards: int | None = None,
                    target_bytes: int = TARGET_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8 for its place in the shard. There are ``shards`` shards, or
    as many as ``target_bytes`` each need. Slots count from 0 within a shard, in an order made from
    hashes of the texts. Documents alike in a dimension are ordered by the same hash, so that copies
    part only where a cut falls between them. Each cut misses its median by half a bin at most, which is
    1/8192 of the node's documents, or by half of one document.

    Null texts are empty, null values of a dimension come first, repeated rows each get a slot, and other
    columns of ``docs`` are not used. Some shards stay empty if there are fewer documents than shards.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    axes = range(len(dimensions))
    units = docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("mark"), *[F.col(c).alias(f"value{i}") for i, c in enumerate(dimensions)],
    )
    for i in axes:
        units = _ranked(units, f"rank{i}", [f"value{i}", "mark", "doc_id"])
    if not shards:
        shards = max(1, math.ceil((units.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    tree, widest = units.withColumns({"shard": F.lit(0), "span": F.lit(shards)}), shards
    while widest > 1:
        tree, widest = _cut(tree, axes), math.ceil(widest / 2)
    placed = _ranked(tree.select("doc_id", "size", "text_crc32", "mark", "shard"), "place", ["shard", "mark", "doc_id"])
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")
    )


def _ranked(rows: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Store ``rows`` in ``order`` and number them from 0; one count per sorted part is broadcast."""
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = stage(in_order.withColumn("_at", F.monotonically_increasing_id()), "shard_ranks")
    part = F.shiftright("_at", 33)
    counts = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = counts.select("_part", before.alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, place).drop("_at", "_part", "_before")


def _cut(tree: DataFrame, axes: range) -> DataFrame:
    """Cut every node that spans several shards in two; ``shard`` is the first shard of a node.

    A dimension is as wide as the range of ranks that the node covers in it, or of no width if all its
    values are equal. The broadcast tables of nodes and cuts have at most one row per shard.
    """
    ends = [f(c).alias(f"{name}{i}") for i in axes for f, name, c in (
        (F.min, "low", f"rank{i}"), (F.max, "high", f"rank{i}"),
        (F.min, "least", F.struct(f"value{i}")), (F.max, "most", F.struct(f"value{i}")))]
    width = lambda i: F.when(F.col(f"least{i}") == F.col(f"most{i}"), 0).otherwise(F.col(f"high{i}") - F.col(f"low{i}"))
    pick = lambda name: F.coalesce(*[F.when(F.col("axis") == i, F.col(f"{name}{i}")) for i in axes])
    left = F.expr("span div 2").cast("int")
    nodes = (
        tree.where("span > 1").groupBy("shard", "span").agg(F.sum("size").alias("total"), *ends)
        .withColumn("axis", -F.greatest(*[F.struct(width(i).alias("width"), F.lit(-i).alias("axis")) for i in axes])["axis"])
        .select("shard", "axis", left.alias("left"), (F.col("total") * left / F.col("span")).alias("goal"),
                pick("low").alias("low"), pick("high").alias("high"))
    )
    place = pick("rank")
    bins = (
        tree.select("shard", "size", *[f"rank{i}" for i in axes]).join(F.broadcast(nodes), "shard")
        .groupBy("shard", "axis", "left", "goal", F.floor((place - F.col("low")) * BINS / (F.col("high") - F.col("low") + 1)).alias("bin"))
        .agg(F.sum("size").alias("in_bin"), F.max(place).alias("last"))
    )
    miss = F.abs(F.sum("in_bin").over(Window.partitionBy("shard").orderBy("bin")) - F.col("goal"))
    cuts = stage(
        bins.withColumn("miss", miss).groupBy("shard", "axis", "left").agg(F.min(F.struct("miss", "last"))["last"].alias("last")),
        "shard_cuts",
    )
    right = place > F.col("last")
    return tree.join(F.broadcast(cuts), "shard", "left").withColumns({
        "shard": F.col("shard") + F.when(right, F.col("left")).otherwise(0),
        "span": F.when(right, F.col("span") - F.col("left")).otherwise(F.coalesce("left", "span")),
    }).drop("axis", "left", "last")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    placed = shard_documents(read(spark, root, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
