"""Near-duplicate vectors by cosine, compared exactly within overlapping cluster shards.

Vectors are dealt to the shards of their nearest centres. Shards whose members all lie in range of the centre
also get every vector that can be in range of a member, as several such groups may surround a vector. In loose
shards links are rare, and the nearest few are enough. Each vector is then compared with all members of its
home shard, in blocks. Recall is audited against brute force on a fixed number of vectors. If it falls short the shards
overlap more, up to one shard in which all vectors are compared with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.rows import read, stage
from marquee.llm.vectors import is_usable, k_means, matrix, nearest_centres, normalised, sample_vectors

SHARD_ROWS = 1_000
CHUNK_ROWS = 4_096
MOST_SHARDS = 1_024
QUERY_ROWS = 512
AUDITED = 128
TARGET_RECALL = 0.99


def joined_rows(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the pairs (``a``, ``b``) connect it to."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while ((above := root[root]) != root).any():
            root = above
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _compare(members: pd.DataFrame, asked: pd.DataFrame, least: float) -> pd.DataFrame:
    """Number of links of each query to ``members``, and edges that connect all rows linked here."""
    parts = [pd.DataFrame({"node": [], "links": [], "to": []})]
    if not len(members) or not len(asked):
        return parts[0]
    nodes, copies = members["node"].to_numpy(), members["copies"].to_numpy()
    unit = normalised(matrix(members["embedding"]))
    for at in range(0, len(asked), QUERY_ROWS):
        part = asked.iloc[at:at + QUERY_ROWS]
        names = np.concatenate([part["node"].to_numpy(), nodes])
        q, r = np.nonzero(normalised(matrix(part["embedding"])) @ unit.T >= least)
        other = names[q] != nodes[r]
        q, r = q[other], r[other]
        links = np.zeros(len(names), np.int64)
        links[:len(part)] = np.bincount(q, copies[r], len(part))
        some = np.unique(np.concatenate([q, r + len(part)]))
        to = names[joined_rows(q, r + len(part), len(names))[some]]
        parts.append(pd.DataFrame({"node": names[some], "links": links[some], "to": to}))
    return pd.concat(parts[1:])


def reaches(centres: np.ndarray, sample: np.ndarray, least: float) -> np.ndarray:
    """Least cosine with each centre from which on a vector goes to its shard; over 1 for loose shards.

    The spread of a shard is the angle that holds nine tenths of its part of ``sample``. It is corrected for
    centres being fitted to that part, since few vectors always lie close to their own mean.
    """
    own = nearest_centres(sample, centres, 1)[:, 0]
    towards = normalised(centres + 1e-12)[own]
    angles = np.arccos(np.clip((sample * towards).sum(1), -1, 1))
    count = np.bincount(own, minlength=len(centres))
    spread = np.array([
        np.quantile(angles[own == i], 0.9) / np.sqrt(1 - 1 / n) if n > 1 else np.pi for i, n in enumerate(count)])
    in_range = np.arccos(least)
    return np.where(spread <= in_range, np.cos(np.minimum(spread + in_range, np.pi)) - 1e-9, 2.0)


def _links(distinct: DataFrame, centres: np.ndarray, close: np.ndarray, overlap: int, least: float) -> DataFrame:
    """Stored rows (node, links, to): links found from a node, and an edge that joins it to another."""
    kind = distinct.schema["embedding"].dataType.simpleString()

    if overlap >= len(centres):
        centres, close = centres[:1], close[:1]
    directions = normalised(centres + 1e-12)

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                frame = batch.iloc[at:at + 1024]
                unit = normalised(matrix(frame["embedding"]))
                near = nearest_centres(unit, centres, min(overlap, len(centres)))
                taken = unit @ directions.T >= close
                np.put_along_axis(taken, near, True, axis=1)
                rows, shards = np.nonzero(taken)
                yield frame.iloc[rows].assign(shard=shards, home=shards == near[rows, 0])

    dealt = stage(distinct.mapInPandas(
        deal, f"node long, copies long, embedding {kind}, shard long, home boolean"
    ), "vector_shards")
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("home").cast("int")).alias("q")).collect()
    split = {s["shard"]: (math.ceil(s["n"] / CHUNK_ROWS), max(1, math.ceil(s["q"] / CHUNK_ROWS))) for s in sizes}
    plan = distinct.sparkSession.createDataFrame(
        [(k, *v) for k, v in split.items()], "_shard long, chunks int, blocks int"
    )
    dealt = dealt.join(F.broadcast(plan), F.col("shard") == F.col("_shard")).drop("_shard")
    members = dealt.withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "chunks"))

    to_blocks = F.explode(F.sequence(F.lit(0).cast("long"), (F.col("blocks") - 1).cast("long")))
    to_chunks = F.explode(F.sequence(F.lit(0).cast("long"), (F.col("chunks") - 1).cast("long")))
    left = members.withColumn("block", to_blocks).select("shard", "chunk", "block", "node", "copies", "embedding")
    right = dealt.where("home").withColumn("chunk", to_chunks).select(
        F.col("shard").alias("shard"), "chunk", F.pmod(F.xxhash64("node", F.lit(2)), "blocks").alias("block"),
        F.col("node").alias("node"), F.col("embedding").alias("embedding"),
    )
    keys = ["shard", "chunk", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        lambda m, q: _compare(m, q, least), "node long, links long, to long"
    )
    return stage(found, "vector_links")


def _audit(distinct: DataFrame, found: DataFrame, count: int, least: float) -> float:
    """Share of the links of some vectors, compared with all others by brute force, that were found."""
    draw = F.pmod(F.xxhash64("node", F.lit(9)), F.lit(1_000_003)) / 1_000_003.0
    linked = found.where("links > 0").select("node").distinct()
    n = linked.count()
    chosen = linked.where(draw <= 2 * AUDITED / max(n, 1)).limit(AUDITED)
    asked = distinct.join(F.broadcast(chosen), "node", "left_semi").union(
        distinct.where(draw <= AUDITED / max(count, 1)).limit(AUDITED)
    ).dropDuplicates(["node"]).toPandas()
    if not len(asked):
        return 1.0
    queries, names = normalised(matrix(asked["embedding"])), asked["node"].to_numpy()

    def compare(batches):
        for frame in batches:
            if len(frame):
                near = queries @ normalised(matrix(frame["embedding"])).T >= least
                near &= names[:, None] != frame["node"].to_numpy()
                yield pd.DataFrame({"node": names, "links": near @ frame["copies"].to_numpy()})

    truth = distinct.mapInPandas(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("all"))
    got = found.join(F.broadcast(truth.select("node")), "node", "left_semi").groupBy("node").agg(F.sum("links").alias("got"))
    both = truth.join(got, "node", "left").agg(F.sum("all"), F.sum(F.least("all", F.coalesce("got", F.lit(0))))).first()
    return both[1] / both[0] if both[0] else 1.0


def link_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 3) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors with a cosine of at least ``least`` are linked; equal vectors are compared once and count as
    often as they occur. A component is named by its smallest ``vec_id``, whose row is kept. Vectors
    that are null, zero or not finite link with nothing; so do rows without an id, which are not kept.
    """
    usable = F.col("vec_id").isNotNull() & is_usable("embedding")
    node = F.xxhash64("embedding")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stage(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first")
    ).select(node.alias("node"), "copies", "embedding", "first"), "distinct_vectors")
    count, light = distinct.count(), distinct.drop("first")
    alone = F.col("vec_id").alias("component_id")
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.col("vec_id").isNotNull().alias("kept"))
    sample = normalised(sample_vectors(light, "node", "embedding", count))
    centres = k_means(sample, min(MOST_SHARDS, math.ceil(count / SHARD_ROWS)))
    close = reaches(centres, sample, least)
    while True:
        found = _links(light, centres, close, overlap, least)
        if overlap >= len(centres) or _audit(light, found, count, least) >= TARGET_RECALL:
            break
        overlap *= 2
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.select("node", "copies", "first").join(links, "node", "left").join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component").select(
        F.col("node").alias("_node"), "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    keyed = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), node).alias("_key"))
    component = F.coalesce("smallest", "vec_id")
    return keyed.join(named, F.col("_key") == F.col("_node"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(read(spark, root, "embeddings"))
