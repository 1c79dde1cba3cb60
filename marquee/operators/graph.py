"""Walks over parent-pointer trees (reply threads) by pointer jumping.

Each node keeps a pointer ``anc`` to an ancestor and a summary of the path from itself up to (not
including) that ancestor: its length and whether it holds a marked node. Every round replaces the
pointer by the ancestor's pointer and merges the two summaries, so path lengths double per round and
a chain of depth d resolves in about log2(d) rounds of one self-join each, instead of d rounds of a
frontier walk. Chains that reach a node without parent end at that root; chains that reach a parent
id that does not exist end as dangling; chains still open after ceil(log2(N)) + 1 rounds (N nodes)
cover more than N steps and so must loop. Nodes whose chain has ended are written once, in the
round they finish, and afterwards only looked up; only the still-open chains are carried from
round to round. Each round's pieces are checkpointed to the shared folder, which bounds the plan
and lets a lost executor recompute one round only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage

ROOT = "root"
DANGLING = "dangling"
LOOP = "loop"
ACTIVE = "active"
STEPS = 8


def walk_to_root(
    df: DataFrame,
    id_col: str,
    parent_col: str,
    marked: Column | None = None,
) -> DataFrame:
    """For every node: the root its parent chain ends at, its depth, whether the chain (the node
    itself included) holds a ``marked`` node, and how the chain ends.

    Returns ``id, root_id, depth, reaches_marked, status`` where status is ``root``, ``dangling``
    (a missing parent on the way) or ``loop``; root_id and depth are NULL unless status is root.
    For a loop, ``reaches_marked`` covers every node the chain can reach.
    """
    nodes = df.select(
        F.col(id_col).alias("id"),
        F.col(parent_col).alias("parent"),
        (marked if marked is not None else F.lit(False)).alias("hit"),
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("long").alias("root_id"),
                            F.lit(None).cast("int").alias("depth"),
                            F.col("hit").alias("reaches_marked"),
                            F.lit(None).cast("string").alias("status"))
    rounds = math.ceil(math.log2(max(n, 2))) + 1
    ids = nodes.select(F.col("id").alias("pid"), F.lit(True).alias("exists"))
    start = nodes.join(ids, nodes["parent"] == ids["pid"], "left").select(
        "id",
        F.col("parent").alias("anc"),
        F.lit(1).alias("dist"),
        F.coalesce(F.col("hit"), F.lit(False)).alias("hit"),
        F.when(F.col("parent").isNull(), F.lit(ROOT))
        .when(F.col("exists").isNull(), F.lit(DANGLING))
        .when(F.col("parent") == F.col("id"), F.lit(LOOP))
        .otherwise(F.lit(ACTIVE)).alias("status"),
    ).withColumn("root_id", F.when(F.col("status") == ROOT, F.col("id"))).withColumn(
        "depth", F.when(F.col("status") == ROOT, F.lit(0)))
    first = cut_lineage(start)
    done_pieces = [first.where(F.col("status") != ACTIVE)]
    active = first.where(F.col("status") == ACTIVE)
    for _ in range(rounds):
        if active.limit(1).count() == 0:
            break
        stepped = cut_lineage(_jump(active, done_pieces))
        done_pieces.append(stepped.where(F.col("status") != ACTIVE))
        active = stepped.where(F.col("status") == ACTIVE)
    state = active
    for piece in done_pieces:
        state = state.unionByName(piece)
    return state.select(
        "id",
        F.when(F.col("status") == ROOT, F.col("root_id")).alias("root_id"),
        F.when(F.col("status") == ROOT, F.col("depth")).cast("int").alias("depth"),
        F.col("hit").alias("reaches_marked"),
        F.when(F.col("status") == ACTIVE, F.lit(LOOP)).otherwise(F.col("status")).alias("status"),
    )


def _jump(active: DataFrame, done_pieces: list[DataFrame]) -> DataFrame:
    """One pointer-jumping round over the still-open chains.

    Finished nodes are never rewritten; they serve only as lookup targets. Every open chain points
    at an existing node, so the lookup is an inner join whose small side (the open chains, which
    shrink every round) adaptive execution can broadcast.
    """
    finished = done_pieces[0]
    for piece in done_pieces[1:]:
        finished = finished.unionByName(piece)
    look = finished.unionByName(active).select(
        F.col("id").alias("y_id"), F.col("anc").alias("y_anc"), F.col("dist").alias("y_dist"),
        F.col("hit").alias("y_hit"), F.col("status").alias("y_status"),
        F.col("root_id").alias("y_root"), F.col("depth").alias("y_depth"))
    j = active.join(look, active["anc"] == look["y_id"], "inner")
    y_final = F.col("y_status") != F.lit(ACTIVE)
    new_anc = F.when(y_final, F.col("anc")).otherwise(F.col("y_anc"))
    status = (
        F.when(y_final, F.col("y_status"))
        .when(new_anc == F.col("id"), F.lit(LOOP))
        .otherwise(F.lit(ACTIVE))
    )
    return j.select(
        "id",
        new_anc.alias("anc"),
        F.when(y_final, F.col("dist")).otherwise(F.col("dist") + F.col("y_dist")).alias("dist"),
        (F.col("hit") | F.col("y_hit")).alias("hit"),
        status.alias("status"),
        F.when(y_final, F.col("y_root")).alias("root_id"),
        F.when(y_final & (F.col("y_status") == ROOT), F.col("dist") + F.col("y_depth"))
        .alias("depth"),
    )


def descendants(df: DataFrame, id_col: str, parent_col: str, start: DataFrame) -> DataFrame:
    """The ids in the one column of ``start`` and all below them, each once, as ``id``.

    Walks downwards from ``start`` only, ``STEPS`` levels per round, so what is joined and stored follows
    the rows found and not the size of the tree. Loops end where they meet rows found before.
    """
    links = df.where(F.col(parent_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    found = cut_lineage(start.toDF("id").distinct())
    last = found
    while not last.isEmpty():
        level, below = last, []
        for _ in range(STEPS):
            level = links.join(level.withColumnRenamed("id", "above"), F.col("parent") == F.col("above"), "left_semi").select("id")
            below.append(level)
        reached = below[0]
        for level in below[1:]:
            reached = reached.unionByName(level)
        last = cut_lineage(reached.distinct().join(found, "id", "left_anti"))
        found = found.unionByName(last)
    return found
