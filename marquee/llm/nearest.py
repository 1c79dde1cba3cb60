"""Nearest neighbours by largest inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every row is indexed under a leaf. A query walks the tree
best bin first: a priority queue holds the branches seen so far, and the one whose centre has the
largest inner product with the query comes next. How many leaves to visit is calibrated on the sample
against brute force.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.rows import read, stage
from marquee.llm.vectors import is_usable, k_means, matrix, nearest_centres, sample_vectors

BRANCHES = 8
LEAF_SAMPLE = 96
BIN_ROWS = 16_384
QUERY_ROWS = 4_096
TARGET_RECALL = 0.97


class KMeansTree:
    """``centres[i]`` belongs to node ``i``; ``below[i]`` lists its children, none for a leaf."""

    def __init__(self, points: np.ndarray):
        self.centres, self.below, self.leaves = [points.mean(0)], [[]], []
        self._split(0, points)
        self.centres = np.array(self.centres)
        self.leaf = {node: i for i, node in enumerate(self.leaves)}

    def _split(self, node: int, points: np.ndarray) -> None:
        centres = k_means(points, BRANCHES) if len(points) > LEAF_SAMPLE else points[:0]
        own = nearest_centres(points, centres, 1)[:, 0] if len(centres) > 1 else None
        if own is None or np.bincount(own).max() == len(points):
            self.leaves.append(node)
            return
        for i, centre in enumerate(centres):
            self.below[node].append(len(self.centres))
            self.centres.append(centre)
            self.below.append([])
            self._split(self.below[node][-1], points[own == i])

    def place(self, points: np.ndarray) -> np.ndarray:
        """Leaf number of each point, going down to the nearest centre."""
        at = np.zeros(len(points), np.int64)
        pending = [(0, np.arange(len(points)))]
        while pending:
            node, rows = pending.pop()
            if not self.below[node]:
                at[rows] = self.leaf[node]
                continue
            children = np.array(self.below[node])
            own = nearest_centres(points[rows], self.centres[children], 1)[:, 0]
            pending += [(c, rows[own == i]) for i, c in enumerate(children) if (own == i).any()]
        return at

    def visit(self, queries: np.ndarray, count: int, sizes: np.ndarray, least: int) -> list[list[int]]:
        """Leaves that each query reaches, best bin first: ``count`` of them, and more until they hold
        ``least`` rows or none is left. ``sizes`` has the rows of every leaf."""
        out = []
        for gain in (-(queries @ self.centres.T)).tolist():
            queue, found, rows = [(0.0, 0)], [], 0
            while queue and (len(found) < count or rows < least):
                _, node = heapq.heappop(queue)
                if self.below[node]:
                    for child in self.below[node]:
                        heapq.heappush(queue, (gain[child], child))
                else:
                    found.append(self.leaf[node])
                    rows += sizes[found[-1]]
            out.append(found)
        return out

    def calibrate(self, points: np.ndarray, top: int, target: float = TARGET_RECALL, queries: int = 256) -> int:
        """Fewest leaves with which sample queries find ``target`` of their ``top`` best in the sample."""
        own = np.arange(0, len(points), max(1, len(points) // queries))
        scores = points[own] @ points.T
        scores[np.arange(len(own)), own] = -np.inf
        truth = np.argsort(-scores, axis=1)[:, :min(top, len(points) - 1)]
        if not truth.size:
            return 1
        rank = np.argsort(self.visit(points[own], len(self.leaves), np.ones(len(self.leaves)), 0), axis=1)
        needed = np.take_along_axis(rank, self.place(points)[truth], axis=1)
        reached = np.cumsum(np.bincount(needed.ravel(), minlength=len(self.leaves))) / needed.size
        return int(np.searchsorted(reached, target)) + 1


def _pairs(leaves: list) -> tuple[np.ndarray, np.ndarray]:
    """Each query's position with each of its leaves."""
    return np.repeat(np.arange(len(leaves)), [len(found) for found in leaves]), np.concatenate(leaves).astype(np.int64)


def best_matches(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, top: int, allowed):
    """Up to ``top`` best rows per query as (query, row, score) arrays; ties go to smaller ids.

    ``allowed(i, j)`` gives the mask of rows that queries ``i`` to ``j`` may match.
    """
    found = []
    for at in range(0, len(queries), 128):
        part = queries[at:at + 128]
        rough = np.where(allowed(at, at + 128) & (ids[at:at + 128, None] != row_ids), part @ rows.T, -np.inf)
        kth = np.partition(rough, -top, axis=1)[:, -top] if rough.shape[1] > top else np.full(len(part), -np.inf)
        floor = np.where(np.isfinite(kth), kth - 1e-9 * np.maximum(1, np.abs(kth)), -np.inf)
        q, r = np.nonzero((rough >= floor[:, None]) & np.isfinite(rough))
        # Equal vectors must score alike, which matrix products do not promise.
        score = (part[q] * rows[r]).sum(axis=1)
        order = np.lexsort((row_ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < top] + at, r[rank < top], score[rank < top]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int)] * 2 + [np.zeros(0)]


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    Rows whose vector is null, zero or not finite, or that have no id, take no part; a row never
    matches its own id. A query visits as many leaves as calibrated, and more until they hold ``top`` other
    rows, so it gets fewer only if there are no more. Leaves are packed into bins of bounded size, larger leaves are split over
    several, and queries meet a bin in blocks.
    """
    usable = F.col("vec_id").isNotNull() & is_usable("embedding")
    rows = vectors.where(usable).select("vec_id", "embedding")
    asked = queries.where(usable).select("vec_id", "embedding")
    n_rows, n_asked = rows.count(), asked.count()
    empty = "query_id long, rank int, vec_id long, score double"
    if not n_rows or not n_asked:
        return vectors.sparkSession.createDataFrame([], empty)
    sample = sample_vectors(rows, "vec_id", "embedding", n_rows)
    if not len(sample):
        sample = matrix(rows.limit(1).toPandas()["embedding"])
    tree = KMeansTree(sample)
    visits = tree.calibrate(sample, top)

    def index(batches):
        for frame in batches:
            if len(frame):
                yield frame.assign(leaf=tree.place(matrix(frame["embedding"])))

    kind = rows.schema["embedding"].dataType.simpleString()
    indexed = stage(rows.mapInPandas(index, f"vec_id long, embedding {kind}, leaf long"), "vector_index")
    sizes = np.zeros(len(tree.leaves), np.int64)
    for r in indexed.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    first, bins, filled = np.zeros(len(tree.leaves), int), np.ones(len(tree.leaves), int), 0
    last = 0
    for leaf in range(len(tree.leaves)):
        size = int(sizes[leaf])
        if filled and filled + size > BIN_ROWS:
            last, filled = last + 1, 0
        first[leaf], bins[leaf] = last, max(1, math.ceil(size / BIN_ROWS))
        last, filled = last + bins[leaf] - 1, filled + size if bins[leaf] == 1 else BIN_ROWS
    blocks = math.ceil(n_asked / QUERY_ROWS)

    def spread_rows(batches):
        for frame in batches:
            leaf = frame["leaf"].to_numpy()
            own = first[leaf] + frame["vec_id"].to_numpy() % bins[leaf]
            for block in range(blocks):
                yield frame.assign(bin=own, block=block)

    def spread_queries(batches):
        for frame in batches:
            for at in range(0, len(frame), 1024):
                part = frame.iloc[at:at + 1024]
                leaves = tree.visit(matrix(part["embedding"]), visits, sizes, top + 1)
                goes = np.zeros((len(part), last + 1), bool)
                at_query, leaf = _pairs(leaves)
                for more in range(bins.max()):
                    goes[at_query, first[leaf] + np.minimum(more, bins[leaf] - 1)] = True
                q, to = np.nonzero(goes)
                out = part.iloc[q].assign(leaves=[leaves[i] for i in q], bin=to)
                yield out.assign(block=out["vec_id"].to_numpy() // 20 % blocks)

    def search(key, asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        seen = np.zeros((len(asked), len(tree.leaves)), bool)
        seen[_pairs(asked["leaves"].to_list())] = True
        leaf, ids, row_ids = rows["leaf"].to_numpy(), asked["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, r, score = best_matches(
            matrix(asked["embedding"]), ids, matrix(rows["embedding"]), row_ids, top, lambda i, j: seen[i:j][:, leaf]
        )
        return pd.DataFrame({"query_id": ids[q], "vec_id": row_ids[r], "score": score})

    left = asked.mapInPandas(
        spread_queries, f"vec_id long, embedding {kind}, leaves array<long>, bin long, block long"
    ).groupBy("bin", "block")
    right = indexed.mapInPandas(
        spread_rows, f"vec_id long, embedding {kind}, leaf long, bin long, block long"
    ).groupBy("bin", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = read(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
