"""Embedding columns as matrices, and k-means on a bounded sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000


def is_usable(vector: str) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of a pandas column as rows in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_vectors(rows: DataFrame, key: str, vector: str, count: int, size: int = SAMPLE) -> np.ndarray:
    """About ``size`` of ``count`` vectors, picked by the hash of ``key``; the same ones each time."""
    share = min(1.0, size / max(count, 1))
    draw = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1_000_003)) / 1_000_003.0
    found = rows.where(draw < share).select(key, vector).limit(2 * size).toPandas().sort_values(key, kind="stable")
    return matrix(found[vector])


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of at most ``k`` clusters; empty clusters are dropped."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest_centres(points, centres, 1)[:, 0]
        count = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(count)
        sums = np.add.reduceat(points[order], (np.cumsum(count) - count)[used])
        centres = sums / count[used, None]
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` nearest centres of each point, nearest first."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    if count >= len(centres):
        return np.argsort(far, axis=1, kind="stable")
    best = np.argpartition(far, count - 1, axis=1)[:, :count]
    return np.take_along_axis(best, np.argsort(np.take_along_axis(far, best, 1), 1, kind="stable"), 1)
