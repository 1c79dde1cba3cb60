"""Connected components of a stored edge list, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import stage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for the ends of ``edges`` (``a``, ``b``).

    Each round gives a node the smallest component among its neighbours and then that component's own,
    so long chains shorten quickly. Labels stay distributed; only the number of changes is counted.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.where("a != b").distinct(), "component_edges")
    labels = stage(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")
    ), "component_labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("old")
        )
        roots = labels.select(F.col("node").alias("_root"), F.col("component").alias("_above"))
        step = stage(moved.join(roots, F.col("next") == F.col("_root")).select(
            "node", F.least("next", "_above").alias("component"), "old"
        ), "component_labels")
        labels = step.drop("old")
        if step.where("component != old").isEmpty():
            return labels
