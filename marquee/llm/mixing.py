"""Mix sources to target weights by balanced sampling.

Every source gets a target number of words. Its documents are taken a whole number of times each, and
once more with a probability that makes up the rest. The cube method turns these probabilities into
decisions: it moves three undecided documents at a time along the direction that changes neither the
words nor the number of documents taken, until one of them is decided. Blocks of a source are worked
in parallel and pass on what they leave undecided, until one small landing problem remains.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.rows import apart_from, read, stage, with_row_place

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 2048
LANDING = 12
MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)


def source_targets(sizes: list[tuple], weights=WEIGHTS, share: float = 1.0) -> dict:
    """Target words of each source from ``(source, words)`` pairs.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` of all words.
    No target exceeds three times its source; the excess goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = dict(zip((s for s, _ in ordered), itertools.cycle(weights)))
    caps = {s: float(MOST_REPEATS * n) for s, n in ordered}
    left, open_sources, targets = share * sum(n for _, n in ordered), list(caps), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if unit * weight[s] > caps[s]]
        for s in above or open_sources:
            targets[s] = caps[s] if above else unit * weight[s]
        if not above:
            break
        left -= sum(caps[s] for s in above)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def cube_flight(sizes: np.ndarray, chance: np.ndarray, seed: int, rest: int = 2) -> np.ndarray:
    """Move ``chance`` to 0 or 1 for all but ``rest`` units, keeping its sum and the sum of sizes."""
    chance = chance.astype(float).copy()
    waiting = [i for i in range(len(chance)) if 0 < chance[i] < 1]
    random = np.random.default_rng(seed).random(3 * len(chance) + 1).tolist()
    x, p = sizes.astype(float).tolist(), chance.tolist()
    waiting.reverse()
    hand, turn = [], 0
    while len(hand) + len(waiting) > max(rest, 2):
        while len(hand) < 3:
            hand.append(waiting.pop())
        a, b, c = hand
        move = (x[c] - x[b], x[a] - x[c], x[b] - x[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / m if m > 0 else -p[i] / m for i, m in zip(hand, move) if m)
        down = min(p[i] / m if m > 0 else (p[i] - 1) / m for i, m in zip(hand, move) if m)
        step = up if random[turn % len(random)] * (up + down) < down else -down
        turn += 1
        for i, m in zip(hand, move):
            p[i] = min(1.0, max(0.0, p[i] + step * m))
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        hand = [i for i in hand if 0 < p[i] < 1]
    return np.array(p)


def land(sizes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last few units so that the words taken come nearest to their expectation."""
    chance = chance.copy()
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    if len(rest):
        picks = (np.arange(2 ** len(rest))[:, None] >> np.arange(len(rest))) & 1
        words = np.abs(picks @ sizes[rest] - chance[rest] @ sizes[rest])
        count = np.abs(picks.sum(1) - chance[rest].sum())
        chance[rest] = picks[np.lexsort((count, words))[0]]
    return chance


def mix(docs: DataFrame, weights=WEIGHTS, text: str = "text", source: str = "source") -> DataFrame:
    """How often to take each document of ``docs``.

    Returns ``_file`` and ``_index`` (see ``with_row_place``), ``doc_id``, ``size`` (words), and
    ``source_size``, ``target`` and ``copies`` (0 to 3). Null texts have no words and null sources are
    a source of their own. Only sizes are shuffled, never texts. One row per source is collected.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    units = stage(
        docs.select("_file", "_index", "doc_id", F.col(source).alias("source"), size.alias("size")), "mix_sizes"
    )
    totals = units.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    targets = source_targets([(t["source"], t["words"]) for t in totals], weights)
    rates = units.sparkSession.createDataFrame(
        [
            (t["source"], t["words"], targets[t["source"]],
             min(float(MOST_REPEATS), targets[t["source"]] / t["words"]) if t["words"] else 0.0,
             math.ceil(t["rows"] / BLOCK))
            for t in totals
        ],
        "_source string, source_size long, target double, rate double, blocks long",
    )
    spread = F.xxhash64("doc_id", "size", "_index")
    level = (
        units.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumns({"whole": F.floor("rate").cast("int"), "chance": F.col("rate") - F.floor("rate")})
        .withColumn("order", spread).drop("rate")
    )
    parts, blocks = [], max((math.ceil(t["rows"] / BLOCK) for t in totals), default=0)
    kept = ["_file", "_index", "doc_id", "size", "source_size", "target", "copies"]
    while blocks:
        level = stage(_fly(level), "mix_level")
        parts.append(level.where("chance IN (0, 1)").withColumn("copies", F.col("whole") + F.col("chance").cast("int")).select(kept))
        if blocks == 1:
            break
        level = level.where("chance NOT IN (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK))
        blocks = math.ceil(blocks * 2 / BLOCK)
    if not parts:
        return level.withColumn("copies", F.lit(0)).select(kept)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _fly(level: DataFrame) -> DataFrame:
    """One round of the cube method in every block; the only block of a source also lands."""
    def fly(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order", "_index"], kind="stable")
        sizes, last = block["size"].to_numpy(), bool(block["blocks"].iloc[0] <= 1)
        seed = int(np.bitwise_xor.reduce(block["order"].to_numpy())) & (2**63 - 1)
        chance = cube_flight(sizes, block["chance"].to_numpy(), seed, LANDING if last else 2)
        return block.assign(chance=land(sizes, chance) if last else chance)

    block = F.pmod(F.xxhash64("order", "blocks"), "blocks")
    return level.groupBy("source", block.alias("_block")).applyInPandas(
        lambda _, block: fly(block), level.schema
    )


@apart_from("doc_id", "text", "source")
def mixed_documents(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """``docs`` with every document repeated, or left out, as the mix says."""
    placed = with_row_place(docs)
    copies = mix(placed, weights).where("copies > 0").select(
        F.col("_file").alias("_at"), F.col("_index").alias("_row"), "copies"
    )
    same = (F.col("_file") == F.col("_at")) & (F.col("_index") == F.col("_row"))
    repeated = placed.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Size, target and words taken of every document."""
    docs = with_row_place(read(spark, root, "documents").select("doc_id", "text", "source"))
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
