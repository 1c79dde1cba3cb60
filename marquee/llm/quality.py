"""Document quality from labelled lines: a linear-chain conditional random field.

Every line of a text is good or bad. What a line and its neighbours look like speaks for either, and
neighbouring lines tend to agree. The forward-backward recursion gives each line's chance of being
good. Their mean, weighted by the lines' length, is turned into the chance that the document is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.language import fold, label_sample, text_piece
from marquee.llm.rows import read, text_slices, with_fields
from marquee.llm.text_bytes import NEWLINE, joined, prefix_hashes, span_hashes, words

# Kinds of bytes whose share of a line is a feature; other ASCII characters are kind 0.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".,;:'\"()-?",
    b"!", b"|", b"#$%&*@^~=+_<>{}[]\\/`", bytes(range(128, 256)),
)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, owner text and length of every line; features include those of both neighbours.

    An empty text has one empty line.
    """
    data, starts = joined(texts)
    ends = np.flatnonzero(data == NEWLINE)
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    owner = np.searchsorted(starts, begins, side="right") - 1
    length = ends - begins
    kind = np.zeros(256, np.int64)
    for k, characters in enumerate(KINDS, 1):
        kind[list(characters)] = k
    line = np.repeat(np.arange(len(ends)), length + 1)
    counts = np.bincount(line * (len(KINDS) + 1) + kind[data], minlength=len(ends) * (len(KINDS) + 1))
    shares = counts.reshape(len(ends), -1)[:, 1:] / np.maximum(length, 1)[:, None]
    word_starts, _, hashes = words(data)
    word_line = line[word_starts]
    in_line = np.bincount(word_line, minlength=len(ends))
    again = np.zeros(len(hashes), bool)
    for back in (1, 2):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (word_line[back:] == word_line[:-back])
    repeats = np.bincount(word_line[again], minlength=len(ends)) / np.maximum(in_line, 1)
    named = span_hashes(prefix_hashes(data), begins, ends) ^ (owner.astype(np.uint64) << np.uint64(40))
    _, place, copies = np.unique(named, return_inverse=True, return_counts=True)
    own = np.column_stack([
        shares, repeats, in_line / np.maximum(length, 1) * 5, np.log1p(length) / 5,
        (copies[place] > 1) & (length > 0), np.ones(len(ends)),
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack([own, before, after]), owner, length


class LineChain:
    """Binary chain: ``weights`` score a line as good, ``links[i, j]`` a step from state i to j."""

    def __init__(self, width: int):
        self.weights = np.zeros(width)
        self.links = np.zeros((2, 2))
        self.scale = np.array([0.0, 1.0])

    def recursions(self, scores: np.ndarray, owner: np.ndarray):
        """Log-odds messages from before and from after each line; texts advance side by side."""
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else owner
        count = np.diff(np.append(first, len(owner)))
        order = np.argsort(-count, kind="stable")
        first, count = first[order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
        (a, b), (c, d) = np.exp(self.links)
        ahead, behind = np.zeros(len(scores)), np.zeros(len(scores))
        for step in range(1, len(active)):
            at = first[:active[step]] + step
            odds = np.exp(np.clip(ahead[at - 1] + scores[at - 1], -60, 60))
            ahead[at] = np.log((b + d * odds) / (a + c * odds))
        for step in range(1, len(active)):
            rows = first[:active[step]] + count[:active[step]] - 1 - step
            odds = np.exp(np.clip(behind[rows + 1] + scores[rows + 1], -60, 60))
            behind[rows] = np.log((c + d * odds) / (a + b * odds))
        return ahead, behind

    def good_lines(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Chance of each line to be good, given all lines of its text."""
        scores = features @ self.weights
        return sigmoid(sum(self.recursions(scores, owner)) + scores)

    def train(self, features, owner, good, weight, linked: bool, steps: int = 200, rate: float = 0.1):
        """Gradient ascent on the likelihood of ``good``; links stay as they are unless ``linked``."""
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[pair].astype(int), good[pair + 1].astype(int)), weight[pair])
        size, moment, spread = len(self.weights), 0.0, 0.0
        for step in range(1, steps + 1):
            scores = features @ self.weights
            ahead, behind = self.recursions(scores, owner)
            chance = sigmoid(ahead + behind + scores)
            grad = features.T @ ((good - chance) * weight) / weight.sum()
            left, right = ahead[pair] + scores[pair], behind[pair + 1] + scores[pair + 1]
            joint = self.links[:, :, None] + np.stack([np.stack([0 * left, right]), np.stack([left, left + right])])
            joint = np.exp(joint - joint.max(axis=(0, 1)))
            joint /= joint.sum(axis=(0, 1))
            links = (seen - joint @ weight[pair]) / weight.sum() if linked else np.zeros((2, 2))
            grad = np.concatenate([grad, links.ravel()]) - 1e-3 * np.concatenate([self.weights, self.links.ravel()])
            moment, spread = 0.9 * moment + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
            move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + move[:size]
            self.links = self.links + move[size:].reshape(2, 2) * linked

    def text_means(self, features, owner, length, texts: int) -> np.ndarray:
        """Mean chance of a text's lines to be good, weighted by their length."""
        weight = length + 1.0
        total = np.bincount(owner, self.good_lines(features, owner) * weight, texts)
        return total / np.bincount(owner, weight, texts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, owner, length = line_features(texts)
        return sigmoid(self.scale[0] + self.scale[1] * self.text_means(features, owner, length, len(texts)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


def fit_chain(texts: list[str], labels: np.ndarray) -> LineChain:
    """Learn line labels from document labels.

    At first every line has its document's label. Lines of bad documents that look like those of good
    ones then count as good, and the chain is trained on that. Both labels weigh the same.
    """
    parts = [line_features(pa.array(texts[i:i + 128], pa.string())) for i in range(0, len(texts), 128)]
    features, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    owner = np.concatenate([p[1] + 128 * i for i, p in enumerate(parts)])
    chain, label = LineChain(features.shape[1]), labels[owner].astype(float)
    per_text = 1 / np.bincount(owner)[owner]
    weight = per_text / np.where(label == 1, per_text[label == 1].sum() or 1, per_text[label == 0].sum() or 1)
    chain.train(features, owner, label, weight, linked=False)
    looks = sigmoid(features @ chain.weights)
    worst = np.full(len(texts), np.inf)
    np.minimum.at(worst, owner, looks)
    refined = np.where((label == 0) & (looks > 0.5) & (looks > worst[owner]), 1.0, label)
    chain.train(features, owner, refined, weight, linked=True)
    means = chain.text_means(features, owner, length, len(texts))
    design = np.column_stack([np.ones(len(means)), means])
    scale = np.zeros(2)
    for _ in range(30):
        chance = sigmoid(design @ scale)
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        scale += np.linalg.solve(curve, design.T @ (labels - chance) - 1e-2 * scale)
    chain.scale = scale
    return chain


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, chars: int = 6000) -> LineChain | None:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``quality``) and pieces of their texts."""
    chosen = label_sample(labels.select("doc_id", "quality"), "quality", per_label).collect()
    if not chosen:
        return None
    ids = docs.sparkSession.createDataFrame([(r["doc_id"], r["quality"]) for r in chosen], "_id long, quality int")
    found = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).where("text IS NOT NULL")
    rows = sorted(found.select(text_piece(chars).alias("text"), "quality").limit(2 * len(chosen)).collect())
    if not rows:
        return None
    return fit_chain([r["text"] for r in rows], np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, chain: LineChain | None, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a text is good. Null texts count as empty.

    If nothing was learnt every score is 0.5. A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        for part in text_slices(batches, text, 1 << 20):
            score = chain.scores(part.column(text)) if chain else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "score"])

    return docs.mapInArrow(run, with_fields(docs, T.StructField("score", T.DoubleType())))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of learning."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~fold(5, 0) & F.col("doc_id").isNotNull())
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
