"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of lower-cased UTF-8, each filter keeps its
largest response in a window, and a softmax layer turns these into language probabilities. A text's
languages are the mean of its windows, weighted by their length. The network is trained with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.rows import apart_from, read, text_slices, with_fields
from marquee.llm.text_bytes import joined, letter_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"


class ByteNetwork:
    """Byte filters of each width, max pooling, one softmax layer."""

    def __init__(self, labels: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels = labels
        size = FILTERS * len(WIDTHS)
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.3, (size, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses of two neighbouring bytes at once, and what the third and fourth byte add."""
        two, three, four = self.filters
        pairs = np.concatenate([f[0][:, None] + f[1][None] for f in (two, three, four)], axis=2)
        last = four[2][:, None] + four[3][None]
        return pairs.reshape(65536, -1), three[2], last.reshape(65536, -1)

    def respond(self, windows: np.ndarray, tables) -> np.ndarray:
        """Filter responses at every place of ``windows`` (rows of ``WINDOW`` + 3 bytes)."""
        pairs, third, last = tables
        pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = np.take(pairs, pair[:, :WINDOW], axis=0)
        out[:, :, FILTERS:2 * FILTERS] += np.take(third, windows[:, 2:WINDOW + 2], axis=0)
        out[:, :, 2 * FILTERS:] += np.take(last, pair[:, 2:WINDOW + 2], axis=0)
        return out

    def logits(self, windows: np.ndarray, tables) -> np.ndarray:
        pooled = [self.respond(windows[i:i + 64], tables).max(axis=1) for i in range(0, len(windows), 64)]
        return np.tanh(np.concatenate(pooled)) @ self.dense + self.bias

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; only each filter's strongest place in a window learns."""
        weights = [*self.filters, self.dense, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        random, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), 128):
                rows = order[at:at + 128]
                part, step = windows[rows], step + 1
                out = self.respond(part, self.tables())
                place = out.argmax(axis=1)
                hidden = np.tanh(np.take_along_axis(out, place[:, None], axis=1)[:, 0])
                error = softmax(hidden @ self.dense + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (1 - hidden**2)
                grads = []
                for k, width in enumerate(WIDTHS):
                    grad = np.zeros_like(self.filters[k])
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(width):
                        byte = np.take_along_axis(part, place[:, own] + j, axis=1)
                        np.add.at(grad[j], (byte, np.arange(FILTERS)[None]), back[:, own])
                    grads.append(grad)
                grads += [hidden.T @ error, error.sum(0)]
                for w, g, (m, v) in zip(weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts as zero-padded windows, with the text and the number of bytes of each window."""
    data, starts = joined(letter_texts(texts))
    lengths = np.diff(starts)
    count = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), count)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[:-1][owner] + first * WINDOW
    used = np.minimum(WINDOW, starts[1:][owner] - begin)
    padded = np.concatenate([data, np.zeros(WINDOW + 3, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 3)[begin]
    return np.where(np.arange(WINDOW + 3) < used[:, None], windows, 0).astype(np.uint8), owner, used


def label_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows for each value of ``label``, never more than twice as many in all.

    A row is picked by the hash of its ``doc_id``, so the same rows are picked each time. Rows without
    a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, 1.1 * per_label / count)).otherwise(share)
    return known.where(draw < share).limit(2 * per_label * len(counts))


def text_piece(chars: int) -> Column:
    """``chars`` characters of ``text`` from a place that the hash of ``doc_id`` picks."""
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - chars)) + 1
    return F.col("text").substr(start.cast("int"), F.lit(chars))


def train_languages(docs: DataFrame, learn: Column, per_language: int = 1500) -> ByteNetwork | None:
    """Train on a bounded sample of the rows of ``docs`` that ``learn`` admits and ``lang`` labels."""
    rows = label_sample(docs.where(learn & F.col("text").isNotNull()), "lang", per_language)
    sample = sorted(rows.select(text_piece(2 * WINDOW).alias("text"), "lang").collect())
    if not sample:
        return None
    labels = sorted({r["lang"] for r in sample})
    # Short texts must be told apart too, so some pieces are cut down to a few words.
    texts = [r["text"] if i % 3 else r["text"][:20 + i % 100] for i, r in enumerate(sample)]
    windows, owner, _ = cut_windows(pa.array(texts))
    network = ByteNetwork(labels)
    network.train(windows, np.array([labels.index(r["lang"]) for r in sample])[owner])
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of probability that the language gets.

    Texts that are null or have no letter, and all texts if nothing was learnt, are ``und`` with
    score 0. Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def run(batches):
        tables = network.tables() if network else None
        for part in text_slices(batches, text, 1 << 20):
            best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
            if network:
                windows, owner, used = cut_windows(part.column(text))
                chance = softmax(network.logits(windows, tables)) * used[:, None]
                total = np.add.reduceat(chance, np.searchsorted(owner, np.arange(part.num_rows)))
                total /= total.sum(axis=1, keepdims=True)
                known = part.column("_letters").to_numpy(zero_copy_only=False)
                best = np.where(known, total.argmax(axis=1), -1)
                score = np.where(known, np.clip(total.max(axis=1), 0, 1), 0.0)
            names = np.array([*(network.labels if network else []), UNKNOWN], object)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                [*part.schema.names, "lang_pred", "score"],
            )

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(run, with_fields(docs, *fields)).drop("_letters")


def fold(parts: int, held: int) -> Column:
    """True for documents held out of learning: the CRC of the id leaves ``held`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    network = train_languages(docs, ~fold(4, 2) & F.col("doc_id").isNotNull())
    scored = predict_languages(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score")


@apart_from("doc_id", "text", "lang")
def known_language_documents(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` without those in which no learnt language reaches ``least`` probability."""
    network = train_languages(docs, ~fold(4, 2) & F.col("doc_id").isNotNull())
    light = predict_languages(docs, network) if network else docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(1.0)})
    return light.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*docs.columns)
