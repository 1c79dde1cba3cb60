"""Remove long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes counts as repeated if it also starts anywhere else. Each window of that length
is filed under its anchor, the substring of ``ANCHOR`` bytes in it with the smallest hash. Equal windows have
equal anchors at the same place. Successive windows mostly share their anchor and form a run, so about one row
per sixty bytes is shuffled. Equal runs are repeated throughout, and one of them stands for all in what
follows.

The runs around an anchor come together as shards of strings. Each shard gets its Burrows-Wheeler transform,
and merging the transforms shows which suffixes share their first ``LENGTH`` bytes, without sorting the
suffixes of all shards again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.rows import apart_from, read, stage, text_slices, with_fields, with_row_place
from marquee.llm.text_bytes import prefix_hashes, raw_bytes, span_hashes
from marquee.llm.transforms import repeated_strings, transform

LENGTH = 200
ANCHOR = 80
# Bytes of runs in a shard with a transform of its own.
SHARD = 1 << 17
# Runs around an anchor beyond this number do not fit one task. Their windows are shuffled by hash instead.
CROWD = 20_000
_PLACE = np.uint64((1 << 24) - 1)


def _window_starts(starts: np.ndarray) -> np.ndarray:
    """Places in the buffer where a window starts that ends within the same text."""
    size = np.maximum(np.diff(starts) - LENGTH + 1, 0)
    return np.repeat(starts[:-1] - (np.cumsum(size) - size), size) + np.arange(size.sum())


def anchor_runs(texts: pa.Array) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: text number, start, size in bytes, and both hashes."""
    data, starts = raw_bytes(texts)
    at = _window_starts(starts)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("owner", "start", "size", "anchor", "run")}
    prefix = prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix, places, places + ANCHOR)
    # The place in the low bits makes keys unique and lets the first of equal substrings win.
    keys = (hashes & ~_PLACE) | (places.astype(np.uint64) & _PLACE)
    wide = LENGTH - ANCHOR + 1
    blocks = np.concatenate([keys, np.full(-len(keys) % wide, np.uint64(2**64 - 1))]).reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[at], ahead[at + wide - 1])
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)]))
    begin, end = at[first], at[np.append(first[1:], len(at)) - 1] + LENGTH
    anchor = begin + ((least[first] & _PLACE).astype(np.int64) - begin) % (1 << 24)
    owner = np.searchsorted(starts, begin, side="right") - 1
    return {
        "owner": owner, "start": begin - starts[owner], "size": end - begin,
        "anchor": hashes[anchor].view(np.int64), "run": span_hashes(prefix, begin, end).view(np.int64),
    }


def _find_runs(docs: DataFrame, text: str) -> DataFrame:
    """Stored runs whose anchor occurs more than once.

    ``whole``: the same run occurs elsewhere. ``ask``: it must be compared with runs around the same
    anchor; of equal runs one is enough.
    """
    def find(batches):
        for part in text_slices(batches, text, 1 << 20):
            runs = anchor_runs(part.column(text))
            owner = pa.array(runs["owner"])
            yield pa.RecordBatch.from_arrays(
                [part.column("_file").take(owner), part.column("_index").take(owner),
                 pa.array(runs["start"].astype(np.int32)), pa.array(runs["size"].astype(np.int32)),
                 pa.array(runs["anchor"]), pa.array(runs["run"])],
                ["_file", "_index", "start", "size", "anchor", "run"],
            )

    runs = docs.select("_file", "_index", text).mapInArrow(
        find, "_file long, _index long, start int, size int, anchor long, run long"
    )
    anchor, run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    place = F.row_number().over(run.orderBy("_file", "_index", "start"))
    seen = runs.withColumns({
        "n": F.count(F.lit(1)).over(anchor), "low": F.min("run").over(anchor), "high": F.max("run").over(anchor),
    }).where("n > 1").withColumns({"whole": F.count(F.lit(1)).over(run) > 1, "place": place})
    return stage(seen.select(
        "_file", "_index", "start", "size", "anchor", "n", "whole",
        ((F.col("low") != F.col("high")) & (F.col("place") == 1)).alias("ask"),
    ).where("whole OR ask"), "repeated_runs")


def _with_lists(docs: DataFrame, rows: DataFrame, item, name: str, how: str) -> DataFrame:
    """Join to each document the list of its ``rows``."""
    lists = rows.groupBy(F.col("_file").alias("_at"), F.col("_index").alias("_row")).agg(F.collect_list(item).alias(name))
    same = (F.col("_file") == F.col("_at")) & (F.col("_index") == F.col("_row"))
    return docs.join(lists, same, how).drop("_at", "_row")


def _compare(asked: DataFrame, crowd: int) -> DataFrame:
    """Spans (_file, _index, start, end) of windows that occur in several of the ``asked`` pieces."""
    def windows(pieces: pa.Array):
        data, starts = raw_bytes(pieces)
        at = _window_starts(starts)
        owner = np.searchsorted(starts, at, side="right") - 1
        return owner, at - starts[owner], span_hashes(prefix_hashes(data), at, at + LENGTH)

    def settle(table: pa.Table) -> pa.RecordBatch:
        shards = [transform(part.column("piece")) for part in text_slices(table.to_batches(), "piece", SHARD)]
        owner, offset = repeated_strings(shards, LENGTH) if shards else (np.zeros(0, int), np.zeros(0, int))
        # A new span begins at each window that does not follow directly on the one before.
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])) if len(owner) else owner
        last = np.append(first[1:], len(owner))[:len(first)] - 1
        rows = pa.array(owner[first])
        start = table.column("start").combine_chunks().take(rows).to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [table.column("_file").combine_chunks().take(rows), table.column("_index").combine_chunks().take(rows),
             pa.array((start + offset[first]).astype(np.int32)), pa.array((start + offset[last] + LENGTH).astype(np.int32))],
            ["_file", "_index", "start", "end"],
        )

    def groups(batches):
        """Settle sorted pieces in portions that end between anchors."""
        held: list[pa.RecordBatch] = []
        for batch in text_slices(batches, "piece", 2 * SHARD):
            anchors = batch.column("anchor").to_numpy()
            # Everything before the last anchor of this batch is complete.
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))

    def list_windows(batches):
        for part in text_slices(batches, "piece", 1 << 18):
            owner, offset, hashes = windows(part.column("piece"))
            rows = pa.array(owner)
            start = part.column("start").to_numpy()[owner] + offset
            yield pa.RecordBatch.from_arrays(
                [part.column("_file").take(rows), part.column("_index").take(rows), pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["_file", "_index", "start", "window"],
            )

    spans = "_file long, _index long, start int, end int"
    few = asked.where(F.col("n") <= crowd).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(groups, spans)
    many = asked.where(F.col("n") > crowd).mapInArrow(list_windows, "_file long, _index long, start int, window long")
    again = many.groupBy(F.col("window").alias("_window")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    many = many.join(again, F.col("window") == F.col("_window")).select(
        "_file", "_index", "start", (F.col("start") + LENGTH).alias("end")
    )
    return few.unionByName(many)


def find_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Spans (_file, _index, start, end), in bytes, that repeated strings cover; they may overlap.

    ``docs`` comes from ``with_row_place``. Null texts are empty; texts shorter than ``LENGTH`` bytes have
    no repeats. Equal runs, and windows in a ``crowd``, are told by 64-bit hashes, all others byte by byte.
    """
    runs = _find_runs(docs, text)

    def cut(batches):
        for part in text_slices(batches, "text", 1 << 21):
            rows = []
            for file, index, body, asks in zip(*(part.column(c).to_pylist() for c in ("_file", "_index", "text", "asks"))):
                raw = body.encode()
                rows += [(file, index, a["start"], a["anchor"], a["n"], raw[a["start"]:a["start"] + a["size"]]) for a in asks]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                names = ["_file", "_index", "start", "anchor", "n", "piece"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    asks = _with_lists(
        docs.select("_file", "_index", F.col(text).alias("text")), runs.where("ask AND n > 1"),
        F.struct("start", "size", "anchor", "n"), "asks", "inner",
    )
    pieces = stage(asks.mapInArrow(cut, "_file long, _index long, start int, anchor long, n long, piece binary"), "run_pieces")
    whole = runs.where("whole").select("_file", "_index", "start", (F.col("start") + F.col("size")).alias("end"))
    return whole.unionByName(_compare(pieces, crowd))


def _whole_characters(raw: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Mark all bytes of the UTF-8 characters of which ``gone`` marks a byte."""
    character = np.cumsum((raw & 0xC0) != 0x80)
    cut = np.zeros(len(raw) + 1, bool)
    cut[character[gone]] = True
    return cut[character]


def remove_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD, whole: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to ``docs``.

    ``docs`` comes from ``with_row_place``. Every copy of a repeated string goes, and
    with ``whole`` also the rest of a character that its ends cut.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added, "_spans")
    listed = _with_lists(docs, find_repeats(docs, text, crowd), F.struct("start", "end"), "_spans", "left")

    def remove(batches):
        for part in text_slices(batches, text, 1 << 21):
            rows = []
            for body, spans in zip(part.column(text).to_pylist(), part.column("_spans")):
                raw = (body or "").encode()
                if not spans.is_valid:
                    rows.append((raw, len(raw), 0, 0))
                    continue
                change = np.zeros(len(raw) + 2, np.int64)
                np.add.at(change, pc.struct_field(spans.values, "start").to_numpy() + 1, 1)
                np.add.at(change, pc.struct_field(spans.values, "end").to_numpy() + 1, -1)
                gone = np.cumsum(change) > 0
                data = np.frombuffer(raw, np.uint8)
                if whole:
                    gone[1:-1] = _whole_characters(data, gone[1:-1])
                kept = data[~gone[1:-1]].tobytes()
                rows.append((kept, len(raw), len(raw) - len(kept), int((gone[1:] & ~gone[:-1]).sum())))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], [*part.schema.names, *added]
            )

    fields = [T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in added[1:])]
    return listed.mapInArrow(remove, with_fields(listed, *fields)).drop("_spans")


@apart_from("text", "n_chars")
def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; ``n_chars`` follows if there is one.

    A character that is cut in half goes as a whole. Null texts stay null.
    """
    cleaned = remove_repeats(with_row_place(docs), whole=True)
    kept = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    text = F.when(F.col("text").isNotNull(), kept)
    cleaned = cleaned.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        cleaned = cleaned.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return cleaned.select(*docs.columns)


def repeat_digests(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and spans of every document, and a digest of what remains."""
    docs = with_row_place(read(spark, root, "documents").select("doc_id", "text"))
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
