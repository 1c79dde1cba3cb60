"""Find the openings that conversations share, and the words that storing them once would save.

Turns are numbered by a dictionary, and conversations become sequences of these numbers. Sorted ranges of
sequences are worked apart, each with a ternary search tree. Only nodes on the way to the first or last
sequence of a range can have members in other ranges. Those are few, and are merged afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import stage, text_slices
from marquee.operators.changes import assign_keys

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()
SLICE = 2 << 20
ENDS = "mark binary, members long, first long, ends string"
PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends_sha256", pa.string()),
])


def turn_sequences(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its turns' numbers as ``path`` (8 bytes each), and their ``words``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    told = stage(turns.select("conv_id", "place", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words")), "turns")
    numbers = assign_keys(told.groupBy("key").agg(F.max("words").alias("words")), "number", ["key"])
    turn = F.struct("place", F.lpad(F.hex("number"), 16, "0").alias("number"), "words")
    listed = told.drop("words").join(numbers, "key").select("conv_id", turn.alias("turn")).unionByName(
        ids.select("conv_id", F.lit(None).alias("turn")))
    in_order = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return in_order.select(
        "conv_id", F.unhex(F.array_join("turns.number", "")).alias("path"), F.col("turns.words").alias("words"))


def _digest_ends(batches):
    """Count the conversations of each ``mark`` and hash their ids; rows come in order of mark and id."""
    mark, members, first, text = None, 0, 0, hashlib.sha256()

    def row():
        values = [[mark], [members], [first], [text.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["mark", "members", "first", "ends"])

    for batch in batches:
        marks, ids = batch.column("mark").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(marks)) if not i or marks[i] != marks[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(marks)]):
            if marks[start] != mark:
                if members:
                    yield row()
                mark, members, first, text = marks[start], 0, ids[start], hashlib.sha256()
            text.update((("," if members else "") + ",".join(map(str, ids[start:end]))).encode())
            members += end - start
    if members:
        yield row()


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each different ``path`` once, with its number of ``members``, the ``first`` of them and a hash of all.

    Only ids are gathered for the hash, which must read them one after the other. They pass through a
    task as a stream, so that a sequence shared by very many conversations needs no more memory.
    """
    marked = stage(sequences.withColumn("mark", F.unhex(F.md5("path"))), "turn_sequences")
    ends = marked.select("mark", "conv_id").repartition("mark").sortWithinPartitions("mark", "conv_id")
    different = marked.groupBy("mark").agg(F.first("path").alias("path"), F.first("words").alias("words"))
    return different.join(ends.mapInArrow(_digest_ends, ENDS), "mark").drop("mark")


class SearchTree:
    """Ternary search tree over sequences of numbers; node 0 is the empty sequence.

    The nodes that follow a node form a binary search tree, linked by ``low`` and ``high``.
    """

    def __init__(self):
        self.number, self.low, self.high, self.next = [0], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]
        self.members, self.first, self.ends = [0], [2**63 - 1], [None]

    def _add(self, number: int, parent: int, words: int) -> int:
        new = (number, 0, 0, 0, parent, self.depth[parent] + 1, words, 0, 2**63 - 1, None)
        for column, value in zip((self.number, self.low, self.high, self.next, self.parent, self.depth, self.words,
                                  self.members, self.first, self.ends), new):
            column.append(value)
        return len(self.number) - 1

    def insert(self, path: list[int], words: list[int], members: int, first: int, ends: str) -> list[int]:
        """Add a sequence and return the nodes that it passes."""
        passed = [0]
        for number, count in zip(path, words):
            node, links, at = passed[-1], self.next, passed[-1]
            while links[at] and self.number[links[at]] != number:
                at = links[at]
                links = self.low if number < self.number[at] else self.high
            links[at] = links[at] or self._add(number, node, count)
            passed.append(links[at])
        for node in passed:
            self.members[node] += members
            self.first[node] = min(self.first[node], first)
        self.ends[passed[-1]] = ends
        return passed


def median_order(n: int):
    """0 to ``n - 1``, the middle of every range before its halves, which keeps the search trees flat."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _tree_rows(batches):
    """Nodes of each range of sequences as rows of ``PARTS``.

    Nodes at the border of a range have a ``node`` mark and hold only what comes from other nodes.
    """
    for rows in text_slices(batches, "path", SLICE):
        paths = [np.frombuffer(p, ">i8").tolist() for p in rows.column("path").to_pylist()]
        rest = [rows.column(c).to_pylist() for c in ("words", "members", "first", "ends")]
        tree, border = SearchTree(), {}
        for i in median_order(len(paths)):
            passed = tree.insert(paths[i], *[c[i] for c in rest])
            if i in (0, len(paths) - 1):
                mark = hashlib.md5()
                for node in passed:
                    mark.update(tree.number[node].to_bytes(8, "big"))
                    border[node] = mark.copy().digest()
        n = len(tree.number)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for node in range(n - 1, 0, -1):  # a node is made after its parent
            if node not in border:
                above = tree.parent[node]
                leaves[node] = leaves[node] or 1
                saved[node] += (tree.members[node] - 1) * tree.words[node]
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        above = [None, *tree.parent[1:]]
        columns = [
            [border.get(i) for i in range(n)], [border.get(p) for p in above], tree.first, tree.depth,
            [None if p is None or p in border else tree.first[p] for p in above], tree.members, children, leaves, saved,
            tree.words, tree.ends,
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS)], schema=PARTS)


def _merge_border(parts: DataFrame) -> DataFrame:
    """Add up the parts of border nodes, and hand leaves and savings up to all nodes above.

    Each round reaches twice as far up, so that long conversations take few rounds.
    """
    total = lambda name: F.sum(name).alias(name)
    nodes = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"), F.max("words").alias("words"),
        F.max("ends_sha256").alias("ends_sha256"))
    nodes = stage(nodes, "border_nodes")
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = stage(nodes.join(below, "node", "left").withColumns({
        "n_children": children,
        "n_leaves": F.when(children == 0, 1).otherwise(F.col("n_leaves")),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
        "up": F.col("parent"),
    }).drop("more"), "border_nodes")
    reach, deepest = 1, nodes.agg(F.max("depth")).first()[0] or 0
    while reach <= deepest:
        gained = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        further = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        nodes = stage(nodes.join(gained, "node", "left").join(further, "up", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            "up": F.col("next"),
        }).drop("leaves", "saved", "next"), "border_nodes")
        reach *= 2
    return nodes.drop("up")


def prefix_nodes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``place`` (any order without ties), ``role`` and ``text``, whose nulls are
    empty; ``ids`` has every ``conv_id`` once, also those without turns. No conversations, no rows. Other
    columns are not used. Returns per opening ``conv_id`` (the smallest that begins so), ``depth``
    (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words of
    this and longer openings that are stored more than once, less one copy) and ``ends_sha256`` (hash of
    the ids of conversations that end here).
    """
    sequences = distinct_sequences(turn_sequences(turns, ids))
    in_ranges = sequences.repartitionByRange("path").sortWithinPartitions("path")
    parts = stage(in_ranges.mapInArrow(_tree_rows, """node binary, parent binary, conv_id long, depth long,
        parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long,
        ends_sha256 string"""), "prefix_parts")
    border = _merge_border(parts.where("node IS NOT NULL"))
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    apart = parts.where("node IS NULL")
    joined = apart.where("parent IS NOT NULL").unionByName(border.withColumn("parent_conv_id", F.lit(None).cast("long")))
    resolved = joined.join(above, "parent", "left").withColumn("parent_conv_id", F.col("found")).drop("found")
    return apart.where("parent IS NULL").unionByName(resolved).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
