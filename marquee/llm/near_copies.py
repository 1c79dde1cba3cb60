"""Near-duplicate documents: consistent weighted sampling over TF-IDF word shingles.

A document is the weighted set of its runs of five words. Improved consistent weighted sampling draws
samples that two documents share with a probability equal to their weighted Jaccard similarity. Samples
are banded into buckets, and documents that meet in a bucket are compared exactly.

Equal documents are collapsed first. In a bucket everyone is compared with one leader, the document that
meets most others, and then with a few more for as long as that links many. So a group of thousands of
copies costs a few comparisons each. Documents of a bucket that are still not connected are then all held
against each other by sketches of their shingles. A sketch gives an upper bound of the similarity, so no
link is lost, and only the few pairs that the bound lets through have their texts compared.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.rows import apart_from, read, stage, text_slices, with_row_place
from marquee.llm.text_bytes import joined, letter_texts, mixed, words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 8, 3
COUNTERS = 1 << 17
# Rare shingles weigh this much more than one in every document. A larger share would tear large
# groups of copies apart, in which the common text is frequent and each copy's own edits are rare.
RARITY = 0.2
LATER_LEADERS = 4
# Further leaders are tried while one link is found for so many open places in buckets.
WORTHWHILE = 20
# Members of a bucket are held against each other in blocks of about this size.
BLOCK = 512
LARGEST_SKETCH = 4096
_POOL = 1 << 16


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owner (ascending), hash and count; and a hash of all words.

    Case and punctuation do not matter. A text of one to four words is one shingle; one without words
    has none, and the hash 0.
    """
    data, starts = joined(letter_texts(texts))
    begins, _, hashes = words(data)
    owner = np.searchsorted(starts, begins, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        part = hashes[k:] * np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 2**64))
        inside = owner[k:] == owner[:len(owner) - k]
        rolled[:len(part)] += np.where(inside, part, 0).astype(np.uint64)
    whole = place <= np.maximum(count - SHINGLE, 0)[owner]
    order = hashes * mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    total = np.zeros(len(texts), np.uint64)
    np.add.at(total, owner, order)
    owner, rolled = owner[whole], mixed(rolled[whole])
    sort = np.lexsort((rolled, owner))
    owner, rolled = owner[sort], rolled[sort]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    at = np.flatnonzero(first)
    return owner[at], rolled[at], np.diff(np.append(at, len(owner))), np.where(count > 0, mixed(total), 0)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(47)).astype(np.int64)


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency over all of ``docs``, as one weight per counter.

    Shingles share a fixed number of counters by hash. What a counter holds above the mean is taken for
    the frequency of a common shingle in it. Weights lie between 1 and 1 + ``RARITY``.
    """
    def count(batches):
        total, rows = np.zeros(COUNTERS, np.int64), 0
        for part in text_slices(batches, text, 1 << 20):
            total += np.bincount(_counter(shingles(part.column(text))[1]), minlength=COUNTERS)
            rows += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows))], ["counter", "n"]
        )

    found = docs.select(text).mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts, rows = np.zeros(COUNTERS), 1
    for counter, n in zip(found["counter"], found["n"]):
        if counter < 0:
            rows = max(1, n)
        else:
            counts[counter] = n
    common = np.clip(counts - counts.mean(), 1, rows)
    return (1 + RARITY * np.log((1 + rows) / (1 + common)) / np.log(1 + rows)).astype(np.float32)


@functools.lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A pool of the random numbers r, ln c and beta of the sampling scheme."""
    random = np.random.default_rng(11)
    gamma = random.gamma(2, 1, (2, _POOL)).astype(np.float32)
    return gamma[0], np.log(gamma[1]), random.random(_POOL).astype(np.float32)


def band_keys(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One bucket key per text and band; texts without shingles have zeros."""
    r, log_c, beta = _variates()
    keys = np.zeros((texts, BANDS), np.uint64)
    if not len(owner):
        return keys
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    some, count = owner[first], np.diff(np.append(first, len(owner)))
    log_w = np.log(weight).astype(np.float32)
    for k in range(BANDS * BAND_SAMPLES):
        own = (hashes * np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 1, 2**64)) >> np.uint64(48)).astype(np.int64)
        rk, bk = r[own], beta[own]
        t = np.floor(log_w / rk + bk)
        a = log_c[own] - rk * (t - bk + 1)
        chosen = a == np.repeat(np.minimum.reduceat(a, first), count)
        code = hashes ^ (t.astype(np.int64).astype(np.uint64) << np.uint64(1))
        picked = np.minimum.reduceat(np.where(chosen, code, np.uint64(2**64 - 1)), first)
        keys[some, k // BAND_SAMPLES] = mixed(keys[some, k // BAND_SAMPLES] + picked + np.uint64(k + 1))
    return keys


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    keys, values, owners = [], [], []
    for texts in (left, right):
        owner, hashes, count, _ = shingles(texts)
        keys.append(mixed(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        values.append(count * weights[_counter(hashes)].astype(float))
        owners.append(owner)
    total = sum(np.bincount(o, v, len(left)) for o, v in zip(owners, values))
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(owners[0][a], np.minimum(values[0][a], values[1][b]), len(left))
    return shared / np.maximum(total - shared, 1e-12)


def weight_sketches(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Total shingle weight of each text, and the weights summed by hash into about as many cells.

    The cells are half-precision numbers; their count is a power of two that follows the total weight.
    """
    owner, hashes, count, _ = shingles(texts)
    value = count * weights[_counter(hashes)].astype(float)
    total = np.bincount(owner, value, len(texts))
    cells = 2 ** np.ceil(np.log2(np.clip(total, 64, LARGEST_SKETCH))).astype(np.int64)
    ends = np.append(0, np.cumsum(cells))
    at = ends[owner] + (hashes & (cells[owner] - 1).astype(np.uint64)).astype(np.int64)
    with np.errstate(over="ignore"):
        sums = np.bincount(at, value, ends[-1]).astype(np.float16)
    buffers = [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(sums)]
    return total, pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def may_be_similar(left: pa.Table, right: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose sketches allow a similarity of ``least``.

    Both tables have the columns ``total`` and ``sketch``. Two texts share at most the smaller weight of
    each cell. Similar texts have similar totals, so their sketches differ in size by a factor of two at
    most, and the larger one is folded.
    """
    def by_size(table):
        sketches = table.column("sketch").to_pylist()
        sizes = np.array([len(s) // 2 for s in sketches], np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            cells = np.frombuffer(b"".join(sketches[r] for r in rows), np.float16).astype(np.float32)
            yield int(size), rows, cells.reshape(len(rows), size)

    totals = [t.column("total").to_numpy() for t in (left, right)]
    others = list(by_size(right))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for size, rows, cells in by_size(left):
        for other_size, other_rows, other_cells in others:
            width = min(size, other_size)
            if max(size, other_size) > 2 * width:
                continue
            mine, theirs = (c.reshape(len(c), -1, width).sum(1) for c in (cells, other_cells))
            for row, sketch in zip(rows, mine):
                # The margin covers the rounding of the cells.
                shared = np.minimum(theirs, sketch).sum(1) * 1.002
                near = other_rows[shared * (1 + least) >= least * (totals[0][row] + totals[1][other_rows])]
                found.append((np.full(len(near), row), near))
    return tuple(np.concatenate(side) for side in zip(*found))


def _unsettled(active: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Pairs (a, b) of unconnected documents of a bucket that may be similar.

    The largest component of a bucket needs no comparison within itself. The other members form the
    left side and meet all members, block by block.
    """
    def sketch(batches):
        for part in text_slices(batches, "text", 1 << 20):
            total, cells = weight_sketches(part.column("text"), weights)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(total), cells], ["node", "total", "sketch"])

    def meet(table: pa.Table) -> pa.Table:
        is_left = table.column("is_left")
        left, right = table.filter(is_left), table.filter(pc.invert(is_left))
        i, j = may_be_similar(left, right, least)
        a, b = left.column("node").to_numpy()[i], right.column("node").to_numpy()[j]
        apart = left.column("component").to_numpy()[i] != right.column("component").to_numpy()[j]
        a, b = a[apart], b[apart]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    sketches = texts.join(active.select("node").distinct(), "node", "left_semi").mapInArrow(
        sketch, "node long, total double, sketch binary"
    )
    parts = active.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).select(
        "bucket", F.col("main.component").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("left_blocks"), F.ceil(F.col("n") / BLOCK).alias("right_blocks"),
    ).where("left_blocks > 0")
    members = stage(active.join(parts, "bucket").join(sketches, "node"), "bucket_sketches")
    kept = ["node", "component", "total", "sketch"]

    def own(blocks):
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    def every(blocks):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    left = members.where("component != main").select(
        "bucket", own("left_blocks").alias("i"), every("right_blocks").alias("j"), F.lit(True).alias("is_left"), *kept
    )
    right = members.select(
        "bucket", every("left_blocks").alias("i"), own("right_blocks").alias("j"), F.lit(False).alias("is_left"), *kept
    )
    return left.unionByName(right).groupBy("bucket", "i", "j").applyInArrow(meet, "a long, b long").distinct()


def _signatures(docs: DataFrame, weights: np.ndarray, text: str) -> DataFrame:
    """Stored rows (doc_id, _file, _index, node, bands); equal word sequences share a node."""
    def sign(batches):
        for part in text_slices(batches, text, 1 << 20):
            owner, hashes, count, node = shingles(part.column(text))
            keys = band_keys(owner, hashes, count * weights[_counter(hashes)], part.num_rows)
            ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS)
            bands = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
            kept = [part.column(c) for c in ("doc_id", "_file", "_index")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(node.astype(np.uint64).view(np.int64)), bands], ["doc_id", "_file", "_index", "node", "bands"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, _file long, _index long, node long, bands array<long>"
    return stage(docs.select("doc_id", "_file", "_index", text).mapInArrow(sign, schema), "document_samples")


def _similar(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough, stored."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))

    def compare(batches):
        for batch in batches:
            for part in text_slices([batch], "left", 1 << 19):
                for piece in text_slices([part], "right", 1 << 19):
                    near = weighted_jaccard(piece.column("left"), piece.column("right"), weights) >= least
                    yield piece.select(["a", "b"]).filter(pa.array(near))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return stage(both.mapInArrow(compare, "a long, b long"), "similar_documents")


def _unconnected(active: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of those buckets that still hold several components, with their present component."""
    active = active.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = active.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return active.join(apart.where("low != high").select("bucket"), "bucket", "left_semi")


def near_copies(docs: DataFrame, least: float = SIMILARITY, text: str = "text") -> DataFrame:
    """``_file``, ``_index``, ``doc_id``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` comes from ``with_row_place``. A component holds all documents that links of at least
    ``least`` similarity connect; it is named by its smallest ``doc_id`` (null if none has one) and one
    row of it is kept. Texts without words, null ones included, are alone.
    """
    weights = shingle_weights(docs, text)
    signed = _signatures(docs, weights, text)
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_file", "_index")
    nodes = signed.where("node != 0").groupBy("node").agg(F.min(row).alias("first"), F.first("bands").alias("bands"))
    nodes = stage(nodes, "distinct_documents")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    active = stage(buckets.join(shared, "bucket").withColumn("component", F.col("node")), "document_buckets")
    met = active.groupBy("node").agg(F.sum("size").alias("met"))
    active = stage(active.drop("size").join(met, "node"), "document_buckets")
    places = nodes.join(met, "node", "left_semi").select("node", F.col("first._file").alias("_at"), F.col("first._index").alias("_row"))
    same = (F.col("_file") == F.col("_at")) & (F.col("_index") == F.col("_row"))
    texts = stage(docs.select("_file", "_index", F.col(text).alias("text")).join(places, same).select("node", "text"), "met_documents")
    edges, labels, leaders = None, None, 1
    while not active.isEmpty():
        slot = F.pmod(F.xxhash64("node", F.lit(leaders)), F.lit(leaders))
        heads = active.groupBy("bucket", slot.alias("slot")).agg(
            F.max(F.struct("met", "node", "component")).alias("head")
        ).select("bucket", F.col("head.node").alias("leader"), F.col("head.component").alias("theirs"))
        heads = stage(heads, "bucket_leaders")
        pairs = active.join(heads, "bucket").where("component != theirs").select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")
        ).distinct()
        found = _similar(pairs, texts, weights, least)
        edges = found if edges is None else edges.unionByName(found)
        labels = components(edges)
        if leaders == 1:
            # The first leaders have met everyone in their bucket, so only the others go on.
            active = active.join(heads.select("bucket", F.col("leader").alias("node")), ["bucket", "node"], "left_anti")
        active = stage(_unconnected(active, labels), "document_buckets")
        leaders = LATER_LEADERS
        if found.count() * WORTHWHILE < active.count():
            break
    if not active.isEmpty():
        found = _similar(_unsettled(active, texts, weights, least), texts, weights, least)
        labels = components(edges.unionByName(found))
    named = nodes.select("node", "first")
    named = named.join(labels, "node", "left") if labels is not None else named.withColumn("component", F.col("node"))
    named = named.withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    named = named.join(heads, "component").select(F.col("node").alias("_node"), "head")
    kept = F.col("head").isNull() | ((F.col("_file") == F.col("head._file")) & (F.col("_index") == F.col("head._index")))
    return signed.join(named, F.col("node") == F.col("_node"), "left").select(
        "_file", "_index", "doc_id",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        kept.alias("kept"),
    )


@apart_from("doc_id", "text")
def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    placed = with_row_place(docs)
    gone = near_copies(placed).where("NOT kept").select(F.col("_file").alias("_at"), F.col("_index").alias("_row"))
    same = (F.col("_file") == F.col("_at")) & (F.col("_index") == F.col("_row"))
    return placed.join(gone, same, "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document."""
    docs = with_row_place(read(spark, root, "documents").select("doc_id", "text"))
    return near_copies(docs).select("doc_id", "component_id", "kept")
