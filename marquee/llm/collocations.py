"""Mine phrases whose words belong together, after Toivonen.

A sample of the documents proposes frequent phrases. One pass over all documents then counts, exactly,
the proposed phrases and their negative border: phrases that were not proposed but whose parts all were.
If a phrase of the border turns out to be frequent, longer phrases can hide behind it, and another pass
counts those. It ends when no border fails, so that every frequent phrase has its exact count, whatever
the sample was like.

Proposed phrases go to the tasks as a bit map of fixed size. Phrases that share a bit with a proposed one
are counted too, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.rows import read, stage, text_slices

LONGEST = 3
LEAST = 10
CONTAINED_PERCENT = 50
SAMPLE = 0.1
LEAST_IN_SAMPLE = 2
BITS = 1 << 26
SLICE = 1 << 20

# Pieces end at these characters; blanks and tabs part the words of a piece.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
COUNTS = "lang string, phrase string, f long"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def phrase_marks(langs: list[str], phrases: list[str]) -> np.ndarray:
    """A number for each phrase of each language, made from its words one after the other."""
    words = [p.encode().split(b" ") for p in phrases]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = pd.util.hash_array(np.array([w for phrase in words for w in phrase], object), categorize=False)
    hashes = _mix(hashes, np.repeat(pd.util.hash_array(np.array(langs, object), categorize=False), sizes))
    marks = hashes[starts]
    for k in range(1, sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > k)
        marks[longer] = _mix(marks[longer], hashes[starts[longer] + k])
    return marks


def _known(bits: np.ndarray | None, marks: np.ndarray) -> np.ndarray:
    """Which phrases have their bit set; all of them if there is no bit map."""
    if bits is None:
        return np.ones(len(marks), bool)
    at = marks % np.uint64(len(bits) * 64)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_chunks(text: bytes, longest: int, limit: int = SLICE) -> Iterator[tuple[pa.Array, int]]:
    """Words of ``text``, with a line end as a word between pieces, in chunks of about ``limit`` bytes.

    A chunk begins with the last ``longest - 1`` words of the one before; their number comes with it.
    """
    text = text.lower().translate(PLAIN).replace(b"\n", b" \n ")
    start, before = 0, pa.array([], pa.binary())
    while start < len(text):
        end = text.find(b" ", start + limit)
        end = len(text) if end < 0 else end
        words = pa.array(text[start:end].split(b" "), pa.binary())
        words = pa.concat_arrays([before, words.filter(pc.greater(pc.binary_length(words), 0))])
        yield words, len(before)
        start, before = end, words[max(0, len(words) - longest + 1):]


def count_phrases(words: pa.Array, skip: int, lang: str, longest: int, old: np.ndarray | None,
                  new: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count phrases that end after the first ``skip`` words, as rows of ``COUNTS``.

    A phrase counts if all its parts are in the bit map ``new``, but not if they all were in ``old``,
    because an earlier pass has counted it then. The row of the empty phrase has the number of words.
    """
    coded = words.dictionary_encode()
    ids, vocabulary = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    names = np.array([*vocabulary.to_pylist(), lang.encode()], object)
    hashes = pd.util.hash_array(names, categorize=False)
    word_marks = _mix(hashes[:-1], hashes[-1:])
    real = np.array([w != b"\n" for w in names[:-1]], bool)
    # By position of a phrase's last word: is there one, and which; by phrase: its text, mark and past.
    there, phrase = real[ids], ids
    texts, marks, counted = vocabulary, word_marks, np.full(len(real), old is not None)
    if old is None:
        yield _rows(lang, pa.array([b""]), np.array([there[skip:].sum()]))
    for size in range(1, longest + 1):
        if size > 1:
            fit, was = _known(new, marks), counted & (_known(old, marks) if old is not None else False)
            whole = np.zeros(len(ids), bool)
            whole[1:] = (there & fit[phrase])[1:] & (there & fit[phrase])[:-1]
            ends = np.flatnonzero(whole)
            if not len(ends):
                return
            kinds, firsts = pd.factorize(phrase[ends - 1] * len(vocabulary) + ids[ends])
            example = np.zeros(len(firsts), np.int64)
            example[kinds] = ends
            head, tail, last = phrase[example - 1], phrase[example], ids[example]
            texts = pc.binary_join_element_wise(texts.take(pa.array(head)), vocabulary.take(pa.array(last)), b" ")
            marks, counted = _mix(marks[head], word_marks[last]), was[head] & was[tail]
            there, phrase = whole, np.zeros(len(ids), np.int64)
            phrase[ends] = kinds
        late = phrase[skip:][there[skip:]]
        times = np.bincount(late, minlength=len(marks))
        out = np.flatnonzero((times > 0) & ~counted)
        yield _rows(lang, texts.take(pa.array(out)), times[out])


def _rows(lang: str, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(times), pa.string()), phrases.cast(pa.string()), pa.array(times.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])


def _counted(docs: DataFrame, longest: int, old: np.ndarray | None, new: np.ndarray | None) -> DataFrame:
    """One pass over ``docs`` (``lang``, ``text``): exact counts of what ``count_phrases`` lets through."""
    def count(batches):
        for rows in text_slices(batches, "text", SLICE):
            for lang in rows.column("lang").unique().to_pylist():
                texts = rows.column("text").filter(pc.equal(rows.column("lang"), lang))
                for words, skip in word_chunks(b"\n".join(texts.cast(pa.binary()).to_pylist()), longest):
                    yield from count_phrases(words, skip, lang, longest, old, new)

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """Set the bit of every phrase. At most ``BITS`` / 64 numbers reach the driver."""
    def places(batches):
        for batch in batches:
            marks = phrase_marks(*[batch.column(c).to_pylist() for c in ("lang", "phrase")])
            yield pa.RecordBatch.from_arrays([pa.array((marks % np.uint64(BITS)).astype(np.int64))], ["at"])

    words = phrases.select("lang", "phrase").mapInArrow(places, "at long").groupBy(F.shiftright("at", 6).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, sample: float = SAMPLE) -> DataFrame:
    """Exact counts ``f`` of all phrases of up to ``longest`` words found ``least`` times or more in a language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Returns ``lang``, ``size`` (words),
    ``phrase`` (lower case, words joined by a blank) and ``f``; a row of size 0 has all words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    proposed = _counted(docs.sample(sample, 1), longest - 1, None, None)
    old, new, found = None, _bit_map(proposed.where((F.col("f") >= LEAST_IN_SAMPLE) & (F.col("phrase") != ""))), None
    size = F.when(F.col("phrase") == "", 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1)
    while True:
        counts = _counted(docs, longest, old, new).where((F.col("f") >= least) | (F.col("phrase") == ""))
        counts = stage(counts.withColumn("size", size), "phrases")
        found = counts if found is None else found.unionByName(counts)
        wider = new | _bit_map(counts.where(F.col("size").between(1, longest - 1)))
        if (wider == new).all():
            return found
        old, new = new, wider


def collocations(docs: DataFrame, top: int, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together most.

    A phrase found ``a`` times that is cut into parts found ``l`` and ``r`` times scores 1,000,000 times
    a * a / (l * r), rounded down, at the cut where that is least. Left out are phrases that lie inside a
    longer frequent one which accounts for half of their occurrences or more.
    """
    found = frequent_phrases(docs, longest, least)
    longer = found.where("size > 1").withColumnRenamed("f", "a")
    part = lambda name: found.where("size > 0").select(
        F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(f"{name}_phrase"), F.col("f").alias(name))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    first, rest = F.expr("substring_index(phrase, ' ', cut)"), F.expr("substring_index(phrase, ' ', cut - size)")
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    scored = (
        cuts.withColumns({"first": first, "rest": rest})
        .join(part("l"), (F.col("lang") == F.col("l_lang")) & (F.col("first") == F.col("l_phrase")))
        .join(part("r"), (F.col("lang") == F.col("r_lang")) & (F.col("rest") == F.col("r_phrase")))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
    )
    words = F.split("phrase", " ")
    inside = F.expr("""flatten(transform(sequence(2, size - 1), n ->
        transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))""")
    covered = (
        longer.where("size > 2").withColumn("words", words).select("lang", F.explode(inside).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    )
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("covered") * 100 < F.col("a") * CONTAINED_PERCENT, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = found.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language."""
    return collocations(read(spark, root, "documents"), 2000)
