"""Corpus operators on documents, against brute force, round trips and held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, language, mixing, near_copies, quality, repeats
from marquee.llm.rows import with_row_place

# Invented words, so that no text of these tests means anything.
WORDS = {
    "en": "the thing with over under morning river stone walk green".split(),
    "de": "und schön größe straße weg nicht über fließen abend stück".split(),
}


def prose(seed, count, lang="en", width=9):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice("abcdefghij") + str(draw.randrange(width)) for _ in range(count))


def test_bpe_round_trip_and_offsets(spark, documents):
    texts = [None, "", "it's  two  blanks\n\n x", "naïve 漢字 🙂🙂<|endoftext|>", "a" * 3000, "   tail \x1c"]
    docs = documents(list(enumerate(texts))).withColumn("ids", F.lit("replaced"))
    path = byte_bpe.default_ranks()
    import tiktoken

    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    for row in byte_bpe.decode(byte_bpe.encode(docs, path, offsets=True), path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert len(row["offsets"]) == len(row["ids"]) and all(0 <= o < len(text) for o in row["offsets"])


def test_repeats_match_brute_force(spark, documents):
    shared = prose(1, 60)
    texts = [
        prose(2, 50) + shared + prose(3, 20), "ü" + shared, shared[:199], None, "", "ab" * 300, prose(4, 80),
        prose(5, 40) + shared[20:280] + "é" + prose(6, 9), prose(4, 80),
    ]
    raw = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(b[s:s + size] for b in raw for s in range(len(b) - size + 1))
    docs = with_row_place(documents(list(enumerate(texts))))
    for crowd in (repeats.CROWD, 1):
        for row in repeats.remove_repeats(docs, crowd=crowd).collect():
            body = raw[row["doc_id"]]
            gone = np.zeros(len(body), bool)
            for s in range(len(body) - size + 1):
                gone[s:s + size] |= seen[body[s:s + size]] > 1
            assert bytes(row["kept"]) == bytes(b for b, g in zip(body, gone) if not g)
            assert (row["n_bytes"], row["n_removed"]) == (len(body), gone.sum())


def test_near_copies_are_grouped_and_others_left(spark, documents):
    base = prose(10, 200)
    edited = base.replace(base.split()[50], "changed", 1)
    texts = [base, prose(11, 200), edited, base.upper() + "!", None, "", "two words", "two words", "..."]
    found = {r["doc_id"]: r for r in near_copies.near_copies(with_row_place(documents(list(enumerate(texts))))).collect()}
    assert [found[i]["component_id"] for i in range(9)] == [0, 1, 0, 0, 4, 5, 6, 6, 8]
    assert sum(r["kept"] for r in found.values()) == 6


def test_near_copies_within_a_crowd_match_brute_force(spark, documents):
    # All share a long passage, which is too little to link them; every tenth has a twin.
    passage = prose(20, 150)
    texts = [f"{prose(100 + i, 20)} {passage} {prose(900 + i, 20)}" for i in range(600)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts[::10]]
    docs = with_row_place(documents(list(enumerate(texts))))
    weights = near_copies.shingle_weights(docs)
    column = pa.array(texts)
    similar = {
        (i, i + int(j)) for i in range(len(texts))
        for j in np.flatnonzero(near_copies.weighted_jaccard(
            pa.array([texts[i]] * (len(texts) - i)), column.slice(i), weights) >= 0.8) if j
    }
    assert similar == {(10 * k, 600 + k) for k in range(60)}
    total, sketch = near_copies.weight_sketches(column, weights)
    table = pa.table({"total": total, "sketch": sketch})
    assert similar <= set(zip(*(side.tolist() for side in near_copies.may_be_similar(table, table, 0.8))))
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()}
    assert found == {i: 10 * (i - 600) if i >= 600 else i for i in range(len(texts))}


def test_mix_meets_targets_and_repeats_no_more_than_three_times(spark, documents):
    rows = documents([(i, prose(i, 1 + i % 37)) for i in range(900)]).withColumn(
        "source", F.when(F.col("doc_id") < 300, "a").when(F.col("doc_id") < 880, "b")
    )
    docs = with_row_place(rows.unionByName(documents([(900, None)])))
    mixed = mixing.mix(docs)
    first, again = (sorted(map(tuple, mixing.mix(docs).select("doc_id", "copies").collect())) for _ in range(2))
    assert first == again and {c for _, c in first} <= {0, 1, 2, 3}
    for row in mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    ).collect():
        assert abs(row["taken"] - row["target"]) <= 40


def test_language_of_held_out_texts(spark, documents):
    docs = documents([(i, prose(i, 30)) for i in range(200)]).unionByName(
        documents([(i, prose(i, 30, "de")) for i in range(200, 400)], lang="de")
    ).unionByName(documents([(400, None), (401, "12 !?"), (402, "")]))
    network = language.train_languages(docs, ~language.fold(4, 2))
    rows = language.predict_languages(docs, network).where(language.fold(4, 2) | (F.col("doc_id") >= 400)).collect()
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] >= 400)
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows if r["doc_id"] < 400]) > 0.95


def test_quality_of_held_out_texts(spark, documents):
    junk = lambda i: "\n".join("#$ " + w + "!!" for w in prose(i, 12).split())
    docs = documents([(i, junk(i) if i % 2 else prose(i, 40)) for i in range(300)] + [(300, None), (301, "")])
    labels = docs.where("doc_id < 300").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    chain = quality.train_quality(docs, labels.where(~language.fold(5, 0)))
    rows = quality.score_quality(docs, chain).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in rows if r["doc_id"] < 300]) > 0.95


def test_cutting_repeats_keeps_replacement_characters(spark, documents):
    # Made-up text; U+FFFD stands in it as a genuine character. The repeat starts with the second byte of U+00E9 and U+0129.
    common = "\u00e9" + "".join(chr(97 + i * i % 23) for i in range(300))
    docs = documents([(1, "one \ufffd " + common + " end \ufffd"), (2, "two \u0129" + common[1:] + "!")])
    found = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert found == {1: "one \ufffd  end \ufffd", 2: "two !"}


@pytest.mark.parametrize("apply", [
    language.known_language_documents, near_copies.without_near_copies, repeats.without_repeats, mixing.mixed_documents,
])
def test_stages_take_an_empty_table(spark, documents, apply):
    docs = documents([(1, "x")]).where("doc_id > 1")
    found = apply(docs)
    assert found.columns == docs.columns and found.count() == 0
