"""Phrase mining against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import collocations as mined


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def counted(rows, longest):
    """Words per language, and how often each phrase occurs."""
    totals, phrases = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    phrases[lang or "und", tuple(words[i:i + size])] += 1
    return totals, phrases


def best(rows, top, longest, least):
    totals, phrases = counted(rows, longest)
    longer = {k: a for k, a in phrases.items() if len(k[1]) > 1 and a >= least}
    inside = lambda short, long: any(long[i:i + len(short)] == short for i in range(len(long) - len(short) + 1))
    found = []
    for (lang, words), a in longer.items():
        if any(of == lang and len(w) > len(words) and inside(words, w) and 100 * f >= 50 * a for (of, w), f in longer.items()):
            continue
        cuts = [(10**6 * a * a // (phrases[lang, words[:k]] * phrases[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), phrases[lang, words[:k]], phrases[lang, words[k:]]))
    out = []
    for lang in totals:
        ranked = sorted(f for f in found if f[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (_, s, a, p, l, r) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: few words, so that many phrases repeat, overlap and tie."""
    pick = random.Random(7)
    words = ["the", "The", "new", "york", "times", "é", "Éa", "x-y", "a", "a", "a", "under_score", "日本", "%"]
    parts = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "\r\n", "\xa0"]
    made = lambda n: "".join(pick.choice(words) + pick.choice(parts) for _ in range(n))
    told = [(made(pick.randrange(60)), pick.choice(["en", "de", None])) for _ in range(150)]
    return told + [(None, "en"), ("", "fr"), (" . ", "fr"), ("new york times " * 9, "en")] + told[:9]


def frame(spark, rows):
    return spark.createDataFrame([(t, l, "clash", 1) for t, l in rows], "text string, lang string, phrase string, f int")


@pytest.mark.parametrize("longest", [3, 4])
def test_best_phrases_equal_plain_counting(spark, rows, longest):
    got = mined.collocations(frame(spark, rows), 40, longest, 10)
    assert sorted(tuple(r) for r in got.collect()) == best(rows, 40, longest, 10)


def test_counts_do_not_depend_on_the_sample(spark, rows):
    """Without any proposal, the border alone leads to every frequent phrase."""
    _, phrases = counted(rows, 3)
    want = {(lang, " ".join(w)): n for (lang, w), n in phrases.items() if n >= 10}
    for share in (0.0, 1.0):
        got = mined.frequent_phrases(frame(spark, rows), 3, 10, share).where("size > 0").collect()
        assert len(got) == len(want) and {(r["lang"], r["phrase"]): r["f"] for r in got} == want


def test_long_text_is_counted_across_chunks():
    text = ("one two three four. " * 50).encode()
    for limit in (1, 7, 64, 10**6):
        total = Counter()
        for words, skip in mined.word_chunks(text, 3, limit):
            for batch in mined.count_phrases(words, skip, "en", 3, None, None):
                for row in batch.to_pylist():
                    total[row["phrase"]] += row["f"]
        assert total["one two three"] == total["two three four"] == total["four"] == 50
        assert total[""] == 200 and "four one" not in total


def test_no_documents(spark):
    assert mined.collocations(frame(spark, []), 5).collect() == []
