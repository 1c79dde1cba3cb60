"""Openings of conversations against a brute-force count over all of their prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from marquee.llm import prefix_trie

FIELDS = "conv_id long, place int, role string, text string, depth string, node int"


def counted(conversations):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(below[path]), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


def found(spark, conversations):
    turns = [(c, i, role, text, "clash", 0) for c, told in conversations.items() for i, (role, text) in enumerate(told)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_nodes(spark.createDataFrame(turns, FIELDS), ids).collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made up for the test: shared openings, one that most conversations have, nulls and no turns at all."""
    pick = random.Random(5)
    words = ["hi", "hello there", None, "", "a b  c", "é 日本"]
    made = {i: [(pick.choice(["user", "assistant", None]), pick.choice(words)) for _ in range(pick.randrange(6))] for i in range(300)}
    made |= {i: [("user", "the same first turn"), ("assistant", "and answer")] + made[i - 300][:2] for i in range(300, 500)}
    return made | {900: [], 901: [("us", "er:x")], 902: [("us:er", "x")]}


def test_openings_equal_brute_force(spark, conversations):
    assert found(spark, conversations) == counted(conversations)


def test_small_ranges_merge_to_the_same_openings(spark, conversations, monkeypatch):
    """Every range holds two or three sequences, so that most nodes lie at a border."""
    tree_rows = prefix_trie._tree_rows
    monkeypatch.setattr(prefix_trie, "text_slices", lambda batches, column, limit: (
        b.slice(i, 2 + i % 3) for b in batches for i in _starts(b.num_rows)), raising=True)
    rows = [(path, [1] * (len(path) // 8), 1, i, "e") for i, path in enumerate(
        sorted({b"".join(n.to_bytes(8, "big") for n in random.Random(i).choices((1, 2), k=i % 7)) for i in range(200)}))]
    frame = spark.createDataFrame(rows, "path binary, words array<int>, members long, first long, ends string")
    batches = frame.orderBy("path").toArrow().combine_chunks().to_batches()
    parts = spark.createDataFrame([tuple(r.values()) for b in tree_rows(batches) for r in b.to_pylist()], """node binary,
        parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
        saved_tokens long, words long, ends_sha256 string""")
    top = prefix_trie._merge_border(parts.where("node IS NOT NULL")).where("depth = 0").first()
    paths = [r[0] for r in rows]
    prefixes = {p[:8 * d] for p in paths for d in range(len(p) // 8 + 1)}
    assert top["n_convs"] == len(paths)
    assert top["n_leaves"] == sum(not any(q != p and q.startswith(p) for q in prefixes) for p in prefixes)
    assert top["saved_tokens"] == sum(sum(q.startswith(p) for q in paths) - 1 for p in prefixes if p)


def _starts(n):
    i = 0
    while i < n:
        yield i
        i += 2 + i % 3


def test_long_and_missing_conversations(spark):
    long = {1: [("user", str(i % 3)) for i in range(700)], 2: [("user", str(i % 3)) for i in range(650)], 3: []}
    assert found(spark, long) == counted(long)
    assert found(spark, {}) == []
