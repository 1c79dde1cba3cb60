"""K-d tree shards against the same tree built in plain Python."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from marquee.llm.shards import shard_documents

FIELDS = "doc_id long, text string, source string, lang string, n_chars long, shard int, slot string"


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: one hot source, many copies, nulls, and columns named like the result's."""
    pick = random.Random(3)
    made = []
    for i in range(400):
        text = pick.choice([None, "", "copied text", "é" * pick.randrange(50), "x" * pick.randrange(900)])
        source = pick.choice(["hot", "hot", None, f"s{pick.randrange(9)}"])
        made.append((i, text, source, pick.choice(["en", "de", None]), len(text or "") or None, 7, "own"))
    return made


def planned(rows, shards):
    """Shard of each doc_id when every node is cut exactly."""
    units = [(r[0], len((r[1] or "").encode()) + 8, xxhash.xxh64_intdigest((r[1] or "").encode(), 42), r[2:5]) for r in rows]
    signed = lambda n: n - 2**64 if n >= 2**63 else n
    lowest = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v.encode())
    ranks = [{u[0]: i for i, u in enumerate(sorted(units, key=lambda u: (lowest(u[3][d]), signed(u[2]), u[0])))} for d in range(3)]
    found = {}

    def cut(node, first, span):
        if span == 1 or not node:
            return found.update({u[0]: first for u in node})
        width = lambda d: max(ranks[d][u[0]] for u in node) - min(ranks[d][u[0]] for u in node) if len({u[3][d] for u in node}) > 1 else 0
        axis = max(range(3), key=lambda d: (width(d), -d))
        node = sorted(node, key=lambda u: ranks[axis][u[0]])
        goal, upto, best = sum(u[1] for u in node) * (span // 2) / span, 0, (math.inf, 0)
        for i, u in enumerate(node):
            upto += u[1]
            best = min(best, (abs(upto - goal), i + 1))
        cut(node[:best[1]], first, span // 2)
        cut(node[best[1]:], first + span // 2, span - span // 2)

    cut(units, 0, shards)
    return found


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_equal_an_exact_tree(spark, rows, shards):
    got = shard_documents(spark.createDataFrame(rows, FIELDS), shards=shards).collect()
    assert {r["doc_id"]: r["shard"] for r in got} == planned(rows, shards)
    by_id, slots, sizes = {r[0]: r for r in rows}, defaultdict(list), Counter()
    for r in got:
        text = (by_id[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 908


def test_target_bytes_set_the_number_of_shards(spark, rows):
    docs = spark.createDataFrame(rows + rows[:50], FIELDS)
    got = shard_documents(docs, target_bytes=20_000).groupBy("shard").agg({"size": "sum", "slot": "count"}).collect()
    total = sum(r["sum(size)"] for r in got)
    assert len(got) == math.ceil(total / 20_000) and sum(r["count(slot)"] for r in got) == 450


def test_few_or_no_documents(spark, rows):
    assert shard_documents(spark.createDataFrame([], FIELDS), shards=24).collect() == []
    few = shard_documents(spark.createDataFrame(rows[:3], FIELDS), shards=24).collect()
    assert len(few) == 3 and all(0 <= r["shard"] < 24 for r in few)
