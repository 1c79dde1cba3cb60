"""Reply-tree walks against a brute-force walk, including deep chains, loops and dangling parents."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import walk_to_root
from marquee.plans import threads


def brute_roots(parent: dict):
    out = {}
    for c in parent:
        seen, cur, depth = set(), c, 0
        while True:
            p = parent[cur]
            if p is None:
                out[c] = (cur, depth)
                break
            if p not in parent or p in seen or p == c:
                out[c] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def brute_reaches(parent: dict, marked: set) -> set:
    gone = set()
    for c in parent:
        seen, cur = set(), c
        while cur is not None and cur in parent and cur not in seen:
            if cur in marked:
                gone.add(c)
                break
            seen.add(cur)
            cur = parent[cur]
    return gone


def test_deep_chain_loops_and_dangling(spark):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 302)]          # 300-deep chain
    rows += [(1000, 1001), (1001, 1000), (1002, 1000)]                 # loop with a tail
    rows += [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2002)]   # loop of three
    rows += [(3000, 9999), (3001, 3000)]                               # dangling parent
    rows += [(4000, 4000)]                                             # own parent
    df = spark.createDataFrame(rows, "id long, parent long")
    parent = dict(rows)
    got = {r.id: (r.root_id, r.depth) for r in walk_to_root(df, "id", "parent").collect()}
    assert got == brute_roots(parent)
    assert got[301] == (1, 300)
    marked = {150, 1001, 2003, 3000}
    walked = walk_to_root(df, "id", "parent", marked=F.col("id").isin(*marked))
    assert {r.id for r in walked.where("reaches_marked").collect()} == brute_reaches(parent, marked)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thread_jobs_match_brute_force(spark, scale):
    from data_paths import data_root

    root = data_root(scale)
    table = pq.read_table(f"{root}/post_comment.parquet").to_pylist()
    parent = {r["comment_id"]: r["parent_comment_id"] for r in table}
    want = brute_roots(parent)
    got = {r[0]: (r[1], r[2]) for r in threads.comment_thread_depth(spark, root).collect()}
    assert got == want
    sizes = {}
    for rt, d in want.values():
        if rt is not None:
            n, m = sizes.get(rt, (0, 0))
            sizes[rt] = (n + 1, max(m, d))
    assert {r[0]: (r[1], r[2]) for r in threads.comment_thread_sizes(spark, root).collect()} == sizes
    doomed = {r["comment_id"] for r in table if r["created_at"] < dt.datetime(2016, 1, 1)}
    survivors = {r[0] for r in threads.delete_cascade_tree(spark, root).collect()}
    assert survivors == set(parent) - brute_reaches(parent, doomed)
