"""Property checks with generated inputs: the bucketed gap search equals a brute-force scan,
key assignment does not depend on partitioning, deletes split the input exactly, and a second
insert adds nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.changes import assign_keys, delete_where, insert_if_absent
from marquee.operators.relational import max_step

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2020, 1, 1)

events = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 200_000))),
                  min_size=1, max_size=60)


def _brute_gap(rows):
    by_key = {}
    for k, m in rows:
        by_key.setdefault(k, set())
        if m is not None:
            by_key[k].add(m)
    out = {}
    for k, vals in by_key.items():
        v = sorted(vals)
        out[k] = max((b - a for a, b in zip(v, v[1:])), default=0)
    return out


@SETTINGS
@given(events)
def test_bucketed_gap_equals_brute_force(spark, rows):
    data = [(k, None if m is None else BASE + dt.timedelta(minutes=m)) for k, m in rows]
    df = spark.createDataFrame(data, "k long, ts timestamp_ntz")

    def minutes(prev, cur):
        return (F.unix_micros(cur.cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) / 6e7

    got = {r[0]: r[1] for r in max_step(df, "k", "ts", step=minutes, bucket=F.to_date("ts")).collect()}
    want = _brute_gap(rows)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10_000)),
                min_size=0, max_size=50, unique_by=lambda t: t[1]),
       st.integers(1, 7), st.integers(1, 7))
def test_assign_keys_independent_of_partitioning(spark, rows, p1, p2):
    df = spark.createDataFrame(rows, "name string, old long")
    a = {r.old: r.id for r in assign_keys(df, "id", ["name", "old"], start=10, partitions=p1).collect()}
    b = {r.old: r.id for r in assign_keys(df.repartition(p2), "id", ["name", "old"], start=10,
                                          partitions=p2).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(10, 10 + len(rows)))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=40))
def test_delete_splits_input_exactly(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    change = delete_where(df, F.col("v") % 3 == 0)
    kept = sorted(r.id for r in change.table.collect())
    gone = sorted(r.id for r in change.affected.collect())
    assert sorted(kept + gone) == list(range(len(values)))
    assert gone == [i for i, v in enumerate(values) if v is not None and v % 3 == 0]


@SETTINGS
@given(st.lists(st.text(alphabet="aAbB ", min_size=0, max_size=3), max_size=15),
       st.lists(st.text(alphabet="aAbB ", min_size=0, max_size=3), max_size=15))
def test_second_insert_adds_nothing(spark, existing, batch):
    target = spark.createDataFrame([(t,) for t in existing], "title string")
    rows = spark.createDataFrame([(t,) for t in batch], "title string")
    first = insert_if_absent(target, rows, ["title"], ignore_case=True)
    assert first.affected.count() == sum(1 for t in batch if t.lower() not in {e.lower() for e in existing})
    assert insert_if_absent(first.table, rows, ["title"], ignore_case=True).affected.count() == 0
