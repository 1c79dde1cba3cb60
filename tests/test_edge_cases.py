"""Hand-built inputs for the cases the delivered tables may not show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions.columns import address_label, audience_age, size_pretty
from marquee.operators.changes import (
    Lookup,
    apply_defaults,
    assign_keys,
    delete_where,
    insert_if_absent,
    insert_on_conflict,
    insert_resolved_links,
    merge_by_key,
)
from marquee.operators.integrity import check_foreign_key, check_predicate, validate_tables
from marquee.operators.relational import join_lookup, max_step, pick_per_key, rows_at_max
from marquee.sources.schemas import TableSpec, comment_rules

T0 = dt.datetime(2017, 1, 1, 0, 0)


def test_year_gaps(spark):
    df = spark.createDataFrame(
        [(1, 2001), (1, 2001), (1, 2002), (1, 2007), (2, 2010), (3, None), (4, 2000), (4, 2001)],
        "actor_id long, release_year int")
    got = {r[0]: r[1] for r in max_step(df, "actor_id", "release_year", out="g").collect()}
    assert got == {1: 5, 2: 0, 3: 0, 4: 1}


def test_bucketed_gaps_match_plain_gaps(spark):
    rows = [(1, T0 + dt.timedelta(hours=h)) for h in (0, 1, 1, 30, 31, 100, 500)]
    rows += [(2, T0), (3, T0 + dt.timedelta(days=3)), (3, T0 + dt.timedelta(days=3, hours=23))]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")

    def days(prev, cur):
        return (F.unix_micros(cur.cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) / 8.64e10

    plain = {r[0]: r[1] for r in max_step(df, "k", "ts", step=days).collect()}
    bucketed = {r[0]: r[1] for r in max_step(df, "k", "ts", step=days, bucket=F.to_date("ts")).collect()}
    assert plain == bucketed
    assert abs(bucketed[1] - 400 / 24) < 1e-9 and bucketed[2] == 0


def test_latest_per_key_breaks_ties_by_higher_id(spark):
    df = spark.createDataFrame([(1, 10, T0, "a"), (1, 11, T0, "b"), (1, 9, T0 - dt.timedelta(1), "c")],
                               "k long, id long, ts timestamp_ntz, v string")
    row = pick_per_key(df, "k", ["ts", "id"], ["v"]).collect()[0]
    assert (row["id"], row["v"]) == (11, "b")


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (None, 2, "d"), (2, None, "e")],
                               "k long, n long, v string")
    assert sorted(r["v"] for r in rows_at_max(df, "k", "n").collect()) == ["a", "b", "d"]


def test_lookup_without_a_chosen_row_gives_null(spark):
    df = spark.range(2)
    region = spark.createDataFrame([(7, "north"), (8, "south"), (9, "south")], "region_id long, name string")

    def ids(name, how="left"):
        return sorted((r["id"], r["region_id"]) for r in join_lookup(df, region, F.col("name") == name, how).collect())

    assert ids("west") == [(0, None), (1, None)] and ids("west", "inner") == []
    assert ids("south") == [(0, 8), (0, 9), (1, 8), (1, 9)]


def test_unresolved_optional_name_is_inserted_as_null(spark):
    target = spark.createDataFrame([(1, 10)], "film_id long, language_id long")
    film = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "film_id long, title string")
    language = spark.createDataFrame([(10, "en")], "language_id long, name string")
    rows = spark.createDataFrame([("A", "en"), ("B", "xx"), ("C", None), ("D", "en")], "title string, lang string")
    lookups = [Lookup(film, {"title": "title"}, "film_id", "film_id"),
               Lookup(language, {"lang": "name"}, "language_id", "language_id", optional=True)]
    keys = ["film_id", "language_id"]
    change = insert_resolved_links(target, rows, lookups, keys)
    assert sorted(tuple(r) for r in change.affected.collect()) == [(2, None), (3, None)]
    assert insert_resolved_links(change.table, rows, lookups, keys).affected.count() == 0


def test_validation_counts_repeated_unique_keys(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, None), (4, None)], "id long, email string")
    spec = TableSpec("person", df.schema, ("id",), unique=(("email",),))
    found = {r["rule"]: r["violations"] for r in validate_tables({"person": df}, {"person": spec}).collect()}
    assert found == {"primary_key(id)": 0, "unique(email)": 1}


def test_address_label_null_and_empty_second_line(spark):
    df = spark.createDataFrame([("1 Main", None), ("2 Side", "")], "address string, address2 string")
    assert [r[0] for r in df.select(address_label()).collect()] == ["1 Main", "2 Side "]


def test_audience_age_upper_cases_but_does_not_trim(spark):
    df = spark.createDataFrame([("pg-13",), (" PG",), ("NR",), ("G",)], "rating string")
    assert [r[0] for r in df.select(audience_age()).collect()] == ["13+", None, None, "0+"]


def test_size_pretty_switches_unit_at_10240(spark):
    df = spark.createDataFrame([(9000,), (10239,), (10240,), (12 * 1024,), (5 * 1024 ** 3,)], "b long")
    assert [r[0] for r in df.select(size_pretty("b")).collect()] == [
        "9000 bytes", "10239 bytes", "10 kB", "12 kB", "5120 MB"]


def test_insert_if_absent_keeps_batch_repeats_and_is_repeatable(spark):
    target = spark.createDataFrame([(1, "Alpha")], "id long, title string")
    rows = spark.createDataFrame([(2, "beta"), (3, "beta"), (4, "ALPHA")], "id long, title string")
    first = insert_if_absent(target, rows, ["title"], ignore_case=True)
    assert sorted(r.id for r in first.affected.collect()) == [2, 3]
    again = insert_if_absent(first.table, rows, ["title"], ignore_case=True)
    assert again.affected.count() == 0


def test_insert_on_conflict_drops_later_repeats_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a@x")], "id long, email string")
    batch = spark.createDataFrame([(5, "b@x"), (3, "b@x"), (4, None), (6, None), (7, "a@x"), (8, "A@x")],
                                  "id long, email string")
    change = insert_on_conflict(target, batch, "email", ["id"], "id")
    assert sorted(r.id for r in change.affected.collect()) == [3, 4, 6, 8]
    again = insert_on_conflict(change.table, batch, "email", ["id"], "id")
    assert again.affected.count() == 0


def test_assign_keys_is_consecutive_stable_and_starts_at_one(spark):
    rows = spark.createDataFrame([(f"n{i % 7}", i) for i in range(200)], "name string, old long")
    a = assign_keys(rows, "id", ["name", "old"], partitions=5)
    b = assign_keys(rows.repartition(3), "id", ["name", "old"], partitions=9)
    ka = {r.old: r.id for r in a.collect()}
    kb = {r.old: r.id for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, 201))
    expect = {old: i + 1 for i, (_, old) in enumerate(sorted((f"n{i % 7}", i) for i in range(200)))}
    assert ka == expect


def test_delete_where_keeps_rows_with_unknown_predicate(spark):
    df = spark.createDataFrame([(1, 3), (2, None), (3, 4)], "id long, v int")
    change = delete_where(df, F.col("v") % 3 == 0)
    assert sorted(r.id for r in change.table.collect()) == [2, 3]
    assert [r.id for r in change.affected.collect()] == [1]


def test_apply_defaults_fills_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id int, active boolean")
    out = apply_defaults(rows, {"active": F.lit(True), "note": F.lit("x")}, ["id", "active", "note"])
    assert out.collect()[0].asDict() == {"id": 1, "active": None, "note": "x"}


def test_merge_prefers_newer_version_and_target_on_tie(spark):
    target = spark.createDataFrame([(1, T0, "old"), (2, T0, "keep"), (3, T0, "tie-target")],
                                   "k long, v timestamp_ntz, s string")
    batch = spark.createDataFrame([(1, T0 + dt.timedelta(1), "new"), (2, T0 - dt.timedelta(1), "older"),
                                   (3, T0, "tie-batch"), (4, T0, "insert")], "k long, v timestamp_ntz, s string")
    merged, actions = merge_by_key(target, batch, "k", "v")
    assert {r.k: r.s for r in merged.collect()} == {1: "new", 2: "keep", 3: "tie-target", 4: "insert"}
    assert {r.k: r.action for r in actions.collect()} == {1: "update", 2: "keep", 3: "keep", 4: "insert"}
    again, actions2 = merge_by_key(merged, batch, "k", "v")
    assert {r.action for r in actions2.collect()} == {"keep"}


def test_comment_rules_spaces_fail_tab_and_null_pass(spark):
    # Comment texts made up for the test.
    df = spark.createDataFrame(
        [(1, "   ", T0), (2, "\t", T0), (3, None, T0), (4, " ok ", dt.datetime(1999, 12, 31, 23, 59)),
         (5, "", None)], "comment_id long, content string, created_at timestamp_ntz")
    got = sorted((r.rule, r.row_id) for r in check_predicate(df, "c", "comment_id", comment_rules()).collect())
    assert got == [("content_not_blank", 1), ("content_not_blank", 5), ("created_at_from_2000", 4)]


def test_foreign_key_null_reference_passes_and_repeats_are_kept(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (3, 99)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "pk long")
    rows = check_foreign_key(child, "c", "id", "ref", parent, "pk").collect()
    assert [(r.child_id, r.missing_value) for r in rows] == [(3, 99), (3, 99)]


def test_decimal_sums_are_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"),)] * 10 + [(Decimal("-0.30"),)], "amount decimal(18,2)")
    assert df.agg(F.sum("amount")).first()[0] == Decimal("0.70")


def test_scalar_value_rules(spark):
    from marquee.operators.relational import scalar_value

    assert scalar_value(spark.createDataFrame([(5,)], "v int")) == 5
    assert scalar_value(spark.createDataFrame([], "v int")) is None
    import pytest

    with pytest.raises(ValueError):
        scalar_value(spark.createDataFrame([(1,), (2,)], "v int"))


def test_now_is_fixed_once(spark):
    from marquee.functions.columns import now_as_of, ts_literal

    as_of = now_as_of()
    df = spark.range(3).select(ts_literal(as_of).alias("t"))
    assert {r.t for r in df.collect()} == {as_of}
