"""Matching in time order, joins in parts, bucketed facts, changes by file, and reports with known answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from marquee.functions.columns import month_start
from marquee.operators.files import add_rows, read_files, rewrite_matching
from marquee.operators.relational import join_spread, latest_match
from marquee.plans import analytics, catalog, deletes, facts, ingest, social
from marquee.sources.schemas import table_specs
from marquee.sources.tables import read_table, table_path

NOON = dt.datetime(2017, 3, 15, 12)


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables; columns that a row does not name are NULL."""
    def write(**rows):
        for name, given in rows.items():
            spec = table_specs()[name]
            full = [tuple(r.get(c) for c in spec.columns) for r in given]
            spark.createDataFrame(full, spec.schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)
    return write


def test_latest_match_equals_brute_force(spark):
    pick = random.Random(2)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=pick.randrange(200))
    left = [(i, pick.choice([1, 1, 1, 2, 3, None]), day()) for i in range(120)]
    right = [(pick.choice([1, 1, 2, 4, None]), day(), i % 50) for i in range(90)]
    got = latest_match(
        spark.createDataFrame(left, "id int, owner int, at date"),
        spark.createDataFrame(right, "owner int, since date, nr int"), "owner", "at", ["since", "nr"], month_start).collect()
    best = lambda owner, at: max(((s, n) for o, s, n in right if o is not None and o == owner and s <= at), default=(None, None))
    assert sorted((tuple(r) for r in got), key=lambda r: r[0]) == [(i, o, at, *best(o, at)) for i, o, at in left]


def test_join_in_parts_equals_a_plain_join(spark):
    left = spark.range(500).select("id", F.when(F.col("id") < 400, 7).otherwise(F.col("id") % 5).alias("k"))
    right = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (9, "d")], "k int, name string")
    rows = lambda df: sorted((r["id"], r["k"], r["name"]) for r in df.collect())
    assert rows(join_spread(left, right, "k", 30)) == rows(left.join(right, "k"))


def test_only_files_with_matches_are_rewritten(spark, tmp_path):
    spark.range(100).repartitionByRange(10, "id").write.parquet(str(tmp_path / "t"))
    schema = spark.range(1).schema
    paths, added = add_rows([str(tmp_path / "t")], spark.range(100, 103), str(tmp_path / "more"))
    assert added == 3
    tag = lambda rows: rows.withColumn("hit", F.col("id") == 42)
    updated, hits = rewrite_matching(spark, schema, paths, tag, {"id": F.col("id") + 1000}, str(tmp_path / "new"))
    assert hits == 1 and read_files(spark, schema, [str(tmp_path / "new")]).count() == 10
    rows = lambda files: sorted(r["id"] for r in read_files(spark, schema, files).collect())
    assert rows(updated) == sorted([*range(42), *range(43, 103), 1042]) and rows(paths) == [*range(103)]
    assert rewrite_matching(spark, schema, updated, tag, None, str(tmp_path / "none")) == (updated, 0)


def test_bucketed_facts_join_without_a_shuffle(spark, small, tmp_path):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = [facts.store_by_rental(spark, read_table(spark, small, n), str(tmp_path), n, 8) for n in ("rental", "payment")]
        made = facts.rental_facts(*stored, read_table(spark, small, "inventory"), read_table(spark, small, "film"))
        plan = made._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "hashpartitioning(inventory_id" in plan and "hashpartitioning(rental_id" not in plan


def test_deleted_stores_leave_their_renters_without_one(spark, tables):
    root = tables(store=[{"store_id": 1}, {"store_id": 2}],
                  renter=[{"customer_id": 1, "store_id": 1}, {"customer_id": 2, "store_id": 2}, {"customer_id": 3}])
    assert {tuple(r) for r in deletes.delete_set_null(spark, root).collect()} == {(1, 1), (2, None), (3, None)}


def test_the_most_active_renter_is_renamed(spark, tables, tmp_path):
    made = lambda table, key: [{key: 10 * c + i, "customer_id": c} for c, n in ((1, 2), (2, 3), (3, 3)) for i in range(n)]
    root = tables(store=[{"store_id": 4}, {"store_id": 3}], renter=[{"customer_id": i, "first_name": "X"} for i in (1, 2, 3)],
                  rental=made("rental", "rental_id"), payment=made("payment", "payment_id"))
    got = catalog.update_most_active_renter(spark, root, "A", "B", "c@example.org", 2, out=str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [(2, "A", "B", "c@example.org", 3)]
    stored = spark.read.parquet(table_path(str(tmp_path / "out"), "renter"))
    assert {(r["customer_id"], r["first_name"]) for r in stored.collect()} == {(1, "X"), (2, "A"), (3, "X")}


def test_rejected_rentals_and_payments_keep_their_reasons(spark, tables, tmp_path):
    rental = lambda i, **more: {"rental_id": i, "rental_date": NOON, "inventory_id": 1, "customer_id": 1} | more
    payment = lambda i, **more: {"payment_id": i, "payment_date": NOON, "customer_id": 1, "amount": Decimal(1)} | more
    root = tables(
        inventory=[{"inventory_id": 1}], renter=[{"customer_id": 1}],
        rental=[rental(1), rental(1), rental(2, inventory_id=9), rental(3, return_date=NOON - dt.timedelta(1))],
        payment=[payment(1, rental_id=1), payment(2, rental_id=8), payment(3, customer_id=7), payment(4)])
    for table, job, kept, reasons in (
            ("rental", ingest.ingest_rental_feed, {1}, {2: "unknown_inventory", 3: "returned_before_rented"}),
            ("payment", ingest.ingest_payment_feed, {1, 4}, {2: "unknown_rental", 3: "unknown_renter"})):
        out = str(tmp_path / f"{table}_out")
        assert {r[f"{table}_id"] for r in job(spark, root, out).collect()} == kept
        quarantine = spark.read.parquet(table_path(ingest.current_run(spark, out, table), f"{table}_quarantine"))
        assert {r[f"{table}_id"]: r["reason"] for r in quarantine.collect()} == reasons


def test_categories_of_one_name_share_a_revenue_row(spark, tables):
    root = tables(
        category=[{"category_id": i, "name": "Drama"} for i in (1, 2)],
        film_category=[{"film_id": f, "category_id": c} for f, c in ((1, 1), (2, 2), (2, 1))],
        inventory=[{"inventory_id": i, "film_id": i} for i in (1, 2)],
        rental=[{"rental_id": i, "inventory_id": i} for i in (1, 2)],
        payment=[{"payment_id": i, "rental_id": i, "amount": Decimal(i), "payment_date": NOON} for i in (1, 2)])
    assert [tuple(r) for r in analytics.category_revenue(spark, root).collect()] == [("Drama", 2017, Decimal(5), 5 / 3)]


def test_suggestions_are_counted_in_as_many_tasks_as_there_are_paths(spark, tmp_path):
    # Made-up follows among 60 accounts, some repeated or pending; account 0 follows nearly everybody.
    duckdb.sql(f"""COPY (
        SELECT CASE WHEN i % 9 = 0 THEN 0 ELSE i * i % 59 END AS follower_user_id, i * 13 % 61 AS followed_user_id,
               CASE WHEN i % 5 = 0 THEN 'pending' ELSE 'accepted' END AS status, TIMESTAMP '2020-01-01' AS created_at
        FROM range(300) r(i)) TO '{tmp_path}/follow.parquet' (FORMAT parquet)""")
    for paths_per_task in (20, 1_000_000):
        found = social.follow_suggestions(spark, str(tmp_path), paths_per_task=paths_per_task)
        assert_matches(found, social.FOLLOW_SUGGESTIONS_SQL, str(tmp_path))
    plan = social.follow_suggestions(spark, str(tmp_path), paths_per_task=20)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
