"""Refreshed facts, merged accounts, influence, film documents and the storage cycle."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from marquee.functions.columns import month_start, ts_literal
from marquee.plans import facts, social
from marquee.sources.tables import read_table, table_path


def test_refresh_writes_only_the_months_that_changed(spark, small, tmp_path):
    rental, payment, inventory, film = (read_table(spark, small, n) for n in ("rental", "payment", "inventory", "film"))
    full = facts.rental_facts(rental, payment, inventory, film)
    stale = full.where(F.col("rental_date") < ts_literal("2020-11-01")).withColumn(
        "paid", F.when(month_start("rental_date") == F.lit("2018-05-01").cast("date"), F.lit(-7).cast("decimal(28,2)")).otherwise(F.col("paid")))
    months = facts.store_facts_by_month(stale, str(tmp_path / "earlier"))
    counts = {str(r["month"]): r for r in facts.refresh_rental_facts(spark, small, months, str(tmp_path / "new")).collect()}
    changed = {m for m, r in counts.items() if r["added"] or r["changed"]}
    assert changed == {"2018-05-01", "2020-11-01", "2020-12-01"}
    assert counts["2018-05-01"]["changed"] == counts["2018-05-01"]["facts"] and counts["2020-12-01"]["added"]
    stored = spark.read.parquet(table_path(str(tmp_path / "new"), "fact_months"))
    written = {str(r["month"]) for r in stored.where(F.col("path").contains("/new/")).collect()}
    assert written == changed and stored.count() == len(counts)
    now = facts.read_facts(spark, stored, full.schema)
    assert sorted(now.collect()) == sorted(full.collect())
    again = facts.refresh_rental_facts(spark, small, stored, str(tmp_path / "again"))
    assert again.where("added + changed > 0").isEmpty()
    assert not os.path.exists(table_path(str(tmp_path / "again"), "rental_facts"))


def test_merging_accounts_again_changes_nothing(spark, medium, tmp_path):
    first = social.merge_duplicate_accounts(spark, medium, str(tmp_path / "one"))
    assert first.agg(F.sum("rows_changed")).first()[0] > 0
    again = social.merge_duplicate_accounts(spark, str(tmp_path / "one"), str(tmp_path / "two"))
    assert again.where("rows_changed + rows_removed > 0").isEmpty()
    merges = spark.read.parquet(table_path(str(tmp_path / "one"), "account_merges"))
    assert merges.where("survivor_id >= user_id").isEmpty() and not merges.isEmpty()


def _exact_influence(n: int, pairs: set[tuple[int, int]]) -> np.ndarray:
    hands = np.zeros((n, n))
    for reader, author in pairs:
        hands[author, reader] = 1
    given = hands.sum(0)
    hands = np.where(given > 0, hands / np.maximum(given, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * hands, np.full(n, 0.15 / n))


def test_influence_is_close_to_the_exact_solution(spark):
    random = np.random.default_rng(5)
    crowd = {(i, 0) for i in range(1, 60)} | {(int(a), int(b)) for a, b in random.integers(0, 50, (120, 2)) if a != b}
    ring_and_chain = {(0, 1), (1, 0), (2, 0), (3, 2), (4, 3), (5, 1)}
    for n, pairs in ((60, crowd), (6, ring_and_chain), (3, set()), (2, {(0, 1), (1, 0)})):
        accounts = spark.createDataFrame([(i,) for i in range(n)], "user_id long")
        follows = spark.createDataFrame(sorted(pairs | {(0, 99), (98, 1)}), "reader long, author long")
        found = {r["user_id"]: r["influence"] for r in social.influence(accounts, follows).collect()}
        exact = _exact_influence(n, pairs)
        assert len(found) == n and all(abs(found[i] / exact[i] - 1) <= 0.01 for i in range(n))
    nobody = spark.createDataFrame([], "user_id long")
    assert social.influence(nobody, spark.createDataFrame([], "reader long, author long")).isEmpty()
