"""Physical plans: filters and column pruning reach the Parquet scan, no Python runs per row,
and the hot-key operators aggregate partially before their shuffle."""

from __future__ import annotations

from marquee.operators.relational import dedupe_in_join_order
from marquee.plans import analytics
from marquee.plans.common import payments_to_inventory


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_payment_aggregates_before_shuffle(spark, small):
    plan = _plan(analytics.latest_payment_per_renter(spark, small))
    assert "partial_max" in plan and "Window" not in plan


def test_copies_of_payments_go_without_a_hash_table_of_payments(spark):
    # Made-up payments: one delivered three times, two for one rental, one without and one with an unknown rental.
    payment = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (1, 10, 5), (2, 10, 5), (3, None, 5), (4, 99, 5), (5, 11, 6)],
                                    "payment_id long, rental_id long, amount int")
    rental = spark.createDataFrame([(10, 7), (10, 7), (11, 8)], "rental_id long, inventory_id long")
    paid = payments_to_inventory(payment, rental, "amount")
    assert sorted((r.payment_id, r.inventory_id, r.amount) for r in paid.collect()) == [(1, 7, 5), (2, 7, 5), (5, 8, 6)]
    plan = _plan(payments_to_inventory(payment, rental, "amount"))
    assert plan.count("row_number()") == 2 and "Aggregate" not in plan


def test_refund_summary_keeps_no_hash_table_of_payments(spark, small):
    aggregates = [line for line in _plan(analytics.payment_refund_summary(spark, small)).splitlines() if "Aggregate" in line]
    assert aggregates and not any("payment_id" in line for line in aggregates)


def test_refund_summary_keeps_no_hash_table_of_rentals_or_their_copies(spark, small):
    aggregates = [line for line in _plan(analytics.payment_refund_summary(spark, small)).splitlines() if "Aggregate" in line]
    assert aggregates and all("keys=[store_id" in line for line in aggregates)


def test_copies_are_dropped_in_join_order(spark):
    # Made-up rows: copies of one id, an id that is null twice, and a null to join on.
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, None), (1, None), (2, 3), (None, 4), (None, 4)], "on long, id long")
    kept = dedupe_in_join_order(rows, "on", "id").collect()
    assert sorted(map(str, map(tuple, kept))) == ["(1, 1)", "(1, 2)", "(1, None)", "(2, 3)", "(None, 4)"]
