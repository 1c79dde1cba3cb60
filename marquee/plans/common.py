"""Pieces shared by the plans: default parameters and the payment -> rental -> inventory chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import dedupe_copies, dedupe_in_join_order

# Fixed reference time for parameters that default to "now": the first instant after the
# business's recorded activity. Passing an explicit value is always possible; a fixed default keeps
# reruns reproducible.
DEFAULT_AS_OF = "2021-01-01 00:00:00"


def unique_payments(payment: DataFrame, *cols: str) -> DataFrame:
    """Payments with delivered copies collapsed, narrowed to ``cols`` (payment_id always kept)."""
    keep = list(dict.fromkeys(["payment_id", *cols]))
    return dedupe_copies(payment.select(*keep), "payment_id")


def unique_rentals(rental: DataFrame, *cols: str) -> DataFrame:
    """Rentals with delivered copies collapsed, narrowed to ``cols`` (rental_id always kept)."""
    keep = list(dict.fromkeys(["rental_id", *cols]))
    return dedupe_copies(rental.select(*keep), "rental_id")


def payments_to_inventory(payment: DataFrame, rental: DataFrame, *cols: str) -> DataFrame:
    """Unique payments joined to their rental's ``inventory_id``; broken chains drop out.

    Payments and rentals, the largest tables, are each shuffled and sorted once, for the join and to find their
    copies. Copies of a payment name the same rental.
    """
    keep = dict.fromkeys(["payment_id", "rental_id", *cols])
    paid = dedupe_in_join_order(payment.where(F.col("rental_id").isNotNull()).select(*keep), "rental_id", "payment_id")
    rented = dedupe_in_join_order(rental.select("rental_id", "inventory_id"), "rental_id", "rental_id")
    return paid.join(rented, "rental_id")


def revenue_by_inventory(pay_inv: DataFrame, *group: str) -> DataFrame:
    """Sum ``amount`` per inventory copy (and ``group``) before the join to inventory.

    A copy is rented many times, so this partial sum shrinks the rows the next join shuffles.
    """
    return pay_inv.groupBy("inventory_id", *group).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )


def money(c) -> F.Column:
    """An exact money total in the reports' result type."""
    return c.cast("decimal(28,2)")


def job_dir(spark, name: str, out: str | None) -> str:
    """The output folder of one run of job ``name``: ``out`` when given, else a fresh folder
    under the session's shared checkpoint folder."""
    from marquee.session import new_run_dir

    return out or new_run_dir(spark, name)
