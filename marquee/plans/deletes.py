"""Delete jobs: inactive renters, cascading renter deletes, store deletes that blank references,
category deletes refused while in use, and removal of one renter's payments with their rentals.

Every job decides what to delete on the starting state, writes the changed tables to a new folder
and returns the deleted rows or per-table counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import ts_literal
from marquee.operators.cascade import cascade_delete, restrict_blockers, set_null_on_delete
from marquee.operators.changes import delete_keys, delete_where
from marquee.plans.common import job_dir
from marquee.sources.schemas import table_specs
from marquee.sources.tables import read_table, table_path, write_table

DELETE_INACTIVE_RENTERS_SQL = """
SELECT customer_id, active FROM renter c
WHERE active = false
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = c.customer_id
                  AND r.rental_date >= TIMESTAMP '2019-01-01 00:00:00')
"""


def delete_inactive_renters(spark: SparkSession, root: str, cutoff="2019-01-01 00:00:00",
                            out: str | None = None) -> DataFrame:
    """Delete renters marked inactive with no rental on or after ``cutoff``; NULL active stays.

    Writes the new renter table and returns the deleted rows (customer_id, active).
    """
    renter = read_table(spark, root, "renter")
    recent = (read_table(spark, root, "rental").where(F.col("rental_date") >= ts_literal(cutoff))
              .select(F.col("customer_id").alias("_rc")).distinct().withColumn("_recent", F.lit(True)))
    tagged = renter.join(recent, renter["customer_id"] == recent["_rc"], "left")
    change = delete_where(tagged, (F.col("active") == F.lit(False)) & F.col("_recent").isNull())
    folder = job_dir(spark, "delete_inactive_renters", out)
    write_table(change.table.select(*renter.columns), table_path(folder, "renter"))
    return change.affected.select("customer_id", "active")


DELETE_CASCADE_SQL = """
WITH dr AS (SELECT customer_id FROM renter WHERE store_id = 12),
     drent AS (SELECT rental_id FROM rental WHERE customer_id IN (SELECT customer_id FROM dr)),
     pg AS (SELECT count(*) AS n FROM payment
            WHERE customer_id IN (SELECT customer_id FROM dr)
               OR rental_id IN (SELECT rental_id FROM drent))
SELECT 'renter' AS table_name, (SELECT count(*) FROM renter WHERE store_id = 12) AS rows_deleted,
       (SELECT count(*) FROM renter WHERE store_id IS DISTINCT FROM 12) AS rows_left
UNION ALL
SELECT 'rental', (SELECT count(*) FROM rental WHERE customer_id IN (SELECT customer_id FROM dr)),
       (SELECT count(*) FROM rental WHERE customer_id NOT IN (SELECT customer_id FROM dr))
UNION ALL
SELECT 'payment', (SELECT n FROM pg), (SELECT count(*) FROM payment) - (SELECT n FROM pg)
"""


def delete_cascade(spark: SparkSession, root: str, store_id: int = 12,
                   out: str | None = None) -> DataFrame:
    """Delete the renters of ``store_id`` and, through cascading references, their rentals and
    the payments naming a deleted renter or rental. Writes each changed table; returns per table
    rows_deleted and rows_left."""
    names = ("renter", "rental", "payment")
    tables = {n: read_table(spark, root, n) for n in names}
    changes = cascade_delete(tables, table_specs(), "renter", F.col("store_id") == F.lit(store_id))
    folder = job_dir(spark, "delete_cascade", out)
    rows = []
    for name in names:
        before = tables[name].count()
        stored = write_table(changes[name].table, table_path(folder, name))
        left = stored.count()
        rows.append((name, before - left, left))
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_left bigint")


def delete_set_null(spark: SparkSession, root: str, store_ids: Sequence[int] | None = None,
                    out: str | None = None) -> DataFrame:
    """Delete stores (default: the highest store_id) and keep their renters with store_id NULL.

    Writes the new store and renter tables; returns the new renter table (customer_id, store_id).
    """
    store = read_table(spark, root, "store")
    if store_ids is None:
        doomed = store.agg(F.max("store_id").alias("store_id")).where(F.col("store_id").isNotNull())
    else:
        doomed = store.where(F.col("store_id").isin(*store_ids)).select("store_id")
    change = delete_keys(store, doomed, "store_id")
    renter = set_null_on_delete(read_table(spark, root, "renter"), "store_id", doomed, "store_id")
    folder = job_dir(spark, "delete_set_null", out)
    write_table(change.table, table_path(folder, "store"))
    stored = write_table(renter, table_path(folder, "renter"))
    return stored.select("customer_id", "store_id")


def delete_restrict(spark: SparkSession, root: str, names: Sequence[str] = ("animation",),
                    out: str | None = None) -> DataFrame:
    """Delete categories by name (ignoring case) unless a film still uses one.

    When blocked, nothing is written and the blocking links (film_id, category_id) are returned;
    otherwise the new category table is written and the result is empty.
    """
    category = read_table(spark, root, "category")
    doomed = category.where(F.lower("name").isin(*[n.lower() for n in names])).select("category_id")
    links = read_table(spark, root, "film_category")
    blocking = restrict_blockers(links, "category_id", doomed, "category_id").select(
        "film_id", "category_id")
    if blocking.limit(1).count() > 0:
        return blocking
    folder = job_dir(spark, "delete_restrict", out)
    write_table(delete_keys(category, doomed, "category_id").table, table_path(folder, "category"))
    return blocking


def remove_test_rentals(spark: SparkSession, rental: DataFrame, payment: DataFrame, rented_at="2017-03-15 10:00:00",
                        paid_at="2017-03-15 10:05:00", out: str | None = None) -> DataFrame:
    """Delete all rentals made at the moment ``rented_at`` and the payments made for them at ``paid_at``.

    Both sets are decided on the given tables; payments of other times stay, even if their rental goes.
    Writes the new payment and rental tables; returns payments_deleted and rentals_deleted.
    """
    trial = F.col("rental_date") == ts_literal(rented_at)
    ids = rental.where(trial).select(F.col("rental_id").alias("_trial")).distinct()
    made = payment.join(ids, F.col("rental_id") == F.col("_trial"), "left")
    kept = delete_where(made, F.col("_trial").isNotNull() & (F.col("payment_date") == ts_literal(paid_at))).table
    folder = job_dir(spark, "remove_test_rentals", out)
    new_pay = write_table(kept.drop("_trial"), table_path(folder, "payment"))
    new_rent = write_table(delete_where(rental, trial).table, table_path(folder, "rental"))
    counts = [(payment.count() - new_pay.count(), rental.count() - new_rent.count())]
    return spark.createDataFrame(counts, "payments_deleted bigint, rentals_deleted bigint")
