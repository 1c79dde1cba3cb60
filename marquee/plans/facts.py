"""Rental facts and what can be read off the sequence of a copy's or a renter's rentals.

``build_rental_facts`` joins rentals, payments, copies and films once, for the reports that need them
together. The other jobs say when stores are busiest, how demand moves, how long copies stand unused, and
which rental a stray payment may belong to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import add_days, fractional_days_between, month_start, whole_days_between
from marquee.operators.relational import latest_match, rows_at_max
from marquee.plans.common import job_dir, money, payments_to_inventory, unique_payments, unique_rentals
from marquee.sources.tables import read_table, table_path, write_table

BUILD_RENTAL_FACTS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date, inventory_id, return_date FROM rental),
     p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid
           FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) x GROUP BY rental_id),
     f AS (SELECT r.*, i.film_id, i.store_id, r.rental_date + to_days(CAST(film.rental_duration AS INTEGER)) AS due_at
           FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film ON film.film_id = i.film_id)
SELECT f.rental_id, customer_id, rental_date, film_id, store_id, due_at,
       CAST(greatest(floor((epoch_us(return_date) - epoch_us(due_at)) / 86400000000), 0)
            + CASE WHEN return_date IS NULL OR due_at IS NULL THEN NULL ELSE 0 END AS INTEGER) AS days_late,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid
FROM f LEFT JOIN p ON p.rental_id = f.rental_id
"""


def store_by_rental(spark: SparkSession, table: DataFrame, folder: str, name: str,
                    buckets: int | None = None) -> DataFrame:
    """Store a table that has a rental_id in buckets of it, sorted, and return the stored table.

    Tables with the same number of ``buckets`` (default: one per shuffle partition) join and group by
    rental_id without a shuffle, as often as they are used.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = f"marquee_{name}_{uuid.uuid4().hex[:12]}"
    table.write.bucketBy(n, "rental_id").sortBy("rental_id").option("path", table_path(folder, name)).saveAsTable(known)
    return spark.table(known)


def rental_facts(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """One row per rental with its film, store, due time, days late and payments."""
    paid = (
        payment.where(F.col("rental_id").isNotNull()).dropDuplicates(["rental_id", "payment_id"])
        .groupBy("rental_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid")))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(
        film.select("film_id", "rental_duration"), "film_id", "left")
    facts = unique_rentals(rental, "customer_id", "rental_date", "inventory_id", "return_date").join(
        paid, "rental_id", "left").join(copies, "inventory_id", "left")
    late = whole_days_between("due_at", "return_date")
    return facts.withColumn("due_at", add_days("rental_date", "rental_duration")).select(
        "rental_id", "customer_id", "rental_date", "film_id", "store_id", "due_at",
        F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("days_late"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        money(F.coalesce("paid", F.lit(0))).alias("paid"))


def build_rental_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return the fact table of all rentals.

    Rentals and payments are stored in buckets of rental_id beside it, for later jobs to join.
    """
    folder = job_dir(spark, "build_rental_facts", out)
    stored = [store_by_rental(spark, read_table(spark, root, n), folder, n) for n in ("rental", "payment")]
    facts = rental_facts(*stored, read_table(spark, root, "inventory"), read_table(spark, root, "film"))
    return write_table(facts, table_path(folder, "rental_facts"))


STORE_PEAK_DAYS_SQL = """
WITH d AS (SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(DISTINCT r.rental_id) AS rentals
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT store_id, CAST(year(day) AS INTEGER) AS year, day, rentals FROM (
  SELECT *, rank() OVER (PARTITION BY store_id, year(day) ORDER BY rentals DESC) AS place FROM d) x WHERE place = 1
"""


def store_peak_days(spark: SparkSession, root: str) -> DataFrame:
    """The days with most rentals of each store and year; all tied days appear."""
    per_copy = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date").groupBy(
        "inventory_id", F.to_date("rental_date").alias("day")).agg(F.count("*").alias("rentals"))
    daily = per_copy.join(read_table(spark, root, "inventory").select("inventory_id", "store_id"), "inventory_id").groupBy(
        "store_id", F.year("day").alias("year"), "day").agg(F.sum("rentals").alias("rentals"))
    return rows_at_max(daily, ["store_id", "year"], "rentals")


STAFF_STORE_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, staff_id, amount, payment_date FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT s.store_id AS staff_store_id, i.store_id AS copy_store_id,
       CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS amount
FROM p JOIN r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
       JOIN staff s ON s.staff_id = p.staff_id
WHERE s.store_id <> i.store_id GROUP BY 1, 2, 3
"""


def staff_store_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken by staff of another store than the rented copy's, per pair of stores and month."""
    paid = payments_to_inventory(read_table(spark, root, "payment"), read_table(spark, root, "rental"),
                                 "staff_id", "amount", "payment_date").select(
        "inventory_id", "staff_id", "amount", month_start("payment_date").alias("month"))
    copies = read_table(spark, root, "inventory").select("inventory_id", F.col("store_id").alias("copy_store_id"))
    staff = read_table(spark, root, "staff").select("staff_id", F.col("store_id").alias("staff_store_id"))
    apart = paid.join(copies, "inventory_id").join(staff, "staff_id").where("staff_store_id != copy_store_id")
    return apart.groupBy("staff_store_id", "copy_store_id", "month").agg(
        F.count("*").alias("payments"), money(F.sum("amount")).alias("amount"))


FILM_DEMAND_BY_CATEGORY_MONTH_SQL = """
WITH m AS (SELECT c.category_id, c.name AS category, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
                  count(DISTINCT r.rental_id) AS rentals
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
                JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
           GROUP BY 1, 2, 3)
SELECT m.*, CASE WHEN m.month > (SELECT min(f.month) FROM m f WHERE f.category_id = m.category_id)
                 THEN m.rentals - coalesce(b.rentals, 0) END AS change
FROM m LEFT JOIN m b ON b.category_id = m.category_id AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def film_demand_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per film category and month, and the change from the calendar month before."""
    per_copy = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date").groupBy(
        "inventory_id", month_start("rental_date").alias("month")).agg(F.count("*").alias("rentals"))
    per_film = per_copy.join(read_table(spark, root, "inventory").select("inventory_id", "film_id"), "inventory_id").groupBy(
        "film_id", "month").agg(F.sum("rentals").alias("rentals"))
    links = read_table(spark, root, "film_category").select("film_id", "category_id").distinct()
    names = read_table(spark, root, "category").select("category_id", F.col("name").alias("category"))
    monthly = per_film.join(links, "film_id").groupBy("category_id", "month").agg(F.sum("rentals").alias("rentals"))
    by_month = Window.partitionBy("category_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.when(follows, F.lag("rentals").over(by_month)).when(follows.isNotNull(), 0)
    return monthly.withColumn("change", F.col("rentals") - before).join(names, "category_id").select(
        "category_id", "category", "month", "rentals", "change")


COPY_IDLE_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT r.rental_id, r.inventory_id, i.store_id, i.film_id, r.rental_date, r.return_date
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
           WHERE r.return_date IS NULL OR r.return_date >= r.rental_date),
     held AS (SELECT inventory_id, rental_date, coalesce(return_date, (SELECT min(n.rental_date) FROM r n
                     WHERE n.inventory_id = r.inventory_id AND n.rental_date > r.rental_date)) AS until FROM r),
     starts AS (SELECT DISTINCT inventory_id, store_id, film_id, rental_date FROM r)
SELECT s.inventory_id, s.store_id, s.film_id, max(h.until) AS idle_from, s.rental_date AS idle_until,
       (epoch_us(s.rental_date) - epoch_us(max(h.until))) / 86400000000.0::DOUBLE AS idle_days
FROM starts s JOIN held h ON h.inventory_id = s.inventory_id AND h.rental_date < s.rental_date
GROUP BY s.inventory_id, s.store_id, s.film_id, s.rental_date HAVING max(h.until) < s.rental_date
"""


def copy_idle_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period between two rentals of a copy in which nobody had it.

    A rental without a return lasts until the copy's next rental. Rentals returned before they began
    are left out.
    """
    rentals = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date", "return_date")
    starts = rentals.where(F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True))).groupBy(
        "inventory_id", "rental_date").agg(F.max("return_date").alias("back"), F.bool_or(F.isnull("return_date")).alias("open"))
    order = Window.partitionBy("inventory_id").orderBy("rental_date")
    free = starts.select(
        "inventory_id", F.col("rental_date").alias("idle_until"), F.lag("open").over(order).alias("open"),
        F.max("back").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("idle_from"))
    copies = read_table(spark, root, "inventory").select("inventory_id", "store_id", "film_id")
    return free.where("NOT open AND idle_from < idle_until").join(copies, "inventory_id").select(
        "inventory_id", "store_id", "film_id", "idle_from", "idle_until",
        fractional_days_between("idle_from", "idle_until").alias("idle_days"))


RECONCILE_UNLINKED_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, payment_date, rental_id FROM payment),
     r AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental),
     stray AS (SELECT * FROM p WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM r)),
     unpaid AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.rental_id = r.rental_id)),
     best AS (SELECT s.payment_id, max({'at': u.rental_date, 'id': u.rental_id}) AS found
              FROM stray s JOIN unpaid u ON u.customer_id = s.customer_id AND u.rental_date <= s.payment_date GROUP BY 1)
SELECT s.payment_id, s.customer_id, s.payment_date, found.id AS rental_id, found.at AS rental_date
FROM stray s LEFT JOIN best b ON b.payment_id = s.payment_id
"""


def reconcile_unlinked_payments(spark: SparkSession, root: str) -> DataFrame:
    """For each payment without a known rental, the renter's latest unpaid rental up to that time."""
    payments = unique_payments(read_table(spark, root, "payment"), "customer_id", "payment_date", "rental_id")
    rentals = unique_rentals(read_table(spark, root, "rental"), "customer_id", "rental_date")
    named = payments.where(F.col("rental_id").isNotNull())
    stray = payments.where(F.col("rental_id").isNull()).unionByName(
        named.join(rentals.select("rental_id"), "rental_id", "left_anti")).drop("rental_id")
    unpaid = rentals.join(named.select("rental_id"), "rental_id", "left_anti")
    matched = latest_match(stray, unpaid, "customer_id", "payment_date", ["rental_date", "rental_id"],
                           month_start)
    return matched.select("payment_id", "customer_id", "payment_date", "rental_id", "rental_date")


STORE_COPIES_OUT_DAILY_SQL = """
WITH r AS (SELECT DISTINCT r.rental_id, r.inventory_id, i.store_id, r.rental_date, r.return_date
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
           WHERE r.return_date IS NULL OR r.return_date >= r.rental_date),
     held AS (SELECT *, coalesce(return_date, (SELECT min(n.rental_date) FROM r n WHERE n.inventory_id = r.inventory_id
                     AND n.rental_date > r.rental_date), TIMESTAMP '9999-01-01') AS until FROM r),
     days AS (SELECT store_id, CAST(unnest(generate_series(min(CAST(rental_date AS DATE)), max(CAST(rental_date AS DATE)),
                     INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY store_id),
     away AS (SELECT d.store_id, d.day, count(DISTINCT h.inventory_id) AS copies_out FROM days d JOIN held h
              ON h.store_id = d.store_id AND h.rental_date < d.day + INTERVAL 1 DAY AND h.until >= d.day + INTERVAL 1 DAY
              GROUP BY 1, 2)
SELECT d.store_id, d.day, (SELECT count(*) FROM inventory i WHERE i.store_id = d.store_id) AS copies_held,
       coalesce(a.copies_out, 0) AS copies_out
FROM days d LEFT JOIN away a ON a.store_id = d.store_id AND a.day = d.day
"""


def store_copies_out_daily(spark: SparkSession, root: str) -> DataFrame:
    """Copies that each store holds and has out with renters at the end of every day.

    A rental covers the midnights from its start up to its return, one without a return up to the copy's next
    rental. Of each rental only the days count that no earlier rental of the copy covers; they are added up
    as one copy leaving and one coming back, so that no rental is spread out into days.
    """
    rentals = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date", "return_date")
    copies = read_table(spark, root, "inventory").select("inventory_id", "store_id")
    starts = rentals.where(F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True))).groupBy(
        "inventory_id", "rental_date").agg(F.max("return_date").alias("back"), F.bool_or(F.isnull("return_date")).alias("open"))
    order = Window.partitionBy("inventory_id").orderBy("rental_date")
    following = F.coalesce(F.lead("rental_date").over(order), F.lit("9999-01-01").cast("timestamp_ntz"))
    spans = starts.select(
        "inventory_id", "rental_date", F.to_date("rental_date").alias("day"),
        F.to_date(F.greatest("back", F.when(F.col("open"), following))).alias("until"))
    covered = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("leaves", F.greatest("day", covered)).join(copies, "inventory_id")
    moves = F.when(F.col("leaves") < F.col("until"), F.array(
        F.struct(F.col("leaves").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    moved = spans.select("store_id", F.explode(moves).alias("move")).groupBy("store_id", "move.day").agg(F.sum("move.n").alias("n"))
    held = copies.groupBy("store_id").agg(F.count("*").alias("copies_held"))
    days = spans.groupBy("store_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).join(held, "store_id").select(
        "store_id", "copies_held", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day")
    return days.join(moved, ["store_id", "day"], "left").select(
        "store_id", "day", "copies_held", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("copies_out"))


def store_facts_by_month(facts: DataFrame, path: str) -> DataFrame:
    """Write rental facts into one folder per month of rental; returns these as rows (``month``, ``path``)."""
    by_month = facts.withColumn("month", month_start("rental_date"))
    by_month.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    months = facts.sparkSession.read.parquet(path).select(F.col("month").cast("date").alias("month")).distinct()
    return months.withColumn("path", F.concat(F.lit(f"{path}/month="), F.col("month").cast("string")))


def read_facts(spark: SparkSession, months: DataFrame, schema: T.StructType) -> DataFrame:
    """The rental facts stored in the folders that ``months`` lists."""
    paths = [m["path"] for m in months.collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def refresh_rental_facts(spark: SparkSession, root: str, months: DataFrame, out: str | None = None) -> DataFrame:
    """Bring stored facts up to date with the tables in ``root``, writing only months that differ.

    ``months`` lists the stored folders as ``store_facts_by_month`` returns them. The new list, in which the
    folders of all other months stay, is written to ``fact_months`` in the output folder. Returns the facts
    of each month and how many of them are new or have changed.
    """
    folder = job_dir(spark, "refresh_rental_facts", out)
    tables = [read_table(spark, root, n) for n in ("rental", "payment", "inventory", "film")]
    fresh = rental_facts(*tables)
    old = read_facts(spark, months, fresh.schema)
    by_month = lambda facts, name: facts.select(
        "rental_id", month_start("rental_date").alias("month"), F.struct(*fresh.columns).alias(name))
    both = by_month(fresh, "now").join(by_month(old, "before"), ["rental_id", "month"], "full")
    new, gone = F.isnull("before"), F.isnull("now")
    counts = write_table(both.groupBy("month").agg(
        F.count_if(~gone).alias("facts"), F.count_if(new).alias("added"),
        F.count_if(~new & ~gone & (F.col("now") != F.col("before"))).alias("changed"), F.count_if(gone).alias("gone"),
    ), table_path(folder, "month_counts"))
    touched = [r["month"] for r in counts.where("added + changed + gone > 0").collect()]
    kept = months.where(~F.col("month").isin(touched))
    if touched:
        rentals = tables[0].where(
            (F.col("rental_date") >= F.lit(min(touched)).cast("timestamp_ntz")) & month_start("rental_date").isin(touched))
        kept = kept.unionByName(store_facts_by_month(rental_facts(rentals, *tables[1:]), table_path(folder, "rental_facts")))
    write_table(kept, table_path(folder, "fact_months"))
    return counts.where("facts > 0").select("month", "facts", "added", "changed")
