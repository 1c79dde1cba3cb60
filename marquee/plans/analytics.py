"""Renter, film, store and staff analytics over the rental tables.

Each job is a function ``(spark, root, **params) -> DataFrame``; the ``*_SQL`` constant beside it
states the same result in SQL over views named after the tables (DuckDB dialect, default
parameters), which the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    add_days,
    fractional_days_between,
    full_name,
    hours_between,
    month_start,
    normalized_rating,
    ts_literal,
    whole_days_between,
    year_bounds,
)
from marquee.operators.relational import max_step, pairs_in_list, pick_per_key
from marquee.plans.common import (
    DEFAULT_AS_OF,
    money,
    payments_to_inventory,
    unique_payments,
    unique_rentals,
)
from marquee.sources.tables import read_table

# --------------------------------------------------------------------------------------------
# Rentals and renters
# --------------------------------------------------------------------------------------------

OVERDUE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date FROM rental
           WHERE return_date IS NULL),
     d AS (SELECT r.rental_id, r.customer_id, f.film_id,
                  r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due_at
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
                  JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, due_at,
       CAST(floor((epoch_us(TIMESTAMP '2021-01-01 00:00:00') - epoch_us(due_at)) / 86400000000.0)
            AS INTEGER) AS days_overdue
FROM d WHERE due_at < TIMESTAMP '2021-01-01 00:00:00'
"""


def overdue_rentals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unreturned rentals whose due time (rental date + the film's rental duration in days) is
    before ``as_of``, with whole days overdue."""
    as_of_ts = ts_literal(as_of)
    open_rentals = unique_rentals(
        read_table(spark, root, "rental").where(F.col("return_date").isNull()),
        "customer_id", "inventory_id", "rental_date")
    # copies meet their film first, so the rental stream is shuffled once, on inventory_id
    copies = read_table(spark, root, "inventory").select("inventory_id", "film_id").join(
        read_table(spark, root, "film").select("film_id", "rental_duration"), "film_id")
    due = (
        open_rentals.join(copies, "inventory_id")
        .withColumn("due_at", add_days("rental_date", "rental_duration"))
        .where(F.col("due_at") < as_of_ts)
    )
    return due.select("rental_id", "customer_id", "film_id", "due_at",
                      whole_days_between("due_at", as_of_ts).alias("days_overdue"))


RENTER_LIFETIME_VALUE_SQL = """
WITH r AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals,
                  min(rental_date) AS first_rental, max(rental_date) AS last_rental
           FROM rental GROUP BY customer_id),
     p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS total_paid
           FROM (SELECT DISTINCT payment_id, customer_id, amount FROM payment) GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(r.rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.total_paid, 0) AS DECIMAL(28,2)) AS total_paid,
       r.first_rental, r.last_rental
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id
              LEFT JOIN p ON p.customer_id = c.customer_id
"""


def renter_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per renter: distinct rentals and payments, total paid, first and last rental time.

    Copies are collapsed on their own ids first (an even shuffle), then counted per renter with
    map-side partial aggregation, so a renter owning a large share of rows is summed on every
    mapper rather than in one task.
    """
    rentals = unique_rentals(read_table(spark, root, "rental"), "customer_id", "rental_date")
    r = rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"))
    payments = unique_payments(read_table(spark, root, "payment"), "customer_id", "amount")
    p = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid"))
    renter = read_table(spark, root, "renter").select("customer_id")
    return (
        renter.join(r, "customer_id", "left").join(p, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            money(F.coalesce("total_paid", F.lit(0))).alias("total_paid"),
            "first_rental", "last_rental")
    )


LONGEST_RENTAL_GAP_SQL = """
WITH d AS (SELECT DISTINCT customer_id, rental_date FROM rental),
     g AS (SELECT customer_id,
                  (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER (PARTITION BY customer_id
                      ORDER BY rental_date))) / 86400000000.0 AS gap
           FROM d),
     c AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals FROM rental GROUP BY customer_id)
SELECT c.customer_id, CAST(c.rentals AS BIGINT) AS rentals,
       CAST(coalesce(max(g.gap), 0) AS DOUBLE) AS gap_days
FROM c JOIN g ON g.customer_id = c.customer_id
GROUP BY c.customer_id, c.rentals
"""


def longest_rental_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per renter in rental: distinct rentals and the longest time, in fractional days, between
    neighbouring distinct rental times (0 for one distinct time).

    Neighbours are found within (renter, day) and the day summaries are stitched per renter, so a
    renter with a large share of all rentals is spread across many tasks.
    """
    rental = read_table(spark, root, "rental").select("customer_id", "rental_id", "rental_date")
    gaps = max_step(rental, "customer_id", "rental_date", step=fractional_days_between,
                    bucket=F.to_date("rental_date"), out="gap_days")
    counts = unique_rentals(rental, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    return counts.join(gaps, "customer_id").select(
        "customer_id", "rentals", F.col("gap_days").cast("double"))


LATEST_PAYMENT_PER_RENTER_SQL = """
SELECT customer_id, payment_id, payment_date, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY payment_date DESC, payment_id DESC) AS rn
  FROM payment) WHERE rn = 1
"""


def latest_payment_per_renter(spark: SparkSession, root: str) -> DataFrame:
    """Each renter's most recent payment; the higher payment id wins a tie on the date."""
    payment = read_table(spark, root, "payment")
    picked = pick_per_key(payment, "customer_id", ["payment_date", "payment_id"], ["amount"])
    return picked.select("customer_id", "payment_id", "payment_date", "amount")


FIRST_RENTAL_PER_RENTER_SQL = """
SELECT r.customer_id, r.rental_id, r.rental_date, i.film_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS rn
  FROM rental) r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.rn = 1
"""


def first_rental_per_renter(spark: SparkSession, root: str) -> DataFrame:
    """Each renter's first rental (lowest rental id on a tie) and its film, NULL if unknown."""
    rental = read_table(spark, root, "rental")
    first = pick_per_key(rental, "customer_id", ["rental_date", "rental_id"], ["inventory_id"],
                         latest=False)
    inventory = read_table(spark, root, "inventory").select("inventory_id", "film_id")
    return first.join(inventory, "inventory_id", "left").select(
        "customer_id", "rental_id", "rental_date", "film_id")


RENTER_RECENCY_SQL = """
WITH r AS (SELECT customer_id, max(rental_date) AS last_rental FROM rental GROUP BY customer_id)
SELECT c.customer_id, r.last_rental,
       CAST(floor((epoch_us(TIMESTAMP '2021-01-01 00:00:00') - epoch_us(r.last_rental))
                  / 86400000000.0) AS INTEGER) AS days_since,
       (r.last_rental IS NULL OR floor((epoch_us(TIMESTAMP '2021-01-01 00:00:00')
             - epoch_us(r.last_rental)) / 86400000000.0) > 365) AS lapsed
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id
"""


def renter_recency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   lapse_days: int = 365) -> DataFrame:
    """Days since each renter's last rental and whether the renter has lapsed (never rented, or
    more than ``lapse_days`` days ago)."""
    as_of_ts = ts_literal(as_of)
    last = read_table(spark, root, "rental").groupBy("customer_id").agg(
        F.max("rental_date").alias("last_rental"))
    renter = read_table(spark, root, "renter").select("customer_id")
    out = renter.join(last, "customer_id", "left").withColumn(
        "days_since", whole_days_between("last_rental", as_of_ts))
    return out.select(
        "customer_id", "last_rental", "days_since",
        (F.col("last_rental").isNull() | (F.col("days_since") > lapse_days)).alias("lapsed"))


RENTERS_SHARING_EMAIL_SQL = """
WITH e AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM renter WHERE email IS NOT NULL)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.email
FROM e a JOIN e b ON a.email = b.email AND a.customer_id < b.customer_id
"""


def renters_sharing_email(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct renters whose emails match after trimming blanks and lower-casing.

    The result is, by definition, every pair within an email; the self-join is keyed on the
    normalised email, so only renters sharing a mailbox meet.
    """
    renter = read_table(spark, root, "renter").where(F.col("email").isNotNull()).select(
        "customer_id", F.lower(F.trim("email")).alias("email"))
    a = renter.alias("a")
    b = renter.alias("b")
    return a.join(b, (F.col("a.email") == F.col("b.email"))
                  & (F.col("a.customer_id") < F.col("b.customer_id"))).select(
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
        F.col("a.email").alias("email"))


UNPAID_RENTALS_SQL = """
SELECT DISTINCT r.rental_id, r.customer_id, r.rental_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def unpaid_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rentals that no payment refers to."""
    rentals = unique_rentals(read_table(spark, root, "rental"), "customer_id", "rental_date")
    paid = read_table(spark, root, "payment").where(F.col("rental_id").isNotNull()).select("rental_id")
    return rentals.join(paid, "rental_id", "left_anti").select("rental_id", "customer_id",
                                                              "rental_date")


PAYMENT_RENTAL_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, customer_id FROM payment WHERE rental_id IS NOT NULL),
     r AS (SELECT DISTINCT rental_id, customer_id FROM rental)
SELECT p.payment_id, p.rental_id, p.customer_id AS payment_customer_id,
       r.customer_id AS rental_customer_id
FROM p JOIN r ON r.rental_id = p.rental_id WHERE p.customer_id <> r.customer_id
"""


def payment_rental_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose renter differs from the renter of the rental they pay for."""
    pay = unique_payments(read_table(spark, root, "payment").where(F.col("rental_id").isNotNull()),
                          "rental_id", "customer_id")
    ren = unique_rentals(read_table(spark, root, "rental"), "customer_id")
    joined = pay.join(ren.withColumnRenamed("customer_id", "rental_customer_id"), "rental_id")
    return joined.where(F.col("customer_id") != F.col("rental_customer_id")).select(
        "payment_id", "rental_id", F.col("customer_id").alias("payment_customer_id"),
        "rental_customer_id")


# --------------------------------------------------------------------------------------------
# Films
# --------------------------------------------------------------------------------------------

FILM_UTILIZATION_SQL = """
WITH c AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id),
     r AS (SELECT i.film_id, count(DISTINCT r.rental_id) AS rentals
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id)
SELECT f.film_id, CAST(coalesce(c.copies, 0) AS BIGINT) AS copies,
       CAST(coalesce(r.rentals, 0) AS BIGINT) AS rentals,
       CASE WHEN coalesce(c.copies, 0) = 0 THEN NULL
            ELSE CAST(coalesce(r.rentals, 0) AS DOUBLE) / c.copies END AS per_copy
FROM film f LEFT JOIN c ON c.film_id = f.film_id LEFT JOIN r ON r.film_id = f.film_id
"""


def film_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per film: copies held, distinct rentals of those copies, and rentals per copy.

    Rentals are counted per copy, attached to every inventory row, and both measures come from
    one aggregate per film, so inventory is read once.
    """
    rentals = unique_rentals(read_table(spark, root, "rental"), "inventory_id")
    per_copy = rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    copies = read_table(spark, root, "inventory").select("inventory_id", "film_id").join(
        per_copy, "inventory_id", "left")
    per_film = copies.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(F.coalesce("n", F.lit(0))).alias("rentals"))
    film = read_table(spark, root, "film").select("film_id")
    out = film.join(per_film, "film_id", "left").select(
        "film_id",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"))
    return out.withColumn(
        "per_copy",
        F.when(F.col("copies") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("rentals").cast("double") / F.col("copies").cast("double")))


FILMS_NEVER_RENTED_SQL = """
WITH c AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id)
SELECT f.film_id, f.title, CAST(coalesce(c.copies, 0) AS BIGINT) AS copies
FROM film f LEFT JOIN c ON c.film_id = f.film_id
WHERE NOT EXISTS (SELECT 1 FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
                  WHERE i.film_id = f.film_id)
"""


def films_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Films with no rental of any copy, including films with no copy (copies = 0).

    Each copy is flagged as rented or not, and one aggregate per film gives both its copies and
    whether any was rented.
    """
    rented = (read_table(spark, root, "rental").select("inventory_id").distinct()
              .withColumn("_rented", F.lit(1)))
    copies = read_table(spark, root, "inventory").select("inventory_id", "film_id").join(
        rented, "inventory_id", "left")
    per_film = copies.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.coalesce("_rented", F.lit(0))).alias("_any"))
    film = read_table(spark, root, "film").select("film_id", "title")
    return (
        film.join(per_film, "film_id", "left")
        .where(F.coalesce(F.col("_any"), F.lit(0)) == 0)
        .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
    )


FILMS_MATCHING_PAIRS_SQL = """
SELECT film_id, rating, rental_duration FROM film
WHERE (rating = 'PG' AND rental_duration = 7) OR (rating = 'R' AND rental_duration = 14)
   OR (rating = 'NC-17' AND rental_duration = 21)
"""

DEFAULT_RATING_DURATION_PAIRS = (("PG", 7), ("R", 14), ("NC-17", 21))


def films_matching_pairs(spark: SparkSession, root: str,
                         pairs=DEFAULT_RATING_DURATION_PAIRS) -> DataFrame:
    """Films whose (rating, rental_duration) equals one of ``pairs`` exactly (case counts)."""
    film = read_table(spark, root, "film").select("film_id", "rating", "rental_duration")
    return pairs_in_list(film, ["rating", "rental_duration"], pairs)


RATING_MIX_BY_STORE_SQL = """
SELECT i.store_id,
       CASE WHEN upper(trim(f.rating, ' ')) IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
            THEN upper(trim(f.rating, ' ')) ELSE 'UNKNOWN' END AS rating_norm,
       count(*) AS copies
FROM inventory i JOIN film f ON f.film_id = i.film_id
GROUP BY 1, 2
"""


def rating_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Copies per store and normalised rating (trimmed, upper-cased, else 'UNKNOWN').

    Copies are first counted per (film, store), so a film with very many copies is one row per
    store before it meets the film table.
    """
    per_film = read_table(spark, root, "inventory").groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"))
    film = read_table(spark, root, "film").select("film_id",
                                                  normalized_rating("rating").alias("rating_norm"))
    return per_film.join(film, "film_id").groupBy("store_id", "rating_norm").agg(
        F.sum("n").cast("bigint").alias("copies"))


ACTOR_COAPPEARANCE_PAIRS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def actor_coappearance_pairs(spark: SparkSession, root: str, min_films: int = 3) -> DataFrame:
    """Pairs of actors sharing at least ``min_films`` distinct films (actor_a < actor_b).

    The pairs come from a self-join of the deduplicated links on film_id, so only actors of the
    same film meet; the pair counts are partially aggregated before their shuffle.
    """
    links = read_table(spark, root, "film_actor").select("actor_id", "film_id").distinct()
    a = links.alias("a")
    b = links.alias("b")
    pairs = a.join(b, (F.col("a.film_id") == F.col("b.film_id"))
                   & (F.col("a.actor_id") < F.col("b.actor_id")))
    return (
        pairs.groupBy(F.col("a.actor_id").alias("actor_a"), F.col("b.actor_id").alias("actor_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_films)
    )


PEOPLE_DIRECTORY_SQL = """
SELECT 'staff' AS role, CAST(staff_id AS BIGINT) AS id, concat_ws(' ', first_name, last_name)
       AS display_name, email FROM staff
UNION ALL
SELECT 'renter', customer_id, concat_ws(' ', first_name, last_name), email FROM renter
"""


def people_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff and renters in one list with a role label and a display name."""
    staff = read_table(spark, root, "staff").select(
        F.lit("staff").alias("role"), F.col("staff_id").cast("bigint").alias("id"),
        full_name("first_name", "last_name").alias("display_name"), "email")
    renter = read_table(spark, root, "renter").select(
        F.lit("renter").alias("role"), F.col("customer_id").alias("id"),
        full_name("first_name", "last_name").alias("display_name"), "email")
    return staff.unionByName(renter)


# --------------------------------------------------------------------------------------------
# Revenue
# --------------------------------------------------------------------------------------------

MONTHLY_REVENUE_BY_STORE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment
           WHERE payment_date >= TIMESTAMP '2018-01-01 00:00:00'
             AND payment_date < TIMESTAMP '2019-01-01 00:00:00'),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     m AS (SELECT i.store_id, month(p.payment_date) AS m, sum(p.amount) AS revenue
           FROM p JOIN r ON r.rental_id = p.rental_id
                  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT s.store_id,
""" + ",\n".join(
    f"       CAST(coalesce(sum(m.revenue) FILTER (WHERE m.m = {i}), 0) AS DECIMAL(28,2)) AS m{i:02d}"
    for i in range(1, 13)
) + """
FROM store s LEFT JOIN m ON m.store_id = s.store_id GROUP BY s.store_id
"""


def monthly_revenue_by_store(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Revenue per store for each calendar month of ``year`` as columns m01..m12 (0.00 if none).

    Payments are summed per store and month on every mapper; the twelve columns are a conditional
    aggregate over those few sums, so the wide shape costs no extra pass.
    """
    lo, hi = year_bounds(year)
    payment = read_table(spark, root, "payment").where(
        (F.col("payment_date") >= lo) & (F.col("payment_date") < hi))
    pay_inv = payments_to_inventory(payment, read_table(spark, root, "rental"), "amount",
                                    "payment_date")
    inventory = read_table(spark, root, "inventory").select("inventory_id", "store_id")
    per_month = pay_inv.select("inventory_id", "amount", F.month("payment_date").alias("m")).join(
        inventory, "inventory_id").groupBy("store_id", "m").agg(F.sum("amount").alias("amount"))
    per_store = per_month.groupBy("store_id").agg(*[
        F.sum(F.when(F.col("m") == i, F.col("amount"))).alias(f"m{i:02d}") for i in range(1, 13)
    ])
    store = read_table(spark, root, "store").select("store_id")
    return store.join(per_store, "store_id", "left").select(
        "store_id", *[money(F.coalesce(F.col(f"m{i:02d}"), F.lit(0))).alias(f"m{i:02d}")
                      for i in range(1, 13)])


STAFF_MONTHLY_REVENUE_SQL = """
SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS payments
FROM (SELECT DISTINCT payment_id, staff_id, amount, payment_date FROM payment)
GROUP BY 1, 2
"""


def staff_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct payments per staff id and calendar month (unknown staff kept)."""
    pay = unique_payments(read_table(spark, root, "payment"), "staff_id", "amount", "payment_date")
    return pay.groupBy("staff_id", month_start("payment_date").alias("month")).agg(
        money(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payments"))


CATEGORY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     pf AS (SELECT p.payment_id, p.amount, year(p.payment_date) AS year, i.film_id
            FROM p JOIN r ON r.rental_id = p.rental_id
                   JOIN inventory i ON i.inventory_id = r.inventory_id),
     tot AS (SELECT year, sum(amount) AS total FROM pf
             WHERE film_id IN (SELECT film_id FROM film_category) GROUP BY year),
     cr AS (SELECT c.name AS category, pf.year, sum(pf.amount) AS revenue
            FROM pf JOIN film_category fc ON fc.film_id = pf.film_id
                    JOIN category c ON c.category_id = fc.category_id GROUP BY 1, 2)
SELECT cr.category, CAST(cr.year AS INTEGER) AS year, CAST(cr.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(cr.revenue AS DOUBLE) / CAST(tot.total AS DOUBLE) AS share
FROM cr JOIN tot ON tot.year = cr.year
"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and payment year, with the category's share of that year's revenue
    from payments reaching any category. A film in two categories credits each in full.

    Payments are summed per (film, year) before meeting the category links. One aggregate per (category, year) gives both the category's revenue and, through each
    film's lowest category, every film-year's amount exactly once for the year's total; the share
    is a window over that small result.
    """
    pay_inv = payments_to_inventory(read_table(spark, root, "payment"),
                                    read_table(spark, root, "rental"), "amount", "payment_date")
    inventory = read_table(spark, root, "inventory").select("inventory_id", "film_id")
    per_film = pay_inv.select("inventory_id", "amount", F.year("payment_date").alias("year")).join(
        inventory, "inventory_id").groupBy("film_id", "year").agg(F.sum("amount").alias("amount"))
    links = read_table(spark, root, "film_category").select("film_id", "category_id")
    first = F.row_number().over(Window.partitionBy("film_id").orderBy("category_id")) == 1
    flagged = links.withColumn("_first", first)
    per_cat = per_film.join(flagged, "film_id").groupBy("category_id", "year").agg(
        F.sum("amount").alias("revenue"),
        F.sum(F.when(F.col("_first"), F.col("amount")).otherwise(F.lit(0))).alias("_once"))
    category = read_table(spark, root, "category").select("category_id", F.col("name").alias("category"))
    by_name = per_cat.join(category, "category_id").groupBy("category", "year").agg(
        F.sum("revenue").alias("revenue"), F.sum("_once").alias("_once"))
    with_total = by_name.withColumn("_total", F.sum("_once").over(Window.partitionBy("year")))
    return with_total.select(
        "category", F.col("year").cast("int"), money(F.col("revenue")).alias("revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("_total").cast("double")).alias("share"))


STORE_RUNNING_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     d AS (SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, sum(p.amount) AS revenue
           FROM p JOIN r ON r.rental_id = p.rental_id
                  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT store_id, day, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running
FROM d
"""


def daily_store_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue and distinct payments per (store_id, day) over unique payments whose chain
    payment -> rental -> inventory resolves."""
    pay_inv = payments_to_inventory(payment, rental, "amount", "payment_date").select(
        "inventory_id", "amount", F.to_date("payment_date").alias("day"))
    return pay_inv.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy(
        "store_id", "day").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per store with its running total from the store's first day."""
    daily = daily_store_revenue(read_table(spark, root, "payment"),
                                read_table(spark, root, "rental"),
                                read_table(spark, root, "inventory"))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("store_id", "day", money(F.col("revenue")).alias("revenue"),
                        money(F.sum("revenue").over(w)).alias("running"))


# --------------------------------------------------------------------------------------------
# Approximate summaries
# --------------------------------------------------------------------------------------------


def _rentals_with_store(spark: SparkSession, root: str, rental: DataFrame) -> DataFrame:
    inventory = read_table(spark, root, "inventory").select("inventory_id", "store_id", "film_id")
    return rental.join(inventory, "inventory_id")


def approx_distinct_renters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renters per store and month (HyperLogLog++, relative std. dev. ``rsd``).

    The sketches merge map-side, so the estimate costs one shuffle of small sketches per group.
    """
    rental = read_table(spark, root, "rental").select("inventory_id", "customer_id", "rental_date")
    joined = _rentals_with_store(spark, root, rental)
    return joined.groupBy("store_id", month_start("rental_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("renters"))


def approx_rental_hours_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rental length in hours per store.

    Unreturned rentals, negative lengths and unknown inventory are left out; copies count once.
    The quantile sketch has rank error at most 1/``accuracy`` of the count.
    """
    rentals = unique_rentals(read_table(spark, root, "rental").where(F.col("return_date").isNotNull()),
                             "inventory_id", "rental_date", "return_date")
    hours = rentals.select("inventory_id", hours_between("rental_date", "return_date").alias("h")).where(
        F.col("h") >= 0)
    joined = _rentals_with_store(spark, root, hours)
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return joined.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rentals"), q.alias("q")).select(
        "store_id", "rentals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_films_per_month(spark: SparkSession, root: str, k: int = 10,
                               spread: int = 64) -> DataFrame:
    """Up to ``k`` most rented films per month with their distinct rental counts.

    The counts are exact (a hash aggregate with map-side partial counts), which meets any allowed
    over-estimate. The per-month ranking is done in two steps: first within (month, film hash
    bucket) of ``spread`` buckets, then over the at most ``spread * k`` survivors per month, so no
    task ranks all films of a month.
    """
    rental = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date")
    joined = _rentals_with_store(spark, root, rental)
    counts = joined.groupBy(month_start("rental_date").alias("month"), "film_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    order = [F.col("rentals").desc(), F.col("film_id")]
    bucket = F.pmod(F.xxhash64("film_id"), F.lit(spread))
    w1 = Window.partitionBy("month", bucket).orderBy(*order)
    local = counts.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy("month").orderBy(*order)
    return local.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).select(
        "month", "film_id", "rentals")


STORE_INVENTORY_TURNOVER_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date FROM rental),
     m AS (SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
                  count(*) AS rentals
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2),
     c AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id)
SELECT m.store_id, m.month, m.rentals, c.copies,
       CAST(m.rentals AS DOUBLE) / c.copies AS rentals_per_copy
FROM m JOIN c ON c.store_id = m.store_id
"""


def store_inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per store and calendar month with rentals: distinct rentals of the store's copies, the
    copies the store holds, and rentals per copy, showing which stores hold idle stock.

    Rentals are counted per (copy, month) first, so the join to inventory moves one row per copy
    and month rather than one per rental.
    """
    rentals = unique_rentals(read_table(spark, root, "rental"), "inventory_id", "rental_date")
    per_copy = rentals.groupBy("inventory_id", month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    inventory = read_table(spark, root, "inventory").select("inventory_id", "store_id")
    per_store = per_copy.join(inventory, "inventory_id").groupBy("store_id", "month").agg(
        F.sum("n").cast("bigint").alias("rentals"))
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_store.join(copies, "store_id").select(
        "store_id", "month", "rentals", "copies",
        (F.col("rentals").cast("double") / F.col("copies").cast("double")).alias("rentals_per_copy"))


LATE_RETURNS_BY_STORE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental
           WHERE return_date IS NOT NULL AND return_date >= rental_date),
     d AS (SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
                  r.return_date > r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS late
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
                  JOIN film f ON f.film_id = i.film_id)
SELECT store_id, month, count(*) AS returned, count(*) FILTER (WHERE late) AS late,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY 1, 2
"""


def late_returns_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month of rental: returned rentals, those returned after their due time
    (rental date + the film's rental duration in days), and the late share. Unreturned rentals,
    returns before the rental and broken chains are left out; copies count once."""
    rentals = unique_rentals(
        read_table(spark, root, "rental").where(
            F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))),
        "inventory_id", "rental_date", "return_date")
    # copies meet their film first, so the rental stream is shuffled once, on inventory_id
    copies = read_table(spark, root, "inventory").select("inventory_id", "store_id", "film_id").join(
        read_table(spark, root, "film").select("film_id", "rental_duration"), "film_id")
    flagged = rentals.join(copies, "inventory_id").select(
        "store_id", month_start("rental_date").alias("month"),
        (F.col("return_date") > add_days("rental_date", "rental_duration")).alias("late"))
    return flagged.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("returned"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late"),
    ).withColumn("late_share", F.col("late").cast("double") / F.col("returned").cast("double"))


ACTOR_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     fr AS (SELECT i.film_id, sum(p.amount) AS revenue, count(*) AS payments
            FROM p JOIN r ON r.rental_id = p.rental_id
                   JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1),
     fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT fa.actor_id, count(*) AS films, CAST(sum(fr.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(fr.payments) AS BIGINT) AS payments
FROM fa JOIN fr ON fr.film_id = fa.film_id GROUP BY fa.actor_id
"""


def actor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: films with payments, and the full payment revenue and payment count of those
    films (each actor of a film is credited in full; repeated links count once).

    Revenue is summed per film before meeting the actor links, so the join moves one row per
    film, and per-actor totals aggregate partially, so an actor in very many films is summed on
    every mapper.
    """
    pay_inv = payments_to_inventory(read_table(spark, root, "payment"),
                                    read_table(spark, root, "rental"), "amount")
    per_copy = pay_inv.groupBy("inventory_id").agg(F.sum("amount").alias("amount"),
                                                   F.count(F.lit(1)).alias("n"))
    inventory = read_table(spark, root, "inventory").select("inventory_id", "film_id")
    per_film = per_copy.join(inventory, "inventory_id").groupBy("film_id").agg(
        F.sum("amount").alias("revenue"), F.sum("n").alias("payments"))
    links = read_table(spark, root, "film_actor").select("actor_id", "film_id").distinct()
    return links.join(per_film, "film_id").groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("films"), money(F.sum("revenue")).alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"))


RENTER_COHORT_RETENTION_SQL = """
WITH f AS (SELECT customer_id, min(rental_date) AS first_rental FROM rental GROUP BY customer_id),
     c AS (SELECT r.customer_id, CAST(date_trunc('month', r.create_date) AS DATE) AS cohort,
                  f.first_rental, CAST(r.create_date AS TIMESTAMP) AS created
           FROM renter r LEFT JOIN f ON f.customer_id = r.customer_id)
SELECT cohort, count(*) AS renters,
       count(*) FILTER (WHERE first_rental IS NOT NULL) AS ever_rented,
       count(*) FILTER (WHERE first_rental >= created
                          AND first_rental < created + INTERVAL 30 DAY) AS rented_within_30d,
       count(*) FILTER (WHERE first_rental >= created
                          AND first_rental < created + INTERVAL 90 DAY) AS rented_within_90d
FROM c GROUP BY cohort
"""


def renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month (month of create_date): renters, those who ever rented, and those whose
    first rental came within 30 and within 90 days of signing up.

    Each renter's first rental is a partial ``min`` per renter (a hot renter is reduced on every
    mapper) before one join to the renter table.
    """
    first = read_table(spark, root, "rental").groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental"))
    renter = read_table(spark, root, "renter").select(
        "customer_id", F.trunc("create_date", "month").alias("cohort"),
        F.col("create_date").cast("timestamp_ntz").alias("created"))
    joined = renter.join(first, "customer_id", "left")

    def within(days: int):
        ok = ((F.col("first_rental") >= F.col("created"))
              & (F.col("first_rental") < add_days("created", F.lit(days))))
        return F.sum(F.when(ok, 1).otherwise(0)).cast("bigint")

    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("renters"),
        F.count("first_rental").alias("ever_rented"),
        within(30).alias("rented_within_30d"),
        within(90).alias("rented_within_90d"))


PAYMENT_REFUND_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     s AS (SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.amount
           FROM p JOIN r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id)
SELECT store_id, month, count(*) AS payments,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refunded,
       count(*) FILTER (WHERE amount = 0) AS zero_payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_revenue
FROM s GROUP BY 1, 2
"""


def payment_refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month of payment: payments, refunds (negative amounts) and their total,
    zero-amount payments, and net revenue. Copies count once; broken chains are left out.

    Payments are summed per store on every mapper. A sum per rented copy and month before that would keep
    nearly as many rows in memory as there are payments.
    """
    paid = payments_to_inventory(read_table(spark, root, "payment"), read_table(spark, root, "rental"),
                                 "amount", "payment_date").select(
        "inventory_id", "amount", month_start("payment_date").alias("month"))
    inventory = read_table(spark, root, "inventory").select("inventory_id", "store_id")
    neg = F.col("amount") < 0
    return paid.join(inventory, "inventory_id").groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(neg, 1)).alias("refunds"),
        money(F.sum(F.when(neg, F.col("amount")).otherwise(F.lit(0)))).alias("refunded"),
        F.count(F.when(F.col("amount") == 0, 1)).alias("zero_payments"),
        money(F.sum("amount")).alias("net_revenue"))


COMMENT_ACTIVITY_BY_POST_SQL = """
SELECT post_id, count(*) AS comments, count(DISTINCT user_id) AS commenters,
       count(*) FILTER (WHERE parent_comment_id IS NOT NULL) AS replies,
       min(created_at) AS first_comment, max(created_at) AS last_comment
FROM post_comment GROUP BY post_id
"""


def comment_activity_by_post(spark: SparkSession, root: str) -> DataFrame:
    """Per post: comments, distinct commenters, replies (comments with a parent), and the first and
    last comment time. Posts are skewed; every measure aggregates partially before the shuffle
    (the distinct count first on (post, user))."""
    comments = read_table(spark, root, "post_comment")
    per_user = comments.groupBy("post_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("parent_comment_id").alias("r"),
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    return per_user.groupBy("post_id").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.count(F.lit(1)).alias("commenters"),
        F.sum("r").cast("bigint").alias("replies"),
        F.min("lo").alias("first_comment"), F.max("hi").alias("last_comment"))
