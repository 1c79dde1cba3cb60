"""Repeatable catalog and rental changes: new films, actors and links, copies for unstocked films,
the most-active-renter update, and recording rentals with their payments.

Each job reads the current tables, computes the change as set operations (anti joins make a rerun
insert nothing), writes the new table(s) to a new folder and returns the rows it touched. New ids
continue above the table's current maximum, numbered by a total order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import add_days, ts_literal
from marquee.operators.changes import (
    Change,
    absent_rows,
    assign_keys,
    insert_with_keys,
    next_id,
    update_where,
)
from marquee.plans.common import DEFAULT_AS_OF, job_dir, unique_payments, unique_rentals
from marquee.session import cut_lineage
from marquee.sources.tables import read_table, store_change, table_path, write_table

FILM_FIELDS = ("title", "description", "release_year", "language_id", "rental_duration",
               "rental_rate", "length", "replacement_cost", "rating", "special_features")


def rows_with_position(spark: SparkSession, rows: Sequence, schema: T.StructType) -> DataFrame:
    """A parameter list as a DataFrame with its list position in ``_seq``."""
    fields = [T.StructField("_seq", T.LongType(), False)] + list(schema.fields)
    data = [(i, *tuple(r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, T.StructType(fields))


def add_films(film: DataFrame, new_films: DataFrame, as_of) -> Change:
    """Insert ``new_films`` (with list position ``_seq``) whose title, ignoring case but not
    blanks, is not in ``film``; ids continue above the current maximum in list order."""
    fresh = absent_rows(film, new_films, ["title"], ignore_case=True)
    stamped = fresh.withColumn("last_update", ts_literal(as_of))
    numbered = assign_keys(stamped, "film_id", ["_seq"], start=next_id(film, "film_id"))
    new = numbered.select(*film.columns)
    return Change(film.unionByName(new), new)


def add_new_films(spark: SparkSession, root: str, films: Sequence, as_of=DEFAULT_AS_OF,
                  out: str | None = None, append_to: str | None = None) -> DataFrame:
    """Add the listed films (tuples in ``FILM_FIELDS`` order) not yet in the catalog; write the new
    film table (or, with ``append_to``, append the new rows to that owned film folder, which is
    then also the table read); return the inserted films."""
    film = _current(spark, root, "film", append_to)
    schema = T.StructType([film.schema[c] for c in FILM_FIELDS])
    change = add_films(film, rows_with_position(spark, films, schema), as_of)
    folder = None if append_to else job_dir(spark, "add_new_films", out)
    inserted = store_change(change, folder, "film", append_to)
    return inserted.select("film_id", "title", "rental_duration", "rental_rate",
                                  "last_update")


def add_actors(actor: DataFrame, names: DataFrame, as_of) -> Change:
    """Insert listed (first_name, last_name) not present exactly; ids in list order."""
    fresh = absent_rows(actor, names, ["first_name", "last_name"])
    numbered = assign_keys(fresh.withColumn("last_update", ts_literal(as_of)), "actor_id", ["_seq"],
                           start=next_id(actor, "actor_id"))
    new = numbered.select(*actor.columns)
    return Change(actor.unionByName(new), new)


def add_new_actors(spark: SparkSession, root: str, names: Sequence[tuple[str, str]],
                   as_of=DEFAULT_AS_OF, out: str | None = None,
                   append_to: str | None = None) -> DataFrame:
    """Add the listed actors not yet present by exact name; write the new actor table (or append
    the new rows to the owned actor folder ``append_to``); return the inserted actors."""
    actor = _current(spark, root, "actor", append_to)
    schema = T.StructType([actor.schema["first_name"], actor.schema["last_name"]])
    change = add_actors(actor, rows_with_position(spark, names, schema), as_of)
    folder = None if append_to else job_dir(spark, "add_new_actors", out)
    inserted = store_change(change, folder, "actor", append_to)
    return inserted.select("actor_id", "first_name", "last_name", "last_update")


def link_actors(actor: DataFrame, film: DataFrame, film_actor: DataFrame, entries: DataFrame,
                as_of) -> Change:
    """Resolve (first_name, last_name, title) entries to every exactly-named actor and every film
    whose title matches ignoring case, and add the (actor_id, film_id) links not yet present."""
    by_name = entries.join(actor.select("actor_id", "first_name", "last_name"),
                           ["first_name", "last_name"])
    films = film.select("film_id", F.lower("title").alias("_t"))
    pairs = by_name.join(films, F.lower(by_name["title"]) == films["_t"]).select(
        "actor_id", "film_id").distinct()
    fresh = pairs.join(film_actor.select("actor_id", "film_id"), ["actor_id", "film_id"], "left_anti")
    new = fresh.withColumn("last_update", ts_literal(as_of)).select(*film_actor.columns)
    return Change(film_actor.unionByName(new), new)


def link_actors_to_films(spark: SparkSession, root: str, entries: Sequence[tuple[str, str, str]],
                         as_of=DEFAULT_AS_OF, out: str | None = None,
                         actor: DataFrame | None = None, film: DataFrame | None = None,
                         append_to: str | None = None) -> DataFrame:
    """Add missing actor-film links for (first_name, last_name, title) entries; write the new
    film_actor table (or append the new links to the owned film_actor folder ``append_to``);
    return the added links. ``actor`` and ``film`` may be given as newer versions of those
    tables."""
    schema = T.StructType([T.StructField("first_name", T.StringType()),
                           T.StructField("last_name", T.StringType()),
                           T.StructField("title", T.StringType())])
    actor = actor if actor is not None else read_table(spark, root, "actor")
    film = film if film is not None else read_table(spark, root, "film")
    change = link_actors(actor, film, _current(spark, root, "film_actor", append_to),
                         spark.createDataFrame(list(entries), schema), as_of)
    folder = None if append_to else job_dir(spark, "link_actors_to_films", out)
    return store_change(change, folder, "film_actor", append_to)


STOCK_NEW_FILMS_SQL = """
SELECT CAST((SELECT max(inventory_id) FROM inventory)
            + row_number() OVER (ORDER BY f.film_id) AS BIGINT) AS inventory_id,
       f.film_id, (SELECT min(store_id) FROM store) AS store_id,
       TIMESTAMP '2021-01-01 00:00:00' AS last_update
FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
  AND EXISTS (SELECT 1 FROM store)
"""


def stock_films(film: DataFrame, inventory: DataFrame, store: DataFrame, as_of) -> Change:
    """One new copy, at the lowest store id, for every film without a copy; ids above the current
    maximum in film_id order. Nothing is added when there is no store."""
    lowest = lowest_store_id(store)
    missing = film.select("film_id").join(inventory.select("film_id"), "film_id", "left_anti")
    if lowest is None:
        missing = missing.limit(0)
    rows = missing.withColumns({"store_id": F.lit(lowest).cast("int"),
                                "last_update": ts_literal(as_of)})
    return insert_with_keys(inventory, rows, "inventory_id", ["film_id"])


def _current(spark: SparkSession, root: str, name: str, append_to: str | None) -> DataFrame:
    """The table to change: the owned folder ``append_to`` when given, else ``{root}/{name}``."""
    if append_to:
        from marquee.sources.schemas import table_specs

        return spark.read.schema(table_specs()[name].schema).parquet(append_to)
    return read_table(spark, root, name)


def lowest_store_id(store: DataFrame):
    """The lowest store id (one scalar), or None for an empty store table."""
    return store.agg(F.min("store_id")).first()[0]


def stock_new_films(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    out: str | None = None, film: DataFrame | None = None,
                    append_to: str | None = None) -> DataFrame:
    """Give each film without a copy one copy at the lowest store id; write the new inventory
    table (or append the new copies to the owned inventory folder ``append_to``); return the
    added copies. ``film`` may be given as a newer version of the film table."""
    film = film if film is not None else read_table(spark, root, "film")
    change = stock_films(film, _current(spark, root, "inventory", append_to),
                         read_table(spark, root, "store"), as_of)
    folder = None if append_to else job_dir(spark, "stock_new_films", out)
    inserted = store_change(change, folder, "inventory", append_to)
    return inserted.select("inventory_id", "film_id", "store_id", "last_update")


def most_active_renter(renter: DataFrame, rental: DataFrame, payment: DataFrame,
                       threshold: int) -> DataFrame:
    """The renter with at least ``threshold`` distinct rentals and payments whose product of the
    two counts is largest (lowest customer_id on a tie); zero or one row (customer_id)."""
    r = unique_rentals(rental, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_r"))
    p = unique_payments(payment, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_p"))
    qualified = (renter.select("customer_id").join(r, "customer_id").join(p, "customer_id")
                 .where((F.col("_r") >= threshold) & (F.col("_p") >= threshold)))
    return qualified.orderBy((F.col("_r") * F.col("_p")).desc(), F.col("customer_id")).limit(1).select(
        "customer_id")


def update_most_active_renter(spark: SparkSession, root: str, first_name: str, last_name: str,
                              email: str, threshold: int = 43, as_of=DEFAULT_AS_OF,
                              out: str | None = None) -> DataFrame:
    """Overwrite the most active qualifying renter's names, email, store (lowest store id) and
    update time; write the new renter table; return the updated row (none if nobody qualifies)."""
    renter = read_table(spark, root, "renter")
    chosen = most_active_renter(renter, read_table(spark, root, "rental"),
                                read_table(spark, root, "payment"), threshold)
    lowest = lowest_store_id(read_table(spark, root, "store"))
    target = chosen.withColumn("_chosen", F.lit(True))
    tagged = renter.join(F.broadcast(target), "customer_id", "left")
    change = update_where(tagged, F.col("_chosen"), {
        "first_name": F.lit(first_name), "last_name": F.lit(last_name), "email": F.lit(email),
        "store_id": F.lit(lowest), "last_update": ts_literal(as_of)})
    folder = job_dir(spark, "update_most_active_renter", out)
    write_table(change.table.select(*renter.columns), table_path(folder, "renter"))
    return change.affected.select("customer_id", "first_name", "last_name", "email", "store_id")


def first_copies(films: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each film's lowest-id copy: film_id, rental_duration, rental_rate, inventory_id; found once and stored."""
    films = films.select("film_id", "rental_duration", "rental_rate")
    copies = inventory.join(films.select("film_id"), "film_id", "left_semi").groupBy("film_id").agg(
        F.min("inventory_id").alias("inventory_id"))
    return cut_lineage(films.join(copies, "film_id"))


def _rented(rental: DataFrame, customer_id: int, rented_at) -> DataFrame:
    """A renter's rentals of one moment, the first one per copy. They are few enough to broadcast."""
    same = rental.where((F.col("customer_id") == F.lit(customer_id)) & (F.col("rental_date") == ts_literal(rented_at)))
    return F.broadcast(same.groupBy("inventory_id").agg(
        F.min("rental_id").alias("rental_id"), F.min_by("return_date", "rental_id").alias("return_date")))


def rent_copies(picked: DataFrame, rental: DataFrame, customer_id: int, staff_id: int, rented_at, as_of) -> Change:
    """Rent the ``picked`` copies (see ``first_copies``), due after the film's rental duration, unless the
    renter has done so at that moment already."""
    at = ts_literal(rented_at)
    to_add = picked.join(_rented(rental, customer_id, rented_at), "inventory_id", "left_anti").select(
        at.alias("rental_date"), "inventory_id", F.lit(customer_id).cast("bigint").alias("customer_id"),
        add_days(at, "rental_duration").alias("return_date"), F.lit(staff_id).cast("int").alias("staff_id"),
        ts_literal(as_of).alias("last_update"), "film_id")
    new = assign_keys(to_add, "rental_id", ["film_id"], start=next_id(rental, "rental_id")).select(*rental.columns)
    return Change(rental.unionByName(new), new)


def pay_rentals(picked: DataFrame, rental: DataFrame, payment: DataFrame, customer_id: int, staff_id: int,
                rented_at, paid_at) -> Change:
    """Pay the rental rate for each rental that ``rent_copies`` made and nobody has paid for."""
    made = picked.join(_rented(rental, customer_id, rented_at), "inventory_id")
    paid = payment.join(F.broadcast(made.select("rental_id")), "rental_id", "left_semi").select("rental_id")
    rows = made.join(paid, "rental_id", "left_anti").select(
        F.lit(customer_id).cast("bigint").alias("customer_id"), F.lit(staff_id).cast("int").alias("staff_id"),
        "rental_id", F.col("rental_rate").alias("amount"), ts_literal(paid_at).alias("payment_date"))
    new = assign_keys(rows, "payment_id", ["rental_id"], start=next_id(payment, "payment_id")).select(*payment.columns)
    return Change(payment.unionByName(new), new)


def paid_rentals(picked: DataFrame, rental: DataFrame, payment: DataFrame, customer_id: int, rented_at) -> DataFrame:
    """One row per rental of the ``picked`` copies at that moment, with its first payment."""
    made = picked.join(_rented(rental, customer_id, rented_at), "inventory_id")
    firsts = payment.join(F.broadcast(made.select("rental_id")), "rental_id", "left_semi").groupBy("rental_id").agg(
        F.min("payment_id").alias("payment_id"), F.min_by("amount", "payment_id").alias("amount"))
    return made.join(firsts, "rental_id", "left").select(
        "film_id", "inventory_id", "rental_id", "return_date", "payment_id", "amount")


def _titled(film: DataFrame, titles: Sequence[str]) -> DataFrame:
    return film.where(F.lower("title").isin(*[t.lower() for t in titles]))


def rent_and_pay(
    film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame,
    titles: Sequence[str], customer_id: int, staff_id: int, rented_at, as_of,
) -> tuple[Change, Change, DataFrame]:
    """Record one rental (from the film's lowest-id copy) and one payment, five minutes later, for each
    film titled in ``titles`` (ignoring case), unless already recorded.

    Returns the rental change, the payment change and one row per matched film with its copy,
    rental, due date, payment and amount (the same rows on a rerun).
    """
    picked = first_copies(_titled(film, titles), inventory)
    rents = rent_copies(picked, rental, customer_id, staff_id, rented_at, as_of)
    pays = pay_rentals(picked, rents.table, payment, customer_id, staff_id, rented_at, _five_minutes_after(rented_at))
    return rents, pays, paid_rentals(picked, rents.table, pays.table, customer_id, rented_at)


def _five_minutes_after(rented_at) -> str:
    return str(dt.datetime.fromisoformat(str(rented_at)) + dt.timedelta(minutes=5))


def rent_and_pay_new_films(spark: SparkSession, root: str, titles: Sequence[str], customer_id: int,
                           staff_id: int, rented_at="2017-03-15 10:00:00", as_of=DEFAULT_AS_OF,
                           out: str | None = None, film: DataFrame | None = None,
                           inventory: DataFrame | None = None, rental_to: str | None = None,
                           payment_to: str | None = None) -> DataFrame:
    """Rent each titled film's lowest-id copy to ``customer_id`` at ``rented_at``, due after the
    film's rental duration, and pay its rental rate five minutes later; repeatable.

    ``film`` and ``inventory`` may be given as newer versions of those tables (for example the
    results of ``add_new_films`` and ``stock_new_films``). Writes the new rental table, then the
    new payment table, or, with ``rental_to`` and ``payment_to`` (owned table folders), appends
    just the new rentals and then the new payments there. Returns one row per matched film, read
    from the stored tables.
    """
    film = film if film is not None else read_table(spark, root, "film")
    inventory = inventory if inventory is not None else read_table(spark, root, "inventory")
    rental, payment = _current(spark, root, "rental", rental_to), _current(spark, root, "payment", payment_to)
    folder = None if rental_to and payment_to else job_dir(spark, "rent_and_pay_new_films", out)
    stored = lambda name, to: _current(spark, root, name, to) if to else read_table(spark, folder, name)
    picked = first_copies(_titled(film, titles), inventory)
    store_change(rent_copies(picked, rental, customer_id, staff_id, rented_at, as_of), folder, "rental", rental_to)
    new_rental = stored("rental", rental_to)
    paid_at = _five_minutes_after(rented_at)
    store_change(pay_rentals(picked, new_rental, payment, customer_id, staff_id, rented_at, paid_at), folder, "payment", payment_to)
    return paid_rentals(picked, new_rental, stored("payment", payment_to), customer_id, rented_at)
