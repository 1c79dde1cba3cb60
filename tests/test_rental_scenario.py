"""The rental-change scenario end to end on the smallest delivered tables, each step run twice:
new films, actors and links, copies for unstocked films, the most-active-renter update, a rental
and payment for each new film, and their removal."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.changes import delete_keys, delete_where, update_where
from marquee.plans import catalog
from marquee.sources.tables import read_table

AS_OF = "2021-01-01 00:00:00"
RENTED_AT = "2017-03-15 10:00:00"
# Films, actors and names made up for the test.
FILMS = [
    ("Scenario Film One", "Made up.", 2020, 1, 7, Decimal("4.99"), 90, Decimal("19.99"), "PG", []),
    ("Scenario Film Two", "Made up.", 2020, 1, 14, Decimal("9.99"), 95, Decimal("19.99"), "R", []),
    ("Scenario Film Three", "Made up.", 2020, 1, 21, Decimal("19.99"), 99, Decimal("19.99"), "G", []),
]
ACTORS = [(f"FIRST{i}", f"LAST{i}") for i in range(10)]
LINKS = ([(*a, FILMS[0][0]) for a in ACTORS[:3]] + [(*a, FILMS[1][0]) for a in ACTORS[3:6]]
         + [(*a, FILMS[2][0]) for a in ACTORS[6:]])


def test_rental_scenario(spark, small):
    film = read_table(spark, small, "film")
    schema = StructType([film.schema[c] for c in catalog.FILM_FIELDS])
    films = catalog.rows_with_position(spark, FILMS, schema)
    step = catalog.add_films(film, films, AS_OF)
    assert step.affected.count() == 3
    film_after = step.table
    assert catalog.add_films(film_after, films, AS_OF).affected.count() == 0

    actor = read_table(spark, small, "actor")
    names = catalog.rows_with_position(spark, ACTORS, actor.select("first_name", "last_name").schema)
    step = catalog.add_actors(actor, names, AS_OF)
    assert step.affected.count() == 10
    actor_after = step.table
    assert catalog.add_actors(actor_after, names, AS_OF).affected.count() == 0

    entries = spark.createDataFrame(LINKS, "first_name string, last_name string, title string")
    step = catalog.link_actors(actor_after, film_after, read_table(spark, small, "film_actor"),
                               entries, AS_OF)
    assert step.affected.count() == 10
    assert catalog.link_actors(actor_after, film_after, step.table, entries, AS_OF).affected.count() == 0

    store = read_table(spark, small, "store")
    step = catalog.stock_films(film_after, read_table(spark, small, "inventory"), store, AS_OF)
    new_ids = {r.film_id for r in film_after.where(F.col("title").isin(*[f[0] for f in FILMS])).collect()}
    stocked = {r.film_id: r.store_id for r in step.affected.collect()}
    assert new_ids <= set(stocked) and set(stocked.values()) == {store.agg(F.min("store_id")).first()[0]}
    inventory_after = step.table
    assert catalog.stock_films(film_after, inventory_after, store, AS_OF).affected.count() == 0

    renter = read_table(spark, small, "renter")
    rental = read_table(spark, small, "rental")
    payment = read_table(spark, small, "payment")
    chosen = catalog.most_active_renter(renter, rental, payment, 43).collect()
    assert len(chosen) == 1
    who = chosen[0].customer_id
    for _ in range(2):
        upd = update_where(renter, F.col("customer_id") == who,
                           {"first_name": F.lit("SCENARIO"), "last_update": F.lit(AS_OF).cast("timestamp_ntz")})
        assert upd.affected.count() == 1

    staff = read_table(spark, small, "staff").agg(F.min("staff_id")).first()[0]
    titles = [f[0] for f in FILMS]
    r1, p1, summary = catalog.rent_and_pay(film_after, inventory_after, rental, payment, titles, who,
                                           staff, RENTED_AT, AS_OF)
    rows = sorted(summary.collect(), key=lambda r: r.film_id)
    assert [r.return_date for r in rows] == [dt.datetime(2017, 3, 22, 10), dt.datetime(2017, 3, 29, 10),
                                             dt.datetime(2017, 4, 5, 10)]
    assert sum(r.amount for r in rows) == Decimal("34.97")
    assert r1.affected.count() == 3 and p1.affected.count() == 3
    r2, p2, again = catalog.rent_and_pay(film_after, inventory_after, r1.table, p1.table, titles, who,
                                         staff, RENTED_AT, AS_OF)
    assert r2.affected.count() == 0 and p2.affected.count() == 0
    assert sorted(again.collect(), key=lambda r: r.film_id) == rows

    window = ((F.col("customer_id") == who) & (F.col("payment_date") >= F.lit(RENTED_AT).cast("timestamp_ntz"))
              & (F.col("payment_date") < F.lit("2017-03-15 10:06:00").cast("timestamp_ntz")))
    pay_del = delete_where(p1.table, window)
    named = pay_del.affected.select("rental_id").distinct()
    rent_del = delete_keys(r1.table, named, "rental_id")
    assert pay_del.affected.count() == 3 and rent_del.affected.count() == 3
    pay_again = delete_where(pay_del.table, window)
    assert pay_again.affected.count() == 0
    assert delete_keys(rent_del.table, pay_again.affected.select("rental_id"), "rental_id").affected.count() == 0
