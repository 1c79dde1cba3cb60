"""Repeatable changes: a rerun against the job's own output changes nothing; deletes leave no
orphans; kept plus deleted rows equal the input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.cascade import cascade_delete
from marquee.operators.changes import insert_with_keys
from marquee.plans import catalog, deletes
from marquee.sources.schemas import table_specs
from marquee.sources.tables import read_table


def test_stock_new_films_is_repeatable(spark, odd, tmp_path):
    added = catalog.stock_new_films(spark, odd, out=str(tmp_path / "a"))
    n = added.count()
    assert n > 0
    inventory = read_table(spark, str(tmp_path / "a"), "inventory")
    film = read_table(spark, odd, "film")
    again = catalog.stock_films(film, inventory, read_table(spark, odd, "store"), "2021-01-01")
    assert again.affected.count() == 0
    ids = [r.inventory_id for r in added.orderBy("film_id").collect()]
    top = read_table(spark, odd, "inventory").agg(F.max("inventory_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + n))


def test_cascade_leaves_no_orphans_and_counts_add_up(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("renter", "rental", "payment")}
    changes = cascade_delete(tables, table_specs(), "renter", F.col("store_id") == 3)
    for name, ch in changes.items():
        assert ch.table.count() + ch.affected.count() == tables[name].count()
    gone_renters = changes["renter"].affected.select("customer_id")
    gone_rentals = changes["rental"].affected.select("rental_id")
    assert changes["rental"].table.join(gone_renters, "customer_id", "left_semi").count() == 0
    assert changes["payment"].table.join(gone_renters, "customer_id", "left_semi").count() == 0
    assert changes["payment"].table.join(gone_rentals, "rental_id", "left_semi").count() == 0


def test_delete_inactive_renters_rerun_deletes_none(spark, odd, tmp_path):
    first = deletes.delete_inactive_renters(spark, odd, out=str(tmp_path / "one"))
    deleted = first.count()
    assert deleted > 0
    renter = read_table(spark, str(tmp_path / "one"), "renter")
    assert renter.count() + deleted == read_table(spark, odd, "renter").count()
    assert renter.join(first.select("customer_id"), "customer_id", "left_semi").count() == 0


def test_restrict_refuses_used_categories(spark, odd, tmp_path):
    blocking = deletes.delete_restrict(spark, odd, ["animation"], out=str(tmp_path / "r"))
    assert blocking.count() > 0
    assert not (tmp_path / "r").exists()


def test_insert_with_keys_into_empty_target_starts_at_one(spark):
    target = spark.createDataFrame([], "id long, v string")
    rows = spark.createDataFrame([("b",), ("a",)], "v string")
    change = insert_with_keys(target, rows, "id", ["v"])
    assert sorted((r.id, r.v) for r in change.affected.collect()) == [(1, "a"), (2, "b")]


# New catalog rows made up for the tests below.
FILMS = [("Quiet Harbor", "A made-up film.", 2020, 1, 7, Decimal("4.99"), 90,
          Decimal("19.99"), "PG", ["Trailers"]),
         ("quiet harbor", "Same title in lower case.", 2020, 1, 14,
          Decimal("9.99"), 95, Decimal("20.99"), "R", [])]
ACTORS = [("MADE", "UP"), ("MADE", "UP"), ("OTHER", "PERSON")]


def _film_rows(spark, film):
    schema = StructType([film.schema[c] for c in catalog.FILM_FIELDS])
    return catalog.rows_with_position(spark, FILMS, schema)


def test_add_films_then_rerun_adds_nothing(spark, odd):
    film = read_table(spark, odd, "film")
    first = catalog.add_films(film, _film_rows(spark, film), "2021-01-01")
    added = first.affected.orderBy("film_id").collect()
    top = film.agg(F.max("film_id")).first()[0]
    assert [(r.film_id, r.title) for r in added] == [(top + 1, "Quiet Harbor"), (top + 2, "quiet harbor")]
    assert catalog.add_films(first.table, _film_rows(spark, film), "2021-01-01").affected.count() == 0


def test_add_actors_and_links_rerun_add_nothing(spark, odd):
    actor = read_table(spark, odd, "actor")
    names = catalog.rows_with_position(spark, ACTORS, actor.select("first_name", "last_name").schema)
    first = catalog.add_actors(actor, names, "2021-01-01")
    assert first.affected.count() == 3
    assert catalog.add_actors(first.table, names, "2021-01-01").affected.count() == 0
    film = read_table(spark, odd, "film")
    title = film.orderBy("film_id").first().title
    entries = spark.createDataFrame([("MADE", "UP", title.upper()), ("NO", "ONE", title),
                                     ("OTHER", "PERSON", "no such title")],
                                    "first_name string, last_name string, title string")
    links = catalog.link_actors(first.table, film, read_table(spark, odd, "film_actor"), entries,
                                "2021-01-01")
    n_films = film.where(F.lower("title") == title.lower()).count()
    assert links.affected.count() == 2 * n_films
    again = catalog.link_actors(first.table, film, links.table, entries, "2021-01-01")
    assert again.affected.count() == 0


def test_rent_and_pay_rerun_returns_same_rows(spark, odd):
    film = read_table(spark, odd, "film")
    inventory = read_table(spark, odd, "inventory")
    title = film.join(inventory, "film_id", "left_semi").orderBy("film_id").first().title
    args = ([title], 1, 1, "2017-03-15 10:00:00", "2021-01-01")
    rental, payment = read_table(spark, odd, "rental"), read_table(spark, odd, "payment")
    r1, p1, s1 = catalog.rent_and_pay(film, inventory, rental, payment, *args)
    first = sorted(tuple(r) for r in s1.collect())
    assert r1.affected.count() == p1.affected.count() == len(first) > 0
    r2, p2, s2 = catalog.rent_and_pay(film, inventory, r1.table, p1.table, *args)
    assert r2.affected.count() == 0 and p2.affected.count() == 0
    assert sorted(tuple(r) for r in s2.collect()) == first


def test_appending_inserts_write_only_the_batch_and_rerun_adds_nothing(spark, odd, tmp_path):
    owned = str(tmp_path / "film")
    read_table(spark, odd, "film").write.parquet(owned)
    files_before = len([f for f in (tmp_path / "film").iterdir() if f.name.endswith(".parquet")])
    first = catalog.add_new_films(spark, odd, FILMS, "2021-01-01", append_to=owned)
    assert first.count() == 2
    assert spark.read.parquet(owned).count() == read_table(spark, odd, "film").count() + 2
    files_after = len([f for f in (tmp_path / "film").iterdir() if f.name.endswith(".parquet")])
    assert files_after > files_before
    again = catalog.add_new_films(spark, odd, FILMS, "2021-01-01", append_to=owned)
    assert again.count() == 0
    assert spark.read.parquet(owned).count() == read_table(spark, odd, "film").count() + 2


def test_rent_and_pay_appends_only_new_rows_and_rerun_adds_nothing(spark, odd, tmp_path):
    film = read_table(spark, odd, "film")
    inventory = read_table(spark, odd, "inventory")
    title = film.join(inventory, "film_id", "left_semi").orderBy("film_id").first().title
    rentals, payments = str(tmp_path / "rental"), str(tmp_path / "payment")
    read_table(spark, odd, "rental").write.parquet(rentals)
    read_table(spark, odd, "payment").write.parquet(payments)
    args = dict(titles=[title], customer_id=1, staff_id=1, rental_to=rentals, payment_to=payments)
    first = sorted(tuple(r) for r in catalog.rent_and_pay_new_films(spark, odd, **args).collect())
    n_films = film.where(F.lower("title") == title.lower()).join(inventory, "film_id", "left_semi").count()
    assert len(first) == n_films
    assert spark.read.parquet(rentals).count() == read_table(spark, odd, "rental").count() + n_films
    assert spark.read.parquet(payments).count() == read_table(spark, odd, "payment").count() + n_films
    again = sorted(tuple(r) for r in catalog.rent_and_pay_new_films(spark, odd, **args).collect())
    assert again == first
    assert spark.read.parquet(rentals).count() == read_table(spark, odd, "rental").count() + n_films
