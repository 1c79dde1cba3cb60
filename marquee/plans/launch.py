"""Launch new films: add them with their cast and copies, rent and pay them, and clear the trial away."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import ts_literal
from marquee.operators.files import add_rows, read_files, rewrite_matching
from marquee.operators.relational import scalar_value
from marquee.plans import catalog
from marquee.plans.common import DEFAULT_AS_OF, job_dir
from marquee.sources.schemas import table_specs
from marquee.sources.tables import table_path

MANIFEST = "step int, table_name string, paths array<string>"
TABLES = ("film", "actor", "film_actor", "store", "inventory", "staff", "renter", "rental", "payment")


class LaunchTables:
    """The current files of each table. Every change is noted in ``{out}/manifest.parquet``."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.out, self.writes = spark, out, 0
        self.paths = {name: [table_path(root, name)] for name in TABLES}

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, table_specs()[name].schema, self.paths[name])

    def _changed(self, name: str, paths: list[str]) -> None:
        if paths != self.paths[name]:
            self.paths[name] = paths
            row = self.spark.createDataFrame([(self.writes, name, paths)], MANIFEST)
            row.write.mode("append").parquet(table_path(self.out, "manifest"))

    def _folder(self, name: str) -> str:
        self.writes += 1
        return table_path(self.out, f"{self.writes:02d}_{name}")

    def insert(self, name: str, rows: DataFrame) -> int:
        paths, added = add_rows(self.paths[name], rows, self._folder(name))
        self._changed(name, paths)
        return added

    def rewrite(self, name: str, tag, assignments=None) -> int:
        paths, hits = rewrite_matching(
            self.spark, table_specs()[name].schema, self.paths[name], tag, assignments, self._folder(name))
        self._changed(name, paths)
        return hits


def film_launch_cycle(spark: SparkSession, root: str, films: Sequence, actors: Sequence[tuple[str, str]],
                      casts: Sequence[tuple[str, str, str]], renter: tuple[str, str, str], threshold: int = 43,
                      rented_at="2017-03-15 10:00:00", paid_at="2017-03-15 10:05:00", as_of=DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Run the nine steps of a launch, each on the tables that the step before wrote, and each twice.

    Returns per step its table, the rows changed, those changed when the step ran again at once, and the
    rows of the table then. ``renter`` has the new first name, last name and email of the most active
    renter, who rents the films; without one of at least ``threshold`` rentals and payments nobody does.
    """
    tables = LaunchTables(spark, root, job_dir(spark, "film_launch_cycle", out))
    read, titles = tables.read, [f[0] for f in films]
    new_films = catalog.rows_with_position(
        spark, films, T.StructType([read("film").schema[c] for c in catalog.FILM_FIELDS]))
    names = catalog.rows_with_position(spark, actors, T.StructType([read("actor").schema[c] for c in ("first_name", "last_name")]))
    links = spark.createDataFrame(list(casts), "first_name string, last_name string, title string")
    launched = lambda: read("film").where(F.lower("title").isin(*[t.lower() for t in titles]))
    chosen = scalar_value(catalog.most_active_renter(read("renter"), read("rental"), read("payment"), threshold))
    staff = read("staff").agg(F.min("staff_id")).first()[0]
    store = catalog.lowest_store_id(read("store"))

    def rename() -> int:
        values = dict(zip(("first_name", "last_name", "email"), map(F.lit, renter)))
        values |= {"store_id": F.lit(store), "last_update": ts_literal(as_of)}
        return tables.rewrite("renter", lambda rows: rows.withColumn("hit", F.col("customer_id") == F.lit(chosen)), values)

    def rent() -> int:
        if chosen is None:
            return 0
        picked = catalog.first_copies(launched(), read("inventory"))
        return tables.insert("rental", catalog.rent_copies(picked, read("rental"), chosen, staff, rented_at, as_of).affected)

    def pay() -> int:
        if chosen is None:
            return 0
        picked = catalog.first_copies(launched(), read("inventory"))
        return tables.insert("payment", catalog.pay_rentals(picked, read("rental"), read("payment"), chosen, staff, rented_at, paid_at).affected)

    def clear() -> tuple[int, int]:
        trial = F.col("rental_date") == ts_literal(rented_at)
        ids = read("rental").where(trial).select(F.col("rental_id").alias("trial")).distinct()
        made_for = (F.col("payment_date") == ts_literal(paid_at)) & F.col("trial").isNotNull()
        payments = tables.rewrite("payment", lambda rows: rows.join(
            ids, F.col("rental_id") == F.col("trial"), "left").withColumn("hit", made_for))
        return payments, tables.rewrite("rental", lambda rows: rows.withColumn("hit", trial))

    steps = [
        ("film", lambda: tables.insert("film", catalog.add_films(read("film"), new_films, as_of).affected)),
        ("actor", lambda: tables.insert("actor", catalog.add_actors(read("actor"), names, as_of).affected)),
        ("film_actor", lambda: tables.insert(
            "film_actor", catalog.link_actors(read("actor"), read("film"), read("film_actor"), links, as_of).affected)),
        ("inventory", lambda: tables.insert(
            "inventory", catalog.stock_films(launched(), read("inventory"), read("store"), as_of).affected)),
        ("renter", rename), ("rental", rent), ("payment", pay),
    ]
    rows = [(i + 1, name, run(), run(), read(name).count()) for i, (name, run) in enumerate(steps)]
    first, again = clear(), clear()
    rows += [(8 + i, name, first[i], again[i], read(name).count()) for i, name in enumerate(("payment", "rental"))]
    return spark.createDataFrame(
        rows, "step int, table_name string, rows_changed bigint, rows_on_repeat bigint, rows_after bigint")
