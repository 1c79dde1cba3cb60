"""Self-contained documents for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.common import job_dir
from marquee.sources.tables import read_table, table_path, write_table

BUILD_FILM_DOCUMENTS_SQL = """
WITH c AS (SELECT l.film_id, list(c.name ORDER BY c.name) AS categories
           FROM (SELECT DISTINCT film_id, category_id FROM film_category) l
                JOIN category c ON c.category_id = l.category_id GROUP BY 1),
     a AS (SELECT l.film_id, list(a.first_name || ' ' || a.last_name ORDER BY a.first_name || ' ' || a.last_name) AS actors
           FROM (SELECT DISTINCT film_id, actor_id FROM film_actor) l JOIN actor a ON a.actor_id = l.actor_id GROUP BY 1),
     s AS (SELECT film_id, list({'store_id': store_id, 'copies': copies} ORDER BY store_id) AS stores
           FROM (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY 1, 2) i GROUP BY 1)
SELECT f.film_id, title, release_year, rating, coalesce(categories, []) AS categories, coalesce(actors, []) AS actors,
       coalesce(stores, []) AS stores
FROM film f LEFT JOIN c ON c.film_id = f.film_id LEFT JOIN a ON a.film_id = f.film_id LEFT JOIN s ON s.film_id = f.film_id
"""


def _listed(rows: DataFrame, entry: Column, name: str) -> DataFrame:
    """The entries of each film as one sorted list."""
    return rows.groupBy("film_id").agg(F.sort_array(F.collect_list(entry)).alias(name))


def build_film_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return one document per film with its categories, cast and copies per store.

    Every list is made on its own, by film, before it meets the films, so that no list multiplies another.
    """
    film, category, actor = (read_table(spark, root, n) for n in ("film", "category", "actor"))
    in_category = read_table(spark, root, "film_category").select("film_id", "category_id").distinct()
    plays_in = read_table(spark, root, "film_actor").select("film_id", "actor_id").distinct()
    stock = read_table(spark, root, "inventory").groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    lists = [
        _listed(in_category.join(category.select("category_id", "name"), "category_id"), F.col("name"), "categories"),
        _listed(plays_in.join(actor, "actor_id"), F.concat("first_name", F.lit(" "), "last_name"), "actors"),
        _listed(stock, F.struct("store_id", "copies"), "stores")]
    documents = film.select("film_id", "title", "release_year", "rating")
    for entries in lists:
        name = entries.columns[1]
        documents = documents.join(entries, "film_id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    return write_table(documents, table_path(job_dir(spark, "build_film_documents", out), "film_documents"))
