"""Integrity jobs over the delivered tables: required columns, keys, uniqueness, references,
row rules, column limits and a summary of every declared constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import integrity as I
from marquee.sources.schemas import RENTAL_TABLES, table_specs
from marquee.sources.tables import read_table, read_tables

CHECK_NOT_NULL_SQL = """
SELECT customer_id, c AS column_name FROM (
  SELECT customer_id, 'customer_id' AS c FROM renter WHERE customer_id IS NULL
  UNION ALL SELECT customer_id, 'first_name' FROM renter WHERE first_name IS NULL
  UNION ALL SELECT customer_id, 'last_name' FROM renter WHERE last_name IS NULL
  UNION ALL SELECT customer_id, 'email' FROM renter WHERE email IS NULL
  UNION ALL SELECT customer_id, 'store_id' FROM renter WHERE store_id IS NULL
  UNION ALL SELECT customer_id, 'address' FROM renter WHERE address IS NULL)
"""

DEFAULT_REQUIRED_RENTER = ("customer_id", "first_name", "last_name", "email", "store_id", "address")


def check_not_null(spark: SparkSession, root: str, table: str = "renter",
                   columns: Sequence[str] = DEFAULT_REQUIRED_RENTER) -> DataFrame:
    """One row per (row, required column left NULL), keyed by the table's first column."""
    df = read_table(spark, root, table)
    return I.check_not_null(df, df.columns[0], columns)


CHECK_PRIMARY_KEY_SQL = """
SELECT 'rental' AS table_name, CAST(rental_id AS VARCHAR) AS key_value, count(*) AS rows
FROM rental WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
UNION ALL SELECT 'rental', '', 1 FROM rental WHERE rental_id IS NULL
UNION ALL
SELECT 'payment', CAST(payment_id AS VARCHAR), count(*)
FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL SELECT 'payment', '', 1 FROM payment WHERE payment_id IS NULL
UNION ALL
SELECT 'film_actor', concat_ws('|', actor_id, film_id), count(*)
FROM film_actor WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
GROUP BY actor_id, film_id HAVING count(*) > 1
UNION ALL SELECT 'film_actor', concat_ws('|', actor_id, film_id), 1 FROM film_actor
WHERE actor_id IS NULL OR film_id IS NULL
"""

DEFAULT_KEYS = (("rental", ("rental_id",)), ("payment", ("payment_id",)),
                ("film_actor", ("actor_id", "film_id")))


def check_primary_key(spark: SparkSession, root: str, keys=DEFAULT_KEYS) -> DataFrame:
    """Key values that are NULL or held by more than one row, per (table, key columns)."""
    parts = [I.check_primary_key(read_table(spark, root, t), t, cols) for t, cols in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_UNIQUE_SQL = """
SELECT email AS value, count(*) AS rows FROM renter WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
"""


def check_unique(spark: SparkSession, root: str, table: str = "renter",
                 columns: Sequence[str] = ("email",)) -> DataFrame:
    """Values of a unique column held by two or more rows (exact comparison, NULLs exempt)."""
    return I.check_unique(read_table(spark, root, table), columns)


CHECK_FOREIGN_KEY_SQL = """
SELECT 'rental' AS child_table, r.rental_id AS child_id, r.inventory_id AS missing_value
FROM rental r WHERE r.inventory_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION ALL
SELECT 'payment', p.payment_id, p.rental_id FROM payment p WHERE p.rental_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL
SELECT 'post_comment', c.comment_id, c.parent_comment_id FROM post_comment c
WHERE c.parent_comment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM post_comment p WHERE p.comment_id = c.parent_comment_id)
"""

DEFAULT_REFERENCES = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("post_comment", "parent_comment_id", "post_comment", "comment_id"),
)


def check_foreign_key(spark: SparkSession, root: str, references=DEFAULT_REFERENCES) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (one row per child row)."""
    parts = []
    for child, col, parent, pcol in references:
        cdf = read_table(spark, root, child)
        parts.append(I.check_foreign_key(cdf, child, cdf.columns[0], col,
                                         read_table(spark, root, parent), pcol))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_PREDICATE_SQL = """
SELECT 'post_comment' AS table_name, 'content_not_blank' AS rule, comment_id AS row_id
FROM post_comment WHERE length(trim(content, ' ')) = 0
UNION ALL
SELECT 'post_comment', 'created_at_from_2000', comment_id FROM post_comment
WHERE created_at < TIMESTAMP '2000-01-01 00:00:00'
UNION ALL
SELECT 'rental', 'return_after_rental', rental_id FROM rental WHERE return_date < rental_date
"""


def check_predicate(spark: SparkSession, root: str, tables=("post_comment", "rental")) -> DataFrame:
    """One row per (row, declared rule) that is FALSE; rules unknown because of NULLs pass."""
    specs = table_specs()
    parts = []
    for t in tables:
        df = read_table(spark, root, t)
        parts.append(I.check_predicate(df, t, df.columns[0], specs[t].rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_COLUMN_TYPES_SQL = """
SELECT 'film' AS table_name, 'title' AS column_name, film_id AS row_id, title AS value FROM film
WHERE length(rtrim(title, ' ')) > 255
UNION ALL SELECT 'film', 'rating', film_id, rating FROM film
WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL SELECT 'film', 'rental_rate', film_id, CAST(rental_rate AS VARCHAR) FROM film
WHERE abs(rental_rate) >= 100
UNION ALL SELECT 'film', 'length', film_id, CAST(length AS VARCHAR) FROM film
WHERE length < 0 OR length > 32767
UNION ALL SELECT 'renter', 'first_name', customer_id, first_name FROM renter
WHERE length(rtrim(first_name, ' ')) > 45
UNION ALL SELECT 'renter', 'last_name', customer_id, last_name FROM renter
WHERE length(rtrim(last_name, ' ')) > 45
"""


def check_column_types(spark: SparkSession, root: str, tables=("film", "staff", "renter")) -> DataFrame:
    """Values breaking declared limits: text length, enum membership, decimal digits, int range."""
    specs = table_specs()
    parts = []
    for t in tables:
        if not specs[t].limits:
            continue
        df = read_table(spark, root, t)
        parts.append(I.check_column_types(df, t, df.columns[0], specs[t].limits))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The declared row rules in SQL, by table and rule name.
_RULE_SQL = {
    ("post_comment", "content_not_blank"): "length(trim(content, ' ')) > 0",
    ("post_comment", "created_at_from_2000"): "created_at >= TIMESTAMP '2000-01-01 00:00:00'",
    ("rental", "return_after_rental"): "return_date >= rental_date",
}


def _validate_tables_sql() -> str:
    specs = table_specs()
    parts = []
    for name in RENTAL_TABLES:
        spec = specs[name]
        keys = ", ".join(spec.key)
        any_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
        no_null = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
        parts.append(
            f"SELECT '{name}' AS table_name, '{I.primary_key_rule(spec)}' AS rule, "
            f"CAST((SELECT count(*) FROM (SELECT {keys} FROM {name} WHERE {no_null} "
            f"GROUP BY {keys} HAVING count(*) > 1)) + (SELECT count(*) FROM {name} WHERE {any_null}) "
            f"AS BIGINT) AS violations")
        for ref in spec.references:
            col, pcol = ref.columns[0], ref.parent_columns[0]
            parts.append(
                f"SELECT '{name}', '{I.reference_rule(ref)}', CAST((SELECT count(*) FROM {name} c "
                f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref.parent} p "
                f"WHERE p.{pcol} = c.{col})) AS BIGINT)")
        for rule in spec.rules:
            parts.append(
                f"SELECT '{name}', '{rule.name}', CAST((SELECT count(*) FROM {name} "
                f"WHERE NOT coalesce({_RULE_SQL[(name, rule.name)]}, true)) AS BIGINT)")
    return "\nUNION ALL\n".join(parts)


VALIDATE_TABLES_SQL = _validate_tables_sql()


def validate_tables(spark: SparkSession, root: str, tables=RENTAL_TABLES) -> DataFrame:
    """Violation counts for every declared key, reference and row rule over all tables."""
    return I.validate_tables(read_tables(spark, root, *tables), table_specs())
