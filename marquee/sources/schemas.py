"""Declared schema of the rental database: column types, keys, references, rules and limits.

One ``TableSpec`` per table. Readers use the types, integrity jobs use the keys, references, rules
and limits, and cascading deletes follow the references' delete actions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

# The five film ratings the catalog accepts, exactly as stored (an enum in the source database).
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class Reference:
    """``columns`` of the owning table refer to ``parent_columns`` of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "cascade"  # cascade | set_null | restrict

    @property
    def name(self) -> str:
        return "fk_" + "_".join(self.columns) + "__" + self.parent


@dataclass(frozen=True)
class Rule:
    """A row rule; a row violates it only where its expression evaluates to FALSE.

    The expression is built on use (``make`` returns it), so specs can be read without a Spark
    session.
    """

    name: str
    make: Callable[[], Column]

    @property
    def expr(self) -> Column:
        return self.make()


@dataclass(frozen=True)
class Limit:
    """A declared column limit: text length, enum set, decimal digits or integer range."""

    column: str
    kind: str  # length | enum | decimal | int_range
    value: tuple


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    rules: tuple[Rule, ...] = ()
    limits: tuple[Limit, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def comment_rules() -> tuple[Rule, ...]:
    """Comment content must not be blank after trimming U+0020; creation time from 2000 on."""
    return (
        Rule("content_not_blank", lambda: F.length(F.trim(F.col("content"))) > 0),
        Rule("created_at_from_2000",
             lambda: F.col("created_at") >= F.lit("2000-01-01 00:00:00").cast(TS)),
    )


def rental_rules() -> tuple[Rule, ...]:
    return (Rule("return_after_rental", lambda: F.col("return_date") >= F.col("rental_date")),)


def table_specs() -> dict[str, TableSpec]:
    """Specs of the twelve delivered tables, in dependency order (parents first)."""
    specs = [
        TableSpec(
            "category",
            _schema(("category_id", T.IntegerType()), ("name", T.StringType()), ("last_update", TS)),
            key=("category_id",),
            required=("category_id", "name", "last_update"),
        ),
        TableSpec(
            "staff",
            _schema(
                ("staff_id", T.IntegerType()), ("store_id", T.IntegerType()),
                ("first_name", T.StringType()), ("last_name", T.StringType()),
                ("email", T.StringType()), ("active", T.BooleanType()), ("last_update", TS),
            ),
            key=("staff_id",),
            required=("staff_id", "store_id", "first_name", "last_name", "email", "active",
                      "last_update"),
            references=(Reference(("store_id",), "store", ("store_id",), "restrict"),),
            defaults={"active": True},
        ),
        TableSpec(
            "store",
            _schema(
                ("store_id", T.IntegerType()), ("manager_staff_id", T.IntegerType()),
                ("address", T.StringType()), ("address2", T.StringType()),
                ("city", T.StringType()), ("last_update", TS),
            ),
            key=("store_id",),
            required=("store_id", "manager_staff_id", "address", "city", "last_update"),
            references=(Reference(("manager_staff_id",), "staff", ("staff_id",), "restrict"),),
        ),
        TableSpec(
            "film",
            _schema(
                ("film_id", T.LongType()), ("title", T.StringType()),
                ("description", T.StringType()), ("release_year", T.IntegerType()),
                ("language_id", T.IntegerType()), ("rental_duration", T.ShortType()),
                ("rental_rate", MONEY), ("length", T.ShortType()),
                ("replacement_cost", MONEY), ("rating", T.StringType()),
                ("special_features", T.ArrayType(T.StringType())), ("last_update", TS),
            ),
            key=("film_id",),
            required=("film_id", "title", "description", "language_id", "rental_duration",
                      "rental_rate", "replacement_cost", "rating", "last_update"),
            limits=(
                Limit("title", "length", (255,)),
                Limit("rating", "enum", RATINGS),
                Limit("rental_rate", "decimal", (4, 2)),
                Limit("length", "int_range", (0, 32767)),
            ),
        ),
        TableSpec(
            "film_category",
            _schema(("film_id", T.LongType()), ("category_id", T.IntegerType()), ("last_update", TS)),
            key=("film_id", "category_id"),
            required=("film_id", "category_id", "last_update"),
            references=(
                Reference(("film_id",), "film", ("film_id",)),
                Reference(("category_id",), "category", ("category_id",), "restrict"),
            ),
        ),
        TableSpec(
            "actor",
            _schema(("actor_id", T.LongType()), ("first_name", T.StringType()),
                    ("last_name", T.StringType()), ("last_update", TS)),
            key=("actor_id",),
            required=("actor_id", "first_name", "last_name", "last_update"),
        ),
        TableSpec(
            "film_actor",
            _schema(("actor_id", T.LongType()), ("film_id", T.LongType()), ("last_update", TS)),
            key=("actor_id", "film_id"),
            required=("actor_id", "film_id", "last_update"),
            references=(
                Reference(("actor_id",), "actor", ("actor_id",)),
                Reference(("film_id",), "film", ("film_id",)),
            ),
        ),
        TableSpec(
            "renter",
            _schema(
                ("customer_id", T.LongType()), ("store_id", T.IntegerType()),
                ("first_name", T.StringType()), ("last_name", T.StringType()),
                ("email", T.StringType()), ("address", T.StringType()),
                ("address2", T.StringType()), ("active", T.BooleanType()),
                ("create_date", T.DateType()), ("last_update", TS),
            ),
            key=("customer_id",),
            required=("customer_id", "first_name", "last_name", "email", "store_id", "address"),
            references=(Reference(("store_id",), "store", ("store_id",), "set_null"),),
            limits=(Limit("first_name", "length", (45,)), Limit("last_name", "length", (45,))),
            defaults={"active": True},
        ),
        TableSpec(
            "inventory",
            _schema(("inventory_id", T.LongType()), ("film_id", T.LongType()),
                    ("store_id", T.IntegerType()), ("last_update", TS)),
            key=("inventory_id",),
            required=("inventory_id", "film_id", "store_id", "last_update"),
            references=(
                Reference(("film_id",), "film", ("film_id",)),
                Reference(("store_id",), "store", ("store_id",), "restrict"),
            ),
        ),
        TableSpec(
            "rental",
            _schema(
                ("rental_id", T.LongType()), ("rental_date", TS), ("inventory_id", T.LongType()),
                ("customer_id", T.LongType()), ("return_date", TS), ("staff_id", T.IntegerType()),
                ("last_update", TS),
            ),
            key=("rental_id",),
            required=("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id",
                      "last_update"),
            references=(
                Reference(("inventory_id",), "inventory", ("inventory_id",)),
                Reference(("customer_id",), "renter", ("customer_id",)),
                Reference(("staff_id",), "staff", ("staff_id",), "restrict"),
            ),
            rules=rental_rules(),
        ),
        TableSpec(
            "payment",
            _schema(
                ("payment_id", T.LongType()), ("customer_id", T.LongType()),
                ("staff_id", T.IntegerType()), ("rental_id", T.LongType()), ("amount", MONEY),
                ("payment_date", TS),
            ),
            key=("payment_id",),
            required=("payment_id", "customer_id", "staff_id", "amount", "payment_date"),
            references=(
                Reference(("rental_id",), "rental", ("rental_id",)),
                Reference(("customer_id",), "renter", ("customer_id",)),
                Reference(("staff_id",), "staff", ("staff_id",), "restrict"),
            ),
        ),
        TableSpec(
            "post_comment",
            _schema(
                ("comment_id", T.LongType()), ("post_id", T.LongType()), ("user_id", T.LongType()),
                ("parent_comment_id", T.LongType()), ("content", T.StringType()),
                ("created_at", TS),
            ),
            key=("comment_id",),
            required=("comment_id", "post_id", "user_id", "created_at"),
            references=(Reference(("parent_comment_id",), "post_comment", ("comment_id",)),),
            rules=comment_rules(),
        ),
    ]
    return {s.name: s for s in specs}


RENTAL_TABLES = (
    "category", "store", "staff", "film", "film_category", "actor", "film_actor", "renter",
    "inventory", "rental", "payment", "post_comment",
)
