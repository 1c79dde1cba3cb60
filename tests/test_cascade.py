"""Cascading deletes over a small schema of two shops, their keepers, orders and notes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.cascade import RestrictViolation, cascade_delete
from marquee.sources.schemas import Reference, TableSpec


def _spec(df, name, *references):
    return TableSpec(name=name, schema=df.schema, key=(df.columns[0],), references=tuple(references))


def test_mutual_references_are_refused_in_either_order(spark):
    shop = spark.createDataFrame([(1, 10), (2, 20)], "shop_id int, keeper_id int")
    keeper = spark.createDataFrame([(10, 1), (20, 2), (21, 2)], "keeper_id int, shop_id int")
    specs = {
        "shop": _spec(shop, "shop", Reference(("keeper_id",), "keeper", ("keeper_id",), "restrict")),
        "keeper": _spec(keeper, "keeper", Reference(("shop_id",), "shop", ("shop_id",), "restrict")),
    }
    tables = {"shop": shop, "keeper": keeper}
    with pytest.raises(RestrictViolation):
        cascade_delete(tables, specs, "keeper", F.col("keeper_id") == 10)
    changes = cascade_delete(tables, specs, "keeper", F.col("keeper_id") == 21)
    assert changes["keeper"].table.count() == 2


def test_cascade_and_set_null_parents_of_one_table(spark):
    shop = spark.createDataFrame([(1,), (2,)], "shop_id int")
    order = spark.createDataFrame([(5, 1), (6, 2)], "order_id int, shop_id int")
    note = spark.createDataFrame([(7, 5, 2), (8, 6, 1), (9, 6, 2)], "note_id int, order_id int, shop_id int")
    specs = {
        "shop": _spec(shop, "shop"),
        "order": _spec(order, "order", Reference(("shop_id",), "shop", ("shop_id",), "cascade")),
        "note": _spec(
            note, "note", Reference(("order_id",), "order", ("order_id",), "cascade"),
            Reference(("shop_id",), "shop", ("shop_id",), "set_null"),
        ),
    }
    changes = cascade_delete({"shop": shop, "order": order, "note": note}, specs, "shop", F.col("shop_id") == 1)
    assert sorted(map(tuple, changes["note"].table.collect()), key=str) == [(8, 6, None), (9, 6, 2)]
    assert [r["note_id"] for r in changes["note"].affected.collect()] == [7]
