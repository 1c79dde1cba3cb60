"""Deletes that follow declared references: cascade, set NULL and restrict.

All doomed keys are decided on the starting state of the tables. A table's doomed rows are the
rows matching the delete predicate (for the starting table) or referring, through a cascading
reference, to a doomed row of a parent; a row reached along several references counts once. A
self-reference is closed over the reply-tree walk, so chains of any depth and loops are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.changes import Change
from marquee.operators.graph import walk_to_root
from marquee.session import cut_lineage
from marquee.sources.schemas import TableSpec


class RestrictViolation(RuntimeError):
    """Raised when a delete would leave rows referring, under a restrict rule, to deleted rows."""

    def __init__(self, table: str, blocking: DataFrame):
        super().__init__(f"delete blocked by rows of {table}")
        self.table = table
        self.blocking = blocking


def _flag_refs(df: DataFrame, hits: list[tuple[str, DataFrame, str]], mark: str) -> tuple[DataFrame, Column]:
    """Left-join ``df`` to each doomed key set and return (tagged rows, any-hit flag).

    The hits of key set ``i`` stand in column ``_{mark}{i}``.
    """
    tagged = df
    flag = F.lit(False)
    for i, (col, keys, pcol) in enumerate(hits):
        k = keys.select(F.col(pcol).alias(f"_d{i}")).distinct().withColumn(f"_{mark}{i}", F.lit(True))
        tagged = tagged.join(k, tagged[col] == k[f"_d{i}"], "left").drop(f"_d{i}")
        flag = flag | F.coalesce(F.col(f"_{mark}{i}"), F.lit(False))
    return tagged, flag


def cascade_delete(
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec],
    table: str,
    pred: Column,
) -> dict[str, Change]:
    """Delete the rows of ``table`` where ``pred`` is TRUE and everything depending on them.

    ``tables`` must be given parents before children. Cascading references among the given
    tables propagate the delete, set-NULL references blank the child column, and a restrict
    reference to a deleted row raises ``RestrictViolation`` before anything is returned.
    """
    doomed: dict[str, DataFrame] = {}
    changes: dict[str, Change] = {}
    for name, df in tables.items():
        spec = specs[name]
        cols = df.columns
        hits = []
        if name == table:
            start = F.coalesce(pred, F.lit(False))
        else:
            start = F.lit(False)
        nulls = []
        for ref in spec.references:
            if ref.parent == name or ref.parent not in doomed:
                continue
            if ref.on_delete == "cascade":
                hits.append((ref.columns[0], doomed[ref.parent], ref.parent_columns[0]))
            elif ref.on_delete == "set_null":
                nulls.append((ref.columns[0], doomed[ref.parent], ref.parent_columns[0]))
        if name != table and not hits and not nulls:
            continue
        tagged, flag = _flag_refs(df, hits, "gone")
        tagged = tagged.withColumn("_gone", start | flag)
        self_refs = [r for r in spec.references if r.parent == name and r.on_delete == "cascade"]
        if self_refs:
            ref = self_refs[0]
            walked = walk_to_root(tagged, ref.parent_columns[0], ref.columns[0],
                                  marked=F.col("_gone"))
            tagged = tagged.drop("_gone").join(
                walked.select(F.col("id").alias(ref.parent_columns[0]),
                              F.col("reaches_marked").alias("_gone")),
                ref.parent_columns[0])
        if nulls:
            ntag, _ = _flag_refs(tagged, nulls, "null")
            for i, (col, _k, _p) in enumerate(nulls):
                ntag = ntag.withColumn(col, F.when(F.coalesce(F.col(f"_null{i}"), F.lit(False)),
                                                   F.lit(None).cast(df.schema[col].dataType))
                                       .otherwise(F.col(col)))
            tagged = ntag
        kept = tagged.where(~F.col("_gone")).select(*cols)
        gone = tagged.where(F.col("_gone")).select(*cols)
        keys = {r.parent_columns[0] for s in specs.values() for r in s.references if r.parent == name}
        if keys:
            # Stored once, so that children do not repeat the deletes of their parents.
            doomed[name] = cut_lineage(gone.select(*sorted(keys)))
        changes[name] = Change(kept, gone)
    _refuse_restricted(tables, specs, doomed, changes)
    return changes


def _refuse_restricted(tables, specs, doomed, changes) -> None:
    """Raise if a remaining row refers to a deleted one under a restrict rule, in any table order."""
    for name, df in tables.items():
        left = changes[name].table if name in changes else df
        for ref in specs[name].references:
            if ref.parent in doomed and ref.on_delete not in ("cascade", "set_null"):
                blocking = restrict_blockers(left, ref.columns[0], doomed[ref.parent], ref.parent_columns[0])
                if not blocking.isEmpty():
                    raise RestrictViolation(name, blocking)


def set_null_on_delete(child: DataFrame, column: str, deleted_keys: DataFrame, key: str) -> DataFrame:
    """Keep every child row; blank ``column`` where it names a deleted key."""
    k = deleted_keys.select(F.col(key).alias("_dk")).distinct().withColumn("_hit", F.lit(True))
    tagged = child.join(k, child[column] == k["_dk"], "left")
    return tagged.withColumn(
        column,
        F.when(F.coalesce(F.col("_hit"), F.lit(False)),
               F.lit(None).cast(child.schema[column].dataType)).otherwise(F.col(column)),
    ).select(*child.columns)


def restrict_blockers(child: DataFrame, column: str, deleted_keys: DataFrame, key: str) -> DataFrame:
    """Child rows that still refer to a key about to be deleted."""
    k = deleted_keys.select(F.col(key).alias("_dk")).distinct()
    return child.join(k, child[column] == k["_dk"], "left_semi")
