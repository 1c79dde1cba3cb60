"""Reply-thread jobs over ``post_comment``: roots and depths, thread sizes, and cascading deletes
of comments with all their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import ts_literal
from marquee.operators.graph import ROOT, walk_to_root
from marquee.session import new_run_dir
from marquee.sources.tables import read_table, table_path, write_table


# Each comment walks up its parent chain; a chain ends at a root (NULL parent), stops at a
# missing parent, or is cut after as many steps as there are comments (a loop).
_WALK_SQL = """
WITH RECURSIVE walk(comment_id, cur, parent, steps) AS (
  SELECT comment_id, comment_id, parent_comment_id, 0 FROM post_comment
  UNION ALL
  SELECT w.comment_id, p.comment_id, p.parent_comment_id, w.steps + 1
  FROM walk w JOIN post_comment p ON p.comment_id = w.parent
  WHERE w.steps < (SELECT count(*) FROM post_comment)
)"""

COMMENT_THREAD_DEPTH_SQL = _WALK_SQL + """
SELECT c.comment_id, r.cur AS root_comment_id, CAST(r.steps AS INTEGER) AS depth
FROM post_comment c
LEFT JOIN (SELECT comment_id, cur, steps FROM walk WHERE parent IS NULL) r
       ON r.comment_id = c.comment_id
"""

COMMENT_THREAD_SIZES_SQL = _WALK_SQL + """
SELECT cur AS root_comment_id, count(*) AS comments, CAST(max(steps) AS INTEGER) AS max_depth
FROM walk WHERE parent IS NULL GROUP BY cur
"""

DELETE_CASCADE_TREE_SQL = _WALK_SQL + """
SELECT c.comment_id, c.parent_comment_id, c.created_at FROM post_comment c
WHERE c.comment_id NOT IN (
  SELECT w.comment_id FROM walk w JOIN post_comment d ON d.comment_id = w.cur
  WHERE d.created_at < TIMESTAMP '2016-01-01 00:00:00')
"""


def thread_positions(comments: DataFrame) -> DataFrame:
    """Per comment: its root comment and depth (NULL for chains that dangle or loop)."""
    walked = walk_to_root(comments, "comment_id", "parent_comment_id")
    return walked.select(F.col("id").alias("comment_id"), "root_id", "depth", "status")


def comment_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's root comment and depth in its reply tree; NULL for dangling or looping
    chains."""
    pos = thread_positions(read_table(spark, root, "post_comment"))
    return pos.select("comment_id", F.col("root_id").alias("root_comment_id"),
                      F.col("depth").cast("int"))


def comment_thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per root comment: comments in its tree (itself included) and the tree's greatest depth."""
    pos = thread_positions(read_table(spark, root, "post_comment")).where(F.col("status") == ROOT)
    return pos.groupBy(F.col("root_id").alias("root_comment_id")).agg(
        F.count(F.lit(1)).alias("comments"), F.max("depth").cast("int").alias("max_depth"))


def delete_subtrees(comments: DataFrame, doomed) -> tuple[DataFrame, DataFrame]:
    """Split comments into (survivors, deleted): a comment goes when its own parent chain, itself
    included, holds a doomed comment. Loops reached anywhere go whole."""
    walked = walk_to_root(comments, "comment_id", "parent_comment_id", marked=doomed)
    flags = walked.select(F.col("id").alias("comment_id"), F.col("reaches_marked").alias("_gone"))
    tagged = comments.join(flags, "comment_id")
    return (tagged.where(~F.col("_gone")).drop("_gone"), tagged.where(F.col("_gone")).drop("_gone"))


def delete_cascade_tree(spark: SparkSession, root: str, before="2016-01-01 00:00:00",
                        out: str | None = None) -> DataFrame:
    """Delete comments created before ``before`` and all their replies at any depth; write the
    surviving table and return it."""
    comments = read_table(spark, root, "post_comment")
    survivors, _ = delete_subtrees(comments, F.col("created_at") < ts_literal(before))
    out = out or new_run_dir(spark, "delete_cascade_tree")
    stored = write_table(survivors, table_path(out, "post_comment"))
    return stored.select("comment_id", "parent_comment_id", "created_at")
