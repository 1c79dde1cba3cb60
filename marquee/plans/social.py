"""Jobs over the social network: timelines, suggestions, loading, importing posts, deleting an account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.changes import Lookup, absent_rows, insert_with_keys, resolve_names
from marquee.operators.graph import descendants
from marquee.operators.loading import screen_rows
from marquee.operators.relational import join_spread
from marquee.plans.common import job_dir
from marquee.session import cut_lineage
from marquee.sources.social import social_specs
from marquee.sources.tables import table_path, write_table


def read_social(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(social_specs()[name].schema).parquet(table_path(root, name))


def accepted_follows(follow: DataFrame) -> DataFrame:
    """Who (``reader``) follows whom (``author``), each pair once; nobody follows themselves."""
    return follow.where("status = 'accepted' AND follower_user_id != followed_user_id").select(
        F.col("follower_user_id").alias("reader"), F.col("followed_user_id").alias("author")).distinct()


HOME_TIMELINES_SQL = """
WITH f AS (SELECT DISTINCT follower_user_id AS a, followed_user_id AS b FROM follow
           WHERE status = 'accepted' AND follower_user_id <> followed_user_id),
     seen AS (SELECT f.a AS user_id, p.post_id, p.user_id AS author_id,
                     row_number() OVER (PARTITION BY f.a ORDER BY p.created_at DESC, p.post_id DESC) AS position
              FROM f JOIN post p ON p.user_id = f.b
              WHERE p.visibility = 'public' OR p.visibility = 'friends'
                    AND EXISTS (SELECT 1 FROM f g WHERE g.a = f.b AND g.b = f.a))
SELECT user_id, CAST(position AS INTEGER) AS position, post_id, author_id FROM seen WHERE position <= 20
"""


def home_timelines(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` latest posts that each account may see from those it follows.

    Friends, who follow each other, also see posts for friends. An author's posts are cut to the latest
    ``k`` that the public and friends can see before they meet the followers, and authors with very many
    followers are joined in parts.
    """
    follows = accepted_follows(read_social(spark, root, "follow"))
    back = follows.select(F.col("author").alias("reader"), F.col("reader").alias("author"), F.lit(True).alias("back"))
    edges = follows.join(back, ["reader", "author"], "left").withColumn("friend", F.coalesce("back", F.lit(False))).drop("back")
    posts = read_social(spark, root, "post").where("visibility IN ('public', 'friends')").select(
        F.col("user_id").alias("author"), "post_id", "created_at", (F.col("visibility") == "public").alias("public"))
    latest = [F.desc("created_at"), F.desc("post_id")]
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*latest))
    for_all = posts.where("public").withColumn("place", place("author")).where(F.col("place") <= k)
    for_friends = posts.withColumn("place", place("author")).where(F.col("place") <= k)
    shown = for_all.withColumn("friend", F.lit(False)).unionByName(for_friends.withColumn("friend", F.lit(True)))
    seen = join_spread(edges, shown.select("author", "post_id", "created_at", F.col("friend").alias("for_friend")), "author")
    ranked = seen.where("friend = for_friend").withColumn("position", place("reader")).where(F.col("position") <= k)
    return ranked.select(F.col("reader").alias("user_id"), "position", "post_id", F.col("author").alias("author_id"))


FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT follower_user_id AS a, followed_user_id AS b FROM follow
           WHERE status = 'accepted' AND follower_user_id <> followed_user_id),
     c AS (SELECT x.a, y.b AS c, count(*) AS shared FROM f x JOIN f y ON y.a = x.b WHERE y.b <> x.a
           AND NOT EXISTS (SELECT 1 FROM follow o WHERE o.follower_user_id = x.a AND o.followed_user_id = y.b) GROUP BY 1, 2)
SELECT a AS user_id, CAST(position AS INTEGER) AS position, c AS suggested_user_id, shared
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY shared DESC, c) AS position FROM c) r WHERE position <= 10
"""


def follow_suggestions(spark: SparkSession, root: str, k: int = 10, paths_per_task: int = 1_000_000) -> DataFrame:
    """The ``k`` accounts most followed by those an account follows, and not known to it yet.

    Two steps along the follow table meet at the account between them. One with very many followers is
    joined in parts. There are far more such paths than follows, so they are counted in as many tasks as
    their number asks for, ``paths_per_task`` in each. The paths of an account stay together, unless it
    has more than that.
    """
    follow = read_social(spark, root, "follow")
    follows = accepted_follows(follow)
    onward = follows.select(F.col("reader").alias("author"), F.col("author").alias("suggested_user_id"))
    steps = onward.groupBy("author").agg(F.count("*").alias("steps"))
    paths = follows.join(steps, "author").groupBy("reader").agg(F.sum("steps").alias("paths"))
    tasks = math.ceil((paths.agg(F.sum("paths")).first()[0] or 1) / paths_per_task)
    parts = paths.select("reader", F.ceil(F.col("paths") / paths_per_task).alias("parts"))
    found = join_spread(follows.join(parts, "reader"), onward, "author", 10_000, math.ceil(tasks / 4)).where("suggested_user_id != reader").select(
        "reader", "parts", "suggested_user_id", F.lit(True).alias("path"))
    known = follow.select(F.col("follower_user_id").alias("reader"), F.col("followed_user_id").alias("suggested_user_id")).join(parts, "reader")
    together = found.unionByName(known, allowMissingColumns=True).select(
        F.col("reader").alias("user_id"), F.pmod(F.xxhash64("suggested_user_id"), "parts").alias("part"), "suggested_user_id", "path")
    shared = together.repartition(tasks, "user_id", "part").groupBy("user_id", "part", "suggested_user_id").agg(
        F.count("path").alias("shared"), F.count("*").alias("rows")).where("shared = rows")
    best = Window.partitionBy("user_id").orderBy(F.desc("shared"), "suggested_user_id")
    ranked = shared.withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select("user_id", "position", "suggested_user_id", "shared")


LOAD_SOCIAL_SCHEMA_SQL = """
WITH RECURSIVE u AS (
  SELECT *, username IS NOT NULL AND email IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
         AND length(username) <= 30
         AND NOT EXISTS (SELECT 1 FROM user_account o WHERE o.user_id < a.user_id AND o.username = a.username)
         AND NOT EXISTS (SELECT 1 FROM user_account o WHERE o.user_id < a.user_id AND o.email = a.email) AS ok
  FROM user_account a),
 p AS (
  SELECT *, content IS NOT NULL AND created_at >= TIMESTAMP '2000-01-01' AND visibility IN ('public', 'friends', 'private')
         AND user_id IN (SELECT user_id FROM u WHERE ok)
         AND (location_id IS NULL OR location_id IN (SELECT location_id FROM location)) AS ok FROM post),
 c AS (
  SELECT *, content IS NOT NULL AND created_at >= TIMESTAMP '2000-01-01' AND length(trim(content, ' ')) > 0
         AND user_id IN (SELECT user_id FROM u WHERE ok) AND post_id IN (SELECT post_id FROM p WHERE ok)
         AND (parent_comment_id IS NULL OR parent_comment_id IN (SELECT comment_id FROM post_comment)) AS ok FROM post_comment),
 lost AS (
  SELECT comment_id FROM c WHERE NOT ok
  UNION SELECT c.comment_id FROM c JOIN lost ON c.parent_comment_id = lost.comment_id),
 f AS (
  SELECT DISTINCT follower_user_id, followed_user_id FROM follow
  WHERE created_at >= TIMESTAMP '2000-01-01' AND status IN ('accepted', 'pending', 'blocked')
        AND follower_user_id IN (SELECT user_id FROM u WHERE ok) AND followed_user_id IN (SELECT user_id FROM u WHERE ok)),
 n AS (
  SELECT 'user_account' AS table_name, (SELECT count(*) FROM u WHERE ok) AS loaded, (SELECT count(*) FROM u) AS total
  UNION ALL SELECT 'location', (SELECT count(*) FROM location), (SELECT count(*) FROM location)
  UNION ALL SELECT 'post', (SELECT count(*) FROM p WHERE ok), (SELECT count(*) FROM p)
  UNION ALL SELECT 'post_comment', (SELECT count(*) FROM c) - (SELECT count(*) FROM lost), (SELECT count(*) FROM c)
  UNION ALL SELECT 'follow', (SELECT count(*) FROM f), (SELECT count(*) FROM follow))
SELECT table_name, loaded AS rows_loaded, total - loaded AS rows_rejected FROM n
"""


def load_social_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the tables parents first; rejected rows go to ``{table}_quarantine`` with a reason.

    Returns the number of loaded and rejected rows of every table.
    """
    folder, loaded, counts = job_dir(spark, "load_social_schema", out), {}, []
    for name, spec in social_specs().items():
        screened = write_table(screen_rows(read_social(spark, root, name), spec, loaded), table_path(folder, f"{name}_screened"))
        right = screened.where(F.col("reason").isNull())
        loaded[name] = write_table(right.drop("reason"), table_path(folder, name))
        rejected = write_table(screened.where(F.col("reason").isNotNull()), table_path(folder, f"{name}_quarantine"))
        counts.append((name, loaded[name].count(), rejected.count()))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_rejected bigint")


def import_named_posts(post: DataFrame, feed: DataFrame, account: DataFrame, location: DataFrame, out: str) -> DataFrame:
    """Add posts that name author and city in words; write the new post table to ``out``.

    ``feed`` has ``source_id``, ``username``, ``city`` and the other columns of a post. A name shared by
    several accounts or places means the lowest id. Posts by unknown authors, without content, or that the
    author has in ``post`` already are left out; an unknown city gives no location. Returns the added posts.
    """
    by_name = lambda table, key, name: table.groupBy(name).agg(F.min(key).alias(key))
    resolved = resolve_names(feed.where(F.col("content").isNotNull()), [
        Lookup(by_name(account, "user_id", "username"), {"username": "username"}, "user_id", "user_id"),
        Lookup(by_name(location, "location_id", "city"), {"city": "city"}, "location_id", "location_id", optional=True)])
    fresh = absent_rows(post, resolved, ["user_id", "content"])
    change = insert_with_keys(post.withColumn("source_id", F.lit(None).cast("bigint")), fresh, "post_id", ["source_id"])
    write_table(change.table.select(*post.columns), out)
    return change.affected.select("source_id", "post_id", "user_id", "location_id")


SOCIAL_DELETE_USER_SQL = """
WITH RECURSIVE who AS (SELECT min(user_id) AS id FROM user_account),
 p AS (SELECT post_id FROM post, who WHERE user_id = id),
 gone AS (
  SELECT comment_id FROM post_comment, who WHERE user_id = id OR post_id IN (SELECT post_id FROM p)
  UNION SELECT c.comment_id FROM post_comment c JOIN gone ON c.parent_comment_id = gone.comment_id),
 n AS (
  SELECT 'user_account' AS table_name, (SELECT count(*) FROM user_account, who WHERE user_id = id) AS gone,
         (SELECT count(*) FROM user_account) AS total
  UNION ALL SELECT 'post', (SELECT count(*) FROM p), (SELECT count(*) FROM post)
  UNION ALL SELECT 'post_comment', (SELECT count(*) FROM post_comment WHERE comment_id IN (SELECT comment_id FROM gone)),
                   (SELECT count(*) FROM post_comment)
  UNION ALL SELECT 'follow', (SELECT count(*) FROM follow, who WHERE follower_user_id = id OR followed_user_id = id),
                   (SELECT count(*) FROM follow))
SELECT table_name, gone AS rows_deleted, total - gone AS rows_left FROM n
"""


def social_delete_user(spark: SparkSession, root: str, user_id: int | None = None, out: str | None = None) -> DataFrame:
    """Delete an account (default: the one with the lowest id) and everything that depends on it.

    Its posts, comments and follows go, comments on its posts, and all replies below a deleted comment.
    Writes the four tables; returns how many rows each lost and kept.
    """
    tables = {n: read_social(spark, root, n) for n in ("user_account", "post", "post_comment", "follow")}
    if user_id is None:
        user_id = tables["user_account"].agg(F.min("user_id")).first()[0]
    own = F.col("user_id").eqNullSafe(F.lit(user_id))
    posts = tables["post"].where(own).select("post_id").distinct()
    comments = tables["post_comment"]
    first = comments.where(own).select("comment_id").unionByName(
        comments.join(posts, "post_id", "left_semi").select("comment_id"))
    gone = descendants(comments, "comment_id", "parent_comment_id", first)
    follows = F.col("follower_user_id").eqNullSafe(F.lit(user_id)) | F.col("followed_user_id").eqNullSafe(F.lit(user_id))
    left = {
        "user_account": tables["user_account"].where(~own), "post": tables["post"].where(~own),
        "post_comment": comments.join(gone, F.col("comment_id") == F.col("id"), "left_anti"),
        "follow": tables["follow"].where(~follows)}
    folder, counts = job_dir(spark, "social_delete_user", out), []
    for name, rows in left.items():
        kept = write_table(rows, table_path(folder, name)).count()
        counts.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, rows_deleted bigint, rows_left bigint")


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH m AS (SELECT user_id, min(user_id) OVER (PARTITION BY email) AS keep FROM user_account),
 gone AS (SELECT user_id, keep FROM m WHERE user_id <> keep),
 f AS (SELECT coalesce(a.keep, follower_user_id) AS a, coalesce(b.keep, followed_user_id) AS b,
              a.keep IS NOT NULL OR b.keep IS NOT NULL AS moved
       FROM follow LEFT JOIN gone a ON a.user_id = follower_user_id LEFT JOIN gone b ON b.user_id = followed_user_id),
 moved AS (SELECT DISTINCT a, b FROM f WHERE moved AND a <> b
           AND NOT EXISTS (SELECT 1 FROM f o WHERE NOT o.moved AND o.a = f.a AND o.b = f.b)),
 n AS (
  SELECT 'user_account' AS table_name, 0 AS changed, (SELECT count(*) FROM gone) AS removed, (SELECT count(*) FROM m) AS total
  UNION ALL SELECT 'post', (SELECT count(*) FROM post WHERE user_id IN (SELECT user_id FROM gone)), 0, (SELECT count(*) FROM post)
  UNION ALL SELECT 'post_comment', (SELECT count(*) FROM post_comment WHERE user_id IN (SELECT user_id FROM gone)), 0,
                   (SELECT count(*) FROM post_comment)
  UNION ALL SELECT 'follow', (SELECT count(*) FROM moved),
                   (SELECT count(*) FROM f WHERE moved) - (SELECT count(*) FROM moved), (SELECT count(*) FROM f))
SELECT table_name, changed AS rows_changed, removed AS rows_removed, total - removed AS rows_left FROM n
"""


def _renamed(table: DataFrame, merges: DataFrame, *references: str) -> DataFrame:
    """Let ``references`` name the surviving accounts; ``_moved`` marks the rows in which one did not."""
    renamed = table.withColumn("_moved", F.lit(False))
    for c in references:
        survivors = merges.select(F.col("user_id").alias("_old"), F.col("survivor_id").alias("_new"))
        renamed = renamed.join(survivors, F.col(c) == F.col("_old"), "left").withColumns(
            {"_moved": F.col("_moved") | F.col("_new").isNotNull(), c: F.coalesce("_new", c)}).drop("_old", "_new")
    return renamed


def merge_duplicate_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge accounts with exactly the same email into the one with the lowest id.

    Posts, comments and follows move to it. A follow that has moved is dropped if it now follows itself or
    repeats another; the latest of several moved ones stays. Accounts without an email stay apart. Writes the
    four tables and ``account_merges``, which says where each removed account went.
    """
    folder = job_dir(spark, "merge_duplicate_accounts", out)
    tables = {n: read_social(spark, root, n) for n in ("user_account", "post", "post_comment", "follow")}
    accounts = tables["user_account"]
    first = accounts.groupBy("email").agg(F.min("user_id").alias("survivor_id"))
    merges = write_table(accounts.join(first, "email").where("user_id != survivor_id").select("user_id", "survivor_id").distinct(),
                         table_path(folder, "account_merges"))
    kept = {"user_account": accounts.join(merges, "user_id", "left_anti").withColumn("_moved", F.lit(False))}
    for name in ("post", "post_comment"):
        kept[name] = _renamed(tables[name], merges, "user_id")
    pair = ["follower_user_id", "followed_user_id"]
    follows = _renamed(tables["follow"], merges, *pair)
    as_before = follows.where("NOT _moved")
    latest = F.max(F.struct("created_at", *[c for c in follows.columns if c not in ("created_at", *pair)]))
    moved = follows.where(f"_moved AND {pair[0]} != {pair[1]}").groupBy(*pair).agg(latest.alias("row")).select(*pair, "row.*")
    kept["follow"] = as_before.unionByName(moved.join(as_before, pair, "left_anti"))
    counts = []
    for name, rows in kept.items():
        changed = write_table(rows.where("_moved").drop("_moved"), table_path(folder, f"{name}_moved"))
        rest = rows.where("NOT _moved").drop("_moved")
        left = write_table(rest.unionByName(changed), table_path(folder, name)).count()
        counts.append((name, changed.count(), tables[name].count() - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_changed bigint, rows_removed bigint, rows_left bigint")


def influence(accounts: DataFrame, follows: DataFrame, keep: float = 0.85, within: float = 0.005) -> DataFrame:
    """PageRank of every ``user_id`` over ``follows`` (``reader``, ``author``), each value to ``within`` of itself.

    Every account starts with an equal share of ``1 - keep`` and hands on ``keep`` of what came in last, in equal
    parts to those it follows or, if there are none, to all. Values are the sum of all that ever comes in.
    If what comes in shrinks between ``low`` and ``high`` times in a round at every account, all that is
    still to come lies between the sums of these two series. The middle is added as soon as they are close.
    """
    ids = accounts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = follows.join(ids.withColumnRenamed("user_id", "reader"), "reader", "left_semi").join(
        ids.withColumnRenamed("user_id", "author"), "author", "left_semi")
    links = cut_lineage(known.select("reader", "author"))
    n = ids.count()
    share = (1 - keep) / max(n, 1)
    state = cut_lineage(ids.join(links.groupBy(F.col("reader").alias("user_id")).agg(F.count("*").alias("follows")), "user_id", "left")
                        .withColumns({"last": F.lit(share), "total": F.lit(share)}))
    idle = F.sum(F.when(F.isnull("follows"), F.col("last")))
    left_over = state.agg(idle).first()[0] or 0.0
    rounds = 1
    while n:
        given = state.where("follows > 0").select(F.col("user_id").alias("reader"), (F.col("last") / F.col("follows")).alias("part"))
        received = links.join(given, "reader").groupBy(F.col("author").alias("user_id")).agg(F.sum("part").alias("got"))
        now = keep * (F.coalesce("got", F.lit(0.0)) + F.lit(left_over / n))
        state = cut_lineage(state.join(received, "user_id", "left").select(
            "user_id", "follows", now.alias("last"), (F.col("total") + now).alias("total"),
            F.when(F.col("last") > 0, now / F.col("last")).alias("shrinks")))
        rounds += 1
        left_over, low, high, most = state.agg(
            idle, F.min("shrinks"), F.max("shrinks"), F.max(F.col("last") / F.col("total"))).first()
        left_over = left_over or 0.0
        if high < 1 and (high / (1 - high) - low / (1 - low)) / 2 * most <= within:
            to_come = (high / (1 - high) + low / (1 - low)) / 2
            return state.select("user_id", (F.col("total") + to_come * F.col("last")).alias("influence"))
        # All later rounds together add at most this share, however unevenly things shrink.
        if most * rounds <= within:
            break
    return state.select("user_id", F.col("total").alias("influence"))


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Score every account by its followers and by how influential these are themselves."""
    return influence(read_social(spark, root, "user_account"), accepted_follows(read_social(spark, root, "follow")))
