"""Declared rules of the social network's tables, parents first."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.schemas import TS, Reference, Rule, TableSpec, comment_rules

VISIBILITIES = ("public", "friends", "private")
FOLLOW_STATES = ("accepted", "pending", "blocked")

_TYPES = {"id": T.LongType(), "text": T.StringType(), "date": T.DateType(), "time": TS, "degrees": T.DecimalType(9, 6)}


def _table(name: str, columns: str, key: tuple[str, ...], optional: tuple[str, ...] = (), **rest) -> TableSpec:
    """``columns`` lists names and types; all but the ``optional`` ones are required."""
    fields = [T.StructField(c, _TYPES[kind]) for c, kind in (pair.split() for pair in columns.split(", "))]
    return TableSpec(name, T.StructType(fields), key, tuple(f.name for f in fields if f.name not in optional), **rest)


def _refers(column: str, parent: str, key: str) -> Reference:
    return Reference((column,), parent, (key,))


def _from_2000() -> Rule:
    return next(r for r in comment_rules() if r.name == "created_at_from_2000")


def social_specs() -> dict[str, TableSpec]:
    author = _refers("user_id", "user_account", "user_id")
    specs = [
        _table("user_account", "user_id id, username text, email text, full_name text, date_of_birth date, status text, created_at time",
               ("user_id",), ("full_name", "date_of_birth"), unique=(("username",), ("email",)),
               rules=(Rule("username_up_to_30", lambda: F.char_length("username") <= 30),)),
        _table("location", "location_id id, latitude degrees, longitude degrees, city text, country text",
               ("location_id",), ("latitude", "longitude", "city", "country")),
        _table("post", "post_id id, user_id id, content text, visibility text, created_at time, location_id id",
               ("post_id",), ("location_id",), references=(author, _refers("location_id", "location", "location_id")),
               rules=(_from_2000(), Rule("visibility_known", lambda: F.col("visibility").isin(*VISIBILITIES)))),
        _table("post_comment", "comment_id id, post_id id, user_id id, parent_comment_id id, content text, created_at time",
               ("comment_id",), ("parent_comment_id",), rules=comment_rules(),
               references=(author, _refers("post_id", "post", "post_id"), _refers("parent_comment_id", "post_comment", "comment_id"))),
        _table("follow", "follower_user_id id, followed_user_id id, status text, created_at time",
               ("follower_user_id", "followed_user_id"),
               references=(_refers("follower_user_id", "user_account", "user_id"), _refers("followed_user_id", "user_account", "user_id")),
               rules=(_from_2000(), Rule("status_known", lambda: F.col("status").isin(*FOLLOW_STATES)))),
    ]
    return {s.name: s for s in specs}
