"""Reply trees as chat transcripts: find root-to-leaf paths, keep the best branches, format them.

Everything runs on DataFrame operations. Paths are found by self-joins whose reach doubles each time,
so a tree of depth d takes about log2(d) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import stage

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Mark strings that look like control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on the marker's line, so their line ends are encoded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """Tables (node, up, gain): from each node 1, 2, 4, ... replies up, with the scores passed.

    ``gain`` sums the scores from the node itself up to, but not including, ``up``. A parent that
    does not exist ends the path. Stops when no path is longer, or at the longest possible one.
    """
    known = messages.select(F.col("node").alias("_known"))
    step = stage(
        messages.where("parent IS NOT NULL").join(known, F.col("parent") == F.col("_known"))
        .select("node", F.col("parent").alias("up"), F.col("score").alias("gain")),
        "reply_steps",
    )
    levels, reach, longest = [], 1, step.count()
    while reach <= longest:
        levels.append(step)
        above = step.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("gain").alias("_gain"))
        step = stage(
            step.join(above, F.col("up") == F.col("_node"))
            .select("node", F.col("_up").alias("up"), (F.col("gain") + F.col("_gain")).alias("gain")),
            "reply_steps",
        )
        reach *= 2
        if step.isEmpty():
            break
    return levels


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the ``branches`` best root-to-leaf paths of every tree.

    ``messages`` has ``node`` (unique), ``parent``, ``score`` and any other columns. A path's score is
    the mean score of its messages (null counts as 0); ties go to the smaller leaf. Returns the other
    columns with ``root``, ``leaf``, ``branch`` (from 1) and ``depth`` (0 at the root). Messages whose
    parents form a loop have no root and are left out.
    """
    light = stage(messages.select("node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "reply_nodes")
    levels = _jumps(light)
    inner = light.select(F.col("parent").alias("_parent")).where("_parent IS NOT NULL").distinct()
    tops = light.select("node", F.col("score").alias("total"), F.col("node").alias("leaf"))
    tops = tops.join(inner, F.col("node") == F.col("_parent"), "left_anti").withColumn("length", F.lit(0))
    for k, level in reversed(list(enumerate(levels))):
        up = level.select(F.col("node").alias("_node"), "up", "gain")
        tops = tops.join(up, F.col("node") == F.col("_node"), "left").select(
            F.coalesce("up", "node").alias("node"), "leaf",
            (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            (F.col("length") + F.when(F.col("up").isNotNull(), 2**k).otherwise(0)).alias("length"),
        )
    # ``total`` counts the leaf twice and leaves out the root, so both are put right here.
    scores = light.select(F.col("node").alias("_node"), F.col("score").alias("_score"))
    leaves = light.select(F.col("node").alias("_leaf"), F.col("score").alias("_leaf_score"))
    ranked = (
        tops.join(scores, F.col("node") == F.col("_node")).join(leaves, F.col("leaf") == F.col("_leaf"))
        .withColumn("mean", (F.col("total") - F.col("_leaf_score") + F.col("_score")) / (F.col("length") + 1))
        .withColumn("branch", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("mean"), "leaf")))
        .where(F.col("branch") <= branches)
        .select(F.col("node").alias("root"), "leaf", "branch", "length")
    )
    path = stage(ranked, "reply_branches").withColumns({"node": F.col("leaf"), "depth": F.col("length")})
    for k, level in reversed(list(enumerate(levels))):
        up = level.select(F.col("node").alias("_node"), "up")
        own = F.struct("node", "depth")
        higher = F.struct(F.col("up").alias("node"), (F.col("depth") - 2**k).alias("depth"))
        both = F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, higher))
        path = path.join(up, F.col("node") == F.col("_node"), "left").select(
            "root", "leaf", "branch", F.inline(both)
        )
    rest = messages.drop("root", "leaf", "branch", "depth", "parent", "score")
    return path.join(rest.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node")).drop("_node")


def format_chats(path: DataFrame, *keys: str, order: str = "depth", learn: str = "assistant") -> DataFrame:
    """One transcript per group of ``keys``: ``formatted`` and its ``loss`` spans.

    Every message becomes a marked turn of ``role`` and ``text`` (null: empty) in ``order``. A loss span
    says which characters of the transcript are learnt from, which are the texts of role ``learn``:
    ``turn`` (from 0), ``offset`` in that turn's part after its start marker, ``start`` in the whole
    transcript, and ``length``.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = path.select(*keys, F.col(order).alias("_order"), (role == learn).alias("_learn"), head.alias("_head"), text.alias("_text"))
    block = F.concat("_head", "_text", F.lit(END + "\n"))
    before = Window.partitionBy(*keys).orderBy("_order")
    placed = turns.select(
        *keys, "_order", "_learn", block.alias("_block"), F.length("_head").alias("_skip"),
        F.length("_text").alias("_length"), (F.row_number().over(before) - 1).alias("_turn"),
        (F.sum(F.length(block).cast("long")).over(before) - F.length(block)).alias("_at"),
    )
    span = F.struct(
        F.col("_turn").alias("turn"), (F.col("_skip") - len(START)).alias("offset"),
        (F.col("_at") + F.col("_skip")).alias("start"), F.col("_length").alias("length"),
    )
    grouped = placed.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_turn", "_block"))).alias("_blocks"),
        F.sort_array(F.collect_list(F.when(F.col("_learn"), span))).alias("loss"),
    )
    return grouped.select(*keys, F.array_join(F.col("_blocks._block"), "").alias("formatted"), "loss")


def read_chats(chats: DataFrame) -> DataFrame:
    """Read transcripts back: adds ``turns`` (role and text) and ``learnt``, the text under the mask."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>", -1), 2, 2**31 - 1)
    chats = chats.withColumn("_parts", parts)
    turn = lambda part: F.struct(
        _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(part.substr(
            F.instr(part, "\n") + 1, F.length(part) - F.instr(part, "\n") - len(END) - 1
        )).alias("text"),
    )
    learnt = F.transform("loss", lambda s: unescape(F.get("_parts", s["turn"]).substr(s["offset"] + 1, s["length"])))
    return chats.withColumns({"turns": F.transform("_parts", turn), "learnt": F.array_join(learnt, "")}).drop("_parts")


def chat_digests(messages: DataFrame, key: str) -> DataFrame:
    """Format the best path of every tree and report digests of what reads back from the transcripts.

    ``key`` names the column that all messages of a tree share.
    """
    chats = read_chats(format_chats(best_paths(messages), key, "root"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        key,
        F.size("turns").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
