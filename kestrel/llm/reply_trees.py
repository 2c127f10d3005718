"""Conversations from reply trees: branches are listed by self-joins, ranked and written as marked text.

A tree's messages each name the message they answer.  Pointers to the parent are joined to themselves
into pointers 2, 4, 8, ... messages up, and each of them doubles the part of every branch that is listed,
so a thread of a thousand replies takes ten rounds.  Rounds move ids only; texts are shuffled once, by tree.

In the written text a turn is ``<role>`` ROLE ``<turn>`` TEXT ``</turn>`` and a line feed.  Where a role or
text itself holds one of these marks, a backslash is put after its ``<``, in front of any that are there already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

ROLE, TURN, END = "<role>", "<turn>", "</turn>\n"
_MARK = r"(\\*(?:role|turn|/turn)>)"
KEYS = ["tree_id", "message_id"]


def escape(text: Column) -> Column:
    """``text`` without any mark of the template in it; :func:`unescape` gives it back.  Null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "<" + _MARK, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARK, "<$1")


def thread(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Rows of linear conversations as messages that each answer the one before.

    A message's id is a hash of its turn number, role and text.  Rows without a turn number come last, rows that
    share one follow in a fixed order, and repeated rows are turns of their own.
    """
    rows = turns.select(F.col(conversation).alias("tree_id"), F.xxhash64(turn, "role", "text").alias("message_id"),
                        F.col(turn).alias("turn"), "role", "text")
    order = Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("turn"), "message_id")
    return rows.select(*KEYS, F.lag("message_id").over(order).alias("parent_id"), "role", "text",
                       F.lit(None).cast("double").alias("score"))


def list_branches(messages: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, message_id, distance)``: every message on the way from each leaf up to its root.

    A leaf is a message that nobody else answers.  Raises ValueError when messages answer each other in a circle.
    """
    shared_dir(messages.sparkSession)
    ids = messages.select(*KEYS, "parent_id").dropna(subset=KEYS).checkpoint()
    known = ids.select("tree_id", F.col("message_id").alias("above"))
    links = ids.filter("parent_id != message_id").select(*KEYS, F.col("parent_id").alias("above")).distinct()
    jumps = links.join(known, ["tree_id", "above"], "left_semi").checkpoint()
    answered = jumps.select("tree_id", F.col("above").alias("message_id"))
    leaves = ids.join(answered, KEYS, "left_anti").select(*KEYS).distinct()
    listed = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("distance"))
    step, n = 1, ids.count()
    while not jumps.isEmpty():
        if step > n:
            raise ValueError("messages answer each other in a circle")
        farther = listed.join(jumps, KEYS).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("distance") + step).alias("distance"))
        listed = listed.unionByName(farther.checkpoint())
        upper = jumps.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        jumps = jumps.join(upper, ["tree_id", "above"]).select(*KEYS, F.col("next").alias("above")).checkpoint()
        step *= 2
    return listed


def rank_branches(branches: DataFrame, messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """``branches`` of the ``per_tree`` best leaves of each tree (None: all), with their ``rank`` from 1.

    The best branch has the highest mean score; messages without a score count as 0, and ties go to the
    smallest leaf id.
    """
    scores = messages.filter("score IS NOT NULL").groupBy(*KEYS).agg(F.max("score").alias("score"))
    mean = F.sum(F.coalesce("score", F.lit(0.0))) / F.count(F.lit(1))
    by_leaf = branches.join(scores, KEYS, "left").groupBy("tree_id", "leaf_id").agg(mean.alias("mean"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id")
    ranked = by_leaf.select("tree_id", "leaf_id", F.row_number().over(order).alias("rank"))
    chosen = ranked if per_tree is None else ranked.filter(F.col("rank") <= per_tree)
    return branches.join(chosen, ["tree_id", "leaf_id"])


def format_conversations(messages: DataFrame, per_tree: int | None = 1, learn_role: str = "assistant") -> DataFrame:
    """``(tree_id, rank, n_turns, text, loss_spans)``: the best branches of each tree as marked text.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored.  A
    parent that is not in the table ends the branch.  ``loss_spans`` are the places of the texts by
    ``learn_role`` in the written text: ``(start, length)`` in UTF-8 bytes from 0.  Null roles and texts
    count as empty, and rows without a tree or message id are left out.  Rows that share a message id are
    turns that follow each other.  A written conversation is one value, so it must stay below 2 GB.
    """
    chosen = rank_branches(list_branches(messages), messages, per_tree)
    places = chosen.groupBy(*KEYS).agg(F.collect_list(F.struct("rank", (-F.col("distance")).alias("place"))).alias("places"))
    said = messages.dropna(subset=KEYS).select(
        *KEYS, F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TURN)).alias("head"), escape(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"))
    # Texts and their places meet in windows, which a layout by tree serves as well as the steps after; a join
    # would shuffle the texts by message first.
    together = said.unionByName(places, allowMissingColumns=True).repartition("tree_id")
    found = F.first("places", ignorenulls=True).over(Window.partitionBy(*KEYS))
    turns = together.withColumn("places", found).filter("head IS NOT NULL").select(
        "tree_id", "head", "body", "learn", F.concat("head", "body", F.lit(END)).alias("piece"), F.inline("places"))
    before = Window.partitionBy("tree_id", "rank").orderBy("place", "piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)) + F.octet_length("head")
    placed = turns.select("tree_id", "rank", "place", "piece",
                          F.when(F.col("learn"), F.struct(start.alias("start"), F.octet_length("body").cast("long").alias("length"))).alias("span"))
    whole = placed.groupBy("tree_id", "rank").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "span"))).alias("turns"))
    return whole.select("tree_id", "rank", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("text"),
                        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """``array<struct<role, text>>`` of a written conversation, as they were before."""
    def turn(piece: Column) -> Column:
        parts = F.split(piece, TURN, 2)
        return F.struct(unescape(F.substring(parts[0], len(ROLE) + 1, F.length(parts[0]))).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.filter(F.split(text, END), lambda piece: piece != ""), turn)


def read_learned(text: Column, spans: Column) -> Column:
    """``array<string>``: what the ``spans`` of a written conversation cover, unescaped."""
    raw = text.cast("binary")
    return F.transform(spans, lambda s: unescape(F.substring(raw, (s.start + 1).cast("int"), s.length.cast("int")).cast("string")))
