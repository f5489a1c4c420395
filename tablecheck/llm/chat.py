"""Formatting reply trees as conversations for training.

Messages of a tree name the message they reply to.  Every way from the first
message to a last one is a possible conversation; the ways are ranked by the
mean score of their messages, and the best are written out as one text each.

Ways are found by self-joins that double their reach each time: after ``k``
joins a message knows its ancestor ``2**k`` steps up, so a tree a thousand
replies deep takes ten joins.

Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside roles and texts get a backslash after their first character, so
no tokenizer takes them for turns; ``turns`` and ``unescape`` undo that.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.tables import settle

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows the first character of a control string.
_CONTROL_REST = r"\|\w+\|>|/?s>|/?INST\]|</?SYS>>|/?(?:bos|eos|pad|unk|start_of_turn|end_of_turn)>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL_REST})", "$1$2$3")


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """``(tree, id, up, total, depth)`` for 1, 2, 4, ... steps up; the last has ways to the root only."""
    jumps = [settle(messages.select("tree", "id", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).alias("depth")))]
    most = jumps[0].count()
    while 1 << len(jumps) - 1 < most and not jumps[-1].where("up is not null").isEmpty():
        here, above = jumps[-1].alias("here"), jumps[-1].alias("above")
        further = here.where("up is not null").join(
            above, (F.col("here.tree") == F.col("above.tree")) & (F.col("here.up") == F.col("above.id")), "left"
        )
        moved = further.select(
            "here.tree", "here.id", "above.up",
            (F.col("here.total") + F.coalesce("above.total", F.lit(0.0))).alias("total"),
            (F.col("here.depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
        )
        jumps.append(settle(moved.unionByName(here.where("up is null"))))
    return jumps


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The ``paths`` best ways from root to leaf of each tree, one row per message.

    ``messages`` has ``tree``, ``id``, ``parent`` (null for a root) and
    ``score`` (null counts 0); ids are unique in a tree.  Returns ``tree``,
    ``leaf``, ``id`` and ``back``, the message's distance from the leaf.  Equal
    means are ranked by length, longer first, then by leaf.

    A message whose parent is missing is a root.  Messages that reply to each
    other in a circle lead to no root and are left out.
    """
    messages = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    jumps = _jumps(messages)
    parents = messages.select("tree", F.col("parent").alias("id")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    leaves = jumps[-1].where("up is null").join(parents, ["tree", "id"], "left_anti").withColumn("place", F.row_number().over(order))
    ways = settle(leaves.where(F.col("place") <= paths).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("back")))
    known = messages.select("tree", F.col("id").alias("up"))
    for k, jump in enumerate(jumps[:-1]):
        step = jump.where("up is not null").select("tree", "id", "up")
        above = ways.join(step, ["tree", "id"]).join(known, ["tree", "up"], "left_semi")
        ways = settle(ways.unionByName(above.select("tree", "leaf", F.col("up").alias("id"), (F.col("back") + (1 << k)).alias("back"))))
    return ways


def format_paths(messages: DataFrame, paths: int = 1, loss_role: str = "assistant") -> DataFrame:
    """One row per chosen way: ``tree``, ``leaf``, ``formatted``, and ``loss``, the spans that bear loss.

    ``messages`` has ``role`` and ``text`` besides the columns of
    :func:`best_paths`.  ``loss`` holds ``start`` and ``length``, in characters,
    of the texts of ``loss_role``, in order.  Null roles and texts are empty.
    Rows without a tree or an id belong to no conversation; of rows that repeat
    an id in a tree, one counts.
    """
    messages = (
        messages.where("tree is not null and id is not null")
        .groupBy("tree", "id")
        .agg(F.min(F.struct("parent", "score", "role", "text")).alias("m"))
        .select("tree", "id", "m.*")
    )
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR))
    body = escape(F.coalesce("text", F.lit("")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        best_paths(messages, paths)
        .join(messages.select("tree", "id", "role", head.alias("head"), body.alias("body")), ["tree", "id"])
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn").cast("bigint")).over(before), F.lit(0)) + F.length("head"))
    )
    span = F.struct(F.col("start"), F.length("body").cast("bigint").alias("length"))
    return turns.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(-F.col("back"), "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    written = F.filter(F.split(formatted, re.escape(END)), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, SEPARATOR, 1)
        return F.struct(
            unescape(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"),
            unescape(F.substring(t, F.length(role) + len(SEPARATOR) + 1, F.length(t))).alias("text"),
        )

    return F.transform(written, turn)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as one text, with checksums of what can be read back from it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each
    turn replies to the one before; equal turns are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order)
    messages = conversations.select(
        F.col("conv_id").alias("tree"), place.alias("id"), F.when(place > 1, place - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("loss", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (
        format_paths(settle(messages))
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            F.col("tree").alias("conv_id"), F.size(turns).cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"), "formatted", "loss",
        )
    )
