"""Chats from reply trees, formatted with a loss mask.

Messages name the message they reply to. Each path from a first message to one without replies
is a conversation. Paths are found by doubling: with every round of self-joins each message
knows an ancestor twice as far up, so a tree of depth n takes log2(n) rounds, and only the
leaves gather the messages above them. Branches are ranked by the mean score of their messages,
and the best ones of each tree are formatted.

A turn is written as its start mark, the role, a line break, the text and its end mark. Where a
text holds a control string itself, a backslash behind the string's first sign breaks it, and one
more backslash where there are some already, so that reading takes away exactly what writing
added. Roles are written as in a url's query.

Null roles and texts are empty, and null scores are 0. A reply to an unknown message starts a
tree, as does a message without a parent. Messages that reply to each other in a circle, and all
replies to them, belong to no path. Rows that repeat a message's id are replies of their own, and
what follows them follows each. Only DataFrame functions run here.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat formats; none may appear in a formatted text.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = "|".join(re.escape(control[1:]).replace("/", "/") for control in CONTROL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_REST})", "$1$2")


def link_turns(turns: DataFrame) -> DataFrame:
    """Messages of flat logs (``conv_id``, ``turn``, ``role``, ``text``), each a reply to the one
    before it. Equal turns follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
            .select(F.col("conv_id").alias("tree"), "message",
                    F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of trees (``tree``, ``message``, ``parent``), a row for each message
    on a path: ``tree``, ``leaf``, ``message`` and how far it is ``above`` the leaf."""
    ids = messages.select("tree", "message", "parent")
    up = (ids.where("parent is not null").alias("m")
          .join(ids.alias("p"), F.expr("m.tree <=> p.tree and m.parent = p.message"))
          .select("m.tree", "m.message", F.col("m.parent").alias("ancestor"))).checkpoint()
    parents = up.select("tree", F.col("ancestor").alias("message")).distinct()
    found = (ids.alias("m").join(parents.alias("p"), F.expr(
        "m.tree <=> p.tree and m.message = p.message"), "left_anti")
        .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above")))
    distance, longest = 1, ids.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while distance <= longest and not up.isEmpty():
        higher = (found.alias("f").join(up.alias("u"), F.expr(
            "f.tree <=> u.tree and f.message = u.message"))
            .select("f.tree", "f.leaf", F.col("u.ancestor").alias("message"),
                    (F.col("f.above") + distance).alias("above")))
        found = found.unionByName(higher).checkpoint()
        up = (up.alias("a").join(up.alias("b"), F.expr(
            "a.tree <=> b.tree and a.ancestor = b.message"))
            .select("a.tree", "a.message", "b.ancestor")).checkpoint()
        distance *= 2
    # whoever has an ancestor further up than there are messages goes round in a circle
    return found.alias("f").join(up.alias("u"), F.expr(
        "f.tree <=> u.tree and f.leaf = u.message"), "left_anti")


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree as text.

    Returns ``tree``, ``branch`` (its rank, from 1), ``score``, ``formatted``, and ``loss_spans``:
    start and length, in characters, of each assistant text in ``formatted``.
    """
    turn = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    written = messages.select(
        "tree", "message", F.coalesce("score", F.lit(0.0)).alias("score"),
        turn.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"))
    steps = paths(messages).alias("s").join(written.alias("w"), F.expr(
        "s.tree <=> w.tree and s.message = w.message"))
    whole = steps.groupBy("s.tree", "s.leaf").agg(
        F.avg("w.score").alias("score"),
        F.sort_array(F.collect_list(F.struct(
            (-F.col("above")).alias("place"), "head", "body", "learned"))).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    best = whole.withColumn("branch", rank).where(F.col("branch") <= branches)
    size = F.char_length
    starts = F.aggregate(
        "turns", F.struct(F.lit(0).alias("end"),
                          F.lit(None).cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["end"] + size(t["head"]) + size(t["body"]) + len(END) + 1).alias("end"),
            F.when(t["learned"], F.concat(
                F.coalesce(done["spans"], F.array().cast("array<struct<start: int, length: int>>")),
                F.array(F.struct((done["end"] + size(t["head"])).alias("start"),
                                 size(t["body"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["head"], t["body"], F.lit(END + "\n"))), "")
    return best.select("tree", "branch", "score", text.alias("formatted"),
                       F.coalesce(starts["spans"], F.array().cast(
                           "array<struct<start: int, length: int>>")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as written before escaping: role and text."""
    parts = F.slice(F.split(formatted, re.escape(START)), 2, 1 << 30)
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(part, rf"(?s)^[^\n]*\n(.*){re.escape(END)}\n$", 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, one piece after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
