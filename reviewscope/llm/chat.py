"""Turns reply trees into training conversations.

Messages name the message that they answer. Every path from a first message to a last reply
is a candidate conversation; paths are ranked by their messages' scores, and each chosen one
becomes one text with a loss mask over the assistant's turns. Paths are found by joining the
table of ancestors with itself, which doubles their reach each time, so a thread of a million
messages takes twenty joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import materialize

HEAD, END = "### ", "</turn>\n"
# What texts and roles hold in place of control strings. The backslash comes first.
ESCAPES = (("\\", "\\\\"), ("###", "\\h"), ("</turn>", "\\t"), ("\n", "\\n"))
MAX_ROUNDS = 40


def escape(text: Column, line: bool = False) -> Column:
    """The text without control strings; for a ``line``, without line feeds either."""
    for plain, coded in ESCAPES if line else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given. A pair of backslashes always is one escaped backslash."""

    def plain(part: Column) -> Column:
        for before, coded in ESCAPES[1:]:
            part = F.replace(part, F.lit(coded), F.lit(before))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def reply_paths(messages: DataFrame, top: int = 1) -> DataFrame:
    """(tree, leaf, id, depth, rank): the messages of each tree's ``top`` best paths.

    ``messages`` has tree, id, parent and score; (tree, id) is unique. A message whose parent is null
    or missing starts a thread. A path's score is the mean of its messages' (null: 0); ties
    go to the smaller leaf id. Messages that answer each other in a circle are on no path.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    state = materialize(
        nodes.join(known, ["tree", "parent"], "left").select(
            "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("depth")
        )
    )
    links, reach = state.select("tree", F.col("up").alias("id")), []
    for _ in range(MAX_ROUNDS):
        open_ = state.where("up is not null")
        if open_.isEmpty() or (len(reach) and 2 ** len(reach) > 2 * state.count()):
            break
        reach.append(open_.select("tree", "id", "up"))
        above = state.select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("higher")
        )
        joined = open_.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("depth") + F.col("higher")).alias("depth"),
        )
        state = materialize(state.where("up is null").unionAll(joined))
    settled = state.where("up is null")
    leaves = settled.join(links, ["tree", "id"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    path = chosen.select("tree", F.col("id").alias("leaf"), "id", "rank")
    for step in reach:
        higher = path.join(step, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), "rank")
        path = path.unionAll(higher)
        path = materialize(path)
    return path.join(settled.select("tree", "id", "depth"), ["tree", "id"]).select("tree", "leaf", "id", "depth", "rank")


def format_conversations(messages: DataFrame, top: int = 1, learn: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, text, loss_mask): one row for each of a tree's ``top`` best paths.

    ``messages`` has tree, id, parent, score, role and text; null texts and roles read as empty.
    ``loss_mask`` lists runs of the text, in order and without gaps, as (length, loss): the
    run of each turn's head, of its words, and of its end. ``loss`` is true for the words of
    the role ``learn``. Other columns are ignored; an empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(HEAD), escape(role, line=True), F.lit("\n")), escape(text)
    run = lambda part, loss: F.struct(F.length(part).alias("length"), loss.alias("loss"))
    turns = messages.select(
        "tree", "id", F.concat(head, body, F.lit(END)).alias("turn"),
        F.array(run(head, F.lit(False)), run(body, role == learn), run(F.lit(END), F.lit(False))).alias("runs"),
    )
    rows = reply_paths(messages, top).join(turns, ["tree", "id"])
    listed = rows.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "runs"))).alias("turns"))
    return listed.select(
        "tree", "leaf", "rank", F.array_join("turns.turn", "").alias("text"), F.flatten("turns.runs").alias("loss_mask")
    )


def read_turns(text: Column, loss_mask: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text, loss)."""
    split = F.split(text, END)

    def turn(part: Column, i: Column) -> Column:
        cut = F.instr(part, "\n")
        return F.struct(
            unescape(F.substring(part, F.lit(len(HEAD) + 1), cut - len(HEAD) - 1)).alias("role"),
            unescape(F.substring(part, cut + 1, F.length(part))).alias("text"),
            F.get(loss_mask, 3 * i + 1)["loss"].alias("loss"),
        )

    return F.transform(F.slice(split, F.lit(1), F.size(split) - 1), turn)


def linear_threads(turns: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations, each answering the one before it.

    Rows stand by ``turn``, then role and text; nulls come first, and repeated rows each count.
    """
    order = Window.partitionBy(key).orderBy(turn, "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(F.col(key).alias("tree"), number.alias("id"), (number - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
