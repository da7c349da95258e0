"""Formats reply trees as conversations, one for each chosen path from a root to a leaf.

Self-joins double the number of replies that each message looks up the tree, so a tree of depth
``d`` takes about ``log2 d`` rounds; the same steps, taken back from the longest to the shortest,
list the messages of the chosen paths. Paths are ranked by the mean score of their messages.

A turn reads ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end. Strings in
a text that a model could take for control strings get a backslash after their first character,
and one that is there already gets one more, so reading restores every text. Only built-in
functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages on the ``best`` paths of every tree, by mean score, then by leaf.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Returns ``tree`` (a struct of the tree_id), ``leaf``, ``depth`` (1 for the root), ``role`` and
    ``text``. A message whose parent is null or missing is a root. A null score counts as 0.
    Of rows that repeat a message_id in a tree, the first in sort order counts. Rows without a
    message_id belong to no path. Replies in a circle raise ``ValueError``.
    """
    rows = (messages.filter("message_id is not null").groupBy(F.struct("tree_id").alias("tree"), "message_id")
            .agg(F.min(F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
            .select("tree", F.col("message_id").alias("node"), "m.*"))
    rows = stored(rows, "messages")
    known = rows.select("tree", F.col("node").alias("up"))
    step = (rows.select("tree", "node", F.col("parent_id").alias("up"), F.col("score").alias("total"),
                        F.lit(1).alias("depth")))
    rooted = step.join(known, ["tree", "up"], "left_anti").withColumn("up", F.lit(None).cast(known.schema["up"].dataType))
    steps = [stored(step.join(known, ["tree", "up"], "left_semi").unionByName(rooted), "steps")]
    largest = None
    while not steps[-1].filter("up is not null").isEmpty():
        if len(steps) > 20:
            largest = largest or rows.groupBy("tree").count().agg(F.max("count")).first()[0]
            if 1 << (len(steps) - 1) > largest:
                raise ValueError("replies form a circle")
        ahead = steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("further"),
                                 F.col("total").alias("more"), F.col("depth").alias("deeper"))
        steps.append(stored(steps[-1].join(ahead, ["tree", "up"], "left").select(
            "tree", "node", F.col("further").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth")), "steps"))

    leaves = steps[-1].join(steps[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    chosen = (leaves.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best)
              .select("tree", F.col("node").alias("leaf"), "node"))
    for step in reversed(steps[:-1]):
        above = (chosen.join(step.filter("up is not null").select("tree", "node", "up"), ["tree", "node"])
                 .select("tree", "leaf", F.col("up").alias("node")))
        chosen = stored(chosen.unionByName(above), "paths")
    depth = steps[-1].select("tree", "node", "depth")
    return (chosen.join(depth, ["tree", "node"]).join(rows, ["tree", "node"])
            .select("tree", "leaf", "depth", "role", "text"))


def format_paths(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One row per chosen path: ``tree_id``, ``leaf``, ``formatted`` and ``learned``, the begins and
    ends, in characters of ``formatted``, of the texts that a model is trained on (those of
    ``learned_role``). Null roles and texts are empty. See :func:`reply_paths`."""
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = reply_paths(messages, best).select(
        "tree", "leaf", "depth", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
        (F.col("role") == learned_role).alias("learn"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy("depth")
    turns = turns.withColumn("end", F.sum(size).over(before) - len(END))
    span = F.struct((F.col("end") - F.length("body")).alias("begin"), "end")
    return (turns.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("learned"))
        .select("tree.tree_id", "leaf", F.array_join("turns.turn", "").alias("formatted"), "learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda turn: F.struct(
        F.url_decode(F.substring_index(F.substring(turn, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescaped(F.substring(turn, F.instr(turn, "\n") + 1, F.lit(1 << 30))).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """The original texts under the ``learned`` spans, as an array."""
    return F.transform(learned, lambda s: unescaped(
        F.substring(formatted, (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int"))))
