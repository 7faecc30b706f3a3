"""Reply trees as formatted conversations.

Messages reply to messages; every path from a root to a leaf is a possible
conversation.  Self-joins that double their reach each time enumerate the paths (a
thread of a thousand messages takes ten joins), branches are ranked by their mean
message score, and each chosen path becomes one text with a loss mask over the assistant's words.

The template marks a turn as ``<s>role[INST]text[/INST]</s>``.  Where a role or text itself
holds one of these control strings, a backslash behind its first character breaks it, and backslashes
are doubled, so that `turns` reads back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.llm.ranking import top_rows
from cytocohort.sources.stage import stage


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path, one row for each message on it: tree, leaf, node, up (0 at the leaf).

    messages has tree, node and parent.  A message whose parent is null or unknown is a root.  A reply
    cycle has no root and raises ValueError.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    links = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "node", "parent")
    jumps = stage(links, "reply-links")
    inner = jumps.select("tree", F.col("parent").alias("node"))
    leaves = nodes.join(inner, ["tree", "node"], "left_anti")
    paths = stage(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "reply-paths")
    reach, limit = 1, 2 * max(jumps.count(), 1)
    while not jumps.isEmpty():
        if reach > limit:
            raise ValueError("messages reply to each other in a circle")
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("up") + reach).alias("up"))
        paths = stage(paths.unionByName(further), "reply-paths")
        onward = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumps = stage(jumps.join(onward, ["tree", "parent"]).select("tree", "node", F.col("_next").alias("parent")), "reply-links")
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best `branches` paths of every reply tree.

    messages: tree, node, parent, role, text, score; (tree, node) is unique.  Messages with a null tree are one tree.  Null roles and texts are
    empty, a null score counts as 0.  Result, one row for each path: tree, leaf, branch (1 is the best;
    ties go to the smaller leaf), score, formatted, and loss_spans, the code-point ranges of
    the text of role `learn_from` within formatted.  A conversation is one value, so it must fit
    into a task's memory.
    """
    # Joins do not match nulls, but they do match structs that hold one.
    messages = stage(messages.select(F.struct("tree").alias("tree"), "node", "parent", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    paths = reply_paths(messages)
    scores = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    chosen = top_rows(scores, ["tree"], [F.desc("score"), F.asc("leaf")], branches, "branch")
    head = F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("[INST]"))
    body, tail = escape(F.col("text")), F.lit("[/INST]</s>")
    turns = (
        paths.join(chosen, ["tree", "leaf"]).join(messages.drop("score"), ["tree", "node"])
        .select("tree", "leaf", "branch", "score", "up", (F.col("role") == learn_from).alias("learn"), head.alias("head"), body.alias("body"))
        .withColumn("size", F.char_length("head") + F.char_length("body") + F.char_length(tail))
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.char_length("head"))
    turn = F.struct((-F.col("up")).alias("at"), F.concat("head", "body", tail).alias("turn"), "learn", "start", (F.col("start") + F.char_length("body")).alias("end"))
    whole = placed.groupBy("tree", "leaf", "branch", "score").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return whole.select("tree.tree", "leaf", "branch", "score", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    marked = F.split(formatted, "</s>", -1)
    parts = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda t: F.split(t, r"\[/?INST\]", -1))
    return F.transform(parts, lambda p: F.struct(unescape(F.substr(p[0], F.lit(4))).alias("role"), unescape(p[1]).alias("text")))


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one branch: each row
    replies to the row before it, by turn, then role and text.  Rows with a null conv_id are one conversation."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
    return rows.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(None).cast("double").alias("score"))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what the formatted text holds when read back."""
    done = format_conversations(threads(conversations)).withColumn("read", turns(F.col("formatted"))).withColumn("learnt", learnt_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("read").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
