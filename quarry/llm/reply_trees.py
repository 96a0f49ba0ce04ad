"""Chat formatting of reply trees with DataFrame functions only.

A tree's messages name the message they answer.  Every root-to-leaf path is
one possible conversation; the best-scored paths of each tree are written as
text with marked turns and a loss mask over the replies to learn.

Paths are found by iterated self-joins that double their reach, so a reply
chain of n messages takes about log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which neither OPEN nor CLOSE occurs; ``unescape`` reverts it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<\\|")), F.lit(CLOSE), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("|\\>"), F.lit(CLOSE)), F.lit("<\\|"), F.lit(OPEN))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def from_turns(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Reply trees of linear conversations: each row answers the one before.

    Rows with the same turn follow each other in role and text order."""
    order = Window.partitionBy(tree).orderBy(F.col(turn).asc_nulls_first(), "role", "text")
    placed = turns.select(F.col(tree).alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    return placed.select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def _meet(rows: DataFrame, node: str, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row's ``node`` with the ``other`` rows of that tree and node."""
    other = other.withColumnsRenamed({"tree": "_tree", "node": "_node"})
    same = rows["tree"].eqNullSafe(other["_tree"]) & (rows[node] == other["_node"])
    return rows.join(other, same, how).drop("_tree", "_node")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Rows (tree, leaf, node, distance): every node on the way from each leaf
    to its root, with its distance from the leaf.

    A parent that is not in its tree counts as none.  Replies that answer
    each other in a circle raise ValueError."""
    shared_dir(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent").checkpoint()
    known = nodes.select("tree", "node")
    up = _meet(nodes, "parent", known, "left_semi").withColumnRenamed("parent", "above").checkpoint()
    answered = up.select("tree", F.col("above").alias("node"))
    leaves = _meet(known, "node", answered, "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    reach, most = 1, nodes.count()
    while not up.isEmpty():
        if reach > most:
            raise ValueError("replies answer each other in a circle")
        further = _meet(paths, "node", up).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("distance") + reach).alias("distance"))
        paths = paths.union(further).checkpoint()
        up = _meet(up, "above", up.withColumnRenamed("above", "top")).select(
            "tree", "node", F.col("top").alias("above")).checkpoint()
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """One row per chosen path: tree, leaf, rank, ``formatted`` text and
    ``loss_mask``, the (start, length) spans in code points to learn.

    ``messages`` has tree, node, parent, role, text and score; other columns
    are ignored.  Paths are ranked by the mean score of their messages, ties by
    the lower leaf; the ``per_tree`` best are kept.  Null roles and texts are
    empty, a null score is 0.  Of rows that repeat a node, the lowest counts."""
    fields = F.struct("parent", "role", "text", "score")
    messages = messages.filter("node is not null").groupBy("tree", "node").agg(F.min(fields).alias("m"))
    messages = messages.select("tree", "node", "m.*")
    paths = root_to_leaf_paths(messages)
    content = messages.select(
        "tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), (F.col("role") == learn_role).alias("learnt"),
        F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(CLOSE)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    ranked = _meet(paths, "node", content.select("tree", "node", "score")).groupBy("tree", "leaf").agg(
        F.avg("score").alias("path_score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("path_score"), "leaf")))
    best = ranked.filter(F.col("rank") <= per_tree).select("tree", F.col("leaf").alias("node"), "rank")
    chosen = _meet(paths, "leaf", best)
    before = Window.partitionBy("tree", "leaf", "rank").orderBy(F.desc("distance"))
    turns = _meet(chosen, "node", content.drop("score")).withColumn(
        "size", F.length("head") + F.length("body") + len(END)).withColumn(
        "start", F.sum("size").over(before) - F.col("size") + F.length("head"))
    turn = F.struct(
        (-F.col("distance")).alias("place"), F.concat("head", "body", F.lit(END)).alias("piece"),
        F.struct("start", F.length("body").cast("long").alias("length")).alias("span"),
        F.coalesce("learnt", F.lit(False)).alias("learnt"))
    paths_in_order = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return paths_in_order.select(
        "tree", "leaf", "rank", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["span"]).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    parts = F.split(formatted, "<\\|end\\|>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, 3, 2**31 - 1), CLOSE, 1)).alias("role"),
        unescape(_after_head(part)).alias("text")))


def _after_head(part: Column) -> Column:
    rest = F.substring(part, 3, 2**31 - 1)
    return F.substr(rest, F.instr(rest, CLOSE) + len(CLOSE))


def masked_text(formatted: Column, mask: Column) -> Column:
    """The text under a loss mask, unescaped, nothing between its spans."""
    return F.array_join(F.transform(mask, lambda span: unescape(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
