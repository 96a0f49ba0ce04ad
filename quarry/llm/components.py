"""Connected components of links, without gathering them in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def lowest_labels(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows (node, lowest node of its component) for the links a-b, lowest
    nodes left out."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    joined = label != np.arange(len(nodes))
    return np.column_stack([nodes[joined], nodes[label[joined]]])


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component): each linked node and the lowest one it leads to.

    ``links`` has two columns of comparable nodes.  Rounds alternate between
    tying a node's higher neighbours, then its lower ones, to the lowest;
    they end when every component is a star around its lowest node.  Joins and
    sums are by node, so a hub's links are never in one task's memory."""
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("low", "high"))
        lowest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        above = edges.join(lowest, F.col("low") == F.col("node")).select("high", F.col("least").alias("low")).distinct()
        above = above.checkpoint()
        least = above.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        below = above.join(least, F.col("high") == F.col("node")).filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = below.union(least).distinct().checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if new == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = new
