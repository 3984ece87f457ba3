"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of nodes 0 to n - 1 reaches over links a[i] - b[i]."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` for every node of ``links`` (columns ``a`` and ``b``,
    long, without nulls). The component is the smallest node that can be reached.

    Each turn merges every node into the neighbour whose hash is smallest, itself
    included, and keeps the links between merged nodes. As hashes order neighbours at
    random, a constant share of the nodes goes in each turn, also along chains. Only
    aggregates and joins on the nodes are needed; the driver sees one count a turn.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merged = None
    while merged is None or not links.isEmpty():
        ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        near = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node")))
        step = stored(ends.groupBy("a").agg(near.alias("near")).select(
            F.col("a").alias("from"),
            F.when(F.col("near.h") < F.xxhash64("a"), F.col("near.node")).otherwise(F.col("a")).alias("to")))
        if merged is None:
            merged = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            merged = (merged.join(step, merged["root"] == step["from"], "left")
                      .select("node", F.coalesce("to", "root").alias("root")))
        left = step.select(F.col("from").alias("a"), F.col("to").alias("a_to"))
        right = step.select(F.col("from").alias("b"), F.col("to").alias("b_to"))
        moved = links.join(left, "a").join(right, "b").where("a_to <> b_to")
        links = stored(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    merged = stored(merged)
    smallest = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(smallest, "root").select("node", "component")
