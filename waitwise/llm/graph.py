"""Connected components: inside one block with numpy, over a whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and the given edges, the smallest node that each one reaches."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (up := label[label]).tolist() != label.tolist():
            label = up
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    return label


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reached.

    Each pass maps a node to the smallest of itself and its neighbours, then
    redraws the edges between those, so the graph at least halves. Passes
    aggregate and join only, which split hot nodes; no node's neighbours meet
    in one task.
    """
    rest = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    hooks = []
    while not rest.isEmpty():
        both = rest.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            rest.select(F.col("b").alias("node"), F.col("a").alias("other")))
        up = saved(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("up")))
        hooks.append(up)
        at_a = up.select(F.col("node").alias("a"), F.col("up").alias("up_a"))
        at_b = up.select(F.col("node").alias("b"), F.col("up").alias("up_b"))
        moved = rest.join(at_a, "a").join(at_b, "b").where("up_a <> up_b")
        rest = saved(moved.select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b")).distinct())
    if not hooks:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = hooks[0].select("node", F.col("up").alias("component"))
    for up in hooks[1:]:
        step = up.select(F.col("node").alias("component"), "up")
        found = found.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return found
