"""Connected components of large graphs by joins, and of small ones in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(linked: np.ndarray) -> np.ndarray:
    """Label every node of a symmetric boolean matrix with the smallest node of its component."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels)))
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (``a``, ``b``) to the smallest node of its component: node, root.

    Each round hangs the neighbours of a node on the smallest of them, first the larger ones, then the smaller
    ones, until nothing changes: a number of rounds that grows with the logarithm of the longest path. Every
    round is written to the checkpoint folder. No group is ever collected, however many edges a node has.
    """
    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        joined = pairs.join(lowest, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.where("low < a").select("a", F.col("low").alias("b"))
        return joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)

    forest = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
              .distinct().checkpoint())
    before = None
    while True:
        both = forest.union(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        forest = hang(hang(both, True).where("a != b").distinct(), False).where("a != b").distinct().checkpoint()
        state = tuple(forest.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                                 F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return forest.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
