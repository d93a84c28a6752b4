"""Connected components of links, on the executors and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links`` (columns ``a``, ``b``; longs): the
    component is its smallest node. Links of a node with itself count as none.

    Alternates the large-star and small-star steps: every node hands its
    neighbours over to the smallest of them until nothing changes, which takes
    a number of rounds that grows with the logarithm of the longest chain.
    Every round is a few aggregates and joins over at most as many rows as
    there are links, checkpointed to cut the lineage.
    """
    checkpoint_root(links.sparkSession)

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")) \
        .where("high > low").distinct().checkpoint()
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("other > node") \
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least"))
        stars = least.union(small).toDF("high", "low").distinct().checkpoint()
    return stars.toDF("node", "component").union(stars.select("low", "low").distinct())


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..``size`` - 1 linked by pairs (a, b): the smallest node each reaches."""
    label = np.arange(size)
    while len(a):
        new = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label, new.copy())
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
