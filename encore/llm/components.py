"""Connected components of very large, mostly sparse link graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position of each of ``size`` positions linked by the pairs (a, b)."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for ends in (label[a], label[b], a, b):
            np.minimum.at(label, ends, low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        if np.array_equal(before, label):
            return label


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node on an edge of (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step only takes minima per node and joins them back, so no node's
    neighbours are ever gathered in one place, and the number of rounds grows
    with the logarithm of the longest chain. Every round is written to the
    shared checkpoint folder.
    """
    larger_first = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(edges.where("a <> b").select(larger_first).distinct())
    mark = None
    while True:
        count, digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, digest) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = count, digest
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
