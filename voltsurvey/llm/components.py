"""Connected components of links between nodes, as a distributed union-find."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsurvey.llm.staging import saved


def smallest_linked(n: int, pairs) -> np.ndarray:
    """For nodes 0 to n-1 of one task: the smallest node of each one's component.

    ``pairs`` yields two arrays of linked nodes at a time.  Nodes that are
    already joined cost nothing more, so dense groups stay cheap.
    """
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            parent = np.arange(n)
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            root = parent[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the
    smallest node that can be reached.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below its smallest neighbour, which needs few rounds even for long chains.
    Rounds are written to the shared checkpoint folder.  Null links and links
    of a node to itself are left out.
    """
    def below_smallest(near: DataFrame, larger: bool) -> DataFrame:
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = near.join(least, "a")
        if larger:
            moved = moved.where("b > a")
        else:
            moved = moved.where("b != least").union(least.select("least", "a", "least").toDF("x", "b", "least"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = saved(below_smallest(below_smallest(both, True), False), "links")
        now = state(edges)
        if now == last:
            break
        last = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
