"""Connected components: a union-find forest for one task, star contraction for the cluster."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import cut_lineage, ship


class Forest:
    """Union-find over 0..n-1; the smallest member is a tree's root."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            a, b = self.find(i), self.find(j)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        """The root of every member; also shortens all paths."""
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other); the smallest node names a component.

    Alternates the large-star and small-star steps: each replaces a node's links by links to
    its smallest neighbour, so the number of links never grows. Every round is written to the
    shared checkpoint folder. A node with very many links only costs one partial minimum per
    task, and its links are dealt out by a join, which Spark splits when it is skewed.
    Links with a null end and links of a node to itself say nothing and are left out.
    """
    links = cut_lineage(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                        .where("node <> other").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("component"))).distinct()
        seen = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
        large = large.where("node <> other").distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
            F.struct(F.col("node").alias("node"), F.col("least").alias("other")))).alias("link"))
        links = cut_lineage(small.select("link.*").where("node <> other").distinct())


ship(sys.modules[__name__])
