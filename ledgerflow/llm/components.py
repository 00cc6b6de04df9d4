"""Connected components of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Components of a bounded group of rows; ``roots`` names each row's component by its first row."""

    def __init__(self, rows: int):
        self.roots = np.arange(rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            one, two = self.roots[a], self.roots[b]
            apart = one != two
            if not apart.any():
                return
            a, b = one[apart], two[apart]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while True:
                further = self.roots[self.roots]
                if np.array_equal(further, self.roots):
                    break
                self.roots = further


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows, so each
    component turns into a star. The work of a step is in joins and grouped minima,
    which split or pre-aggregate a node with very many links. Each round is cut off by
    a checkpoint in the shared folder. Null ends and loops are left out.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(links.a.isNotNull() & links.b.isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state.n:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        larger = both.join(least, both.a == least["at"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        smaller = larger.join(least, larger.a == least["at"])
        edges = (
            smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("at", "low"))
            .distinct()
            .checkpoint()
        )
