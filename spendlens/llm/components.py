"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours, and itself, at its smallest neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    moved = edges.join(lowest, "a").where("b > a" if larger else "b <> low").select(F.col("b").alias("a"), "low")
    if not larger:
        moved = moved.union(lowest.select("a", "low"))
    return moved.where("a <> low").select("a", F.col("low").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with an edge; a component is named by its smallest node.

    ``edges`` has long columns ``a`` and ``b``.  Alternately hanging larger and
    smaller neighbours under the smallest node known turns each component into a
    star after a number of steps logarithmic in its size.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stage(_star(_star(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
