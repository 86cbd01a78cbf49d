"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.union(edges.select("low", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), "low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select("low", "least")
    return least.union(moved).toDF("node", "low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge to another one.

    ``edges`` has two integer columns. The component is named by its smallest node. Alternating
    large and small stars end after a number of rounds that grows with the logarithm of the
    component's size; every round is written, so a lost executor repeats one round at most. Both
    stars aggregate before they join, and no task holds all neighbours of a node.
    """
    a, b = edges.columns
    edges = edges.where(f"`{a}` <> `{b}`").select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    state, before = materialize(edges, "components"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.withColumnRenamed("low", "component")
        before, state = now, materialize(_small_star(_large_star(state)), "components")
