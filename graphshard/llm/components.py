"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphshard.plans.workspace import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest of a and all its b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    starred = _with_least(edges)
    moved = starred.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(starred.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: columns ``node`` and ``component``, its smallest node.

    ``edges`` has two columns of one orderable type; edges with a null end, loops and repeated
    edges are allowed and add nothing (a node with no other edge is not in the result).  Each
    round hangs nodes on their smallest neighbour, first for larger, then for smaller ones, so
    the graph turns into stars in a number of rounds that grows with the logarithm of its size.
    Every round is checkpointed.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(_small_star(_large_star(edges)))
    hung = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.union(edges.select("b", "b").distinct())
