"""Influence of vertices: the score that a random walk along the edges gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphshard.plans.workspace import materialize

#: Steps between two checks of convergence; they run as one job.
_STEPS = 6


def spread(parts: DataFrame, ones: DataFrame, weights: DataFrame, steps: int) -> DataFrame:
    """The weights after some more steps: 1 for each vertex and what it receives along its edges.

    A step only shuffles what is received.  Edges and vertices are shuffled once for all steps.
    """
    for _ in range(steps):
        given = parts.join(weights.withColumnRenamed("vid", "src"), "src")
        received = given.groupBy(F.col("dst").alias("vid")).agg(F.sum(F.col("part") * F.col("weight")).alias("received"))
        weights = ones.join(received, "vid", "left").select("vid", (1 + F.coalesce("received", F.lit(0.0))).alias("weight"))
    return weights


def influence(edges: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """The influence of every vertex of ``edges`` (``src``, ``dst``, each edge once, none without an end): ``vid``, ``score``.

    A vertex passes ``damping`` of its score on in equal parts along its edges.  All vertices share
    the rest equally, and so they do the score of dead ends.  Scores add up to 1; each is off by
    less than about ``error`` of its value.

    What all share equally only scales the scores.  So each vertex starts with 1, keeps receiving
    parts until its weight no longer grows, and weights are turned into scores at the end.
    """
    degrees = edges.groupBy("src").agg(F.count("*").alias("edges"))
    parts = materialize(edges.join(degrees, "src").where("dst IS NOT NULL").select("src", "dst", (damping / F.col("edges")).alias("part")))
    ones = materialize(parts.select(F.col("src").alias("vid")).union(parts.select("dst")).distinct().withColumn("weight", F.lit(1.0)))
    weights = ones
    while True:
        grown = materialize(spread(parts, ones.select("vid"), weights, _STEPS))
        old = weights.withColumnRenamed("weight", "old")
        # What is still to come is less than what came, times damping^steps / (1 - damping^steps).
        growth = grown.join(old, "vid").agg(F.max(F.col("weight") / F.col("old") - 1)).first()[0] or 0.0
        weights = grown
        if growth * damping ** _STEPS / (1 - damping ** _STEPS) < error:
            break
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("vid", (F.col("weight") / F.lit(total)).alias("score"))
