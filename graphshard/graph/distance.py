"""How far vertices are from chosen ones, in steps or in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphshard.plans.workspace import materialize


def steps_to_nearest(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """How far each vertex is from the nearest of ``targets`` (``vid``), along ``edges`` (``src``, ``dst``).

    Gives ``vid``, ``steps`` (0 for a target) and ``nearest``, the target reached in so many steps,
    of several the smallest.  Vertices that reach no target have no row.

    The search goes backwards from all targets at once; each round joins only the vertices that
    the last one reached.
    """
    edges = materialize(edges.distinct())
    newest = materialize(targets.where("vid IS NOT NULL").select("vid").distinct().withColumn("nearest", F.col("vid")))
    reached, steps = newest.withColumn("steps", F.lit(0).cast("long")), 0
    while not newest.isEmpty():
        steps += 1
        next_to = edges.join(newest.withColumnRenamed("vid", "dst"), "dst").groupBy(F.col("src").alias("vid")).agg(F.min("nearest").alias("nearest"))
        newest = materialize(next_to.join(reached.select("vid"), "vid", "left_anti"))
        reached = reached.union(newest.withColumn("steps", F.lit(steps).cast("long")))
    return reached.select("vid", "steps", "nearest")


def first_arrivals(moves: DataFrame, at: str, marked: str) -> DataFrame:
    """When something that ``marked`` moves carry can first have reached each vertex: ``vid`` and ``reached_at``.

    ``moves`` has ``src``, ``dst``, a time ``at`` and the flag ``marked``.  A marked move reaches its
    ``dst``; any other does if its ``src`` was reached at an earlier time.  Each round joins only
    the vertices for which the last one found an earlier time.
    """
    moves = materialize(moves.select("src", "dst", F.col(at).alias("at"), F.coalesce(marked, F.lit(False)).alias("marked")))
    newest = materialize(moves.where("marked").groupBy(F.col("dst").alias("vid")).agg(F.min("at").alias("reached_at")))
    reached = newest
    while not newest.isEmpty():
        onward = moves.join(newest.withColumnRenamed("vid", "src"), "src").where("at > reached_at")
        onward = onward.groupBy(F.col("dst").alias("vid")).agg(F.min("at").alias("found"))
        newest = materialize(onward.join(reached, "vid", "left").where("reached_at IS NULL OR found < reached_at").select("vid", F.col("found").alias("reached_at")))
        reached = materialize(reached.union(newest).groupBy("vid").agg(F.min("reached_at").alias("reached_at")))
    return reached
