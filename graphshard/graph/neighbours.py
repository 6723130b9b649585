"""How closely the neighbours of vertices are tied: triangles and cores.

Two different vertices are neighbours if an edge joins them in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphshard.plans.workspace import materialize, store


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of neighbours once, as ``low`` and ``high`` id."""
    return edges.where("src != dst").select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each vertex with each of its neighbours: ``vid`` and ``other``."""
    return pairs.select(F.col("low").alias("vid"), F.col("high").alias("other")).union(pairs.select("high", "low"))


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("vid")).union(edges.select("dst")).distinct()


def triangles(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (``src``, ``dst``) its ``neighbours``, ``triangles`` and ``clustering``.

    ``clustering`` is the share of the pairs of its neighbours that are neighbours themselves (0
    with fewer than two neighbours).

    Pairs are directed from the vertex of fewer neighbours to that of more.  No vertex then has
    more outgoing pairs than the square root of twice their number, hubs least of all, so lists
    of them stay short, and each triangle is found once: where the lists of a pair's ends overlap.
    """
    pairs = materialize(neighbour_pairs(edges))
    degrees = materialize(both_ways(pairs).groupBy("vid").agg(F.count("*").alias("neighbours")))
    ends = [degrees.select(F.col("vid").alias(c), F.struct("neighbours", "vid").alias(f"rank_{c}")) for c in ("low", "high")]
    ranked = pairs.join(ends[0], "low").join(ends[1], "high")
    directed = materialize(ranked.select(F.least("rank_low", "rank_high")["vid"].alias("a"), F.greatest("rank_low", "rank_high")["vid"].alias("b")))
    lists = materialize(directed.groupBy("a").agg(F.collect_list("b").alias("to")))
    closed = directed.join(lists, "a").join(lists.select(F.col("a").alias("b"), F.col("to").alias("onward")), "b")
    closed = materialize(closed.select("a", "b", F.array_intersect("to", "onward").alias("c")).where(F.size("c") > 0))
    n = F.size("c").cast("long").alias("n")
    corners = closed.select(F.col("a").alias("vid"), n).union(closed.select("b", n)).union(closed.select(F.explode("c"), F.lit(1).cast("long")))
    counts = corners.groupBy("vid").agg(F.sum("n").alias("triangles"))
    found = vertices_of(edges).join(degrees, "vid", "left").join(counts, "vid", "left").fillna(0, ["neighbours", "triangles"])
    possible = F.col("neighbours") * (F.col("neighbours") - 1)
    return found.withColumn("clustering", F.when(possible > 0, 2.0 * F.col("triangles") / possible).otherwise(0.0))


def _highest_supported(counts: Column) -> Column:
    """The largest k such that counts (value, n), by falling value, hold k items of value k or more."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("best"))
    step = lambda state, x: F.struct((state["seen"] + x["n"]).alias("seen"), F.greatest(state["best"], F.least(x["value"], state["seen"] + x["n"])).alias("best"))
    return F.aggregate(counts, start, step)["best"]


def core_numbers(edges: DataFrame) -> DataFrame:
    """The core number of every vertex of ``edges`` (``src``, ``dst``): ``vid``, ``neighbours``, ``core``.

    It is the largest k for which the vertex is in a set whose members each have k neighbours in
    the set, and 0 without neighbours.  Every vertex starts with its number of neighbours.  In each round it
    takes the largest k that k of its neighbours still reach, until no number falls any more.
    Neighbours are counted by their numbers first, so that no hub's are gathered one by one.

    After the first round only those vertices are due that lost support: a neighbour's number was
    at least as high as theirs and fell below it.
    """
    pairs = store(both_ways(neighbour_pairs(edges)))
    degrees = store(pairs.groupBy("vid").agg(F.count("*").alias("neighbours")))
    cores = degrees.select("vid", F.col("neighbours").alias("core"))
    due = cores
    while True:
        reached = pairs.join(due, "vid").join(cores.select(F.col("vid").alias("other"), F.col("core").alias("value")), "other")
        counts = reached.groupBy("vid", "core", F.least("value", "core").alias("value")).agg(F.count("*").alias("n"))
        listed = counts.groupBy("vid", "core").agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("counts"))
        fell = store(listed.select("vid", F.col("core").alias("old"), _highest_supported(F.col("counts")).alias("new")).where("new < old"))
        if fell.isEmpty():
            break
        cores = store(cores.join(fell, "vid", "left").select("vid", F.coalesce("new", "core").alias("core")))
        falls = pairs.join(fell.withColumnRenamed("vid", "other"), "other").select("vid", "old", "new").distinct()
        due = store(falls.join(cores, "vid").where("old >= core AND new < core").select("vid", "core").distinct())
    return vertices_of(edges).join(degrees, "vid", "left").join(cores, "vid", "left").fillna(0, ["neighbours", "core"])
