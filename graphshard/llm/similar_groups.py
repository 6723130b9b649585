"""Connected groups of similar texts, from signatures that similar texts are likely to share.

Texts that share a signature are candidates.  Comparing all candidates would take a number of
steps that grows with the square of a group, so each is compared first to a leader, the one among
them that shares most with others.  After that only candidates in different groups are compared,
since a link within a group changes nothing, and of those only the ones that have few enough runs of
their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.alignment import aligned, shingles
from graphshard.llm.batches import add_columns, lists, stored
from graphshard.llm.components import connected_components
from graphshard.llm.words import LETTERS_AND_DIGITS, Words
from graphshard.plans.workspace import materialize

#: Numbers of 64 bits in a sketch.
SKETCH = 16

_SKETCHED = T.StructType([T.StructField("runs", T.LongType()), T.StructField("bits", T.ArrayType(T.LongType()))])


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH`` numbers for each text: each hash flips one bit.

    Two sketches differ in at most as many bits as there are hashes that only one text has.
    """
    flips = np.zeros((len(hashes) + 1, SKETCH), np.uint64)
    flips[np.arange(len(hashes)), (hashes >> np.uint64(6)) % np.uint64(SKETCH)] = np.uint64(1) << (hashes & np.uint64(63))
    out = np.bitwise_xor.reduceat(flips, first[:-1], axis=0) if len(first) > 1 else flips[:0]
    out[np.diff(first) == 0] = 0
    return out


def _room(runs: Column, similarity: float) -> Column:
    """How many of the runs of two texts, taken together, may stand in one alone."""
    return runs * ((1 - similarity) / (1 + similarity)) + 1e-6


def _may_agree(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and sketches leave room for ``similarity``; no similar pair is ruled out."""
    runs, other = F.col(f"{a}.runs"), F.col(f"{b}.runs")
    differ = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH)), F.lit(0))
    return (F.least(runs, other) >= similarity * F.greatest(runs, other) - 1e-6) & (differ <= _room(runs + other, similarity))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The similar ones of pairs of nodes ``a`` and ``b``."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        (a, first_a), (b, first_b) = (shingles(Words(batch.column(c), LETTERS_AND_DIGITS), size) for c in ("text", "other"))
        return [pa.array([aligned(a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]], similarity) > 0 for i in range(batch.num_rows)], pa.bool_())]

    both = pairs.join(texts.select(F.col("node").alias("a"), "text"), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
    return add_columns(both, T.StructType([T.StructField("similar", T.BooleanType())]), compute, drop=("text", "other")).where("similar").select("a", "b")


def _own_runs(texts: DataFrame, size: int) -> DataFrame:
    """How many runs of each ``node`` no other of these texts has: ``own``.  Texts without such runs are left out."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = shingles(Words(batch.column("text"), LETTERS_AND_DIGITS), size)
        return [lists(pa.array(hashes.view(np.int64)), np.diff(first))]

    hashed = add_columns(texts.select("node", "text"), T.StructType([T.StructField("hashes", T.ArrayType(T.LongType()))]), compute, drop=("text",))
    runs = hashed.select("node", F.explode("hashes").alias("run")).groupBy("run").agg(F.min("node").alias("node"), F.count("*").alias("n"))
    return runs.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))


def similar_groups(members: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The connected groups of similar texts: ``node`` and ``component``, its smallest node.

    ``members`` has each ``signature`` of each ``node`` once, ``texts`` the ``text`` of each node.
    Two texts are linked if they share a signature and ``similarity`` of their runs of ``size``
    words.  In the end no such link between two groups is left.  Texts without a link are left out.
    """
    def sketch(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = shingles(Words(batch.column("text"), LETTERS_AND_DIGITS), size)
        return [pa.array(np.diff(first), pa.int64()), lists(pa.array(sketches(hashes, first).view(np.int64).ravel()), np.full(len(first) - 1, SKETCH))]

    texts = stored(add_columns(texts, _SKETCHED, sketch), "candidates")
    shared = members.join(members.groupBy("signature").count(), "signature").groupBy("node").agg(F.sum("count").alias("shared"))
    members = materialize(members.join(shared.join(texts.drop("text"), "node"), "node"))
    leaders = members.groupBy("signature").agg(F.max(F.struct("shared", "node", "runs", "bits")).alias("b")).select("signature", "b.*")
    pair = [F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")]
    led = members.alias("a").join(leaders.alias("b"), "signature").where((F.col("a.node") != F.col("b.node")) & _may_agree("a", "b", similarity))
    checked = materialize(led.select(*pair).distinct())
    groups = materialize(connected_components(_similar(checked, texts, size, similarity)))

    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("signature")
    placed = materialize(placed.join(split, "signature").drop("shared"))
    # Runs that only one of these texts has tell it from all others.  Too many, and it is like none.
    own = _own_runs(texts.join(placed.select("node").distinct(), "node"), size)
    placed = placed.join(own, "node", "left").fillna(0, ["own"]).where(F.col("own") <= _room(F.col("runs") * (1 + 1 / similarity), similarity))
    signatures = placed.groupBy("node").agg(F.sort_array(F.collect_list("signature")).alias("signatures"))
    placed = materialize(placed.join(signatures, "node"))
    first_common = F.col("signature") == F.array_min(F.array_intersect("a.signatures", "b.signatures"))  # gives each pair out once
    across = placed.alias("a").join(placed.alias("b"), "signature").where(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & _may_agree("a", "b", similarity)
        & (F.col("a.own") + F.col("b.own") <= _room(F.col("a.runs") + F.col("b.runs"), similarity)) & first_common)
    left = materialize(across.select(*pair).join(checked, ["a", "b"], "left_anti"))
    at_once = texts.count()
    while waiting := left.count():
        # A part of the links joins most groups, after which most of the others need no look.
        part = F.pmod(F.xxhash64("a", "b"), F.lit(-(-waiting // at_once))) == 0
        links = _similar(left.where(part), texts, size, similarity)
        groups = materialize(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)))
        if waiting <= at_once:
            break
        ends = [groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in ("a", "b")]
        left = left.where(~part).join(ends[0], "a", "left").join(ends[1], "b", "left")
        left = materialize(left.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
        at_once *= 8
    return groups
