"""Vertex ids of text keys without collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphshard.functions.murmur import vertex_id_hash
from graphshard.plans.workspace import materialize


def unique_vertex_ids(keys: DataFrame, key: str = "natural_key") -> DataFrame:
    """An id for every different key that no other key has: ``key``, ``vid`` and ``round``.

    In round 0 a key's candidate is its usual hash, in round r the hash of ``r:key``.  A candidate
    becomes the id unless another key has it already or asks for it in the same round.  So keys free
    of collisions keep the usual id, whatever other keys there are after them, and only clashing
    ones are hashed again.  Null keys get no id.
    """
    waiting, given, turn = keys.select(key).where(F.col(key).isNotNull()).distinct(), None, 0
    while True:
        text = F.col(key) if not turn else F.concat(F.lit(f"{turn}:"), F.col(key))
        tried = materialize(waiting.select(key, vertex_id_hash(text).alias("vid")))
        single = tried.groupBy("vid").agg(F.count("*").alias("n"), F.min(key).alias(key)).where("n = 1")
        if given is not None:
            single = single.join(given.select("vid"), "vid", "left_anti")
        single = materialize(single.select(key, "vid", F.lit(turn).alias("round")))
        given = single if given is None else given.union(single)
        waiting = materialize(tried.join(single, key, "left_anti").select(key))
        if waiting.isEmpty():
            return given
        turn += 1
