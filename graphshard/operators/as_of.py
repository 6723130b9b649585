"""Joins with the state that held at a point in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphshard.plans.workspace import store

#: Versions in a slot: a week of microseconds.
WEEK = 7 * 24 * 3600 * 1_000_000


def join_as_of(rows: DataFrame, states: DataFrame, key: str, version: str, state: str, slot: int = WEEK) -> DataFrame:
    """Add to each row the ``state`` of its ``key`` that held at its ``version``.

    Versions fall with time, as in record keys: the state that held is the one with the smallest
    version that is not below the row's.  ``states`` has the columns ``key``, ``version`` and
    ``state`` (of equal versions the largest state counts); where there is none, it is null.

    Rows and states are sorted together, once, so no row meets more than one state.  The work on a
    key is split into slots of ``slot`` versions, each of which starts with the last state before
    it, so a hot key spreads over many tasks.  Both tables are read twice and so are stored first.
    """
    place = F.floor(F.col(version) / F.lit(slot)).cast("long").alias("_slot")
    states = states.where(F.col(key).isNotNull() & F.col(version).isNotNull()).select(F.col(key).alias("_key"), place, F.col(version).alias("_at"), F.col(state).alias("_state"))
    states = store(states.groupBy("_key", "_slot", "_at").agg(F.max("_state").alias("_state")))
    rows = store(rows).select("*", F.col(key).alias("_key"), place)
    newest = states.groupBy("_key", "_slot").agg(F.min(F.struct("_at", "_state")).alias("newest"))
    # The first state in time that a slot takes over is the newest one of the slots before it.
    asked = rows.select("_key", "_slot").distinct().withColumn("newest", F.lit(None).cast(newest.schema["newest"].dataType)).union(newest)
    asked = asked.groupBy("_key", "_slot").agg(F.max("newest").alias("newest"))
    earlier = Window.partitionBy("_key").orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    taken = asked.select("_key", "_slot", F.last("newest", ignorenulls=True).over(earlier).alias("taken")).where("taken IS NOT NULL")
    states = states.union(taken.select("_key", "_slot", "taken._at", "taken._state"))

    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("_key", "_slot")])
    both = rows.select("_key", "_slot", F.col(version).alias("_at"), F.lit(None).cast(states.schema["_state"].dataType).alias("_state"), row.alias("_row")).union(
        states.select("_key", "_slot", "_at", "_state", F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)))
    so_far = Window.partitionBy("_key", "_slot").orderBy(F.desc("_at"), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("_held", F.last("_state", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    return held.select("_row.*", F.col("_held").alias(state))
