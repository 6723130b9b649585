"""Shard and bucket placement of records.

A record lives in the shard of its owning vertex (the source of an edge, the
vertex itself for a vertex record):

* ``shard = u(vid) mod P + 1`` with ``u`` the unsigned reading of the id;
* ``bucket = S*(shard-1) + floor((u(vid) mod (P*S)) / P)``.

All records of one vertex share a bucket, and the buckets of one shard are
split by modulus.  ``P`` and ``S`` may be literals (one layout) or columns (a
table of layouts joined in).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphshard.functions.bits import _col, unsigned_mod
from graphshard.layout import Layout


def shard_of(vid: Column | str, shards: Column | str | int) -> Column:
    """Shard (1-based) of a vertex id."""
    return (unsigned_mod(vid, shards) + 1).cast("int")


def bucket_of(vid: Column | str, shards: Column | str | int, buckets_per_shard: Column | str | int) -> Column:
    """Global 0-based bucket of a vertex id."""
    p = _col(shards).cast("long") if not isinstance(shards, int) else shards
    s = _col(buckets_per_shard).cast("long") if not isinstance(buckets_per_shard, int) else buckets_per_shard
    if isinstance(p, int) and isinstance(s, int):
        within = F.call_function("div", unsigned_mod(vid, p * s), F.lit(p).cast("long"))
        return (F.lit(s) * (shard_of(vid, p) - 1) + within).cast("int")
    pc, sc = _col(p), _col(s)
    within = F.call_function("div", unsigned_mod(vid, pc * sc), pc)
    return (sc * (shard_of(vid, pc) - 1) + within).cast("int")


def assign_shard(df: DataFrame, vid: str, layout: Layout, out: str = "shard") -> DataFrame:
    """Add the shard of the vertex in column ``vid``."""
    return df.withColumn(out, shard_of(vid, layout.shards))


def partition_by_bucket(df: DataFrame, vid: str, layout: Layout) -> DataFrame:
    """Add ``shard`` and ``bucket`` of the vertex in column ``vid``."""
    return df.withColumns({
        "shard": shard_of(vid, layout.shards),
        "bucket": bucket_of(vid, layout.shards, layout.buckets_per_shard),
    })


def place_by_layouts(df: DataFrame, vid: str, layouts: dict[str, Layout]) -> DataFrame:
    """Place every row under each of several named layouts.

    Each row is repeated once per layout (a generator over a literal array, not
    a join), with ``layout_name``, ``shards``, ``buckets_per_shard``, ``shard``
    and ``bucket`` added.
    """
    choices = F.array(*[
        F.struct(F.lit(name).alias("layout_name"), F.lit(lay.shards).alias("shards"),
                 F.lit(lay.buckets_per_shard).alias("buckets_per_shard"))
        for name, lay in sorted(layouts.items())
    ])
    out = df.select("*", F.inline(choices))
    return out.withColumns({
        "shard": shard_of(vid, F.col("shards")),
        "bucket": bucket_of(vid, F.col("shards"), F.col("buckets_per_shard")),
    })
