"""Emitting every edge in both directions.

The store keeps each edge twice: in the source's shard as given, and in the
destination's shard reversed, with the type negated.  Both rows come out of one
``inline(array(forward, reverse))`` generator, so the input is scanned once and
everything else (rank, version, properties, payload) is carried unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mirror_edges(df: DataFrame, src: str = "src", edge_type: str = "edge_type", dst: str = "dst") -> DataFrame:
    """Each row as given, then reversed: ``(dst, -edge_type, dst=src)``; other columns kept."""
    cols = df.columns
    forward = F.struct(*[F.col(c) for c in cols])

    def reversed_col(c: str):
        if c == src:
            return F.col(dst).alias(c)
        if c == dst:
            return F.col(src).alias(c)
        if c == edge_type:
            t = F.col(edge_type)
            # Negation wraps at the smallest integer instead of failing, as two's complement does.
            smallest = F.lit(-(1 << 31)) if isinstance(df.schema[edge_type].dataType, T.IntegerType) \
                else F.lit(-(1 << 63))
            return F.when(t == smallest, t).otherwise(-t).cast(df.schema[edge_type].dataType).alias(c)
        return F.col(c)

    reverse = F.struct(*[reversed_col(c) for c in cols])
    return df.select(F.inline(F.array(forward, reverse)))
