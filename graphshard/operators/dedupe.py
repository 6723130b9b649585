"""Key order within buckets and removal of repeated keys.

Each bucket's records must lie in their file in ascending unsigned byte order
of the key (Spark's ``BinaryType`` order is exactly that), and a key may appear
once.  Removing repeats keeps the first record of each key by a caller-given
order and never merges values.

When the records are first exchanged by bucket (``by_bucket``), the
de-duplication window and the file order share that one exchange and one sort:
the window is partitioned by ``(shard, bucket, key)``, which the bucket
partitioning already satisfies, and its sort order ``(shard, bucket, key, ...)``
is the file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphshard.plans.workspace import materialize


def exchange_by_bucket(df: DataFrame, num_buckets: int | None, bucket: str = "bucket",
                       group: Sequence[str] = ("shard", "bucket")) -> DataFrame:
    """Send each bucket to its own task.

    With a known bucket count the bucket number is the task number
    (``repartitionById``), which keeps every task to exactly one bucket; for
    arbitrary groups the rows are hash-partitioned by the group columns.
    """
    if num_buckets is not None:
        return df.repartitionById(num_buckets, F.col(bucket))
    return df.repartition(*[F.col(c) for c in group])


def dedupe_keys(df: DataFrame, order_by: Sequence[Column | str] = (), key: str | Sequence[str] = "key",
                group: Sequence[str] = ("shard", "bucket")) -> DataFrame:
    """Keep one record per key (a column or several) within each group, the first by ``order_by``."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by] or [F.lit(0)]
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*group, *keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sort_by_key(df: DataFrame, key: str | Sequence[str] = "key", group: Sequence[str] = ("shard", "bucket")) -> DataFrame:
    """Sort each partition by group then key (a column or several), the order records take in their file."""
    return df.sortWithinPartitions(*group, *([key] if isinstance(key, str) else key))


def with_position(df: DataFrame, key: str = "key", group: Sequence[str] = ("shard", "bucket"),
                  out: str = "pos") -> DataFrame:
    """Add the 0-based position of each record within its group in key order.

    Records are dealt into ranges of (group, key), so a large group spreads over many tasks, and
    so do the repeats of a key, by a random number.  A record's position is its place in its
    range plus the number of records that its group has in earlier ranges.
    """
    order = [*group, key, "_tie"]
    ranged = df.withColumn("_tie", F.rand(0)).repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    # The number is the range in its upper bits and the row's place in the range in the others.
    placed = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    begun = placed.groupBy(*group, part.alias("_range")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select(*[F.col(c).alias(f"_{c}") for c in group], "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    # A range begins in one group and each further group begins in it: no more rows than both together.
    joined = placed.withColumn("_part", part).join(F.broadcast(begun), [F.col("_part") == F.col("_range"), *same])
    return joined.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out))
