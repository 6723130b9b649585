"""A key-upserted record table fed by Structured Streaming micro-batches.

Each micro-batch is validated, turned into records and de-duplicated by key
within the batch; its rejected rows are quarantined.  Both are written under
the table folder in a folder named by the batch id, overwriting any earlier
attempt of the same batch, so a batch replayed after a restart never adds
rows twice, and the stream's checkpoint makes sure no batch is skipped.  The
current table is the winning record of each key over all batches, by the
same order that resolves duplicates inside a batch; ``compact`` rewrites that
view as a plain export once the stream is stopped or between runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.layout import Layout
from graphshard.operators.dedupe import dedupe_keys, exchange_by_bucket
from graphshard.plans.export import records_of
from graphshard.plans.sources import Source
from graphshard.sources.export import write_sorted

BATCHES = "batches"
REJECTS = "rejects"


class UpsertBatches:
    """``foreachBatch`` writer: one idempotent folder of records per micro-batch."""

    def __init__(self, table_path: str, to_source: Callable[[DataFrame], Source], layout: Layout):
        self.table_path = table_path
        self.to_source = to_source
        self.layout = layout

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One micro-batch feeds two writes, so it is kept for the duration of the batch.
        batch.persist()
        try:
            source = self.to_source(batch)
            source.rejected.write.mode("overwrite").parquet(
                os.path.join(self.table_path, REJECTS, f"batch={batch_id}"))
            recs = dedupe_keys(records_of(source, self.layout), source.order_by)
            # Plain files per batch: the winner of each key is resolved when the table is read.
            recs.write.mode("overwrite").parquet(os.path.join(self.table_path, BATCHES, f"batch={batch_id}"))
        finally:
            batch.unpersist()


def record_schema(spark: SparkSession, input_schema: T.StructType, to_source: Callable[[DataFrame], Source],
                  layout: Layout) -> T.StructType:
    """Stored schema of the batch folders, derived from an empty input."""
    empty = spark.createDataFrame([], input_schema)
    return records_of(to_source(empty), layout).schema


def current_records(spark: SparkSession, table_path: str, schema: T.StructType, order_by: list[Column]) -> DataFrame:
    """The table as of the last completed batch: the winning record of each key."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    # A stream that has seen no input yet has no batch folder: an empty one stands in.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(table_path, BATCHES, "batch=-1"))
    logged = spark.read.schema(full).option("basePath", os.path.join(table_path, BATCHES)).parquet(
        os.path.join(table_path, BATCHES))
    return dedupe_keys(logged, order_by).drop("batch")


def compact(records: DataFrame, layout: Layout, path: str) -> None:
    """Write the current table as a plain export: one key-sorted file per bucket."""
    write_sorted(dedupe_keys(exchange_by_bucket(records, layout.buckets), [F.lit(0)]), path)
