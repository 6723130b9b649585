"""Transfer edge records kept current while transfers arrive as a stream.

Rows are validated and turned into records exactly as in the batch export;
a record replaces the stored one with the same key when its row arrived later
(larger ``ingested_at``, then larger ``txn_id``).  No row is dropped for being
late: arrival order, not event time, decides, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphshard.layout import EXAMPLE, Layout
from graphshard.operators.props import PropSchema
from graphshard.plans.sources import transfer_edges
from graphshard.streaming.upserts import UpsertBatches, current_records, record_schema

TRANSFER_ORDER = ["ingested_at", "txn_id"]


def start_transfer_upserts(transfers: DataFrame, table_path: str, checkpoint_path: str, schema: PropSchema,
                           layout: Layout = EXAMPLE, available_now: bool = True) -> StreamingQuery:
    """Start upserting a streaming transfers DataFrame into the table at ``table_path``.

    Progress lives in ``checkpoint_path``; restarting with the same paths
    resumes after the last completed batch.
    """
    writer = UpsertBatches(table_path, lambda batch: transfer_edges(batch, schema), layout)
    stream = transfers.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def transfer_table(spark: SparkSession, table_path: str, input_schema: T.StructType, schema: PropSchema,
                   layout: Layout = EXAMPLE) -> DataFrame:
    """The current transfer records: for each key the latest-arriving row's record."""
    def source_of(batch: DataFrame):
        return transfer_edges(batch, schema)

    stored = record_schema(spark, input_schema, source_of, layout)
    order = source_of(spark.createDataFrame([], input_schema)).order_by
    return current_records(spark, table_path, stored, order)
