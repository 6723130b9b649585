"""Follow edge-list files loaded as they land in a folder.

The folder is read with Structured Streaming's file source, which records
every file it has picked up in the checkpoint, so each file is processed
exactly once across stops and restarts.  Lines are parsed, mirrored and keyed
as in the batch follow export; for each key the smallest ``(name, cnt)`` seen
so far is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphshard.layout import EXAMPLE, Layout
from graphshard.plans.sources import follow_edges
from graphshard.streaming.upserts import UpsertBatches, current_records, record_schema

LINES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())])


def landed_lines(spark: SparkSession, folder: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """Stream of ``(file_name, line)`` for every text file landing under ``folder``.

    A batch takes files up to ``batch_bytes`` together, so that many small ones don't each wait for
    a batch of their own.
    Lines end at ``\\n`` only, so a stray carriage return keeps the line bad.
    """
    raw = (spark.readStream.schema("value string").option("lineSep", "\n")
           .option("maxBytesPerTrigger", batch_bytes).option("recursiveFileLookup", "true").text(folder))
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def start_follow_upserts(lines: DataFrame, table_path: str, checkpoint_path: str, layout: Layout = EXAMPLE,
                         available_now: bool = True) -> StreamingQuery:
    """Start upserting follow records from a stream of lines."""
    writer = UpsertBatches(table_path, follow_edges, layout)
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def follow_table(spark: SparkSession, table_path: str, layout: Layout = EXAMPLE) -> DataFrame:
    """The current follow records: for each key the smallest ``(name, cnt)`` seen."""
    stored = record_schema(spark, LINES_SCHEMA, follow_edges, layout)
    order = follow_edges(spark.createDataFrame([], LINES_SCHEMA)).order_by
    return current_records(spark, table_path, stored, order)
