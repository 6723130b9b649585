"""Streaming upserts: later arrivals replace earlier records, across restarts, and compaction."""

import datetime as dt
import os

from pyspark.sql import functions as F

from graphshard.layout import Layout
from graphshard.sources.export import file_checks, read_records
from graphshard.streaming.follow_files import follow_table, landed_lines, start_follow_upserts
from graphshard.streaming.transfer_stream import start_transfer_upserts, transfer_table
from graphshard.streaming.upserts import compact

SCHEMA = [("amount", "double"), ("fee", "int"), ("currency", "string"), ("memo", "string"), ("channel", "int"),
          ("flagged", "bool")]
DDL = ("txn_id long, src_id long, dst_id long, edge_type int, rank long, event_time string, "
       "ingested_at timestamp, amount double, fee string, currency string, memo string, channel int, "
       "flagged boolean")
UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made-up transfers for the test.
FIRST_WAVE = [
    (1, 10, 20, 1, 0, "20240101120000", at(1), 5.0, "1", "EUR", "a", 1, False),
    (2, 10, 30, 1, 0, "20240101130000", at(1, 2), 6.0, "x", "EUR", "bad fee", 1, False),
    (3, 11, 21, 2, 0, "20240102000000", at(2), 7.0, "", "USD", None, None, None),
]
SECOND_WAVE = [
    # A late correction of txn 1 (same edge and time, later arrival) and a redelivery of txn 3.
    (1, 10, 20, 1, 0, "20240101120000", at(5), 9.5, "2", "EUR", "fixed", 1, True),
    (3, 11, 21, 2, 0, "20240102000000", at(2), 7.0, "", "USD", None, None, None),
    (4, 12, 22, 1, 0, "19691231", at(6), 1.0, "1", "GBP", "too old", 1, False),
]


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, DDL).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_upserts_keep_the_latest_arrival_across_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], DDL).schema
    for i, wave in enumerate([FIRST_WAVE, SECOND_WAVE]):
        land(spark, wave, landing, f"wave={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        start_transfer_upserts(stream, table, ckpt, SCHEMA, Layout(4, 1)).awaitTermination()
    current = transfer_table(spark, table, schema, SCHEMA, Layout(4, 1))
    rows = {(r.src, r.edge_type): r for r in current.collect()}
    assert set(rows) == {(10, 1), (20, -1), (11, 2), (21, -2)}
    assert rows[(10, 1)].txn_id == 1 and rows[(10, 1)].amount == 9.5 and rows[(10, 1)].fee == 2
    assert rows[(20, -1)].memo == "fixed" and rows[(20, -1)].flagged is True
    assert rows[(11, 2)].fee == 0 and rows[(11, 2)].memo == "" and rows[(11, 2)].channel == 0
    rejects = spark.read.parquet(os.path.join(table, "rejects"))
    assert sorted(r.reason for r in rejects.collect()) == ["bad_fee", "bad_time"]

    out = os.path.join(scratch, "compacted")
    compact(current, Layout(4, 1), out)
    assert read_records(spark, out).count() == 4
    assert {r.ready for r in file_checks(spark, out, Layout(4, 1)).collect()} == {True}
    assert current.where(F.col("bucket") != F.col("shard") - 1).count() == 0


def test_small_files_are_loaded_together(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    for i in range(5):
        with open(os.path.join(landing, f"{i}.csv"), "w") as f:
            f.write(f"1,{i + 2},made up,{i}\n1,2,made up,{9 - i}\n")
    start_follow_upserts(landed_lines(spark, landing), table, ckpt).awaitTermination()
    assert {r.dst: r.cnt for r in follow_table(spark, table).where("src = 1").collect()} == {2: 0, 3: 1, 4: 2, 5: 3, 6: 4}
    assert [d for d in os.listdir(os.path.join(table, "batches")) if d != "batch=-1"] == ["batch=0"]
