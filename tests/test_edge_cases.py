"""Inputs at the edge of what exports, audits and reports accept."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.layout import Layout
from graphshard.operators.audit import decode_payloads, unmirrored_edges
from graphshard.operators.keys import encode_edge_keys
from graphshard.plans import exports, reports
from graphshard.plans.sources import event_edges
from graphshard.sources.tables import read_table
from graphshard.streaming.upserts import current_records


def test_edge_type_without_a_negative_is_audited(spark):
    edges = spark.createDataFrame([(1, -(1 << 31), 0, 2, 5)], "src long, edge_type int, rank long, dst long, version long")
    keyed = encode_edge_keys(edges.withColumn("shard", F.lit(1)), 4, shard="shard")
    assert unmirrored_edges(keyed.select("key")).count() == 1


def test_payload_is_one_object_and_nothing_else(spark):
    texts = ['{"name":"a"}', '{"name":"a"} ', '{"name":"a"} xyz', '{"cnt":5}{"cnt":6}', '{"cnt":5},{"cnt":6}', "[1]", "", None,
             '{"cnt":5}] {}', '{"cnt":5}]}', '{"cnt":5}}', '{"cnt":5},"a":{"cnt":6}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.parsed for r in decode_payloads(rows, {"name": "string"}).collect()}
    assert [got[i] for i in range(len(texts))] == [True, True] + [False] * 10


def test_events_before_1970_are_rejected_for_their_time(spark):
    rows = [(1, "click", datetime.datetime(1969, 5, 1), 1.0), (2, "click", datetime.datetime(2024, 5, 1), 1.0), (None, "click", datetime.datetime(2024, 5, 1), 1.0)]
    source = event_edges(spark.createDataFrame(rows, "user_id long, event_type string, ts timestamp, value double"))
    assert source.good.count() == 1
    assert sorted(r.reason for r in source.rejected.collect()) == ["bad_time", "left_out"]


def test_stream_table_without_any_batch_is_empty(spark, scratch):
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("bucket", T.IntegerType()), T.StructField("key", T.BinaryType())])
    assert current_records(spark, os.path.join(scratch, "table"), schema, [F.lit(0)]).count() == 0


def test_bucket_plan_of_an_empty_export(spark, small_tables, scratch):
    read_table(spark, small_tables, "transfers").where("false").write.parquet(f"{scratch}/transfers.parquet")
    for name in ("layouts", "prop_schemas"):
        read_table(spark, small_tables, name).write.parquet(f"{scratch}/{name}.parquet")
    plan = reports.bucket_size_plan(spark, scratch).collect()
    assert len(plan) == read_table(spark, small_tables, "layouts").count()
    assert {(r.budget, r.buckets_per_shard, r.max_bucket_records, r.heaviest_vid) for r in plan} == {(0, 1, 0, None)}


def test_counting_reports_read_no_payload(spark, small_tables):
    source = exports.transfer_source(spark, small_tables)
    plan = reports.record_keys(source, Layout(8, 1))._jdf.queryExecution().executedPlan().toString()
    assert "to_json" not in plan and "memo" not in plan
