"""End-to-end exports: record contents, file order, file layout, overwrite and plan shape."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from graphshard.layout import Layout
from graphshard.plans import reports
from graphshard.plans.export import export_source, prepare_export, records_of, sorted_records
from graphshard.plans.sources import follow_edges, transfer_edges
from graphshard.sources.edge_list import read_lines
from graphshard.sources.export import read_records, write_shards

SMALL_CASE = ["1,2,alice,3", "1,2,alice,9", "1,256,bob,1", "3,3,self,0", "-1,2,neg,7", "5,1,,18446744073709551615"]

# shard, bucket, src, edge_type, dst, name, cnt in file order, with 2 shards of 2 buckets.
SMALL_EXPECTED = [
    (1, 0, 256, -1, 1, "bob", 1),
    (1, 1, 2, -1, 1, "alice", 3),
    (1, 1, 2, -1, -1, "neg", 7),
    (2, 2, 1, 1, 256, "bob", 1),
    (2, 2, 1, 1, 2, "alice", 3),
    (2, 2, 1, -1, 5, "", -1),
    (2, 2, 5, 1, 1, "", -1),
    (2, 3, 3, 1, 3, "self", 0),
    (2, 3, 3, -1, 3, "self", 0),
    (2, 3, -1, 1, 2, "neg", 7),
]


def write_lines(folder, lines, name="part-0.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_small_edge_list_export(spark, scratch):
    write_lines(os.path.join(scratch, "in"), SMALL_CASE)
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    export = export_source(source, Layout(2, 2), os.path.join(scratch, "out"), os.path.join(scratch, "rejects"))
    rows = export.read(spark).orderBy("shard", "bucket", "pos").collect()
    assert [(r.shard, r.bucket, r.src, r.edge_type, r.dst, r.name, r.cnt) for r in rows] == SMALL_EXPECTED
    files = sorted(glob.glob(os.path.join(scratch, "out", "shard=*", "bucket=*", "*.parquet")))
    assert len(files) == 4
    for f in files:
        keys = pq.read_table(f, columns=["key"]).column("key").to_pylist()
        assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert os.path.exists(os.path.join(scratch, "out", "_SUCCESS"))


def test_rejects_are_quarantined_with_reason(spark, scratch):
    write_lines(os.path.join(scratch, "in"), ["1,2,a,3", "", "1,2", "x,2,a,3", "1,2,a,1.5"])
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    export_source(source, Layout(2, 1), os.path.join(scratch, "out"), os.path.join(scratch, "rejects"))
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert sorted(r.reason for r in rejects.collect()) == ["bad_cnt", "bad_src", "short_line", "short_line"]
    assert {r.file_name.endswith("part-0.csv") for r in rejects.collect()} == {True}


def test_overwrite_replaces_earlier_output(spark, scratch):
    out = os.path.join(scratch, "out")
    write_lines(os.path.join(scratch, "a"), [f"{i},{i + 1},x,1" for i in range(50)])
    export_source(follow_edges(read_lines(spark, os.path.join(scratch, "a"))), Layout(8, 2), out)
    write_lines(os.path.join(scratch, "b"), ["0,2,x,1"])
    export = export_source(follow_edges(read_lines(spark, os.path.join(scratch, "b"))), Layout(8, 2), out)
    shards = {os.path.basename(p) for p in glob.glob(os.path.join(out, "shard=*"))}
    assert shards == {"shard=1", "shard=3"}
    assert export.read(spark).count() == 2


def test_empty_export_reads_as_zero_rows(spark, scratch):
    write_lines(os.path.join(scratch, "in"), ["bad line"])
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    export = export_source(source, Layout(4, 1), os.path.join(scratch, "out"))
    assert glob.glob(os.path.join(scratch, "out", "shard=*")) == []
    assert export.read(spark).count() == 0
    assert read_records(spark, os.path.join(scratch, "out")).count() == 0


def test_every_edge_has_its_mirror_and_shard_reads_prune(spark, scratch):
    write_lines(os.path.join(scratch, "in"), [f"{i * 7919 % 1000 - 500},{i % 97},r{i % 3},{i}" for i in range(300)])
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    export = export_source(source, Layout(7, 3), os.path.join(scratch, "out"))
    recs = read_records(spark, export.path)
    forward = {(r.vid, r.type_or_tag, r.rank, r.dst, r.version) for r in recs.collect()}
    assert {(d, -t, k, s, v) for s, t, k, d, v in forward} == forward
    some = sorted(tuple(r) for r in read_records(spark, export.path, shards=[2, 5]).collect())
    assert some == sorted(tuple(r) for r in recs.where(F.col("shard").isin(2, 5)).collect())
    assert some and {r[recs.columns.index("shard")] for r in some} <= {2, 5}
    plan = read_records(spark, export.path, shards=[2])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_plan_has_one_shuffle_and_no_python(spark, scratch):
    write_lines(os.path.join(scratch, "in"), SMALL_CASE)
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    plan = _plan(prepare_export(records_of(source, Layout(2, 2)), Layout(2, 2), source.order_by))
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_payloads_are_built_after_the_shuffle(spark, scratch):
    write_lines(os.path.join(scratch, "in"), SMALL_CASE)
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    after, before = _plan(sorted_records(source, Layout(2, 2))).split("Exchange")
    assert "unhex" in after and "unhex" not in before
    assert "value#" in after and "to_json" not in before and "StructsToJson" not in before


def test_sorts_hold_neither_keys_nor_fixed_fields(spark, scratch):
    write_lines(os.path.join(scratch, "in"), SMALL_CASE)
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    after, before = _plan(sorted_records(source, Layout(2, 2))).split(" Sort ")
    assert "unhex" in after and "unhex" not in before and "rank" not in before and "version" not in before


def test_stored_records_take_less_than_their_text(spark, scratch):
    records = spark.range(20_000).selectExpr("1 AS shard", "0 AS bucket", "encode(sha(string(id)), 'UTF-8') AS key")
    write_shards(records.withColumn("value", F.col("key")), os.path.join(scratch, "out"), 1)
    (stored,) = glob.glob(os.path.join(scratch, "out", "shard=1", "bucket=0", "*.parquet"))
    assert os.path.getsize(stored) < 20_000 * 60  # 80 bytes of hex digits a record


def test_repeated_transfers_are_found_in_one_sort(spark, small_tables):
    plan = _plan(reports.dropped_duplicates(spark, small_tables))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_exports_are_compared_without_another_shuffle(spark, small_tables):
    assert _plan(reports.export_diff(spark, small_tables)).count("Exchange") == 2  # one to find each side's unique records


def test_transfer_export_plan_has_one_shuffle(spark):
    rows = [(1, 10, 20, 1, 0, "20240101120000", None, 1.5, "7", "USD", "m", 1, False)]
    df = spark.createDataFrame(rows, "txn_id long, src_id long, dst_id long, edge_type int, rank long, "
                                     "event_time string, ingested_at timestamp, amount double, fee string, "
                                     "currency string, memo string, channel int, flagged boolean")
    df = df.withColumn("ingested_at", F.current_timestamp())
    schema = [("amount", "double"), ("fee", "int"), ("currency", "string"), ("memo", "string"), ("channel", "int"),
              ("flagged", "bool")]
    source = transfer_edges(df, schema)
    out = prepare_export(records_of(source, Layout(100, 1)), Layout(100, 1), source.order_by)
    assert _plan(out).count("Exchange") == 1
    assert out.count() == 2


def test_file_checks_find_unsorted_repeated_and_misplaced_keys(spark, scratch):
    from graphshard.sources.export import file_checks, write_sorted

    write_lines(os.path.join(scratch, "in"), SMALL_CASE)
    source = follow_edges(read_lines(spark, os.path.join(scratch, "in")))
    layout = Layout(2, 2)
    export = export_source(source, layout, os.path.join(scratch, "good"))
    assert {r.ready for r in file_checks(spark, export.path, layout).collect()} == {True}

    recs = export.read(spark).select("shard", "bucket", "key", "value", "pos")
    # Made-up damage for the test: reverse one bucket's order, repeat a key and move a record.
    broken = recs.unionByName(recs.where("bucket = 2 AND pos = 0"))
    broken = broken.withColumn("bucket", F.when(F.col("pos") == 1, F.lit(3)).otherwise(F.col("bucket")))
    broken = broken.withColumn("shard", F.when(F.col("bucket") == 3, F.lit(2)).otherwise(F.col("shard")))
    bad_path = os.path.join(scratch, "bad")
    write_sorted(broken.repartition(1).sortWithinPartitions("shard", "bucket", F.col("key").desc()).drop("pos"),
                 bad_path)
    rows = {(r.shard, r.bucket): r for r in file_checks(spark, bad_path, layout).collect()}
    assert rows[(2, 2)].unsorted > 0 and rows[(2, 2)].repeated == 1 and not rows[(2, 2)].ready
    assert rows[(2, 3)].misplaced >= 1


def test_write_shards_twice_gives_one_copy(spark, scratch):
    from graphshard.sources.export import read_export, write_shards

    # Made-up records for the test: odd key lengths, a repeated key and a null payload.
    rows = [(1, 0, b"\x02", b"a"), (1, 0, b"\x01\x00", None), (1, 0, b"\x01", b"b"), (1, 0, b"\x01", b"c"),
            (3, 9, b"\xff", b"d")]
    df = spark.createDataFrame(rows, "shard int, bucket int, key binary, value binary")
    path = os.path.join(scratch, "out")
    write_shards(df, path)
    schema = write_shards(df, path)
    back = read_export(spark, path, schema).orderBy("shard", "bucket", "pos").collect()
    assert [(r.shard, r.bucket, r.pos, r.key_hex) for r in back] == [
        (1, 0, 0, "01"), (1, 0, 1, "01"), (1, 0, 2, "0100"), (1, 0, 3, "02"), (3, 9, 0, "FF")]
    assert sorted(bytes(r.value) for r in back) == [b"", b"a", b"b", b"c", b"d"]


def test_command_line_follow_export(spark, scratch):
    from graphshard.__main__ import main

    write_lines(os.path.join(scratch, "in"), SMALL_CASE + ["bad line"])
    out = os.path.join(scratch, "out")
    assert main(["follow", "--input", os.path.join(scratch, "in"), "--output", out, "--shards", "2",
                 "--buckets-per-shard", "2"]) == 0
    assert len(glob.glob(os.path.join(out, "records", "shard=*", "bucket=*", "*.parquet"))) == 4
    assert [r.reason for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == ["short_line"]


def test_vertex_export_plan_has_one_shuffle(spark):
    from graphshard.plans.sources import account_vertices

    # Made-up account rows for the test.
    rows = [(1, 1, "20240101", "a", 1.0, 2, True, "bio", b"\x00", 0.5), (-7, 3, "2024", None, None, None, None,
                                                                          None, None, None)]
    df = spark.createDataFrame(rows, "account_id long, tag_id int, updated string, name string, balance double, "
                                     "level long, verified boolean, bio string, photo binary, score float")
    schema = [("name", "string"), ("balance", "double"), ("level", "int"), ("verified", "bool"), ("bio", "string"),
              ("photo", "string")]
    source = account_vertices(df, schema)
    out = prepare_export(records_of(source, Layout(100, 1)), Layout(100, 1), source.order_by)
    plan = _plan(out)
    assert plan.count("Exchange") == 1 and "EvalPython" not in plan
    assert out.count() == 2


def test_result_does_not_depend_on_input_order_or_partitioning(spark, scratch):
    lines = [f"{(i * 37) % 23 - 11},{(i * 11) % 17},n{i % 4},{i % 5}" for i in range(400)]
    write_lines(os.path.join(scratch, "a"), lines)
    write_lines(os.path.join(scratch, "b"), list(reversed(lines[:200])), "x.csv")
    write_lines(os.path.join(scratch, "b"), list(reversed(lines[200:])), "y.csv")
    layout = Layout(5, 3)
    results = []
    for name, parts in (("a", 1), ("b", 7)):
        lines_df = read_lines(spark, os.path.join(scratch, name)).repartition(parts)
        export = export_source(follow_edges(lines_df), layout, os.path.join(scratch, f"out_{name}"))
        results.append(sorted(tuple(r) for r in export.read(spark).select(
            "shard", "bucket", "pos", "key_hex", "name", "cnt").collect()))
    assert results[0] == results[1]


def test_command_line_graph_export(spark, small_tables, scratch):
    from graphshard.__main__ import main

    out = os.path.join(scratch, "graph")
    assert main(["graph", "--input", small_tables, "--output", out, "--shards", "7", "--buckets-per-shard", "3"]) == 0
    recs = read_records(spark, os.path.join(out, "records")).collect()
    assert {r.kind for r in recs} == {"vertex", "edge"}
    assert all(0 <= r.bucket < 21 and 3 * (r.shard - 1) <= r.bucket < 3 * r.shard for r in recs)
    assert {r.source for r in spark.read.parquet(os.path.join(out, "rejects")).collect()} <= {
        "accounts", "devices", "transfers", "logins"}


def rows_scanned(df):
    """Rows that the file scan of an executed, shuffle-free query gave."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while not node.nodeName().startswith("Scan"):
        node = node.children().apply(0)
    return node.metrics().apply("numOutputRows").value()


def test_lookup_of_one_vertex_skips_row_groups(spark, scratch):
    path, ids = os.path.join(scratch, "out"), F.xxhash64("id")
    records = spark.range(200_000).select(F.lit(1).alias("shard"), F.lit(0).alias("bucket"),
                                          F.sha1(F.col("id").cast("string")).cast("binary").alias("key"), ids.alias("vid"))
    spark.conf.set("parquet.block.size", str(1 << 20))
    try:
        write_shards(records, path, 1)
    finally:
        spark.conf.unset("parquet.block.size")
    wanted = spark.range(77, 78).select(ids.alias("vid")).first().vid
    found = spark.read.parquet(path).where(F.col("vid") == wanted)
    assert found.count() == 1
    assert rows_scanned(found) < 100_000
