"""Exports of tables and edge lists that a caller describes, and repaired exports."""

import math
from collections import Counter

import pytest

from graphshard.functions.compact_time import compact_time_version
from graphshard.layout import Layout
from graphshard.plans.export import export_source
from graphshard.plans.exports import graph_export_properties, run_edge_list_export, run_sales_export
from graphshard.plans import exports
from graphshard.plans.repair import repair
from graphshard.plans.sources import edges, vertices
from graphshard.sources.edge_list import parse_edge_lines

LAYOUT = Layout(4, 2)


def test_edges_of_any_table(spark, tmp_path):
    rows = [(1, 2, 5, 7, "a"), (1, 2, 5, 7, "A"), (None, 2, 5, 7, "b"), (1, 2, 0, 7, "c"), (1, 2, 5, None, "d")]
    table = spark.createDataFrame(rows, "a long, b long, kind int, at long, label string")
    source = edges(table, "a", "b", "kind", [("label", "string")], rank=3, version="at")
    export = export_source(source, LAYOUT, str(tmp_path / "records"), str(tmp_path / "rejects"))
    got = {(r.src, r.edge_type, r["rank"], r.dst, r.version, r.label) for r in export.read(spark).collect()}
    assert got == {(1, 5, 3, 2, 7, "A"), (2, -5, 3, 1, 7, "A")}
    rejects = {(r.reason, r.label) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == {("null_a", "b"), ("bad_type", "c"), ("bad_time", "d")}


def test_rules_are_not_repeated_for_each_property(spark):
    table = spark.createDataFrame([(1, 2, "20200101", 1.5, 2.5)], "a long, b long, at string, x double, y double")
    source = edges(table, "a", "b", 1, [("x", "double"), ("y", "double")], version=compact_time_version("at"))
    plan = source.good.select("src", "dst", "version", "x", "y")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_date") <= 2  # in the filter and in the version


def test_vertices_of_any_table(spark, tmp_path):
    table = spark.createDataFrame([(9, 1.5), (None, 2.0), (8, None)], "id long, score double")
    source = vertices(table, "id", 6, [("score", "double")])
    export = export_source(source, LAYOUT, str(tmp_path / "records"))
    assert {(r.vid, r.tag_id, r.version, r.score) for r in export.read(spark).collect()} == {(9, 6, 0, 1.5), (8, 6, 0, 0.0)}


def test_properties_may_not_hide_record_fields(spark):
    table = spark.createDataFrame([(1, 2, "x")], "a long, b long, version string")
    with pytest.raises(ValueError, match="version"):
        edges(table, "a", "b", 1, [("version", "string")])


def test_edge_list_with_declared_properties(spark):
    good = {"": 0.0, ".5": 0.5, "3.": 3.0, " -1e2d ": -100.0, "+Infinity": math.inf, "7F": 7.0}
    bad = ["inf", "nan", "0x1p3", "1,5", " ", "1e", "infinity", "1_0"]
    lines = [f"1,2,{text},4,x" for text in [*good, *bad]] + ["1,2,NaN,4,x", "1,2,3", "1,2,3,4.5,x"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    schema = [("score", "double"), ("times", "int"), ("note", "string")]
    got = {r.line: r for r in parse_edge_lines(table, schema=schema).collect()}
    assert {text: got[f"1,2,{text},4,x"].score for text in good} == good
    assert math.isnan(got["1,2,NaN,4,x"].score)
    assert all(got[f"1,2,{text},4,x"].error == "bad_score" for text in bad if text != "1,5")
    assert got["1,2,1,5,4,x"].error is None and got["1,2,1,5,4,x"].note == "4"
    assert got["1,2,3"].error == "short_line" and got["1,2,3,4.5,x"].error == "bad_times"


def test_typed_edge_list_export_from_a_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text("1,2,0.5,3,\n1,2,0.25,9,b\n1,x,1,1,\n")
    export = run_edge_list_export(spark, str(tmp_path / "in"), [("score", "double"), ("times", "int"), ("note", "string")], 5,
                                  LAYOUT, str(tmp_path / "out"))
    assert {(r.src, r.edge_type, r.dst, r.score, r.times, r.note) for r in export.read(spark).collect()} == {
        (1, 5, 2, 0.25, 9, "b"), (2, -5, 1, 0.25, 9, "b")}
    assert [(r.line, r.reason) for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()] == [("1,x,1,1,", "bad_dst")]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sales_graph_holds_every_row_once(spark, data_root, tables, tmp_path):
    folder = f"{data_root}/{tables}"
    records = run_sales_export(spark, folder, LAYOUT, str(tmp_path)).read(spark).collect()
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    counts = Counter((r.kind, r.type_or_tag) for r in records)
    for tag, name, key in ((11, "customer", "c_custkey"), (12, "supplier", "s_suppkey"), (13, "part", "p_partkey"), (14, "orders", "o_orderkey")):
        assert counts["vertex", tag] == len({r[key] for r in read(name)})
    usable = lambda day: day is not None and day.year >= 1970
    want = {
        11: {(r["o_orderkey"], r["o_custkey"], r["o_orderdate"].date()) for r in read("orders") if r["o_custkey"] is not None and usable(r["o_orderdate"])},
    }
    for kind, key in ((12, "l_partkey"), (13, "l_suppkey")):
        want[kind] = {(r["l_orderkey"], r[key], r["l_linenumber"], r["l_shipdate"].date()) for r in read("lineitem")
                      if None not in (r[key], r["l_linenumber"]) and usable(r["l_shipdate"])}
    assert {k: (counts["edge", k], counts["edge", -k]) for k in want} == {k: (len(rows),) * 2 for k, rows in want.items()}
    assert {r.source for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} <= {"orders to customer", "lineitem to part", "lineitem to supplier"}


def test_payloads_read_back_as_the_properties_of_each_export(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r.key_hex: r.asDict() for r in graph_export_properties(spark, folder).collect()}
    for export in (exports.account_vertex_export, exports.device_vertex_export, exports.transfer_edge_export, exports.login_edge_export):
        key_fields = {"shard", "bucket", "pos", "src", "dst", "edge_type", "rank", "version", "vid", "tag_id", "txn_id", "ingested_at"}
        for row in export(spark, folder).collect():
            record, want = got.pop(row.key_hex), {c: v for c, v in row.asDict().items() if c not in key_fields}
            assert {c: repr(v) for c, v in record.items() if v is not None and c not in ("kind", "type_or_tag", "photo_text")} == {c: repr(v) for c, v in want.items()}
    assert not got


def test_repair_settles_records_and_restores_reverses(spark, data_root, tmp_path):
    damaged = spark.read.parquet(f"{data_root}/odd/export_records.parquet")
    first = repair(damaged, LAYOUT, str(tmp_path / "a"), str(tmp_path / "ra")).read(spark)
    again = repair(first, LAYOUT, str(tmp_path / "b"), str(tmp_path / "rb")).read(spark)
    rows = lambda df: sorted((r.shard, r.bucket, r.pos, r.key_hex, bytes(r.value)) for r in df.collect())
    assert rows(first) == rows(again) and spark.read.parquet(str(tmp_path / "rb")).count() == 0

    def meaning(key):
        number = lambda at, n=8: int.from_bytes(key[at:at + n], "little", signed=True)
        if len(key) == 24:
            return (number(4), number(12, 4), key[16:]) if 0 <= number(12, 4) < 1 << 30 else None
        kind = number(12, 4)
        kind = kind & ~(1 << 30) if kind > 0 else kind
        if len(key) != 40 or not 0 < abs(kind) < 1 << 30:
            return None
        ends = (number(4), number(24)) if kind > 0 else (number(24), number(4))
        return (*ends, abs(kind), number(16), key[32:])

    want = {}
    for r in damaged.collect():
        if (group := meaning(bytes(r.key))) is not None:
            want.setdefault(group, []).extend([bytes(r.value)] if r.value else [])
    got = {}
    for r in first.collect():
        got.setdefault(meaning(bytes(r.key)), []).append(bytes(r.value))
    assert got == {group: [min(values, default=b"")] * (1 if len(group) == 3 else 2) for group, values in want.items()}
