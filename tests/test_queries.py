"""Queries over the test tables, checked against reference SQL run on DuckDB and against laws."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from graphshard.plans import audits, estimates, exports, reports, steps
from tests.test_functions import murmur_by_blocks

WITH_SQL = [
    (exports.transfer_edge_export, exports.TRANSFER_EDGE_EXPORT_SQL),
    (exports.follow_edge_export, exports.FOLLOW_EDGE_EXPORT_SQL),
    (exports.supply_edge_export, exports.SUPPLY_EDGE_EXPORT_SQL),
    (exports.account_vertex_export, exports.ACCOUNT_VERTEX_EXPORT_SQL),
    (steps.assign_shard, steps.ASSIGN_SHARD_SQL),
    (steps.partition_by_bucket, steps.PARTITION_BY_BUCKET_SQL),
    (steps.mirror_edges, steps.MIRROR_EDGES_SQL),
    (steps.encode_edge_keys, steps.ENCODE_EDGE_KEYS_SQL),
    (steps.encode_vertex_keys, steps.ENCODE_VERTEX_KEYS_SQL),
    (steps.decode_edge_keys, steps.DECODE_EDGE_KEYS_SQL),
    (steps.decode_vertex_keys, steps.DECODE_VERTEX_KEYS_SQL),
    (steps.classify_keys, steps.CLASSIFY_KEYS_SQL),
    (steps.dedupe_keys, steps.DEDUPE_KEYS_SQL),
    (steps.sort_by_key, steps.SORT_BY_KEY_SQL),
    (steps.read_edge_list, steps.READ_EDGE_LIST_SQL),
    (steps.coerce_props, steps.COERCE_PROPS_SQL),
    (steps.parse_compact_time, steps.PARSE_COMPACT_TIME_SQL),
    (steps.stamp_versions, steps.STAMP_VERSIONS_SQL),
    (audits.check_placement, audits.CHECK_PLACEMENT_SQL),
    (audits.export_audit, audits.EXPORT_AUDIT_SQL),
    (audits.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    (audits.mirror_audit, audits.MIRROR_AUDIT_SQL),
    (reports.supply_shard_counts, reports.SUPPLY_SHARD_COUNTS_SQL),
    (reports.dangling_edges, reports.DANGLING_EDGES_SQL),
    (reports.vertex_degrees, reports.VERTEX_DEGREES_SQL),
    (reports.shard_balance_report, reports.SHARD_BALANCE_REPORT_SQL),
    (reports.hot_vertex_report, reports.HOT_VERTEX_REPORT_SQL),
    (reports.latest_edge_versions, reports.LATEST_EDGE_VERSIONS_SQL),
    (reports.latest_vertex_versions, reports.LATEST_VERTEX_VERSIONS_SQL),
    (reports.export_diff, reports.EXPORT_DIFF_SQL),
    (reports.incremental_export, reports.INCREMENTAL_EXPORT_SQL),
    (reports.default_fill_counts, reports.DEFAULT_FILL_COUNTS_SQL),
    (reports.dropped_duplicates, reports.DROPPED_DUPLICATES_SQL),
    (reports.bucket_size_plan, reports.BUCKET_SIZE_PLAN_SQL),
    (exports.device_vertex_export, exports.DEVICE_VERTEX_EXPORT_SQL),
    (exports.login_edge_export, exports.LOGIN_EDGE_EXPORT_SQL),
    (exports.customer_vertex_export, exports.CUSTOMER_VERTEX_EXPORT_SQL),
    (exports.event_edge_export, exports.EVENT_EDGE_EXPORT_SQL),
    (steps.hash_vertex_ids, steps.HASH_VERTEX_IDS_SQL),
    (reports.device_login_lookup, reports.DEVICE_LOGIN_LOOKUP_SQL),
    (reports.export_summary, reports.EXPORT_SUMMARY_SQL),
    (reports.hash_collision_report, reports.HASH_COLLISION_REPORT_SQL),
    (reports.reject_report, reports.REJECT_REPORT_SQL),
    (audits.key_roundtrip_audit, audits.KEY_ROUNDTRIP_AUDIT_SQL),
    (steps.lookup_prefix, steps.LOOKUP_PREFIX_SQL),
    (exports.reshard_export, exports.RESHARD_EXPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root, spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    yield folder, con
    spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_query_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    got = query(spark, folder)
    expected = con.sql(sql)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())


def test_hash_vertex_ids(spark, tables):
    folder, _ = tables
    rows = steps.hash_vertex_ids(spark, folder).collect()
    assert len({r.fingerprint for r in rows}) == len(rows)
    assert all(r.vid == murmur_by_blocks(r.fingerprint.encode("utf-8")) for r in rows)


def test_graph_export_is_the_union_of_the_four_exports(spark, tables):
    folder, _ = tables
    graph = exports.graph_export(spark, folder)
    parts = [exports.account_vertex_export(spark, folder), exports.device_vertex_export(spark, folder),
             exports.transfer_edge_export(spark, folder), exports.login_edge_export(spark, folder)]
    want = Counter()
    for p in parts:
        want.update((r.shard, r.bucket, r.key_hex) for r in p.select("shard", "bucket", "key_hex").collect())
    got = graph.collect()
    assert Counter((r.shard, r.bucket, r.key_hex) for r in got) == want
    by_bucket = {}
    for r in got:
        by_bucket.setdefault((r.shard, r.bucket), []).append((r.pos, bytes.fromhex(r.key_hex)))
    for recs in by_bucket.values():
        recs.sort()
        assert [p for p, _ in recs] == list(range(len(recs)))
        assert [k for _, k in recs] == sorted(k for _, k in recs)
    for r in got[:200]:
        assert isinstance(json.loads(bytes(r.value)), dict)


def test_export_readback_equals_graph_export(spark, tables):
    folder, _ = tables
    back = exports.export_readback(spark, folder).drop("pos")
    graph = exports.graph_export(spark, folder).drop("pos")
    assert _rows(back.collect()) == _rows(graph.collect())


def test_lookups_match_a_scan_of_the_export(spark, tables):
    folder, _ = tables
    got = steps.lookup_prefix(spark, folder)
    graph = exports.graph_export(spark, folder)
    lookups = spark.read.parquet(os.path.join(folder, "lookups.parquet"))
    brute = lookups.alias("l").join(graph.alias("g"), (F.col("l.vid") == F.col("g.vid"))
                                    & (F.col("l.type_or_tag") == F.col("g.type_or_tag"))
                                    & (F.col("l.kind") == F.col("g.kind")))
    brute = brute.select("l.request_id", "g.key_hex", "g.kind", "g.vid", "g.type_or_tag", "g.dst", "g.version")
    assert _rows(got.collect()) == _rows(brute.collect())


def test_reshard_equals_export_with_the_target_layout(spark, tables):
    folder, _ = tables
    moved = exports.reshard_export(spark, folder).collect()
    from graphshard.layout import Layout
    from graphshard.plans.export import unique_records
    direct = unique_records(exports.transfer_source(spark, folder), Layout(8, 2))
    keyed = direct.select("shard", "bucket", F.hex("key").alias("h"))
    want = Counter((r.shard, r.bucket, r.h) for r in keyed.collect())
    assert Counter((r.shard, r.bucket, r.key_hex) for r in moved) == want
    assert all(r.old_key_hex[8:] == r.key_hex[8:] for r in moved)


def test_manifest_counts_and_sizes(spark, tables):
    folder, _ = tables
    manifest = steps.shard_manifest(spark, folder).collect()
    export = exports.transfer_edge_export(spark, folder)
    per_bucket = Counter((r.shard, r.bucket) for r in export.select("shard", "bucket").collect())
    assert {(r.shard, r.bucket): r.records for r in manifest} == dict(per_bucket)
    for r in manifest:
        g = int(math.floor(math.log10(r.bytes) / math.log10(1024)))
        unit = ["B", "kB", "MB", "GB", "TB", "PB", "EB", "ZB", "YB"][g]
        scaled = Decimal(r.bytes) / Decimal(1024 ** g)
        text = scaled.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)  # the JVM formatter rounds half up
        assert r.bytes > 0 and r.size_text == f"{text} {unit}"


def test_estimates_are_within_their_error_bounds(spark, tables):
    folder, _ = tables
    from graphshard.plans.reports import owner_counts, record_keys
    from graphshard.layout import EXAMPLE

    keys = record_keys(exports.transfer_source(spark, folder), EXAMPLE)
    exact = {r.shard: r.n for r in keys.groupBy("shard").agg(F.count_distinct("vid").alias("n")).collect()}
    approx = {r.shard: r.owners_estimate for r in estimates.approx_vertices_per_shard(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)

    counts = sorted(r.records for r in owner_counts(exports.transfer_source(spark, folder)).collect())
    n = len(counts)
    quantiles = {r.q: r.records for r in estimates.approx_degree_quantiles(spark, folder).collect()}
    assert quantiles[1.0] == counts[-1]
    for q, value in quantiles.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert min(abs(rank - q * n) for rank in ranks) <= 0.001 * n + 1
    assert list(quantiles.values()) == sorted(quantiles.values())

    total = sum(counts)
    heavy = {r.vid: r.records_estimate for r in estimates.approx_heavy_vertices(spark, folder).collect()}
    owners = {r.vid: r.records for r in owner_counts(exports.transfer_source(spark, folder)).collect()}
    assert {v for v, c in owners.items() if c >= 0.01 * total} <= set(heavy)
    assert all(owners[v] >= 0.009 * total and abs(heavy[v] - owners[v]) <= 0.001 * total for v in heavy)


def test_check_props(spark, tables):
    folder, _ = tables
    rows = {(r.schema_name, r.column_name): r for r in steps.check_props(spark, folder).collect()}
    assert ("follow_v1", "name") not in rows
    assert rows[("transfer_v1", "fee")].type_ok is False
    assert rows[("transfer_v1", "fee")].actual_type == "string"
    assert rows[("account_scored", "score")].type_ok is True
    assert rows[("transfer_v1", "amount")].type_ok is True
    assert rows[("account_v1", "photo")].type_ok is True
    t = spark.read.parquet(os.path.join(folder, "transfers.parquet"))
    assert rows[("transfer_v1", "memo")].null_rows == t.where(F.col("memo").isNull()).count()


def test_reject_report_balances_with_the_exports(spark, tables):
    folder, _ = tables
    rejected = {}
    for r in reports.reject_report(spark, folder).collect():
        rejected[r.source] = rejected.get(r.source, 0) + r.rows
    sources = {"follow_lines": exports.follow_source, "transfers": exports.transfer_source,
               "accounts": exports.account_source, "devices": exports.device_source, "logins": exports.login_source}
    for name, make in sources.items():
        total = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).count()
        kept = make(spark, folder).good.count()
        assert rejected.get(name, 0) + kept == total


def test_decode_values(spark, tables):
    folder, _ = tables
    got = {(r.key_hex, r.parsed, r.name, r.cnt, r.level) for r in audits.decode_values(spark, folder).collect()}
    recs = spark.read.parquet(os.path.join(folder, "export_records.parquet")).collect()
    want = set()
    for r in recs:
        doc = None
        if r.value is not None:
            try:
                doc = json.loads(bytes(r.value).decode("utf-8"))
            except ValueError:
                doc = None
        obj = isinstance(doc, dict)

        def pick(name, kind):
            v = doc.get(name) if obj else None
            if kind is str:
                return v if isinstance(v, str) else None
            return v if isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63 else None

        want.add((bytes(r.key).hex().upper(), obj, pick("name", str), pick("cnt", int), pick("level", int)))
    assert got == want


def test_delta_leaves_the_earlier_export_untouched(spark, tables, tmp_path):
    import glob

    from graphshard.layout import EXAMPLE
    from graphshard.plans.export import export_source, unique_records

    folder, _ = tables
    old_src, new_src = reports._cutoff_sources(spark, folder)
    earlier = export_source(old_src, EXAMPLE, str(tmp_path / "earlier"))
    before = {p: (os.path.getsize(p), os.path.getmtime(p)) for p in glob.glob(str(tmp_path / "earlier" / "**"),
                                                                              recursive=True)}
    delta = reports.write_delta(spark, earlier, unique_records(new_src, EXAMPLE), EXAMPLE, str(tmp_path / "delta"))
    after = {p: (os.path.getsize(p), os.path.getmtime(p)) for p in glob.glob(str(tmp_path / "earlier" / "**"),
                                                                             recursive=True)}
    assert before == after
    changed = reports.export_diff(spark, folder).where(F.col("change") != "removed")
    assert delta.read(spark).count() == changed.count()


def test_sampled_bucket_loads_project_the_record_total(spark, tables):
    folder, _ = tables
    sampled = estimates.sample_bucket_loads(spark, folder, fraction=0.5, seed=3)
    per_layout = {r.layout_name: r.total for r in sampled.groupBy("layout_name")
                  .agg(F.sum("estimated_records").alias("total")).collect()}
    t = spark.read.parquet(os.path.join(folder, "transfers.parquet"))
    from graphshard.functions.compact_time import compact_time_version

    rows = t.where(F.col("edge_type").between(1, (1 << 30) - 1)
                   & compact_time_version(F.col("event_time")).isNotNull()).count()
    assert set(per_layout) == {r.layout_name for r in spark.read.parquet(
        os.path.join(folder, "layouts.parquet")).collect()}
    for total in per_layout.values():
        assert abs(total - 2 * rows) <= 0.15 * 2 * rows
