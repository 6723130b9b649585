"""Export jobs over the source tables of a folder.

Each job validates its source, quarantines rejected rows next to the export,
writes the export with one key-sorted file per bucket and returns the written
records read back, with each record's position in its file.  Outputs go into a
new folder under the session's checkpoint folder unless a path is given.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.functions import sql as S
from graphshard.functions.bits import le_hex, read_int64
from graphshard.layout import EXAMPLE, Layout
from graphshard.operators.dedupe import exchange_by_bucket, sort_by_key
from graphshard.operators.keys import key_kind
from graphshard.operators.placement import bucket_of, shard_of
from graphshard.operators.props import pack_value
from graphshard.plans import sources as src
from graphshard.plans.export import RECORD_FIELDS, Export, export_source, export_sources, prepare_export, records_of, write_prepared
from graphshard.plans.workspace import new_folder
from graphshard.sources.export import RECORD_SCHEMA, read_export, read_records, write_sorted
from graphshard.sources.edge_list import FOLLOW_SCHEMA, read_lines
from graphshard.sources.tables import load_layouts, load_prop_schema, read_table

SUPPLY_LAYOUT = Layout(8, 2)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or new_folder(spark, name)
    return os.path.join(base, "records"), os.path.join(base, "rejects")


def schema_of(spark: SparkSession, tables_dir: str, name: str) -> list[tuple[str, str]]:
    return load_prop_schema(read_table(spark, tables_dir, "prop_schemas"), name)


# -- sources of the project tables -------------------------------------------------

def transfer_source(spark: SparkSession, tables_dir: str) -> src.Source:
    return src.transfer_edges(read_table(spark, tables_dir, "transfers"),
                              schema_of(spark, tables_dir, "transfer_v1"))


def account_source(spark: SparkSession, tables_dir: str) -> src.Source:
    return src.account_vertices(read_table(spark, tables_dir, "accounts"),
                                schema_of(spark, tables_dir, "account_v1"))


def device_source(spark: SparkSession, tables_dir: str) -> src.Source:
    return src.device_vertices(read_table(spark, tables_dir, "devices"),
                               schema_of(spark, tables_dir, "device_v1"))


def login_source(spark: SparkSession, tables_dir: str) -> src.Source:
    return src.login_edges(read_table(spark, tables_dir, "logins"),
                           schema_of(spark, tables_dir, "login_v1"))


def follow_source(spark: SparkSession, tables_dir: str) -> src.Source:
    return src.follow_edges(read_table(spark, tables_dir, "follow_lines"))


# -- export jobs ------------------------------------------------------------------

def run_transfer_export(spark: SparkSession, tables_dir: str, layout: Layout = EXAMPLE,
                        out_dir: str | None = None) -> Export:
    """Write the transfer edge export (and its quarantine) and return it."""
    records, rejects = _out(spark, "transfers", out_dir)
    return export_source(transfer_source(spark, tables_dir), layout, records, rejects)


TRANSFER_COLUMNS = ["shard", "bucket", "pos", "key_hex", "src", "edge_type", "rank", "dst", "version", "txn_id",
                    "ingested_at", "amount", "fee", "currency", "memo", "channel", "flagged"]


def transfer_edge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, time-versioned transfer edges in both directions; later arrivals win."""
    return run_transfer_export(spark, tables_dir).read(spark).select(*TRANSFER_COLUMNS)


def follow_edge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw follow edge list as mirrored, typed, de-duplicated, key-sorted records."""
    records, rejects = _out(spark, "follows", None)
    export = export_source(follow_source(spark, tables_dir), EXAMPLE, records, rejects)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "src", "edge_type", "dst", "name", "cnt")


def account_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account vertex versions as typed, de-duplicated, key-sorted vertex records."""
    records, rejects = _out(spark, "accounts", None)
    export = export_source(account_source(spark, tables_dir), EXAMPLE, records, rejects)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "vid", "tag_id", "version", "name",
                                     "balance", "level", "verified", "bio", "photo")


def device_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device vertices keyed by hashed fingerprints, versioned by sighting time."""
    records, rejects = _out(spark, "devices", None)
    export = export_source(device_source(spark, tables_dir), EXAMPLE, records, rejects)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "vid", "tag_id", "version", "os", "model",
                                     "trusted", "risk")


def login_edge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login edges from accounts to hashed device ids, mirrored and key-sorted."""
    records, rejects = _out(spark, "logins", None)
    export = export_source(login_source(spark, tables_dir), EXAMPLE, records, rejects)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "src", "edge_type", "dst", "version",
                                     "success", "method")


def graph_sources(spark: SparkSession, tables_dir: str) -> list[src.Source]:
    return [account_source(spark, tables_dir), device_source(spark, tables_dir),
            transfer_source(spark, tables_dir), login_source(spark, tables_dir)]


GRAPH_COLUMNS = ["shard", "bucket", "pos", "key_hex", "kind", "vid", "type_or_tag", "rank", "dst", "version", "value"]


def run_graph_export(spark: SparkSession, tables_dir: str, layout: Layout = EXAMPLE,
                     out_dir: str | None = None) -> Export:
    """Write accounts, devices, transfers and logins into one mixed export."""
    base = out_dir or new_folder(spark, "graph")
    sources = graph_sources(spark, tables_dir)
    names = ["accounts", "devices", "transfers", "logins"]
    quarantine = None
    for name, source in zip(names, sources):
        rejected = source.rejected
        raw = [c for c in rejected.columns if c != "reason"]
        part = rejected.select(F.lit(name).alias("source"), "reason", F.to_json(F.struct(*raw)).alias("row"))
        quarantine = part if quarantine is None else quarantine.unionByName(part)
    quarantine.write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return export_sources(sources, layout, os.path.join(base, "records"))


def graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole graph, vertices and edges together, in one key-sorted export."""
    return run_graph_export(spark, tables_dir).read(spark).select(*GRAPH_COLUMNS)


def unpack_values(records: DataFrame, sources: Sequence[src.Source]) -> DataFrame:
    """Read the JSON payload ``value`` of mixed records back into the typed properties of their sources.

    Properties of other sources are null.  Binary properties stand as base64 text in the payload;
    for each, ``<name>_text`` holds that text.
    """
    fields = {c: s.rows.schema[c].dataType for s in sources for c in s.props}
    stored = T.StructType([T.StructField(c, T.StringType() if isinstance(t, T.BinaryType) else t) for c, t in fields.items()])
    parsed = records.withColumn("_props", F.from_json(F.decode("value", "UTF-8"), stored))
    out = []
    for c, t in fields.items():
        stands = F.col("_props")[c]
        out += [stands.alias(f"{c}_text"), F.unbase64(stands).alias(c)] if isinstance(t, T.BinaryType) else [stands.alias(c)]
    return parsed.select(*records.columns, *out)


def graph_export_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the mixed graph export with its properties, read from its payload."""
    records = run_graph_export(spark, tables_dir).read(spark).select("key_hex", "kind", "type_or_tag", "value")
    return unpack_values(records, graph_sources(spark, tables_dir)).drop("value")


SALES_COLUMNS = ["shard", "bucket", "pos", "key_hex", *RECORD_FIELDS, "label", "amount"]


def run_sales_export(spark: SparkSession, tables_dir: str, layout: Layout = EXAMPLE, out_dir: str | None = None) -> Export:
    """Write a sales database as one graph export, and its rejected edges with their source and reason."""
    records, rejects = _out(spark, "sales", out_dir)
    tables = [read_table(spark, tables_dir, name) for name in ("customer", "supplier", "part", "orders", "lineitem")]
    sources = src.sales_sources(*tables)
    rejected = [s.rejected.select(F.lit(name).alias("source"), "reason", F.to_json(F.struct(*[c for c in s.rejected.columns if c != "reason"])).alias("row"))
                for name, s in sources.items()]
    reduce(DataFrame.union, rejected).write.mode("overwrite").parquet(rejects)
    kept = ["shard", "bucket", "key", *[c for c in RECORD_FIELDS if c != "kind"], "label", "amount"]
    union = reduce(DataFrame.union, [records_of(s, layout).select(*kept) for s in sources.values()])
    unique = prepare_export(union, layout, ["label", "amount"])
    # Payloads and kinds follow from the rest, so they are not shuffled.
    return write_prepared(unique.withColumns({"value": pack_value(["label", "amount"]), "kind": key_kind("key")}), records)


def sales_graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, suppliers, parts and orders with the edges between them, in one key-sorted export."""
    return run_sales_export(spark, tables_dir).read(spark).select(*SALES_COLUMNS)


def supply_edge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier to part edges of lineitem in 8 shards of 2 buckets."""
    records, _ = _out(spark, "supply", None)
    lineitem = read_table(spark, tables_dir, "lineitem")
    export = export_source(src.supply_edges(lineitem), SUPPLY_LAYOUT, records)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "src", "edge_type", "dst", "name", "cnt")


def customer_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as vertices keyed by the hash of their names."""
    records, _ = _out(spark, "customers", None)
    customer = read_table(spark, tables_dir, "customer")
    export = export_source(src.customer_vertices(customer), EXAMPLE, records)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "vid", "name", "nationkey", "acctbal",
                                     "mktsegment")


def event_edge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User events as day-versioned edges to hashed event types."""
    records, _ = _out(spark, "events", None)
    events = read_table(spark, tables_dir, "events")
    export = export_source(src.event_edges(events), EXAMPLE, records)
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "src", "edge_type", "dst", "version",
                                     F.col("value_prop").alias("value"))


def export_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the graph export, then read the folder back as decoded records."""
    export = run_graph_export(spark, tables_dir)
    return read_records(spark, export.path).select(*GRAPH_COLUMNS)


def reshard(spark: SparkSession, source_path: str, target: Layout, target_path: str) -> None:
    """Move a written export to another layout.

    Every key keeps its bytes from offset 4 on and gets the shard field of its
    owner under ``target``; records are re-placed, re-sorted and written to
    ``target_path``, leaving the source untouched.
    """
    recs = read_export(spark, source_path, RECORD_SCHEMA).select("key", "value")
    owner = read_int64(F.col("key"), 4)
    shard = shard_of(owner, target.shards)
    field = F.unhex(le_hex(F.shiftleft(shard.cast("long"), 8).bitwiseOR(F.lit(1)), 4))
    moved = recs.select(
        F.concat(field, F.substr("key", F.lit(5))).alias("key"), "value",
        shard.alias("shard"), bucket_of(owner, target.shards, target.buckets_per_shard).alias("bucket"))
    write_sorted(sort_by_key(exchange_by_bucket(moved, target.buckets)), target_path)


def reshard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the written transfer export from the example layout to the small layout."""
    layouts = load_layouts(read_table(spark, tables_dir, "layouts"))
    source, target = layouts["example"], layouts["small"]
    export = run_transfer_export(spark, tables_dir, source)
    target_path = new_folder(spark, "resharded")
    reshard(spark, export.path, target, target_path)
    moved = read_export(spark, target_path, RECORD_SCHEMA)
    old_shard = shard_of(read_int64(F.col("key"), 4), source.shards)
    old_field = le_hex(F.shiftleft(old_shard.cast("long"), 8).bitwiseOR(F.lit(1)), 4)
    return moved.select("shard", "bucket", "pos", "key_hex",
                        F.concat(old_field, F.substr("key_hex", F.lit(9))).alias("old_key_hex"))


# -- reference SQL (DuckDB) stating what the exports hold ----------------------------

def transfer_records_sql(where: str = "TRUE", shards: int = 100, per_shard: int = 1) -> str:
    """CTEs ending in ``trecs``: the transfer export's records, one per key, without positions."""
    version = S.compact_version("event_time")
    key = S.edge_key_hex("shard", "src", "edge_type", "rank", "dst", "version")
    return f"""
tq AS (
  SELECT txn_id, ingested_at, src_id, dst_id, edge_type, rank, {version} AS version,
         COALESCE(amount, 0.0) AS amount, {S.coerce_int_text('fee')} AS fee, COALESCE(currency, '') AS currency,
         COALESCE(memo, '') AS memo, COALESCE(channel, 0)::BIGINT AS channel, COALESCE(flagged, FALSE) AS flagged
  FROM transfers WHERE {where}),
tgood AS (
  SELECT * FROM tq WHERE edge_type BETWEEN 1 AND 1073741823 AND version IS NOT NULL AND fee IS NOT NULL),
tmir AS (
  SELECT src_id AS src, edge_type, rank, dst_id AS dst, version, txn_id, ingested_at, amount, fee, currency, memo,
         channel, flagged FROM tgood
  UNION ALL
  SELECT dst_id, -edge_type, rank, src_id, version, txn_id, ingested_at, amount, fee, currency, memo, channel,
         flagged FROM tgood),
tplaced AS (SELECT *, {S.shard('src', shards)} AS shard, {S.bucket('src', shards, per_shard)} AS bucket FROM tmir),
tkeyed AS (SELECT *, {key} AS key_hex FROM tplaced),
trecs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex ORDER BY ingested_at DESC, txn_id DESC) AS rn FROM tkeyed)
  WHERE rn = 1)"""


def _positioned(table: str, columns: str) -> str:
    return (f"SELECT shard, bucket, (row_number() OVER (PARTITION BY shard, bucket ORDER BY unhex(key_hex)) - 1)"
            f"::BIGINT AS pos, key_hex, {columns} FROM {table}")


TRANSFER_EDGE_EXPORT_SQL = f"""
WITH {transfer_records_sql()}
{_positioned('trecs', 'src, edge_type, rank, dst, version, txn_id, ingested_at, amount, fee, currency, memo, '
                      'channel, flagged')}
"""


def edge_list_sql(table: str = "follow_lines") -> str:
    """CTEs ending in ``parsed``: every line with its fields and error, as the edge-list rules say."""
    return f"""
fl AS (SELECT file_name, line, string_split(line, ',') AS f FROM {table}),
fp AS (
  SELECT file_name, line, len(f) AS n, f[3] AS name,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst,
         CASE WHEN f[4] = '' THEN 0 ELSE {S.integer_text('f[4]')} END AS cnt
  FROM fl),
parsed AS (
  SELECT *, CASE WHEN n < 4 THEN 'short_line' WHEN src IS NULL THEN 'bad_src' WHEN dst IS NULL THEN 'bad_dst'
                 WHEN cnt IS NULL THEN 'bad_cnt' END AS error
  FROM fp)"""


def edge_records_sql(good: str, props: str, order: str, shards: int, per_shard: int, version: str = "0",
                     edge_type: int = 1, name: str = "recs") -> str:
    """CTEs ending in ``name``: mirrored, keyed, de-duplicated edge records of ``good`` (rank 0)."""
    key = S.edge_key_hex("shard", "src", "edge_type", "rank", "dst", "version")
    return f"""
{name}_mir AS (
  SELECT src, {edge_type} AS edge_type, 0::BIGINT AS rank, dst, {version}::BIGINT AS version, {props} FROM {good}
  UNION ALL
  SELECT dst, -{edge_type}, 0::BIGINT, src, {version}::BIGINT, {props} FROM {good}),
{name}_placed AS (
  SELECT *, {S.shard('src', shards)} AS shard, {S.bucket('src', shards, per_shard)} AS bucket FROM {name}_mir),
{name}_keyed AS (SELECT *, {key} AS key_hex FROM {name}_placed),
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex ORDER BY {order}) AS rn FROM {name}_keyed) WHERE rn = 1)"""


def vertex_records_sql(good: str, props: str, order: str, shards: int = 100, per_shard: int = 1,
                       name: str = "vrecs") -> str:
    """CTEs ending in ``name``: keyed, de-duplicated vertex records of ``good`` (vid, tag_id, version)."""
    key = S.vertex_key_hex("shard", "vid", "tag_id", "version")
    return f"""
{name}_placed AS (
  SELECT vid, tag_id, version, {props}, {S.shard('vid', shards)} AS shard, {S.bucket('vid', shards, per_shard)}
    AS bucket FROM {good}),
{name}_keyed AS (SELECT *, {key} AS key_hex FROM {name}_placed),
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex ORDER BY {order}) AS rn FROM {name}_keyed) WHERE rn = 1)"""


FOLLOW_EDGE_EXPORT_SQL = f"""
WITH {edge_list_sql()},
good AS (SELECT src, dst, name, cnt FROM parsed WHERE error IS NULL),
{edge_records_sql('good', 'name, cnt', 'name, cnt', 100, 1)}
{_positioned('recs', 'src, edge_type, dst, name, cnt')}
"""

SUPPLY_EDGE_EXPORT_SQL = f"""
WITH good AS (
  SELECT l_suppkey AS src, l_partkey AS dst, COALESCE(l_returnflag, '') AS name,
         COALESCE(floor(l_quantity)::BIGINT, 0) AS cnt
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
    AND (l_quantity IS NULL OR (NOT isnan(l_quantity) AND l_quantity >= -9.223372036854775808e18
                                AND l_quantity < 9.223372036854775808e18))),
{edge_records_sql('good', 'name, cnt', 'name, cnt', 8, 2)}
{_positioned('recs', 'src, edge_type, dst, name, cnt')}
"""


def account_records_sql(shards: int = 100, per_shard: int = 1) -> str:
    """CTEs ending in ``arecs``: the account export's vertex records, one per key."""
    key = S.vertex_key_hex("shard", "vid", "tag_id", "version")
    return f"""
aq AS (
  SELECT account_id AS vid, tag_id, {S.compact_version('updated')} AS version, COALESCE(name, '') AS name,
         COALESCE(balance, 0.0) AS balance, COALESCE(level, 0) AS level, COALESCE(verified, FALSE) AS verified,
         COALESCE(bio, '') AS bio, COALESCE(photo, ''::BLOB) AS photo
  FROM accounts),
agood AS (SELECT * FROM aq WHERE tag_id BETWEEN 0 AND 1073741823 AND version IS NOT NULL),
aplaced AS (SELECT *, {S.shard('vid', shards)} AS shard, {S.bucket('vid', shards, per_shard)} AS bucket FROM agood),
akeyed AS (SELECT *, {key} AS key_hex FROM aplaced),
arecs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex ORDER BY name, balance, level, verified, bio, photo) AS rn
    FROM akeyed) WHERE rn = 1)"""


ACCOUNT_VERTEX_EXPORT_SQL = f"""
WITH {account_records_sql()}
{_positioned('arecs', 'vid, tag_id, version, name, balance, level, verified, bio, photo')}
"""


def device_records_sql() -> str:
    """CTEs ending in ``drecs``: the device export's vertex records."""
    return f"""
dq AS (
  SELECT {S.murmur64a('fingerprint')} AS vid, tag_id, {S.compact_version('seen_at')} AS version,
         COALESCE(os, '') AS os, COALESCE(model, '') AS model, COALESCE(trusted, FALSE) AS trusted,
         COALESCE(risk, 0) AS risk
  FROM devices),
dgood AS (SELECT * FROM dq WHERE tag_id BETWEEN 0 AND 1073741823 AND version IS NOT NULL),
{vertex_records_sql('dgood', 'os, model, trusted, risk', 'os, model, trusted, risk', name='drecs')}"""


def login_records_sql() -> str:
    """CTEs ending in ``lrecs``: the login export's edge records."""
    return f"""
lq AS (
  SELECT account_id AS src, {S.murmur64a('fingerprint')} AS dst, {S.compact_version('login_time')} AS version,
         COALESCE(success, FALSE) AS success, COALESCE(method, '') AS method, fingerprint
  FROM logins),
lgood AS (SELECT * FROM lq WHERE fingerprint IS NOT NULL AND version IS NOT NULL),
{edge_records_sql('lgood', 'success, method', 'success, method', 100, 1, version='version', edge_type=4,
                  name='lrecs')}"""


DEVICE_VERTEX_EXPORT_SQL = f"""
WITH {device_records_sql()}
{_positioned('drecs', 'vid, tag_id, version, os, model, trusted, risk')}
"""

LOGIN_EDGE_EXPORT_SQL = f"""
WITH {login_records_sql()}
{_positioned('lrecs', 'src, edge_type, dst, version, success, method')}
"""

CUSTOMER_VERTEX_EXPORT_SQL = f"""
WITH cq AS (
  SELECT {S.murmur64a('c_name')} AS vid, 2 AS tag_id, 0::BIGINT AS version, c_name AS name,
         COALESCE(c_nationkey, 0)::BIGINT AS nationkey, COALESCE(c_acctbal, 0.0) AS acctbal,
         COALESCE(c_mktsegment, '') AS mktsegment
  FROM customer WHERE c_name IS NOT NULL),
{vertex_records_sql('cq', 'name, nationkey, acctbal, mktsegment', 'name, nationkey, acctbal, mktsegment',
                    name='crecs')}
{_positioned('crecs', 'vid, name, nationkey, acctbal, mktsegment')}
"""

EVENT_EDGE_EXPORT_SQL = f"""
WITH eq AS (
  SELECT user_id AS src, {S.murmur64a('event_type')} AS dst, {S.compact_version("strftime(ts, '%Y%m%d')")}
         AS version, COALESCE(value, 0.0) AS value
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
{edge_records_sql('eq', 'value', 'value', 100, 1, version='version', name='erecs')}
{_positioned('erecs', 'src, edge_type, dst, version, value')}
"""

RESHARD_EXPORT_SQL = f"""
WITH {transfer_records_sql()},
moved AS (
  SELECT {S.shard('src', 8)} AS shard, {S.bucket('src', 8, 2)} AS bucket, key_hex AS old_key_hex,
         {S.le_hex(f"({S.shard('src', 8)}::BIGINT << 8) | 1", 4)} || substring(key_hex, 9) AS key_hex
  FROM trecs)
SELECT shard, bucket, (row_number() OVER (PARTITION BY shard, bucket ORDER BY unhex(key_hex)) - 1)::BIGINT AS pos,
       key_hex, old_key_hex
FROM moved
"""


def run_edge_list_export(spark: SparkSession, folder: str, schema: Sequence[tuple[str, str]] = FOLLOW_SCHEMA,
                         edge_type: int = 1, layout: Layout = EXAMPLE, out_dir: str | None = None) -> Export:
    """Export every headerless edge-list text file under ``folder``; bad lines are quarantined.

    ``schema`` declares the properties that follow ``src,dst`` on each line.
    """
    records, rejects = _out(spark, "edge-list", out_dir)
    return export_source(src.edge_list_edges(read_lines(spark, folder), schema, edge_type), layout, records, rejects)


FOLLOW_COLUMNS = ["shard", "bucket", "pos", "key_hex", "src", "edge_type", "dst", "name", "cnt"]
