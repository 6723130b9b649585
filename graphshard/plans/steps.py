"""Single steps of the bulk load, run over the source tables of a folder.

Each function takes the session and the folder of input tables and returns
the step's result as a DataFrame, so a step can be inspected or checked on
its own: placement, mirroring, keys, parsing, coercion, hashing and times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.functions import sql as S
from graphshard.functions.compact_time import compact_time_seconds, compact_time_version
from graphshard.functions.murmur import vertex_id_hash
from graphshard.layout import EXAMPLE
from graphshard.operators import dedupe, keys, props
from graphshard.operators.mirror import mirror_edges as mirror
from graphshard.operators.placement import place_by_layouts
from graphshard.plans.exports import (account_records_sql, device_records_sql, edge_list_sql, login_records_sql,
                                      run_graph_export, run_transfer_export, schema_of, transfer_records_sql)
from graphshard.sources.edge_list import parse_edge_lines
from graphshard.sources.export import lookup_records, read_export, shard_manifest as manifest, write_shards as write
from graphshard.sources.tables import load_layouts, read_table
from graphshard.operators.placement import shard_of
from graphshard.plans.workspace import new_folder


def _accounts_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = read_table(spark, tables_dir, "accounts").select("account_id").distinct()
    return place_by_layouts(ids, "account_id", load_layouts(read_table(spark, tables_dir, "layouts")))


def assign_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every account vertex under every configured layout."""
    return _accounts_by_layout(spark, tables_dir).select("account_id", "layout_name", "shard")


def partition_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and bucket of every account vertex under every configured layout."""
    return _accounts_by_layout(spark, tables_dir).select("account_id", "layout_name", "shard", "bucket")


def mirror_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer as given and reversed with its type negated, without validation."""
    t = read_table(spark, tables_dir, "transfers").select(
        "txn_id", "ingested_at", F.col("src_id").alias("src"), "edge_type", "rank", F.col("dst_id").alias("dst"),
        "event_time")
    return mirror(t)


def encode_edge_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40-byte key of every transfer with a valid type and event time (100 shards)."""
    t = read_table(spark, tables_dir, "transfers").withColumn("version", compact_time_version(F.col("event_time")))
    t = t.where(F.col("edge_type").between(1, keys.MAX_TYPE) & F.col("version").isNotNull())
    hx = keys.edge_key_hex(shard_of("src_id", EXAMPLE.shards), "src_id", "edge_type", "rank", "dst_id", "version")
    return t.select("txn_id", "ingested_at", hx.alias("key_hex"))


def encode_vertex_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-byte key of every account row with a valid tag and update time (100 shards)."""
    a = read_table(spark, tables_dir, "accounts").withColumn("version", compact_time_version(F.col("updated")))
    a = a.where(F.col("tag_id").between(0, keys.MAX_TYPE) & F.col("version").isNotNull())
    hx = keys.vertex_key_hex(shard_of("account_id", EXAMPLE.shards), "account_id", "tag_id", "version")
    return a.select("account_id", "tag_id", "updated", hx.alias("key_hex"))


def decode_edge_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every 40-byte key of a read-back export."""
    recs = keys.decode_edge_keys(read_table(spark, tables_dir, "export_records"))
    return recs.select(F.hex("key").alias("key_hex"), "src", "edge_type", "rank", "dst", "version")


def decode_vertex_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every 24-byte key of a read-back export."""
    recs = keys.decode_vertex_keys(read_table(spark, tables_dir, "export_records"))
    return recs.select(F.hex("key").alias("key_hex"), "vid", "tag_id", "version")


def classify_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, embedded shard, owner and version of every record of a mixed export."""
    recs = keys.classify_keys(read_table(spark, tables_dir, "export_records"))
    return recs.select(F.hex("key").alias("key_hex"), "kind", "key_shard", "vid", "version", "shard", "bucket")


def dedupe_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per key within each bucket, keeping the smallest payload (null as empty)."""
    recs = read_table(spark, tables_dir, "export_records").withColumn(
        "value", F.coalesce(F.col("value"), F.lit(b"").cast("binary")))
    kept = dedupe.dedupe_keys(recs, [F.col("value")])
    return kept.select("shard", "bucket", F.hex("key").alias("key_hex"), "value")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every record within its bucket in unsigned key order."""
    recs = read_table(spark, tables_dir, "export_records").select("shard", "bucket", "key")
    return dedupe.with_position(recs).select("shard", "bucket", "pos", F.hex("key").alias("key_hex"))


def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of the raw follow lines, each bad line marked with its reason."""
    lines = read_table(spark, tables_dir, "follow_lines")
    return parse_edge_lines(lines, "line", on_error="flag").select(
        "file_name", "line", "src", "dst", "name", "cnt", "error")


def write_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the read-back records as they are, one sorted file per bucket, and read them again."""
    path = new_folder(spark, "write_shards")
    recs = read_table(spark, tables_dir, "export_records").select("shard", "bucket", "key", "value")
    schema = write(recs, path)
    return read_export(spark, path, schema).select("shard", "bucket", "pos", "key_hex", "value")


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of a written transfer export with record counts and sizes."""
    export = run_transfer_export(spark, tables_dir)
    return manifest(spark, export.path, export.schema)


def lookup_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer point lookups against the written graph export."""
    export = run_graph_export(spark, tables_dir)
    requests = read_table(spark, tables_dir, "lookups").select("request_id", "vid", "type_or_tag", "kind")
    found = lookup_records(spark, export.path, export.schema, EXAMPLE, requests)
    return found.select("request_id", "key_hex", "kind", "vid", "type_or_tag", "dst", "version")


def coerce_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer properties coerced to their declared types, bad rows marked."""
    t = read_table(spark, tables_dir, "transfers")
    schema = schema_of(spark, tables_dir, "transfer_v1")
    out = props.coerce_props(t, schema, on_error="flag")
    return out.select("txn_id", "ingested_at", *[c for c, _ in schema], "error")


def check_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict check of every declared schema against the table it describes."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("transfers", "accounts", "devices", "logins")}
    prefixes = {"transfer_": "transfers", "account_": "accounts", "device_": "devices", "login_": "logins"}

    def table_of(schema_name: str):
        return next((t for p, t in prefixes.items() if schema_name.startswith(p)), None)

    return props.check_props(spark, read_table(spark, tables_dir, "prop_schemas"), tables, table_of)


def pack_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON payload of each transfer's coerced properties, for rows that coerce."""
    t = read_table(spark, tables_dir, "transfers")
    schema = schema_of(spark, tables_dir, "transfer_v1")
    good = props.coerce_props(t, schema, on_error="flag").where(F.col("error").isNull())
    return props.pack_props(good, schema).select("txn_id", "ingested_at", "value")


def hash_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex id of every distinct device fingerprint."""
    fp = read_table(spark, tables_dir, "devices").select("fingerprint").distinct()
    return fp.select("fingerprint", vertex_id_hash("fingerprint").alias("vid"))


def parse_compact_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of every distinct transfer event time (null when rejected)."""
    t = read_table(spark, tables_dir, "transfers").select("event_time").where(F.col("event_time").isNotNull())
    return t.distinct().select("event_time", compact_time_seconds(F.col("event_time")).alias("epoch_seconds"))


def stamp_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version of every distinct account update time (null when rejected)."""
    a = read_table(spark, tables_dir, "accounts").select("updated").where(F.col("updated").isNotNull())
    return a.distinct().select("updated", compact_time_version(F.col("updated")).alias("version"))


# -- reference SQL (DuckDB) stating what the steps return ------------------------------

ASSIGN_SHARD_SQL = f"""
SELECT a.account_id, l.layout_name, {S.shard('a.account_id', 'l.shards')} AS shard
FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN layouts l
"""

PARTITION_BY_BUCKET_SQL = f"""
SELECT a.account_id, l.layout_name, {S.shard('a.account_id', 'l.shards')} AS shard,
       {S.bucket('a.account_id', 'l.shards', 'l.buckets_per_shard')} AS bucket
FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN layouts l
"""

MIRROR_EDGES_SQL = """
SELECT txn_id, ingested_at, src_id AS src, edge_type, rank, dst_id AS dst, event_time FROM transfers
UNION ALL
SELECT txn_id, ingested_at, dst_id, -edge_type, rank, src_id, event_time FROM transfers
"""

ENCODE_EDGE_KEYS_SQL = f"""
WITH t AS (SELECT *, {S.compact_version('event_time')} AS version FROM transfers)
SELECT txn_id, ingested_at,
       {S.edge_key_hex(S.shard('src_id', 100), 'src_id', 'edge_type', 'rank', 'dst_id', 'version')} AS key_hex
FROM t WHERE edge_type BETWEEN 1 AND 1073741823 AND version IS NOT NULL
"""

ENCODE_VERTEX_KEYS_SQL = f"""
WITH a AS (SELECT *, {S.compact_version('updated')} AS version FROM accounts)
SELECT account_id, tag_id, updated,
       {S.vertex_key_hex(S.shard('account_id', 100), 'account_id', 'tag_id', 'version')} AS key_hex
FROM a WHERE tag_id BETWEEN 0 AND 1073741823 AND version IS NOT NULL
"""

_EDGE_TYPE_RAW = S.read_le("key", 12, 4)

DECODE_EDGE_KEYS_SQL = f"""
SELECT hex(key) AS key_hex, {S.read_le('key', 4, 8)} AS src,
       CASE WHEN {_EDGE_TYPE_RAW} > 0 THEN {_EDGE_TYPE_RAW} & 3221225471 ELSE {_EDGE_TYPE_RAW} END::INTEGER
         AS edge_type,
       {S.read_le('key', 16, 8)} AS rank, {S.read_le('key', 24, 8)} AS dst, {S.read_be('key', 32)} AS version
FROM export_records WHERE octet_length(key) = 40
"""

DECODE_VERTEX_KEYS_SQL = f"""
SELECT hex(key) AS key_hex, {S.read_le('key', 4, 8)} AS vid, {S.read_le('key', 12, 4)} AS tag_id,
       {S.read_be('key', 16)} AS version
FROM export_records WHERE octet_length(key) = 24
"""

KEY_FIELDS_SQL = f"""
SELECT *,
  CASE octet_length(key) WHEN 24 THEN 'vertex' WHEN 40 THEN 'edge' ELSE 'invalid' END AS kind,
  CASE WHEN octet_length(key) IN (24, 40) THEN CAST(floor({S.read_le('key', 0, 4)} / 256) AS INTEGER) END
    AS key_shard,
  CASE WHEN octet_length(key) IN (24, 40) THEN {S.read_le('key', 4, 8)} END AS vid,
  CASE octet_length(key) WHEN 24 THEN {S.read_be('key', 16)} WHEN 40 THEN {S.read_be('key', 32)} END AS version
FROM export_records
"""

CLASSIFY_KEYS_SQL = f"""
SELECT hex(key) AS key_hex, kind, key_shard, vid, version, shard, bucket FROM ({KEY_FIELDS_SQL})
"""

DEDUPE_KEYS_SQL = """
SELECT shard, bucket, hex(key) AS key_hex, min(COALESCE(value, ''::BLOB)) AS value
FROM export_records GROUP BY shard, bucket, key
"""

SORT_BY_KEY_SQL = """
SELECT shard, bucket, (row_number() OVER (PARTITION BY shard, bucket ORDER BY key) - 1)::BIGINT AS pos,
       hex(key) AS key_hex
FROM export_records
"""

READ_EDGE_LIST_SQL = f"""
WITH {edge_list_sql()}
SELECT file_name, line, CASE WHEN error IS NULL THEN src END AS src, CASE WHEN error IS NULL THEN dst END AS dst,
       CASE WHEN error IS NULL THEN name END AS name, CASE WHEN error IS NULL THEN cnt END AS cnt, error
FROM parsed
"""

COERCE_PROPS_SQL = f"""
WITH c AS (SELECT *, {S.coerce_int_text('fee')} AS fee_v FROM transfers)
SELECT txn_id, ingested_at,
       CASE WHEN fee_v IS NOT NULL THEN COALESCE(amount, 0.0) END AS amount, fee_v AS fee,
       CASE WHEN fee_v IS NOT NULL THEN COALESCE(currency, '') END AS currency,
       CASE WHEN fee_v IS NOT NULL THEN COALESCE(memo, '') END AS memo,
       CASE WHEN fee_v IS NOT NULL THEN COALESCE(channel, 0)::BIGINT END AS channel,
       CASE WHEN fee_v IS NOT NULL THEN COALESCE(flagged, FALSE) END AS flagged,
       CASE WHEN fee_v IS NULL THEN 'fee' END AS error
FROM c
"""

PARSE_COMPACT_TIME_SQL = f"""
SELECT event_time, {S.compact_seconds('event_time')} AS epoch_seconds
FROM (SELECT DISTINCT event_time FROM transfers WHERE event_time IS NOT NULL)
"""

STAMP_VERSIONS_SQL = f"""
SELECT updated, {S.compact_version('updated')} AS version
FROM (SELECT DISTINCT updated FROM accounts WHERE updated IS NOT NULL)
"""

HASH_VERTEX_IDS_SQL = f"""
SELECT fingerprint, {S.murmur64a('fingerprint')} AS vid FROM (SELECT DISTINCT fingerprint FROM devices)
"""

LOOKUP_PREFIX_SQL = f"""
WITH {account_records_sql()}, {device_records_sql()}, {transfer_records_sql()}, {login_records_sql()},
graph AS (
  SELECT key_hex, 'vertex' AS kind, vid, tag_id AS type_or_tag, NULL::BIGINT AS dst, version FROM arecs
  UNION ALL SELECT key_hex, 'vertex', vid, tag_id, NULL::BIGINT, version FROM drecs
  UNION ALL SELECT key_hex, 'edge', src, edge_type, dst, version FROM trecs
  UNION ALL SELECT key_hex, 'edge', src, edge_type, dst, version FROM lrecs)
SELECT l.request_id, g.key_hex, g.kind, g.vid, g.type_or_tag, g.dst, g.version
FROM lookups l JOIN graph g ON g.vid = l.vid AND g.type_or_tag = l.type_or_tag AND g.kind = l.kind
"""
