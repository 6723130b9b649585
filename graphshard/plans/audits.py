"""Audits of read-back exports and of key encoding, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.functions import sql as S
from graphshard.functions.compact_time import compact_time_version
from graphshard.layout import EXAMPLE, Layout
from graphshard.operators import audit, keys
from graphshard.operators.placement import shard_of
from graphshard.plans.steps import DECODE_EDGE_KEYS_SQL, KEY_FIELDS_SQL
from graphshard.sources.tables import load_layouts, read_table

AUDIT_LAYOUT_NAME = "audit"


def _audit_layout(spark: SparkSession, tables_dir: str) -> Layout:
    layouts = load_layouts(read_table(spark, tables_dir, "layouts"))
    return layouts[AUDIT_LAYOUT_NAME]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_records")


def check_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-back records with a bad key length, a shard mismatch or a bucket outside their shard."""
    bad = audit.check_placement(_records(spark, tables_dir), _audit_layout(spark, tables_dir))
    return bad.select(F.hex("key").alias("key_hex"), "shard", "bucket", "problem")


def export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read-back record with a problem, and all of its problems."""
    bad = audit.audit_records(_records(spark, tables_dir), _audit_layout(spark, tables_dir))
    return bad.select(F.hex("key").alias("key_hex"), "shard", "bucket", "problems")


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated within a bucket of a read-back export and whether their payloads disagree."""
    rep = audit.repeated_keys(_records(spark, tables_dir))
    return rep.select("shard", "bucket", F.hex("key").alias("key_hex"), "copies", "distinct_values", "conflict")


def mirror_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of a read-back export whose reverse record is missing."""
    return audit.unmirrored_edges(_records(spark, tables_dir))


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``name``, ``cnt`` and ``level`` read from each record's JSON payload."""
    out = audit.decode_payloads(_records(spark, tables_dir), {"name": "string", "cnt": "bigint", "level": "bigint"})
    return out.select(F.hex("key").alias("key_hex"), "parsed", "name", "cnt", "level")


def key_roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode transfer and account keys, decode them again and count differences."""
    layout = EXAMPLE
    t = read_table(spark, tables_dir, "transfers").withColumn("version", compact_time_version(F.col("event_time")))
    t = t.where(F.col("edge_type").between(1, keys.MAX_TYPE) & F.col("version").isNotNull())
    t = t.withColumn("shard", shard_of("src_id", layout.shards))
    t = keys.encode_edge_keys(t, layout.shards, src="src_id", dst="dst_id", shard="shard")
    dec = keys.decode_edge_fields("key")
    edge_bad = ~(F.col("shard").eqNullSafe(keys.key_shard("key")) & F.col("src_id").eqNullSafe(dec["src"])
                 & F.col("edge_type").eqNullSafe(dec["edge_type"]) & F.col("rank").eqNullSafe(dec["rank"])
                 & F.col("dst_id").eqNullSafe(dec["dst"]) & F.col("version").eqNullSafe(dec["version"])
                 & (F.octet_length("key") == keys.EDGE_KEY_BYTES))
    edges = t.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(edge_bad).alias("mismatches"))

    a = read_table(spark, tables_dir, "accounts").withColumn("version", compact_time_version(F.col("updated")))
    a = a.where(F.col("tag_id").between(0, keys.MAX_TYPE) & F.col("version").isNotNull())
    a = a.withColumn("shard", shard_of("account_id", layout.shards))
    a = keys.encode_vertex_keys(a, layout.shards, vid="account_id", shard="shard")
    vdec = keys.decode_vertex_fields("key")
    vertex_bad = ~(F.col("shard").eqNullSafe(keys.key_shard("key")) & F.col("account_id").eqNullSafe(vdec["vid"])
                   & F.col("tag_id").eqNullSafe(vdec["tag_id"]) & F.col("version").eqNullSafe(vdec["version"])
                   & (F.octet_length("key") == keys.VERTEX_KEY_BYTES))
    vertices = a.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(vertex_bad).alias("mismatches"))
    return (edges.select(F.lit("transfers").alias("source"), "rows_checked", "mismatches")
            .unionByName(vertices.select(F.lit("accounts").alias("source"), "rows_checked", "mismatches")))


# -- reference SQL (DuckDB) stating what the audits return -----------------------------

def _audit_fields_sql() -> str:
    return f"""
lay AS (SELECT shards AS p, buckets_per_shard AS s FROM layouts WHERE layout_name = '{AUDIT_LAYOUT_NAME}'),
f AS (SELECT r.*, lay.p, lay.s FROM ({KEY_FIELDS_SQL}) r CROSS JOIN lay),
checks AS (
  SELECT *,
    kind = 'invalid' AS bad_length,
    kind <> 'invalid' AND (key_shard <> {S.shard('vid', 'p')} OR key_shard <> shard) AS shard_mismatch,
    kind <> 'invalid' AND NOT (bucket BETWEEN s * (key_shard - 1) AND s * key_shard - 1) AS bucket_outside_shard,
    kind <> 'invalid' AND (bucket BETWEEN s * (key_shard - 1) AND s * key_shard - 1)
      AND bucket <> {S.bucket('vid', 'p', 's')} AS wrong_bucket
  FROM f)"""


CHECK_PLACEMENT_SQL = f"""
WITH {_audit_fields_sql()}
SELECT hex(key) AS key_hex, shard, bucket,
       CASE WHEN bad_length THEN 'bad_length' WHEN shard_mismatch THEN 'shard_mismatch'
            WHEN bucket_outside_shard THEN 'bucket_outside_shard' END AS problem
FROM checks WHERE bad_length OR shard_mismatch OR bucket_outside_shard
"""

EXPORT_AUDIT_SQL = f"""
WITH {_audit_fields_sql()},
dups AS (SELECT shard, bucket, key FROM export_records GROUP BY ALL HAVING count(*) > 1),
flagged AS (
  SELECT c.*, d.key IS NOT NULL AS duplicate_key FROM checks c
  LEFT JOIN dups d ON c.shard = d.shard AND c.bucket = d.bucket AND c.key = d.key),
listed AS (
  SELECT key, shard, bucket, list_sort(list_filter([
    CASE WHEN bad_length THEN 'bad_length' END, CASE WHEN shard_mismatch THEN 'shard_mismatch' END,
    CASE WHEN bucket_outside_shard THEN 'bucket_outside_shard' END, CASE WHEN wrong_bucket THEN 'wrong_bucket' END,
    CASE WHEN duplicate_key THEN 'duplicate_key' END, CASE WHEN value IS NULL THEN 'null_value' END],
    lambda x: x IS NOT NULL)) AS problems
  FROM flagged)
SELECT hex(key) AS key_hex, shard, bucket, problems FROM listed WHERE len(problems) > 0
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT shard, bucket, hex(key) AS key_hex, count(*) AS copies,
       count(DISTINCT COALESCE(value, ''::BLOB)) AS distinct_values,
       count(DISTINCT COALESCE(value, ''::BLOB)) > 1 AS conflict
FROM export_records GROUP BY shard, bucket, key HAVING count(*) > 1
"""

MIRROR_AUDIT_SQL = f"""
WITH e AS (SELECT DISTINCT src, edge_type, rank, dst, version FROM ({DECODE_EDGE_KEYS_SQL}))
SELECT a.* FROM e a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.src = a.dst AND b.edge_type = -a.edge_type AND b.rank = a.rank
                  AND b.dst = a.src AND b.version = a.version)
"""


def ingest_readiness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transfer export, then check each of its files the way the store's ingest would."""
    from graphshard.plans.exports import run_transfer_export
    from graphshard.sources.export import file_checks

    export = run_transfer_export(spark, tables_dir)
    return file_checks(spark, export.path, EXAMPLE)

_EDGE_ROUNDTRIP = f"""
SELECT *, unhex({S.edge_key_hex('shard', 'src_id', 'edge_type', 'rank', 'dst_id', 'version')}) AS key
FROM (SELECT *, {S.shard('src_id', 100)} AS shard, {S.compact_version('event_time')} AS version FROM transfers)
WHERE edge_type BETWEEN 1 AND 1073741823 AND version IS NOT NULL"""

_VERTEX_ROUNDTRIP = f"""
SELECT *, unhex({S.vertex_key_hex('shard', 'account_id', 'tag_id', 'version')}) AS key
FROM (SELECT *, {S.shard('account_id', 100)} AS shard, {S.compact_version('updated')} AS version FROM accounts)
WHERE tag_id BETWEEN 0 AND 1073741823 AND version IS NOT NULL"""

KEY_ROUNDTRIP_AUDIT_SQL = f"""
SELECT 'transfers' AS source, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT (octet_length(key) = 40 AND floor({S.read_le('key', 0, 4)} / 256) = shard
         AND {S.read_le('key', 4, 8)} = src_id AND {S.read_le('key', 16, 8)} = rank
         AND {S.read_le('key', 24, 8)} = dst_id AND {S.read_be('key', 32)} = version
         AND ({S.read_le('key', 12, 4)} & 3221225471) = edge_type)) AS mismatches
FROM ({_EDGE_ROUNDTRIP})
UNION ALL
SELECT 'accounts', count(*),
       count(*) FILTER (WHERE NOT (octet_length(key) = 24 AND floor({S.read_le('key', 0, 4)} / 256) = shard
         AND {S.read_le('key', 4, 8)} = account_id AND {S.read_le('key', 12, 4)} = tag_id
         AND {S.read_be('key', 16)} = version))
FROM ({_VERTEX_ROUNDTRIP})
"""
