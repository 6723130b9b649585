"""Reports over exports, computed from the source tables without writing files.

Counting reports only need the set of distinct keys, so they take
``distinct`` over key-derived columns: Spark removes repeats inside each task
before the shuffle, and a hot vertex's records spread over many tasks because
the shuffle is keyed by the whole key.  Reports that need a surviving record's
properties use the export's own de-duplication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphshard.functions import sql as S
from graphshard.functions.compact_time import compact_time_version
from graphshard.functions.murmur import vertex_id_hash
from graphshard.layout import EXAMPLE, Layout
from graphshard.operators.keys import edge_key_hex
from graphshard.operators.placement import bucket_of, place_by_layouts, shard_of
from graphshard.operators.props import default_fill_counts as fill_counts
from graphshard.plans import exports, sources
from graphshard.plans.exports import (account_records_sql, device_records_sql, edge_list_sql, login_records_sql,
                                      transfer_records_sql)
from graphshard.plans.export import records_of, unique_records
from graphshard.plans.workspace import materialize, new_folder
from graphshard.sources.export import stored_schema, write_sorted
from graphshard.operators.dedupe import exchange_by_bucket, sort_by_key
from graphshard.sources.tables import load_layouts, read_table

# Arrival cutoff of the earlier export: 2025-07-01 00:00:00 UTC, in epoch seconds.
DIFF_CUTOFF_EPOCH = 1751328000
PROPERTY_FIELDS = ["amount", "fee", "currency", "memo", "channel", "flagged"]


def record_keys(source: sources.Source, layout: Layout) -> DataFrame:
    """Distinct records of a source by key, with owner, placement and signed type or tag."""
    return records_of(source, layout, keys_only=True).select("shard", "bucket", "vid", "type_or_tag", "version", "key").distinct()


def owner_counts(source: sources.Source, layout: Layout = EXAMPLE) -> DataFrame:
    """Number of distinct records each owning vertex holds."""
    return record_keys(source, layout).groupBy("vid").agg(F.count(F.lit(1)).alias("records"))


def supply_shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per shard when lineitem's supplier to part graph is loaded into 8 shards."""
    source = sources.supply_edges(read_table(spark, tables_dir, "lineitem"), check_quantity=False)
    keys = record_keys(source, Layout(8, 1))
    return keys.groupBy("shard").agg(F.count(F.lit(1)).alias("records"))


def _layout_table(spark: SparkSession, tables_dir: str) -> dict:
    return load_layouts(read_table(spark, tables_dir, "layouts"))


def shard_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the transfer export's records spread over buckets, per configured layout."""
    layouts = _layout_table(spark, tables_dir)
    owners = owner_counts(exports.transfer_source(spark, tables_dir))
    placed = place_by_layouts(owners, "vid", layouts)
    per_bucket = placed.groupBy("layout_name", "shards", "buckets_per_shard", "bucket").agg(
        F.sum("records").alias("records"))
    per_layout = per_bucket.groupBy("layout_name", "shards", "buckets_per_shard").agg(
        F.count(F.lit(1)).alias("used"), F.min("records").alias("min_used"), F.max("records").alias("max_records"),
        F.sum("records").alias("total"))
    # Layouts without any record still get a row.
    all_layouts = spark.createDataFrame(
        [(n, lay.shards, lay.buckets_per_shard) for n, lay in layouts.items()],
        "layout_name string, shards int, buckets_per_shard int")
    joined = all_layouts.join(per_layout, ["layout_name", "shards", "buckets_per_shard"], "left")
    buckets = (F.col("shards") * F.col("buckets_per_shard")).cast("long")
    used = F.coalesce(F.col("used"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    mean = total / buckets
    return joined.select(
        "layout_name", buckets.alias("buckets"), (buckets - used).alias("empty_buckets"),
        F.when(used < buckets, F.lit(0)).otherwise(F.col("min_used")).cast("long").alias("min_records"),
        F.coalesce(F.col("max_records"), F.lit(0)).cast("long").alias("max_records"),
        mean.alias("mean_records"),
        F.when(total > 0, F.col("max_records") / mean).alias("max_over_mean"))


def hot_vertex_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The vertices owning the most transfer records, with their share and bucket load."""
    layout = EXAMPLE
    owners = materialize(owner_counts(exports.transfer_source(spark, tables_dir), layout).withColumn(
        "bucket", bucket_of("vid", layout.shards, layout.buckets_per_shard)))
    per_bucket = owners.groupBy("bucket").agg(F.sum("records").alias("bucket_records"))
    # One row per bucket at most, so the total is a window over a small table.
    per_bucket = per_bucket.withColumn("all_records", F.sum("bucket_records").over(Window.partitionBy()))
    leaders = owners.orderBy(F.col("records").desc(), F.col("vid").asc()).limit(top)
    ranked = leaders.join(per_bucket, "bucket").withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("vid").asc())).cast("int"))
    return ranked.select(
        "place", "vid", "records", (F.col("records") / F.col("all_records")).alias("share"),
        shard_of("vid", layout.shards).alias("shard"), "bucket", F.col("bucket_records").cast("long"),
        (F.col("records") / F.col("bucket_records")).alias("bucket_share"))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing and incoming edge records per vertex and positive edge type."""
    keys = record_keys(exports.transfer_source(spark, tables_dir), EXAMPLE)
    return keys.groupBy("vid", F.abs("type_or_tag").cast("int").alias("type")).agg(
        F.count_if(F.col("type_or_tag") > 0).alias("out_records"),
        F.count_if(F.col("type_or_tag") < 0).alias("in_records"))


def latest_vertex_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account vertex's newest exported version per tag, with its properties."""
    recs = unique_records(exports.account_source(spark, tables_dir), EXAMPLE)
    props = ["name", "balance", "level", "verified", "bio"]
    latest = recs.groupBy("vid", "tag_id").agg(
        F.min(F.struct("version", *props)).alias("newest"), F.count(F.lit(1)).alias("versions"))
    return latest.select("vid", "tag_id", F.col("newest.version").alias("version"), "versions",
                         *[F.col(f"newest.{p}").alias(p) for p in props])


def latest_edge_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer edge's newest exported version with its transaction and amount."""
    recs = unique_records(exports.transfer_source(spark, tables_dir), EXAMPLE).where(F.col("edge_type") > 0)
    latest = recs.groupBy("src", "edge_type", "rank", "dst").agg(
        F.min(F.struct("version", "txn_id", "amount", "ingested_at")).alias("newest"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select("src", "edge_type", "rank", "dst", F.col("newest.version").alias("version"), "versions",
                         F.col("newest.txn_id").alias("txn_id"), F.col("newest.amount").alias("amount"),
                         F.col("newest.ingested_at").alias("ingested_at"))


def _cutoff_sources(spark: SparkSession, tables_dir: str) -> tuple[sources.Source, sources.Source]:
    transfers = read_table(spark, tables_dir, "transfers")
    schema = exports.schema_of(spark, tables_dir, "transfer_v1")
    old = sources.transfer_edges(transfers.where(F.col("ingested_at") < F.timestamp_seconds(F.lit(DIFF_CUTOFF_EPOCH))),
                                 schema)
    return old, sources.transfer_edges(transfers, schema)


DIFF_COLUMNS = ["key", "shard", "bucket", "src", "edge_type", "rank", "dst", "version", "txn_id", *PROPERTY_FIELDS]


def diff_records(old: DataFrame, new: DataFrame, compare=("txn_id", *PROPERTY_FIELDS)) -> DataFrame:
    """Key-by-key changes between two sets of unique records.

    Both sides hold :data:`DIFF_COLUMNS`; the result has them prefixed ``old_``
    and ``new_`` and a ``change``: added, removed, or changed when any of
    ``compare`` differs.  Keys are unique on each side, so the full join on
    the key is free of skew.  Both sides have one layout: equal keys lie in one bucket, and records
    that are already dealt by shard, bucket and key are not shuffled again.
    """
    o = old.select(*[F.col(c).alias(f"old_{c}") for c in DIFF_COLUMNS])
    n = new.select(*[F.col(c).alias(f"new_{c}") for c in DIFF_COLUMNS])
    both = o.join(n, [o[f"old_{c}"] == n[f"new_{c}"] for c in ("shard", "bucket", "key")], "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("old_key").isNull(), F.lit("added"))
              .when(F.col("new_key").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def _diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    old_src, new_src = _cutoff_sources(spark, tables_dir)
    return diff_records(unique_records(old_src, EXAMPLE), unique_records(new_src, EXAMPLE))


def export_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-by-key comparison of the transfer export as of an arrival cutoff with the full export."""
    d = _diff(spark, tables_dir)
    return d.select(
        F.hex(F.coalesce("new_key", "old_key")).alias("key_hex"), "change",
        F.coalesce("new_shard", "old_shard").alias("shard"), F.coalesce("new_bucket", "old_bucket").alias("bucket"),
        F.col("old_txn_id"), F.col("new_txn_id"))


def write_delta(spark: SparkSession, earlier: exports.Export, new_records: DataFrame, layout: Layout,
                path: str) -> exports.Export:
    """Write the records of ``new_records`` that are new or changed against a written export.

    The earlier export is only read (its key, transaction and properties); the
    delta goes to ``path`` as its own key-sorted export, one file per bucket.
    Both directions of a changed edge change, so both are in the delta.
    """
    old = earlier.read(spark, with_position=False).select(*DIFF_COLUMNS)
    changed = diff_records(old, new_records).where(F.col("change").isin("added", "changed"))
    delta = changed.select(*[F.col(f"new_{c}").alias(c) for c in
                             ["key", "shard", "bucket", "src", "edge_type", "rank", "dst", "version", "txn_id"]])
    write_sorted(sort_by_key(exchange_by_bucket(delta, layout.buckets)), path)
    return exports.Export(path, stored_schema(delta))


def incremental_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the transfers that arrived before the cutoff, then write the delta of all rows against it."""
    base = out_dir or new_folder(spark, "transfer_delta")
    old_src, new_src = _cutoff_sources(spark, tables_dir)
    earlier = exports.export_source(old_src, EXAMPLE, os.path.join(base, "earlier"))
    delta = write_delta(spark, earlier, unique_records(new_src, EXAMPLE), EXAMPLE, os.path.join(base, "delta"))
    return delta.read(spark).select(
        "shard", "bucket", "pos", "key_hex", "src", "edge_type", "rank", "dst", "version", "txn_id")


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, owners, shards and version range of the graph export per kind and type or tag."""
    parts = [record_keys(s, EXAMPLE).withColumn("kind", F.lit(s.kind))
             for s in exports.graph_sources(spark, tables_dir)]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.groupBy("kind", "type_or_tag").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("vid").alias("owners"),
        F.count_distinct("shard").alias("shards"), F.min("version").alias("min_version"),
        F.max("version").alias("max_version"))


def device_login_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that logged in from each known device, through the device's incoming login edges."""
    devices = read_table(spark, tables_dir, "devices").select("fingerprint").distinct()
    devices = devices.withColumn("vid", vertex_id_hash("fingerprint"))
    logins = records_of(exports.login_source(spark, tables_dir), EXAMPLE)
    incoming = (logins.where(F.col("type_or_tag") == -sources.LOGIN_EDGE_TYPE)
                .select("vid", F.col("dst").alias("account_id"), "version", "key").distinct())
    per_pair = incoming.groupBy("vid", "account_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("version").alias("latest_version"))
    return devices.join(per_pair, "vid").select("fingerprint", "account_id", "records", "latest_version")


MAX_PLAN_BUCKETS = 64


def bucket_size_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest buckets per shard keeping every bucket within twice the mean shard load."""
    layouts = _layout_table(spark, tables_dir)
    owners = materialize(owner_counts(exports.transfer_source(spark, tables_dir)))
    heaviest = owners.orderBy(F.col("records").desc(), F.col("vid").asc()).limit(1).select(
        F.col("vid").alias("heaviest_vid"))
    shard_counts = sorted({lay.shards for lay in layouts.values()})
    choices = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(s).alias("s"))
                        for p in shard_counts for s in range(1, MAX_PLAN_BUCKETS + 1)])
    trial = owners.select("vid", "records", F.inline(choices))
    loads = (trial.groupBy("p", "s", bucket_of("vid", F.col("p"), F.col("s")).alias("bucket"))
             .agg(F.sum("records").alias("load"))
             .groupBy("p", "s").agg(F.max("load").alias("max_load"), F.sum("load").alias("total")))
    budgets = loads.withColumn("budget", (F.ceil(F.col("total") / F.col("p")) * 2).cast("long"))
    fits = budgets.withColumn("fits", F.col("max_load") <= F.col("budget"))
    best = fits.groupBy("p").agg(
        F.min(F.when(F.col("fits"), F.col("s"))).alias("buckets_per_shard"),
        F.first("budget").alias("budget"),
        F.min_by(F.col("max_load"), F.when(F.col("fits"), F.col("s")).otherwise(F.lit(MAX_PLAN_BUCKETS + 1)))
        .alias("fit_load"),
        F.max_by(F.col("max_load"), F.col("s")).alias("last_load"))
    result = best.select(
        "p", "budget", F.col("buckets_per_shard").cast("int"),
        F.when(F.col("buckets_per_shard").isNotNull(), F.col("fit_load")).otherwise(F.col("last_load"))
        .cast("long").alias("max_bucket_records"))
    names = spark.createDataFrame([(n, lay.shards) for n, lay in layouts.items()], "layout_name string, p int")
    # An empty export fits into one bucket per shard.
    planned = F.col("budget").isNotNull()
    return (names.join(result, "p", "left").join(heaviest, how="left")
            .select("layout_name", F.col("p").alias("shards"), F.coalesce("budget", F.lit(0).cast("long")).alias("budget"),
                    F.when(planned, F.col("buckets_per_shard")).otherwise(1).alias("buckets_per_shard"),
                    F.coalesce("max_bucket_records", F.lit(0).cast("long")).alias("max_bucket_records"), "heaviest_vid"))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex ids used by transfers that have no account row, with their edge counts."""
    t = read_table(spark, tables_dir, "transfers")
    out_rows = t.groupBy(F.col("src_id").alias("vid")).agg(F.count(F.lit(1)).alias("src_rows"))
    in_rows = t.groupBy(F.col("dst_id").alias("vid")).agg(F.count(F.lit(1)).alias("dst_rows"))
    used = out_rows.join(in_rows, "vid", "full_outer")
    known = read_table(spark, tables_dir, "accounts").select(F.col("account_id").alias("vid")).distinct()
    return used.join(known, "vid", "left_anti").select(
        "vid", F.coalesce("src_rows", F.lit(0)).alias("src_rows"), F.coalesce("dst_rows", F.lit(0)).alias("dst_rows"))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected input rows of each export by source table and reason."""
    parts = [
        ("follow_lines", exports.follow_source(spark, tables_dir)),
        ("transfers", exports.transfer_source(spark, tables_dir)),
        ("accounts", exports.account_source(spark, tables_dir)),
        ("devices", exports.device_source(spark, tables_dir)),
        ("logins", exports.login_source(spark, tables_dir)),
    ]
    out = None
    for name, source in parts:
        counts = source.rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "reason", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def default_fill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared property, how many values coercion filled with a default."""
    tables = {"transfer_v1": "transfers", "account_v1": "accounts", "device_v1": "devices", "login_v1": "logins"}
    out = None
    for schema_name, table in tables.items():
        schema = exports.schema_of(spark, tables_dir, schema_name)
        part = fill_counts(read_table(spark, tables_dir, table), schema, schema_name)
        out = part if out is None else out.unionByName(part)
    return out


def dropped_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying transfer rows that lose to a different row with the same forward key.

    Rows are sorted once by the ids that make up their key, the winner of each key (latest
    arrival, then larger transaction id) first.  Keys are built only for the rows that lose.
    """
    transfers = read_table(spark, tables_dir, "transfers")
    schema = exports.schema_of(spark, tables_dir, "transfer_v1")
    columns = transfers.columns
    ids = ["src_id", "edge_type", "rank", "dst_id", "version"]
    rows = transfers.where(sources.transfer_reason(transfers, schema).isNull()).withColumn(
        "version", compact_time_version(F.col("event_time"))).dropna(subset=ids)
    order = ["ingested_at", "txn_id", *[c for c in columns if c not in ("ingested_at", "txn_id")]]
    first = Window.partitionBy(*ids).orderBy(*[F.desc(c) for c in order])
    won = rows.withColumn("w", F.first(F.struct(*columns)).over(first))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"w.{c}"))
    key = edge_key_hex(shard_of("src_id", EXAMPLE.shards), *ids)
    return won.where(~same).select("txn_id", "ingested_at", key.alias("key_hex"), F.col("w.txn_id").alias("winner_txn_id"),
                                   F.col("w.ingested_at").alias("winner_ingested_at"))


def hash_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex ids that two or more distinct natural keys hash to."""
    keys = (read_table(spark, tables_dir, "devices").select("fingerprint")
            .unionByName(read_table(spark, tables_dir, "logins").select("fingerprint"))
            .where(F.col("fingerprint").isNotNull()).distinct())
    hashed = keys.withColumn("vid", vertex_id_hash("fingerprint"))
    # Only ids reached twice are gathered, so no large group is collected.
    shared = hashed.groupBy("vid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (hashed.join(shared, "vid", "left_semi").groupBy("vid")
            .agg(F.array_sort(F.collect_list("fingerprint")).alias("keys"), F.count(F.lit(1)).alias("n")))


# -- reference SQL (DuckDB) stating what the reports return ----------------------------

SUPPLY_SHARD_COUNTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT l_suppkey AS s, l_partkey AS p FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL),
owners AS (SELECT s AS owner FROM pairs UNION ALL SELECT p FROM pairs)
SELECT {S.shard('owner', 8)} AS shard, count(*) AS records FROM owners GROUP BY 1
"""

DANGLING_EDGES_SQL = """
WITH o AS (SELECT src_id AS vid, count(*) AS n FROM transfers GROUP BY 1),
     i AS (SELECT dst_id AS vid, count(*) AS n FROM transfers GROUP BY 1),
     u AS (SELECT COALESCE(o.vid, i.vid) AS vid, COALESCE(o.n, 0) AS src_rows, COALESCE(i.n, 0) AS dst_rows
           FROM o FULL OUTER JOIN i ON o.vid = i.vid)
SELECT * FROM u WHERE vid NOT IN (SELECT account_id FROM accounts)
"""

VERTEX_DEGREES_SQL = f"""
WITH {transfer_records_sql()}
SELECT src AS vid, abs(edge_type)::INTEGER AS type, count(*) FILTER (WHERE edge_type > 0) AS out_records,
       count(*) FILTER (WHERE edge_type < 0) AS in_records
FROM trecs GROUP BY 1, 2
"""

_OWNER_COUNTS_SQL = f"""
{transfer_records_sql()},
owners AS (SELECT src AS vid, count(*) AS records FROM trecs GROUP BY 1)"""

SHARD_BALANCE_REPORT_SQL = f"""
WITH {_OWNER_COUNTS_SQL},
loads AS (
  SELECT l.layout_name, {S.bucket('o.vid', 'l.shards', 'l.buckets_per_shard')} AS bucket, sum(o.records) AS n
  FROM owners o CROSS JOIN layouts l GROUP BY 1, 2),
per AS (SELECT layout_name, count(*) AS used, min(n) AS lo, max(n) AS hi, sum(n) AS total FROM loads GROUP BY 1)
SELECT l.layout_name, (l.shards * l.buckets_per_shard)::BIGINT AS buckets,
       (l.shards * l.buckets_per_shard - COALESCE(p.used, 0))::BIGINT AS empty_buckets,
       (CASE WHEN COALESCE(p.used, 0) < l.shards * l.buckets_per_shard THEN 0 ELSE p.lo END)::BIGINT AS min_records,
       COALESCE(p.hi, 0)::BIGINT AS max_records,
       COALESCE(p.total, 0) / (l.shards * l.buckets_per_shard) AS mean_records,
       CASE WHEN COALESCE(p.total, 0) > 0 THEN p.hi / (p.total / (l.shards * l.buckets_per_shard)) END
         AS max_over_mean
FROM layouts l LEFT JOIN per p USING (layout_name)
"""

HOT_VERTEX_REPORT_SQL = f"""
WITH {_OWNER_COUNTS_SQL},
placed AS (SELECT *, {S.shard('vid', 100)} AS shard, {S.bucket('vid', 100, 1)} AS bucket FROM owners),
per_bucket AS (SELECT bucket, sum(records) AS bucket_records FROM placed GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY records DESC, vid ASC) AS place FROM placed)
SELECT place::INTEGER AS place, vid, records, records / (SELECT sum(records) FROM owners) AS share, shard,
       t.bucket, b.bucket_records::BIGINT AS bucket_records, records / b.bucket_records AS bucket_share
FROM top t JOIN per_bucket b ON t.bucket = b.bucket WHERE place <= 20
"""

LATEST_EDGE_VERSIONS_SQL = f"""
WITH {transfer_records_sql()}
SELECT src, edge_type, rank, dst, min(version) AS version, count(*) AS versions, arg_min(txn_id, version) AS txn_id,
       arg_min(amount, version) AS amount, arg_min(ingested_at, version) AS ingested_at
FROM trecs WHERE edge_type > 0 GROUP BY 1, 2, 3, 4
"""

LATEST_VERTEX_VERSIONS_SQL = f"""
WITH {account_records_sql()}
SELECT vid, tag_id, min(version) AS version, count(*) AS versions, arg_min(name, version) AS name,
       arg_min(balance, version) AS balance, arg_min(level, version) AS level,
       arg_min(verified, version) AS verified, arg_min(bio, version) AS bio
FROM arecs GROUP BY 1, 2
"""

_DIFF_SQL = f"""
WITH {transfer_records_sql(f"ingested_at < to_timestamp({DIFF_CUTOFF_EPOCH})").replace('trecs', 'old_recs')
      .replace('tq AS', 'oq AS').replace('FROM tq', 'FROM oq').replace('tgood', 'ogood')
      .replace('tmir', 'omir').replace('tplaced', 'oplaced').replace('tkeyed', 'okeyed')},
{transfer_records_sql()},
d AS (
  SELECT COALESCE(n.key_hex, o.key_hex) AS key_hex,
         CASE WHEN o.key_hex IS NULL THEN 'added' WHEN n.key_hex IS NULL THEN 'removed'
              WHEN o.txn_id IS DISTINCT FROM n.txn_id OR o.amount IS DISTINCT FROM n.amount
                OR o.fee IS DISTINCT FROM n.fee OR o.currency IS DISTINCT FROM n.currency
                OR o.memo IS DISTINCT FROM n.memo OR o.channel IS DISTINCT FROM n.channel
                OR o.flagged IS DISTINCT FROM n.flagged THEN 'changed' END AS change,
         COALESCE(n.shard, o.shard) AS shard, COALESCE(n.bucket, o.bucket) AS bucket,
         o.txn_id AS old_txn_id, n.txn_id AS new_txn_id, n.src, n.edge_type, n.rank, n.dst, n.version
  FROM old_recs o FULL OUTER JOIN trecs n ON o.key_hex = n.key_hex)"""

EXPORT_DIFF_SQL = f"""
{_DIFF_SQL}
SELECT key_hex, change, shard, bucket, old_txn_id, new_txn_id FROM d WHERE change IS NOT NULL
"""

INCREMENTAL_EXPORT_SQL = f"""
{_DIFF_SQL}
SELECT shard, bucket, (row_number() OVER (PARTITION BY shard, bucket ORDER BY unhex(key_hex)) - 1)::BIGINT AS pos,
       key_hex, src, edge_type, rank, dst, version, new_txn_id AS txn_id
FROM d WHERE change IN ('added', 'changed')
"""

DEFAULT_FILL_COUNTS_SQL = """
WITH counts AS (
  SELECT 'transfer_v1' AS schema_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS filled
  FROM transfers
  UNION ALL SELECT 'transfer_v1', 'fee', count(*) FILTER (WHERE fee IS NULL OR fee = '') FROM transfers
  UNION ALL SELECT 'transfer_v1', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM transfers
  UNION ALL SELECT 'transfer_v1', 'memo', count(*) FILTER (WHERE memo IS NULL) FROM transfers
  UNION ALL SELECT 'transfer_v1', 'channel', count(*) FILTER (WHERE channel IS NULL) FROM transfers
  UNION ALL SELECT 'transfer_v1', 'flagged', count(*) FILTER (WHERE flagged IS NULL) FROM transfers
  UNION ALL SELECT 'account_v1', 'name', count(*) FILTER (WHERE name IS NULL) FROM accounts
  UNION ALL SELECT 'account_v1', 'balance', count(*) FILTER (WHERE balance IS NULL) FROM accounts
  UNION ALL SELECT 'account_v1', 'level', count(*) FILTER (WHERE level IS NULL) FROM accounts
  UNION ALL SELECT 'account_v1', 'verified', count(*) FILTER (WHERE verified IS NULL) FROM accounts
  UNION ALL SELECT 'account_v1', 'bio', count(*) FILTER (WHERE bio IS NULL) FROM accounts
  UNION ALL SELECT 'account_v1', 'photo', count(*) FILTER (WHERE photo IS NULL) FROM accounts
  UNION ALL SELECT 'device_v1', 'os', count(*) FILTER (WHERE os IS NULL) FROM devices
  UNION ALL SELECT 'device_v1', 'model', count(*) FILTER (WHERE model IS NULL) FROM devices
  UNION ALL SELECT 'device_v1', 'trusted', count(*) FILTER (WHERE trusted IS NULL) FROM devices
  UNION ALL SELECT 'device_v1', 'risk', count(*) FILTER (WHERE risk IS NULL) FROM devices
  UNION ALL SELECT 'login_v1', 'success', count(*) FILTER (WHERE success IS NULL) FROM logins
  UNION ALL SELECT 'login_v1', 'method', count(*) FILTER (WHERE method IS NULL) FROM logins)
SELECT c.schema_name, c.column_name, p.declared_type, c.filled
FROM counts c JOIN (SELECT DISTINCT schema_name, column_name, declared_type FROM prop_schemas) p
  USING (schema_name, column_name)
"""

DROPPED_DUPLICATES_SQL = f"""
WITH q AS (
  SELECT *, {S.compact_version('event_time')} AS version, {S.coerce_int_text('fee')} AS fee_v FROM transfers),
good AS (
  SELECT *, {S.edge_key_hex(S.shard('src_id', 100), 'src_id', 'edge_type', 'rank', 'dst_id', 'version')} AS key_hex
  FROM q WHERE edge_type BETWEEN 1 AND 1073741823 AND version IS NOT NULL AND fee_v IS NOT NULL),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex ORDER BY ingested_at DESC, txn_id DESC) AS rn FROM good)
  WHERE rn = 1)
SELECT g.txn_id, g.ingested_at, g.key_hex, w.txn_id AS winner_txn_id, w.ingested_at AS winner_ingested_at
FROM good g JOIN w USING (key_hex)
WHERE g.txn_id IS DISTINCT FROM w.txn_id OR g.src_id IS DISTINCT FROM w.src_id
   OR g.dst_id IS DISTINCT FROM w.dst_id OR g.edge_type IS DISTINCT FROM w.edge_type
   OR g.rank IS DISTINCT FROM w.rank OR g.event_time IS DISTINCT FROM w.event_time
   OR g.ingested_at IS DISTINCT FROM w.ingested_at OR g.amount IS DISTINCT FROM w.amount
   OR g.fee IS DISTINCT FROM w.fee OR g.currency IS DISTINCT FROM w.currency OR g.memo IS DISTINCT FROM w.memo
   OR g.channel IS DISTINCT FROM w.channel OR g.flagged IS DISTINCT FROM w.flagged
"""

BUCKET_SIZE_PLAN_SQL = f"""
WITH {_OWNER_COUNTS_SQL},
total AS (SELECT sum(records) AS n FROM owners),
trial AS (
  SELECT p.shards AS p, s.s, {S.bucket('o.vid', 'p.shards', 's.s')} AS bucket, sum(o.records) AS load
  FROM owners o CROSS JOIN (SELECT DISTINCT shards FROM layouts) p CROSS JOIN range(1, 65) s(s)
  GROUP BY 1, 2, 3),
worst AS (SELECT p, s, max(load) AS max_load FROM trial GROUP BY 1, 2),
budget AS (SELECT DISTINCT shards AS p, (2 * ceil((SELECT n FROM total) / shards))::BIGINT AS budget FROM layouts),
best AS (
  SELECT b.p, b.budget, min(w.s) FILTER (WHERE w.max_load <= b.budget) AS fit
  FROM budget b JOIN worst w ON w.p = b.p GROUP BY 1, 2),
heavy AS (SELECT vid FROM owners ORDER BY records DESC, vid ASC LIMIT 1)
SELECT l.layout_name, l.shards, b.budget, b.fit::INTEGER AS buckets_per_shard,
       (SELECT max_load FROM worst w WHERE w.p = b.p AND w.s = COALESCE(b.fit, 64))::BIGINT AS max_bucket_records,
       (SELECT vid FROM heavy) AS heaviest_vid
FROM layouts l JOIN best b ON b.p = l.shards
"""

DEVICE_LOGIN_LOOKUP_SQL = f"""
WITH {login_records_sql()},
dv AS (SELECT fingerprint, {S.murmur64a('fingerprint')} AS vid FROM (SELECT DISTINCT fingerprint FROM devices))
SELECT dv.fingerprint, r.dst AS account_id, count(*) AS records, min(r.version) AS latest_version
FROM dv JOIN lrecs r ON r.src = dv.vid AND r.edge_type = -4 GROUP BY 1, 2
"""

EXPORT_SUMMARY_SQL = f"""
WITH {account_records_sql()}, {device_records_sql()}, {transfer_records_sql()}, {login_records_sql()},
allrecs AS (
  SELECT 'vertex' AS kind, tag_id AS type_or_tag, vid, shard, version FROM arecs
  UNION ALL SELECT 'vertex', tag_id, vid, shard, version FROM drecs
  UNION ALL SELECT 'edge', edge_type, src, shard, version FROM trecs
  UNION ALL SELECT 'edge', edge_type, src, shard, version FROM lrecs)
SELECT kind, type_or_tag, count(*) AS records, count(DISTINCT vid) AS owners, count(DISTINCT shard) AS shards,
       min(version) AS min_version, max(version) AS max_version
FROM allrecs GROUP BY 1, 2
"""

HASH_COLLISION_REPORT_SQL = f"""
WITH k AS (
  SELECT DISTINCT fingerprint FROM (SELECT fingerprint FROM devices UNION ALL SELECT fingerprint FROM logins)
  WHERE fingerprint IS NOT NULL),
h AS (SELECT fingerprint, {S.murmur64a('fingerprint')} AS vid FROM k)
SELECT vid, list_sort(list(fingerprint)) AS keys, count(*) AS n FROM h GROUP BY vid HAVING count(*) > 1
"""

REJECT_REPORT_SQL = f"""
WITH {edge_list_sql()},
reasons AS (
  SELECT 'follow_lines' AS source, error AS reason FROM parsed
  UNION ALL
  SELECT 'transfers', CASE WHEN NOT (edge_type BETWEEN 1 AND 1073741823) THEN 'bad_type'
                           WHEN {S.compact_version('event_time')} IS NULL THEN 'bad_time'
                           WHEN {S.coerce_int_text('fee')} IS NULL THEN 'bad_fee' END FROM transfers
  UNION ALL
  SELECT 'accounts', CASE WHEN NOT (tag_id BETWEEN 0 AND 1073741823) THEN 'bad_tag'
                          WHEN {S.compact_version('updated')} IS NULL THEN 'bad_time' END FROM accounts
  UNION ALL
  SELECT 'devices', CASE WHEN NOT (tag_id BETWEEN 0 AND 1073741823) THEN 'bad_tag'
                         WHEN {S.compact_version('seen_at')} IS NULL THEN 'bad_time' END FROM devices
  UNION ALL
  SELECT 'logins', CASE WHEN fingerprint IS NULL THEN 'null_fingerprint'
                        WHEN {S.compact_version('login_time')} IS NULL THEN 'bad_time' END FROM logins)
SELECT source, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2
"""
