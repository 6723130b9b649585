"""Writing and reading exports: one key-sorted Parquet file per bucket.

An export folder holds ``shard=<n>/bucket=<m>/part-*.parquet``.  Each file holds
the records of one bucket in ascending unsigned key order, which is the order
the store ingests them in; empty buckets get no file.  Writing replaces all
earlier output at the target (Spark's static overwrite), and the commit
protocol leaves a ``_SUCCESS`` marker only once every file is in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.functions.sizes import readable_size
from graphshard.layout import Layout
from graphshard.operators.dedupe import exchange_by_bucket, sort_by_key
from graphshard.operators.keys import edge_key_hex, vertex_key_hex
from graphshard.operators.placement import shard_of

#: How exports are stored.  A record's fields stand in its key and payload too, which zstd makes up
#: for; version 2 of the format stores of each key only what differs from the key before it.
FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
#: Records in a page of a written file, the least that a lookup reads.
PAGE_ROWS = 1000
#: Different lookups that are pushed into the scan, all in all and in one scan.
MOST_PUSHED = 4096
PUSHED_AT_ONCE = 256

PLACEMENT_FIELDS = [T.StructField("shard", T.IntegerType()), T.StructField("bucket", T.IntegerType())]


def write_sorted(records: DataFrame, path: str) -> None:
    """Write records that are already exchanged by bucket and sorted by key.

    A stored ``vid`` gets a Bloom filter, as key order scatters vertex ids over each file: a read
    of a few vertices (``where vid in (...)``) then skips the row groups without them.  Pages are
    short and know their first and last key, so that a lookup by key reads few records.
    """
    (records.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**FILE_OPTIONS)
     .option("parquet.bloom.filter.enabled#vid", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.page.row.count.limit", str(PAGE_ROWS)).partitionBy("shard", "bucket").parquet(path))


def write_shards(records: DataFrame, path: str, num_buckets: int | None = None) -> T.StructType:
    """Write records as they are, one key-sorted file per non-empty bucket.

    ``records`` holds ``shard``, ``bucket``, ``key`` and any other columns; a
    null ``value`` is stored as the empty payload.  ``num_buckets`` (when the
    buckets are ``0..num_buckets-1``) sends each bucket to its own task;
    otherwise rows are hash-partitioned by ``(shard, bucket)``.  Returns the
    stored schema, without the folder columns.
    """
    if "value" in records.columns:
        records = records.withColumn("value", F.coalesce(F.col("value"), F.lit(b"").cast("binary")))
    ordered = sort_by_key(exchange_by_bucket(records, num_buckets))
    write_sorted(ordered, path)
    return stored_schema(records)



def stored_schema(records: DataFrame) -> T.StructType:
    """Schema of the stored files: every column but the folder columns."""
    return T.StructType([f for f in records.schema.fields if f.name not in ("shard", "bucket")])


def read_export(spark: SparkSession, path: str, schema: T.StructType, shards: Iterable[int] | None = None,
                with_position: bool = True) -> DataFrame:
    """Read an export back with its placement and each record's position in its file.

    The schema is explicit, so an export with no records still reads (as zero
    rows).  ``shards`` restricts the read to those shard folders by partition
    pruning.  ``pos`` is the 0-based row index within the file and ``key_hex``
    the key in upper-case hex.
    """
    full = T.StructType(list(schema.fields) + PLACEMENT_FIELDS)
    df = spark.read.schema(full).parquet(path)
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    if with_position:
        df = df.withColumn("pos", F.col("_metadata.row_index"))
    return df.withColumn("key_hex", F.hex(F.col("key")))


def shard_manifest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per written file: shard, bucket, file name, records, bytes and readable size."""
    df = read_export(spark, path, schema)
    per_file = (df.groupBy("shard", "bucket", F.col("_metadata.file_name").alias("file_name"),
                           F.col("_metadata.file_size").alias("bytes"))
                .agg(F.count(F.lit(1)).alias("records")))
    return per_file.select("shard", "bucket", "file_name", "records", F.col("bytes").cast("long").alias("bytes"),
                           readable_size(F.col("bytes")).alias("size_text"))


def scan_prefixes(spark: SparkSession, path: str, schema: T.StructType, prefixes: Sequence[tuple[int, int, bytes]]) -> DataFrame:
    """The records of an export whose keys begin with one of some prefixes: (shard, owner, first bytes of the key).

    Files are sorted by key, so the key ranges leave only the pages that can hold a match to be
    read, and the owners rule out whole row groups.
    """
    def after(start: bytes) -> bytes:
        return (int.from_bytes(start) + 1).to_bytes(len(start))

    ranges = " OR ".join(f"(key >= X'{start.hex()}' AND key < X'{after(start).hex()}')" for *_, start in prefixes)
    owners = ", ".join(f"{vid}L" if vid > -(1 << 63) else "shiftleft(1L, 63)" for vid in sorted({vid for _, vid, _ in prefixes}))
    records = read_export(spark, path, schema, sorted({shard for shard, *_ in prefixes}), with_position=False)
    return records.where(f"vid IN ({owners}) AND ({ranges})")


def lookup_records(spark: SparkSession, path: str, schema: T.StructType, layout: Layout, requests: DataFrame) -> DataFrame:
    """Records of the requested vertices for one signed edge type or one tag.

    ``requests`` has ``vid`` (the owner), ``kind`` (``edge`` or ``vertex``), ``type_or_tag`` and
    any other columns; the export stores the same three beside its keys.  A negative type asks
    for a vertex's incoming edges, because reversed edges are stored under their destination with
    the type negated.

    Up to ``MOST_PUSHED`` different lookups are pushed into scans of ``PUSHED_AT_ONCE`` each, in the
    order of the keys.  For more, the shards asked for are read whole.
    """
    shard, none = shard_of("vid", layout.shards), F.lit(0).cast("long")
    edge, vertex = edge_key_hex(shard, "vid", "type_or_tag", none, none, none), vertex_key_hex(shard, "vid", "type_or_tag", none)
    # Vertex, and type or tag, are the first 16 bytes of both kinds of keys.
    start = F.unhex(F.substring(F.when(F.col("kind") == "edge", edge).when(F.col("kind") == "vertex", vertex), 1, 32))
    different = requests.select(shard.alias("shard"), "vid", start.alias("start")).where("start IS NOT NULL").distinct()
    asked = sorted(((r.shard, r.vid, bytes(r.start)) for r in different.limit(MOST_PUSHED + 1).collect()), key=lambda r: r[2])
    if not asked:
        records = read_export(spark, path, schema, with_position=False).where("false")
    elif len(asked) <= MOST_PUSHED:
        records = reduce(DataFrame.union, [scan_prefixes(spark, path, schema, asked[i:i + PUSHED_AT_ONCE]) for i in range(0, len(asked), PUSHED_AT_ONCE)])
    else:
        shards = [r.shard for r in different.select("shard").distinct().collect()]  # one row for each shard at most
        records = read_export(spark, path, schema, shards, with_position=False)
    return requests.join(records, ["vid", "type_or_tag", "kind"])


# Stored columns every export has: the key and its payload.
RECORD_SCHEMA = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def read_records(spark: SparkSession, path: str, shards: Iterable[int] | None = None) -> DataFrame:
    """Read any export folder as records, decoding kind, owner and key fields from each key.

    Only ``key`` and ``value`` are read, with an explicit schema, so an empty
    export reads as zero rows and other stored columns are never scanned.
    """
    from graphshard.operators.keys import EDGE_KEY_BYTES, decode_edge_fields, key_kind, read_int64, \
        signed_type_or_tag

    df = read_export(spark, path, RECORD_SCHEMA, shards)
    k = F.col("key")
    edge = decode_edge_fields(k)
    is_edge = F.octet_length(k) == EDGE_KEY_BYTES
    kind = key_kind(k)
    return df.withColumns({
        "kind": kind,
        "vid": F.when(kind != "invalid", read_int64(k, 4)),
        "type_or_tag": signed_type_or_tag(k),
        "rank": F.when(is_edge, edge["rank"]),
        "dst": F.when(is_edge, edge["dst"]),
        "version": F.when(is_edge, edge["version"]).when(kind == "vertex", read_int64(k, 16, little_endian=False)),
    })


def file_checks(spark: SparkSession, path: str, layout) -> DataFrame:
    """Check every file of a written export as the store's ingest needs it.

    Per file: ``records``; ``unsorted`` (keys smaller than the key before them
    in the file); ``repeated`` (keys equal to the key before them);
    ``misplaced`` (keys whose length is invalid, whose embedded shard or
    owner's bucket differs from the file's folder); ``ready`` when all three
    are zero.  Order is checked along each file's row index.
    """
    from pyspark.sql import Window

    from graphshard.functions.bits import read_int64
    from graphshard.operators.keys import key_kind, key_shard
    from graphshard.operators.placement import bucket_of

    df = read_export(spark, path, RECORD_SCHEMA).withColumn("file_name", F.col("_metadata.file_name"))
    previous = F.lag("key").over(Window.partitionBy("shard", "bucket", "file_name").orderBy("pos"))
    k = F.col("key")
    owner = read_int64(k, 4)
    misplaced = ((key_kind(k) == "invalid") | (key_shard(k) != F.col("shard"))
                 | (bucket_of(owner, layout.shards, layout.buckets_per_shard) != F.col("bucket")))
    flagged = df.select("shard", "bucket", "file_name", (k < previous).alias("unsorted"),
                        (k == previous).alias("repeated"), misplaced.alias("misplaced"))
    per_file = flagged.groupBy("shard", "bucket", "file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("unsorted")).alias("unsorted"),
        F.count_if(F.col("repeated")).alias("repeated"), F.count_if(F.col("misplaced")).alias("misplaced"))
    ready = (F.col("unsorted") == 0) & (F.col("repeated") == 0) & (F.col("misplaced") == 0)
    return per_file.withColumn("ready", ready)
