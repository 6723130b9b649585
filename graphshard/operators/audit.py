"""Audits of read-back export records.

A read-back record has ``key``, ``value`` and the ``shard`` and ``bucket`` of
the folder it was found in.  The audits find records the store would refuse or
misplace: keys of a wrong length, keys whose embedded shard disagrees with
their owner or folder, records in a bucket outside their shard or not in their
owner's bucket, repeated keys within a bucket, null payloads and edges whose
reverse record is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphshard.layout import Layout
from graphshard.operators.keys import classify_keys, decode_edge_keys
from graphshard.operators.placement import bucket_of, shard_of


def placement_checks(records: DataFrame, layout: Layout) -> DataFrame:
    """Add boolean columns for each placement problem of a record.

    ``bad_length``; ``shard_mismatch`` (embedded shard differs from the owner's
    shard or from the folder); ``bucket_outside_shard`` (the folder's bucket
    is not one of the embedded shard's buckets); ``wrong_bucket`` (inside that
    range but not the owner's bucket).  Checks that need the owner or the
    embedded shard are false for bad lengths.
    """
    s = layout.buckets_per_shard
    df = classify_keys(records)
    valid = F.col("kind") != "invalid"
    ks = F.col("key_shard")
    inside = F.col("bucket").between(ks * s - s, ks * s - 1)
    return df.withColumns({
        "bad_length": ~valid,
        "shard_mismatch": valid & ((ks != shard_of("vid", layout.shards)) | (ks != F.col("shard"))),
        "bucket_outside_shard": valid & ~inside,
        "wrong_bucket": valid & inside & (F.col("bucket") != bucket_of("vid", layout.shards, s)),
    })


def check_placement(records: DataFrame, layout: Layout) -> DataFrame:
    """Records with an invalid key length, a shard mismatch or a bucket outside their shard.

    ``problem`` is the first that applies, in that order.
    """
    df = placement_checks(records, layout)
    problem = (F.when(F.col("bad_length"), F.lit("bad_length"))
               .when(F.col("shard_mismatch"), F.lit("shard_mismatch"))
               .when(F.col("bucket_outside_shard"), F.lit("bucket_outside_shard")))
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull())


def repeated_keys(records: DataFrame) -> DataFrame:
    """Keys occurring more than once in a bucket, with copies and distinct payloads.

    A null payload counts as the empty one.  The counts are pre-aggregated
    per task before the shuffle, so a key with many copies stays cheap.
    """
    payload = F.coalesce(F.col("value"), F.lit(b"").cast("binary"))
    counts = records.groupBy("shard", "bucket", "key").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(payload).alias("distinct_values"))
    return counts.where(F.col("copies") > 1).withColumn("conflict", F.col("distinct_values") > 1)


def audit_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Every record with at least one problem and the sorted list of its problems."""
    dup_keys = repeated_keys(records).select("shard", "bucket", "key", F.lit(True).alias("duplicate_key"))
    checked = placement_checks(records, layout).join(dup_keys, ["shard", "bucket", "key"], "left")
    names = ["bad_length", "shard_mismatch", "bucket_outside_shard", "wrong_bucket", "duplicate_key"]
    flags: list[Column] = [F.when(F.coalesce(F.col(n), F.lit(False)), F.lit(n)) for n in names]
    flags.append(F.when(F.col("value").isNull(), F.lit("null_value")))
    problems = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return checked.withColumn("problems", problems).where(F.size("problems") > 0)


def unmirrored_edges(records: DataFrame) -> DataFrame:
    """Distinct edges whose reverse record ``(dst, -type, rank, src, version)`` is absent.

    Only 40-byte keys take part; the key's shard field is ignored, so a mirror
    may sit in any shard or bucket.
    """
    edges = decode_edge_keys(records).select("src", "edge_type", "rank", "dst", "version").distinct()
    mirrors = edges.select(
        F.col("dst").alias("m_src"), F.when(F.col("edge_type") == -(1 << 31), F.col("edge_type")).otherwise(-F.col("edge_type")).alias("m_type"), F.col("rank").alias("m_rank"),
        F.col("src").alias("m_dst"), F.col("version").alias("m_version"))
    cond = ((edges.src == mirrors.m_src) & (edges.edge_type == mirrors.m_type) & (edges.rank == mirrors.m_rank)
            & (edges.dst == mirrors.m_dst) & (edges.version == mirrors.m_version))
    return edges.join(mirrors, cond, "left_anti")


def decode_payloads(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse each JSON payload and read typed fields from it.

    ``fields`` maps a field name to ``string`` or ``bigint``.  A field is null
    when absent, of another JSON type, or when the payload is null or not a
    JSON object; ``parsed`` tells whether the payload is a JSON object.
    """
    # The parser ignores what follows a value.  Text that is valid both as an item of a list and as
    # a field of an object is a single value: whatever could follow it breaks one of the two.
    text = F.col("value").cast("string")
    doc = F.variant_get(F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))), "$.value", "variant")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & alone, F.lit(False))
    out = {"parsed": is_object}
    for name, kind in fields.items():
        item = F.variant_get(doc, f"$.{name}", "variant")
        item_type = F.schema_of_variant(item)
        if kind == "string":
            ok = item_type == "STRING"
            value = F.try_variant_get(item, "$", "string")
        else:
            ok = item_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
            value = F.try_variant_get(item, "$", "bigint")
        out[name] = F.when(is_object & ok, value)
    return records.withColumns(out)
