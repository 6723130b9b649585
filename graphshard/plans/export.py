"""The bulk-load export: records of validated sources, written key-sorted per bucket.

Edges are mirrored, and edges and vertices placed by their owner.  Then one
exchange sends each bucket to its own task, a window keeps the first record of
each key (``WindowGroupLimit``), keys and payloads are built, and the sorted
rows are written with one file per bucket.  The exchange, the de-duplication and the
file order share a single shuffle and a single sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.layout import Layout
from graphshard.operators.dedupe import dedupe_keys, exchange_by_bucket, sort_by_key
from graphshard.operators.keys import (edge_key_hex, encode_edge_keys, encode_vertex_keys, from_key_order, key_order, to_key_order,
                                       vertex_key_hex)
from graphshard.operators.mirror import mirror_edges
from graphshard.operators.placement import partition_by_bucket
from graphshard.plans.sources import Source
from graphshard.sources.export import read_export, stored_schema, write_sorted

KEY_FIELDS = {"edge": ["src", "edge_type", "rank", "dst", "version"], "vertex": ["vid", "tag_id", "version"]}
RECORD_FIELDS = ["kind", "vid", "type_or_tag", "rank", "dst", "version"]


def _payload(source: Source, keys_only: bool) -> list[str]:
    """Columns that records carry beside their keys; counting jobs read none of them."""
    return [] if keys_only else [*source.props, *source.carry, "value"]


def _placed(source: Source, layout: Layout, columns: list[str], left_out=()) -> DataFrame:
    """Placed rows of a validated source, edges mirrored, with the given columns beside their ids."""
    fields = [c for c in KEY_FIELDS[source.kind] if c not in left_out]
    good = source.good.select(*fields, *columns)
    return partition_by_bucket(mirror_edges(good) if source.kind == "edge" else good, fields[0], layout)


def _keyed(placed: DataFrame, kind: str, layout: Layout) -> DataFrame:
    """Add the keys of placed edges or vertices."""
    encode = encode_edge_keys if kind == "edge" else encode_vertex_keys
    return encode(placed, layout.shards, shard="shard")


def _described(keyed: DataFrame, kind: str) -> DataFrame:
    """Add the fields that records of every kind have."""
    if kind == "edge":
        return keyed.withColumns({"kind": F.lit("edge"), "vid": F.col("src"), "type_or_tag": F.col("edge_type")})
    none = F.lit(None).cast("long")
    return keyed.withColumns({"kind": F.lit("vertex"), "type_or_tag": F.col("tag_id"), "rank": none, "dst": none})


def records_of(source: Source, layout: Layout, keys_only: bool = False) -> DataFrame:
    """Placed and keyed records of a validated source, edges mirrored (not de-duplicated)."""
    return _described(_keyed(_placed(source, layout, _payload(source, keys_only)), source.kind, layout), source.kind)


def _unique_in_order(placed: DataFrame, owner: str, label: str, is_edge, order_by) -> DataFrame:
    """The first row of each key, in key order, of rows that are exchanged by bucket.

    The fields stand in for the key, which would take up as much memory again in the sort.
    """
    ordered = to_key_order(placed, owner, label, is_edge)
    return from_key_order(dedupe_keys(ordered, order_by, key_order(placed, owner, label)), owner, label)


def _slim(source: Source, layout: Layout) -> DataFrame:
    """Placed rows without all that follows from the rest: keys, payloads, and ranks and versions that never differ."""
    return _placed(source, layout, [*source.props, *source.carry], source.fixed)


def _whole(rows: DataFrame, source: Source, layout: Layout) -> DataFrame:
    """The records that ``_slim`` rows stand for."""
    fixed = rows.withColumns({c: F.lit(n).cast("long") for c, n in source.fixed.items()})
    columns = [*KEY_FIELDS[source.kind], *source.props, *source.carry, "shard", "bucket"]
    return _described(_keyed(fixed.select(*columns), source.kind, layout).withColumn("value", source.payload), source.kind)


def sorted_records(source: Source, layout: Layout) -> DataFrame:
    """The records of a source as its export writes them.

    Keys, payloads and repeated fields follow from the rest, so they are built after the exchange
    and the sort: they are not shuffled and take no memory.
    """
    placed = exchange_by_bucket(_slim(source, layout), layout.buckets)
    unique = _unique_in_order(placed, *KEY_FIELDS[source.kind][:2], F.lit(source.kind == "edge"), source.order_by)
    return _whole(unique, source, layout)


def records_in_order(source: Source, layout: Layout) -> DataFrame:
    """The records of a source, not de-duplicated, in the order of their files within each partition."""
    owner, label = KEY_FIELDS[source.kind][:2]
    placed = to_key_order(_slim(source, layout), owner, label, F.lit(source.kind == "edge"))
    return _whole(from_key_order(sort_by_key(placed, key_order(placed, owner, label)), owner, label), source, layout)


def unique_records(source: Source, layout: Layout) -> DataFrame:
    """De-duplicated records of a source, for reports that need no files.

    The window is keyed by ``(shard, bucket, key)``, so Spark exchanges by that
    whole key and the rows of a hot vertex spread over many tasks.
    """
    return dedupe_keys(records_of(source, layout), source.order_by)


@dataclass(frozen=True)
class Export:
    """A written export: its folder and the schema of its stored files."""

    path: str
    schema: T.StructType

    def read(self, spark: SparkSession, shards=None, with_position: bool = True) -> DataFrame:
        return read_export(spark, self.path, self.schema, shards, with_position)


def prepare_export(records: DataFrame, layout: Layout, order_by) -> DataFrame:
    """The rows an export writes: exchanged by bucket, first of each key, in file order."""
    return dedupe_keys(exchange_by_bucket(records, layout.buckets), order_by)


def write_prepared(records: DataFrame, path: str) -> Export:
    """Write records that are exchanged, unique and in file order; earlier output at ``path`` is replaced."""
    write_sorted(records, path)
    return Export(path, stored_schema(records))


def write_rejects(source: Source, path: str) -> None:
    """Quarantine the rows a source rejects, with their reason, at ``path``."""
    source.rejected.write.mode("overwrite").parquet(path)


def export_source(source: Source, layout: Layout, path: str, rejects_path: str | None = None) -> Export:
    """Validate, quarantine and export one source."""
    if rejects_path is not None:
        write_rejects(source, rejects_path)
    return write_prepared(sorted_records(source, layout), path)


def export_sources(sources: list[Source], layout: Layout, path: str) -> Export:
    """Export several sources into one mixed export.

    Sources never share a key (their kinds, types or tags differ), so the
    union is de-duplicated in the same single exchange; each source's own
    ordering columns decide among its equal keys, the other sources' columns
    being null there.  Keys are built after the exchange and the sort.
    """
    common = ["shard", "bucket", "value", *RECORD_FIELDS]
    parts = []
    order = []
    for i, source in enumerate(sources):
        ties = {f"_o{i}_{j}": (column, desc) for j, (column, desc) in enumerate(source.order)}
        placed = _described(_placed(source, layout, _payload(source, keys_only=False)), source.kind)
        parts.append(placed.select(*common, *[F.col(c).alias(k) for k, (c, _) in ties.items()]))
        order.extend(F.col(k).desc() if desc else F.col(k).asc() for k, (_, desc) in ties.items())
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    key = F.when(F.col("kind") == "edge", edge_key_hex("shard", "vid", "type_or_tag", "rank", "dst", "version")).otherwise(
        vertex_key_hex("shard", "vid", "type_or_tag", "version"))
    # Tags and edge types differ in one bit of their keys, and vertices have no ranks or ends.
    kept = _unique_in_order(exchange_by_bucket(union, layout.buckets), "vid", "type_or_tag", F.col("kind") == "edge", order)
    deduped = kept.withColumn("key", F.unhex(key)).select("key", *common)
    write_sorted(deduped, path)
    return Export(path, stored_schema(deduped))
