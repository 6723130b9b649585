"""Changing written exports: repairing damaged ones, and erasing vertices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.layout import EXAMPLE, Layout
from graphshard.operators.keys import MAX_TYPE, decode_edge_fields, decode_vertex_fields, key_kind
from graphshard.plans.export import Export, records_of
from graphshard.plans.exports import run_graph_export
from graphshard.plans.sources import Source
from graphshard.plans.workspace import new_folder
from graphshard.sources.export import write_shards
from graphshard.sources.tables import load_layouts, read_table


def _settled(records: DataFrame, kind: str, fields: list[str]) -> Source:
    """One row for each vertex or edge, with the smallest of its values that isn't empty."""
    value = F.min(F.when(F.octet_length("value") > 0, F.col("value")))
    rows = records.groupBy(*fields).agg(F.coalesce(value, F.lit(b"")).alias("value"))
    return Source(rows.withColumn("reason", F.lit(None).cast("string")), kind, [])


def repair(records: DataFrame, layout: Layout, path: str, rejects_path: str) -> Export:
    """Write a sound export at ``path`` from damaged records (binary ``key`` and ``value``).

    Records whose key has an impossible length, tag or edge type go to ``rejects_path`` with a
    reason.  The others count by what their key says, not by where they lay: each vertex version
    gives one record, each edge two, the edge and its reverse, even if only one of them was left.
    Shards and buckets are worked out anew.  Of differing values the smallest that isn't empty
    stays, for both directions of an edge.  Repairing the result changes nothing.
    """
    kind, edge, vertex = key_kind("key"), decode_edge_fields("key"), decode_vertex_fields("key")
    edge_type = edge["edge_type"].cast("long")  # the smallest int has no positive counterpart
    reason = (F.when(F.coalesce(kind == "invalid", F.lit(True)) | F.col("key").isNull(), "bad_length")
              .when((kind == "vertex") & ~vertex["tag_id"].between(0, MAX_TYPE), "bad_tag")
              .when((kind == "edge") & ~F.abs(edge_type).between(1, MAX_TYPE), "bad_type"))
    records.withColumn("reason", reason).where("reason IS NOT NULL").write.mode("overwrite").parquet(rejects_path)

    good = records.where(reason.isNull())
    vertices = good.where(kind == "vertex").select(*[c.alias(name) for name, c in vertex.items()], "value")
    turned = edge_type < 0
    edges = good.where(kind == "edge").select(
        F.when(turned, edge["dst"]).otherwise(edge["src"]).alias("src"), F.abs(edge_type).cast("int").alias("edge_type"), edge["rank"].alias("rank"),
        F.when(turned, edge["src"]).otherwise(edge["dst"]).alias("dst"), edge["version"].alias("version"), "value")
    sound = [records_of(_settled(part, name, part.columns[:-1]), layout).select("shard", "bucket", "key", "value")
             for part, name in ((vertices, "vertex"), (edges, "edge"))]
    return Export(path, write_shards(sound[0].union(sound[1]), path, layout.buckets))


def repair_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The damaged export records of a folder, repaired under the audit layout."""
    layout = load_layouts(read_table(spark, tables_dir, "layouts"))["audit"]
    base = new_folder(spark, "repaired")
    records = read_table(spark, tables_dir, "export_records")
    export = repair(records, layout, os.path.join(base, "records"), os.path.join(base, "rejects"))
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "value")


def erase(records: DataFrame, erased: DataFrame, layout: Layout, path: str) -> Export:
    """Write an export's ``records`` at ``path`` without any that name one of the vertices ``erased`` (``vid``).

    That are the vertices' own records, their edges, and the reverse edges kept with other
    vertices.  All others stay as they are.
    """
    gone = erased.select("vid").distinct()
    left = records.join(gone, "vid", "left_anti").join(gone.withColumnRenamed("vid", "dst"), "dst", "left_anti")
    return Export(path, write_shards(left.select(*records.columns), path, layout.buckets))


def erase_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph export without the vertices that are looked up as such."""
    export, erased = run_graph_export(spark, tables_dir), read_table(spark, tables_dir, "lookups").where("kind = 'vertex'")
    records = export.read(spark, with_position=False).drop("key_hex")
    left = erase(records, erased, EXAMPLE, os.path.join(new_folder(spark, "erased"), "records"))
    return left.read(spark).select("shard", "bucket", "pos", "key_hex", "kind", "vid", "type_or_tag", "dst")
