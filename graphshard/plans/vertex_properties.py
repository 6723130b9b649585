"""Exports of properties that vertices have from the whole graph, to be loaded beside it."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.graph.distance import first_arrivals, steps_to_nearest
from graphshard.graph.influence import influence
from graphshard.graph.neighbours import core_numbers, triangles
from graphshard.layout import EXAMPLE, Layout
from graphshard.operators.as_of import join_as_of
from graphshard.plans.export import export_source
from graphshard.plans.exports import account_source, follow_source, transfer_source
from graphshard.plans.sources import edges as edges_of, vertices
from graphshard.plans.workspace import materialize, new_folder


def export_properties(table: DataFrame, tag_id: int, schema: Sequence[tuple[str, str]], layout: Layout = EXAMPLE, path: str | None = None) -> DataFrame:
    """Write one vertex record for each row of ``table`` (``vid`` and the properties of ``schema``), version 0, and read them back."""
    spark = table.sparkSession
    export = export_source(vertices(table, "vid", tag_id, schema), layout, path or os.path.join(new_folder(spark, "properties"), "records"))
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "vid", *[name for name, _ in schema])


def follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who follows whom, each pair once."""
    return materialize(follow_source(spark, tables_dir).good.select("src", "dst").distinct())


def influence_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's influence among those who follow each other, and its number of followers."""
    edges = follow_pairs(spark, tables_dir)
    followers = edges.groupBy(F.col("dst").alias("vid")).agg(F.count("*").alias("followers"))
    scored = influence(edges).join(followers, "vid", "left").fillna(0, ["followers"])
    return export_properties(scored, 5, [("score", "double"), ("followers", "int")])


def triangle_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly knit each account's circle is: neighbours, triangles and clustering."""
    return export_properties(triangles(follow_pairs(spark, tables_dir)), 6, [("neighbours", "int"), ("triangles", "int"), ("clustering", "double")])


def core_number_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's core number in the payment graph, which is high in densely connected groups."""
    edges = materialize(transfer_source(spark, tables_dir).good.select("src", "dst").distinct())
    return export_properties(core_numbers(edges), 7, [("neighbours", "int"), ("core", "int")])


def current_transfers(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The forward records of the transfer export, each with ``columns`` of the latest arrival."""
    rows = transfer_source(spark, tables_dir).good
    latest = F.max_by(F.struct(*columns), F.struct("ingested_at", "txn_id")).alias("latest")
    return rows.groupBy("src", "edge_type", "rank", "dst", "version").agg(latest).select("src", "edge_type", "rank", "dst", "version", "latest.*")


def flagged_distance_vertex_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many follow steps separate each account from the nearest sender of a flagged transfer."""
    senders = current_transfers(spark, tables_dir, "flagged").where("flagged").select(F.col("src").alias("vid"))
    return export_properties(steps_to_nearest(follow_pairs(spark, tables_dir), senders), 8, [("steps", "int"), ("nearest", "int")])


def transfer_snapshot_export(spark: SparkSession, tables_dir: str, tag_id: int = 1) -> DataFrame:
    """Transfer edges with both parties' account properties as they stood when the money moved.

    A party's properties are those of its newest account version (of ``tag_id``) at that time, or
    0, 0 and false if it had none.
    """
    accounts = account_source(spark, tables_dir)
    kept = F.min_by(F.struct("level", "verified"), F.struct(*accounts.props)).alias("kept")
    states = accounts.good.where(F.col("tag_id") == tag_id).groupBy("vid", "version").agg(kept)
    moved, schema = current_transfers(spark, tables_dir, "amount"), [("amount", "double")]
    for party, vertex in (("payer", "src"), ("payee", "dst")):
        own = states.select(F.col("vid").alias(vertex), "version", F.struct("version", "kept.*").alias(party))
        held = join_as_of(moved, own, vertex, "version", party)
        values = {"version": F.lit(0).cast("long"), "level": F.lit(0).cast("long"), "verified": F.lit(False)}
        moved = held.withColumns({f"{party}_{c}": F.coalesce(F.col(party)[c], none) for c, none in values.items()}).drop(party)
        schema += [(f"{party}_version", "int"), (f"{party}_level", "int"), (f"{party}_verified", "bool")]
    source = edges_of(moved.withColumnRenamed("version", "at"), "src", "dst", "edge_type", schema, rank="rank", version="at")
    export = export_source(source, EXAMPLE, os.path.join(new_folder(spark, "snapshots"), "records"))
    return export.read(spark).select("shard", "bucket", "pos", "key_hex", "src", "edge_type", "rank", "dst", "version", *[name for name, _ in schema])


def flagged_money_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that money from flagged transfers can have reached, when it first could, and by which transfer."""
    seconds = F.call_function("div", F.lit((1 << 63) - 1) - F.col("version"), F.lit(1_000_000))
    moves = materialize(current_transfers(spark, tables_dir, "txn_id", "flagged").select("src", "dst", "txn_id", "flagged", seconds.alias("at")))
    reached = first_arrivals(moves, "at", "flagged")
    came = moves.join(reached.select(F.col("vid").alias("dst"), F.col("reached_at").alias("at")), ["dst", "at"])
    sent = came.join(reached.withColumnRenamed("vid", "src"), "src", "left").where("flagged OR reached_at < at")
    return sent.groupBy(F.col("dst").alias("vid"), F.col("at").alias("reached_at")).agg(F.min("txn_id").alias("txn_id"))
