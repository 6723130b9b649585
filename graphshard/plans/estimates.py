"""Estimates for sizing an export before or instead of running it.

Distinct owners per shard use HyperLogLog++ (``approx_count_distinct``),
degree quantiles use Spark's quantile sketch (``percentile_approx``), heavy
vertices are found from per-owner counts that Spark pre-aggregates in every
task, and bucket loads are projected from a Bernoulli sample of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.functions.compact_time import compact_time_version
from graphshard.layout import EXAMPLE
from graphshard.operators.keys import MAX_TYPE
from graphshard.operators.mirror import mirror_edges
from graphshard.operators.placement import place_by_layouts
from graphshard.plans import exports
from graphshard.plans.export import records_of
from graphshard.plans.reports import owner_counts
from graphshard.plans.workspace import materialize
from graphshard.sources.tables import load_layouts, read_table

QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]
# Relative standard deviation of the distinct-owner sketch.
OWNERS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the owners.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_vertices_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owning vertices per shard of the transfer export.

    Repeated records of an owner cannot raise the estimate, so no
    de-duplication is needed before the sketch.
    """
    recs = records_of(exports.transfer_source(spark, tables_dir), EXAMPLE)
    return recs.groupBy("shard").agg(
        F.approx_count_distinct("vid", OWNERS_RSD).cast("double").alias("owners_estimate"))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of records per owning vertex; the 1.0 quantile is the exact maximum."""
    owners = owner_counts(exports.transfer_source(spark, tables_dir))
    stats = owners.agg(F.percentile_approx("records", QUANTILES[:-1], QUANTILE_ACCURACY).alias("qs"),
                       F.max("records").alias("top"))
    rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("records"))
                     for i, q in enumerate(QUANTILES[:-1])],
                   F.struct(F.lit(1.0).alias("q"), F.col("top").alias("records")))
    return stats.select(F.inline(rows)).select("q", F.col("records").cast("long"))


def approx_heavy_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners holding at least one percent of the transfer export's records."""
    owners = materialize(owner_counts(exports.transfer_source(spark, tables_dir)))
    # The total is a single number, so it is computed first and used as a literal.
    total = owners.agg(F.sum("records")).first()[0] or 0
    heavy = owners.where(F.col("records") >= F.lit(total * HEAVY_SHARE))
    return heavy.select("vid", F.col("records").cast("double").alias("records_estimate"))


SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 7


def sample_bucket_loads(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Projected records per bucket under every layout, from a random sample of transfers.

    Sampled rows with a valid type and event time are mirrored and placed;
    each bucket's sampled count is scaled by ``1 / fraction``.  Repeats are not
    removed, so the projection slightly overstates loads when many rows are
    redelivered.
    """
    layouts = load_layouts(read_table(spark, tables_dir, "layouts"))
    t = read_table(spark, tables_dir, "transfers").sample(fraction=fraction, seed=seed)
    t = t.where(F.col("edge_type").between(1, MAX_TYPE) & compact_time_version(F.col("event_time")).isNotNull())
    edges = mirror_edges(t.select(F.col("src_id").alias("src"), "edge_type", F.col("dst_id").alias("dst")))
    placed = place_by_layouts(edges, "src", layouts)
    counts = placed.groupBy("layout_name", "shard", "bucket").agg(F.count(F.lit(1)).alias("sampled_records"))
    return counts.withColumn("estimated_records", F.col("sampled_records") / F.lit(fraction))
