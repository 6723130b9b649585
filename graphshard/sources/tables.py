"""Reading input tables and small configuration tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def load_layouts(layouts: DataFrame) -> dict:
    """Named layouts of a ``layouts`` table (``layout_name, shards, buckets_per_shard``), one row per layout."""
    from graphshard.layout import Layout

    rows = layouts.select("layout_name", "shards", "buckets_per_shard").collect()
    return {r.layout_name: Layout(int(r.shards), int(r.buckets_per_shard)) for r in rows}


def load_prop_schema(prop_schemas: DataFrame, name: str) -> list[tuple[str, str]]:
    """Ordered ``(column, declared_type)`` pairs of one declared property schema."""
    rows = (prop_schemas.where(F.col("schema_name") == name)
            .select("position", "column_name", "declared_type").distinct().collect())  # one row per declared column
    rows = sorted(rows, key=lambda r: r.position)
    if not rows:
        raise ValueError(f"property schema {name!r} is not declared")
    if len({r.position for r in rows}) != len(rows):
        raise ValueError(f"property schema {name!r} has two columns at one position")
    return [(r.column_name, r.declared_type) for r in rows]
