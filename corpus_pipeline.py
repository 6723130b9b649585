"""Turns raw documents into token ids for training, in stages that are written one by one.

Each stage is ``f(spark, docs, tables_dir) -> DataFrame``.  ``run`` writes each result as Parquet
in a new folder of the session's shared checkpoint folder and reads it back for the next stage,
so a stage never repeats earlier work when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.llm import byte_bpe, decontaminate, line_dedup, near_dedup, quality_rules
from graphshard.llm.batches import named
from graphshard.plans.workspace import new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality limits or the rules learned from ``labels``."""
    return quality_rules.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand earlier out of each text."""
    cleaned = line_dedup.dedup_lines(docs).select(*named(docs.columns))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat items of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    ranks = byte_bpe.default_ranks()
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
