"""Near-duplicate documents by order MinHash and banded alignment.

For each of several hash orders a text's signature is made of the ``PICKED`` smallest of its
occurrence-labelled word runs, in the order in which they stand in the text, so texts share
signatures if they share runs in the same order.  Documents with a common signature are
compared by alignment until no link between two classes is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.alignment import shingles
from graphshard.llm.batches import add_columns, lists, named, rows_of
from graphshard.llm.similar_groups import similar_groups
from graphshard.llm.words import LETTERS_AND_DIGITS, Words, mix, run_hashes
from graphshard.plans.workspace import materialize

#: Word runs in a signature, and how many of each text's smallest are looked at to find them.
PICKED = 5
_LIKELY = 24


def order_signatures(hashes: np.ndarray, first: np.ndarray, orders: int, picked: int = PICKED) -> np.ndarray:
    """One row of ``orders`` signatures for each text; every text needs a hash."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    wanted = np.minimum(counts, picked)
    # The smallest hashes almost surely lie under this limit; texts with too few there use all.
    limit = np.minimum(_LIKELY / counts, 1) * float(1 << 63)
    limit = np.where(counts <= _LIKELY, np.iinfo(np.uint64).max, 2 * limit.astype(np.uint64))
    limits, out = np.repeat(limit, counts), np.empty((len(counts), orders), np.uint64)
    for k, factor in enumerate(mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)):
        ranks = hashes * factor
        at = np.flatnonzero(ranks <= limits)
        few = np.flatnonzero(np.bincount(owner[at], minlength=len(counts)) < wanted)
        if len(few):
            at = np.union1d(at, np.flatnonzero(np.isin(owner, few)))
        at = at[np.lexsort((ranks[at], owner[at]))]
        start = np.searchsorted(owner[at], np.arange(len(counts)))
        at = np.sort(at[np.arange(len(at)) - start[owner[at]] < picked])
        start = np.cumsum(wanted) - wanted
        out[:, k] = run_hashes(hashes[at], start, start + wanted) ^ np.uint64(k)
    return out


def sign(docs: DataFrame, size: int, orders: int, similarity: float) -> DataFrame:
    """Add ``runs``, the number of word runs, and ``signatures``, null for texts without words.

    A text that can be similar to one of fewer than ``PICKED`` runs also has signatures of one
    run each, since those of more differ with the number of runs.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = shingles(Words(batch.column("text"), LETTERS_AND_DIGITS), size)
        some = np.flatnonzero(np.diff(first))
        rows = order_signatures(hashes, np.append(first[some], len(hashes)), orders) if len(some) else np.empty((0, orders), np.uint64)
        index = np.full(len(first) - 1, -1)
        index[some] = np.arange(len(some))
        few = np.diff(first)[some] * similarity <= PICKED - 1 + 1e-9
        own = np.isin(np.repeat(np.arange(len(first) - 1), np.diff(first)), some[few])
        single = np.zeros_like(rows)
        if few.any():
            single[few] = order_signatures(hashes[own], np.append(0, np.cumsum(np.diff(first)[some[few]])), orders, 1)
        used = np.repeat(np.stack([np.ones_like(few), few], axis=1), orders, axis=1)
        signed = lists(pa.array(np.concatenate([rows, single], axis=1)[used].view(np.int64)), used.sum(axis=1))
        return [pa.array(np.diff(first), pa.int64()), signed.take(pa.array(index, mask=index < 0))]

    return add_columns(docs, T.StructType([T.StructField("runs", T.LongType()), T.StructField("signatures", T.ArrayType(T.LongType()))]), compute)


def _similar_nodes(nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The connected groups of similar documents among those with a signature in common."""
    members = nodes.select("node", F.explode(F.array_distinct("signatures")).alias("signature"))
    members = materialize(members.join(members.groupBy("signature").count().where("count > 1"), "signature").select("node", "signature"))
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = rows_of(docs, wanted, ["doc_id"]).select(F.col("doc_id").alias("node"), "text").dropDuplicates(["node"])
    return similar_groups(members, texts, size, similarity)


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, orders: int = 18) -> DataFrame:
    """The class of near-duplicates of each document: ``doc_id`` and ``class_id``, its smallest id.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Two texts are near-duplicates if at least
    ``similarity`` of the runs of ``size`` words in either stand in both in the same order
    (letters and digits count, case does not).  Classes are the connected groups.  A text of
    fewer words is one run.  Equal texts are always one class, empty ones too; a missing text
    is a class of its own, and a document without an id gets no class.  Rows that share an id are
    taken as one document.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.md5("text").alias("copy"))
    signed = materialize(sign(ids.where("doc_id IS NOT NULL"), size, orders, similarity).drop("text"))
    nodes = signed.where("copy IS NOT NULL").groupBy("copy").agg(F.min("doc_id").alias("node"), F.first("signatures").alias("signatures"))
    groups = _similar_nodes(nodes, ids.select("doc_id", "text"), size, similarity)
    out = signed.select("doc_id", "copy").join(nodes.select("copy", "node"), "copy", "left").join(groups, "node", "left")
    missing = docs.where("doc_id IS NULL").select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"))
    return out.select("doc_id", F.coalesce("component", "node", "doc_id").alias("class_id")).union(missing)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without all but the first of each class; those without an id stay."""
    gone = near_duplicates(docs, **options).where("doc_id != class_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*named(docs.columns))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
