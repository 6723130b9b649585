"""Fuzzy line de-duplication: keep one occurrence of lines that are equal or nearly so.

Lines are compared by their lower-cased words.  Equal ones are grouped first.  Each different
line then gets ``SIGNATURES`` MinHash signatures, each of the smallest word pairs in ``ROWS``
random orders.  Unlike lines share many common words but hardly a pair, so they are no candidates.
Two lines that share 0.8 of their words share 0.63 of their pairs or more, and have a given
signature in common with a chance of that to the power of ``ROWS``: they miss all of them in one
of 50 cases.  Lines with a common signature are verified by aligning their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.alignment import shingles
from graphshard.llm.batches import add_columns, lists, named, rows_of, stored, text_key
from graphshard.llm.similar_groups import similar_groups
from graphshard.llm.words import LETTERS_AND_DIGITS, Words, mix, run_hashes
from graphshard.plans.workspace import materialize

SIGNATURES = 14
ROWS = 3

_LINE = T.StructType([T.StructField("hash", T.LongType()), T.StructField("line", T.IntegerType()), T.StructField("signatures", T.ArrayType(T.LongType()))])


def minhash_signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SIGNATURES`` numbers for each run of hashes that begins at one of ``first``."""
    out = np.empty((len(first), SIGNATURES), np.uint64)
    factors = mix(np.arange(1, SIGNATURES * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(SIGNATURES if len(first) else 0):
        signature = np.full(len(first), k, np.uint64)
        for factor in factors[k * ROWS:(k + 1) * ROWS]:
            signature = mix(signature + np.minimum.reduceat(hashes * factor, first))
        out[:, k] = signature
    return out


def _lines(batch: pa.RecordBatch, similarity: float) -> list[pa.Array]:
    """The lines of each text that have words: hash, place and signatures.

    A line of so few words that one more makes it unlike has no signatures: only its equals
    matter.  Of equal lines in a batch the first has them.
    """
    split = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
    owner = np.repeat(np.arange(len(split)), split.value_lengths().to_numpy(zero_copy_only=False))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    texts = split.flatten()
    words = Words(texts, LETTERS_AND_DIGITS)
    some = np.flatnonzero(words.counts)
    keys = run_hashes(words.hashes(), words.first[some], words.first[some + 1])
    signed = np.zeros(len(some), bool)
    signed[np.unique(keys, return_index=True)[1]] = True
    signed &= words.counts[some] * (1 - similarity) >= similarity - 1e-9 if similarity < 1 else False
    hashes, first = shingles(Words(texts.take(pa.array(some[signed])), LETTERS_AND_DIGITS), 2)
    signatures = lists(pa.array(minhash_signatures(hashes, first[:-1]).view(np.int64).ravel()), np.where(signed, SIGNATURES, 0))
    found = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(place[some], pa.int32()), signatures],
                                       fields=[pa.field("hash", pa.int64()), pa.field("line", pa.int32()), pa.field("signatures", pa.list_(pa.int64()))])
    return [lists(found, np.bincount(owner[some], minlength=len(split)))]


def _similar_lines(lines: DataFrame, groups: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The connected groups of similar lines: ``node``, a line's hash, and ``component``."""
    signed = lines.select(F.col("hash").alias("node"), F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = materialize(rows_of(signed, stored(shared.select("signature"), "shared-signatures"), ["signature"]).select("node", "signature").distinct())
    wanted = materialize(members.select(F.col("node").alias("hash")).distinct().join(groups.select("hash", "first"), "hash")
                         .select("hash", "first.doc_id", "first.version", "first.line"))
    found = rows_of(docs, wanted, ["doc_id", "version"]).select(F.col("hash").alias("node"), F.get(F.split("text", "\n"), F.col("line")).alias("text"))
    return similar_groups(members, found.dropDuplicates(["node"]), 1, similarity)


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Cut out of ``text`` every line that also stands earlier in the corpus, exactly or nearly.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Lines end at ``\\n`` and are equal if their
    letters and digits are, whatever their case and punctuation; they are nearly equal if
    ``similarity`` of the words of both agree in order.  Of each connected group the occurrence
    in the smallest ``doc_id``, and there the first, is kept.  Lines without letters or digits
    always stay.  ``n_lines_removed`` is added (it replaces an input column of that name).  A
    missing text stays missing.  Documents without an id come last in the order.  Of rows that
    repeat an id and text each keeps the lines that the first would.
    """
    names = [c for c in docs.columns if c.lower() != "n_lines_removed"]
    rows = docs.select(F.struct(*named(c for c in names if c.lower() != "text")).alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                       text_key().alias("version"))
    texts = rows.drop("row")
    found = T.StructType([T.StructField("found", T.ArrayType(_LINE))])
    lines = stored(add_columns(texts, found, lambda batch: _lines(batch, similarity), drop=("text",)).select("doc_id", "version", F.inline("found")), "lines")
    place = F.struct("doc_id", "line", "version")
    groups = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")), "line-groups")
    near = _similar_lines(lines, groups, texts, similarity)
    nearly = groups.join(near.withColumnRenamed("node", "hash"), "hash")
    kept = nearly.groupBy("component").agg(F.min("first").alias("kept"))
    nearly = nearly.join(kept, "component").select("hash", "kept")
    repeated = groups.where("n > 1").join(nearly, "hash", "left_anti").select("hash", F.col("first").alias("kept")).union(nearly)
    gone = lines.join(repeated, "hash").where(place != F.col("kept")).groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        out, counts = [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            if gone:
                drop = set(gone)
                text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in drop])
            out.append(text)
            counts.append(len(gone or ()))
        return [pa.array(out, pa.string()), pa.array(counts, pa.int32())]

    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines_removed", T.IntegerType())])
    cleaned = add_columns(rows.join(gone, ["doc_id", "version"], "left"), fields, cut, drop=("gone", "version", "doc_id"))
    return cleaned.select(*[F.col("text") if c.lower() == "text" else F.col("row")[c].alias(c) for c in names], "n_lines_removed")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that stand earlier."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
