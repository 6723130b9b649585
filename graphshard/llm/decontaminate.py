"""Benchmark decontamination: find, cut out or drop training text that repeats benchmark items.

The benchmark's word n-grams are broadcast as a hash set, block by block, and every window of
every training text is looked up in it.  A hit counts only if its words equal the item's.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.batches import add_columns, named
from graphshard.llm.words import LETTERS_AND_DIGITS, Words, covered, run_hashes
from graphshard.plans.workspace import materialize

#: Bytes of benchmark text that are broadcast at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


class ItemWindows:
    """The windows of some benchmark items: an item shorter than a window is one window."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        words = Words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        self.by_size: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(dict)
        for item, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            width = min(size, end - start)
            if width:
                at = np.arange(start, end - width + 1)
                for i, key in zip(at.tolist(), run_hashes(hashes[start:end], at - start, at - start + width).tolist()):
                    same = self.by_size[width].setdefault(key, {})
                    same.setdefault(words.joined(i, i + width), set()).add(items[item][0])
        self.maybe = {}
        for width, keys in self.by_size.items():
            self.maybe[width] = np.zeros(1 << _FILTER_BITS, bool)
            self.maybe[width][np.fromiter(keys, np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> tuple[Words, list[tuple[int, int, set[str]]]]:
        """The words of the texts, and the start, width and items of every window that is an item's."""
        words = Words(texts, LETTERS_AND_DIGITS)
        hashes, hits = words.hashes(), []
        for width, keys in self.by_size.items():
            at = words.window_starts(width)
            windows = run_hashes(hashes, at, at + width)
            likely = self.maybe[width][windows >> np.uint64(64 - _FILTER_BITS)]
            for i, key in zip(at[likely].tolist(), windows[likely].tolist()):
                if key in keys and (items := keys[key].get(words.joined(i, i + width))):
                    hits.append((i, width, items))
        return words, hits


def _scanner(items, size: int, before: bool) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Scan texts for a broadcast block; ``before``: add to what earlier blocks found."""
    index: list[ItemWindows] = []

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        if not index:
            index.append(ItemWindows(items.value, size))
        words, hits = index[0].find(batch.column("text"))
        spans, ids = defaultdict(list), defaultdict(set)
        if before:
            for d, (old, named) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())):
                spans[d] += old
                ids[d] |= set(named)
        if hits:
            starts = np.array([h[0] for h in hits])
            flags = np.flatnonzero(np.diff(np.concatenate([[0], covered(len(words.starts), starts, np.array([h[1] for h in hits])), [0]])))
            for d, (_, _, items_) in zip((np.searchsorted(words.first, starts, "right") - 1).tolist(), hits):
                ids[d] |= items_
            for a, b in flags.reshape(-1, 2).tolist():
                d = int(np.searchsorted(words.first, a, "right")) - 1
                while a < b:  # a run of hit words may go on in the next text
                    end = min(b, int(words.first[d + 1]))
                    if a < end:
                        spans[d].append([a - int(words.first[d]), end - int(words.first[d])])
                    a, d = end, d + 1
        rows = range(batch.num_rows)
        return [pa.array(words.counts, pa.int64()), pa.array([spans.get(d, []) for d in rows], pa.list_(pa.list_(pa.int32()))),
                pa.array([sorted(ids.get(d, ())) for d in rows], pa.list_(pa.string()))]

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it repeats of the benchmark.

    ``docs`` needs a column ``text``, ``benchmark`` the columns ``item_id`` and ``text``.  New
    columns: ``n_words``; ``hit_spans``, the word ranges [start, end) found in an item (ranges
    of several passes may overlap); ``n_hit``, the words in them; ``hit_items``, the ids of the
    items found, sorted as text; ``contaminated``, whether at least one word in
    ``one_in`` is hit.  They replace input columns of the same names.  A missing or empty text has no words
    and is clean; an item without text or words finds nothing, and one without an id is
    reported as ``null``.  Repeated rows are judged alike.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in own])
        docs = add_columns(docs, _FOUND, _scanner(shared, window, block > 0))
        if block < blocks - 1:
            docs = materialize(docs)  # one block in memory at a time
    hit = F.size(F.array_distinct(F.flatten(F.transform("hit_spans", lambda s: F.sequence(s[0], s[1] - 1))))).cast("long")
    return docs.withColumns({"n_hit": hit}).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns only."""
    names = docs.columns
    found = find_contamination(docs.select(F.struct(*named(names)).alias("row"), F.col("text")), benchmark, **options)
    return found.where(~F.col("contaminated")).select("row.*")


def cut_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """All documents, with the hit words cut out of ``text`` and everything between them kept."""
    names = docs.columns
    found = find_contamination(docs.select(F.struct(*named(names)).alias("row"), F.col("text")), benchmark, **options)

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, out = batch.column("text"), []
        words = Words(texts, LETTERS_AND_DIGITS)
        for d, (text, spans) in enumerate(zip(texts.to_pylist(), batch.column("hit_spans").to_pylist())):
            if spans:
                raw, at, base = text.encode(), 0, int(words.cuts[d])
                parts = []
                for a, b in sorted(spans):
                    a, b = int(words.starts[words.first[d] + a]) - base, int(words.ends[words.first[d] + b - 1]) - base
                    parts.append(raw[at:max(a, at)])
                    at = max(at, b)
                text = b"".join([*parts, raw[at:]]).decode()
            out.append(text)
        return [pa.array(out, pa.string())]

    cleaned = add_columns(found, T.StructType([T.StructField("clean_text", T.StringType())]), cut)
    return cleaned.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document repeats of the benchmark, with its items as one digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")
