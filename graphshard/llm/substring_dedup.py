"""Substring de-duplication: cut out passages that also stand earlier in the corpus.

The corpus is its own reference.  Every text is cut into passages at content-defined anchors:
the windows of ``window`` words that share their smallest ``ANCHOR``-word hash form one
passage, so equal windows always lie in passages with equal anchors.  Passages are shuffled to
the reference block that indexes their anchor, and there each is factored against everything
earlier in the block: a factor is a stretch of windows that all occur before, which is looked
up window by window, so that factors are also found across passage borders.  Factors are at
least one window long by construction and become the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.batches import add_columns, named, pieces, text_key
from graphshard.llm.words import SPACED, Words, covered, mix, run_hashes, sums_by_text

#: Most windows in a passage; one bit of a mask for each.
_LONGEST = 32
#: Bytes kept of a window's hash, beside the eight of its anchor.
_KEPT = 6

_PASSAGES = "anchor long, doc_id long, version long, start int, windows int, hashes binary"
_FACTORS = "doc_id long, version long, start int, mask long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _passages(window: int, anchor: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), SPACED)
                at = words.window_starts(window)
                if not len(at):
                    continue
                hashes, n = words.hashes(), len(words.starts)
                seeds = run_hashes(hashes, np.arange(n - anchor + 1), np.arange(anchor, n + 1))
                anchors = _smallest(seeds, window - anchor + 1)[at]
                windows = run_hashes(hashes, at, at + window)
                owner = words.owners()[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                since = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                begin = np.flatnonzero(since % _LONGEST == 0)
                count = np.diff(np.append(begin, len(at)))
                ids = piece.column("doc_id").to_numpy(zero_copy_only=False)[owner[begin]]
                versions = piece.column("version").to_numpy(zero_copy_only=False)[owner[begin]]
                starts = at[begin] - words.first[owner[begin]]
                anchors = anchors[begin]
                # Of equal passages in these texts only the earliest is sent to be indexed.
                whole = run_hashes(windows, begin, begin + count)
                order = np.lexsort((starts, ids, whole))
                repeat = np.zeros(len(begin), bool)
                repeat[order[1:]] = (whole[order[1:]] == whole[order[:-1]])
                lead = np.maximum.accumulate(np.where(~repeat[order], np.arange(len(order)), 0))
                same = np.empty(len(order), bool)
                same[order] = (ids[order] == ids[order][lead]) & (starts[order] == starts[order][lead])
                known = repeat & ~same
                anchors[known] = mix(whole[known] ^ ids[known].astype(np.uint64))
                sent = np.where(known, 0, count)
                raw = windows.astype("<u8").view(np.uint8).reshape(-1, 8)[_gather(begin[~known], count[~known]), :_KEPT]
                offsets = np.zeros(len(begin) + 1, np.int32)
                np.cumsum(sent * _KEPT, out=offsets[1:])
                blobs = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array(versions), pa.array(starts, pa.int32()), pa.array(count, pa.int32()), blobs],
                    names=["anchor", "doc_id", "version", "start", "windows", "hashes"])

    return cut


def _factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find what stands earlier; rows come by anchor, then by place in the corpus."""
    last, seen = None, (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, versions, starts, counts = (batch.column(k).to_numpy() for k in ("anchor", "doc_id", "version", "start", "windows"))
        blobs = batch.column("hashes")
        offsets = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset:blobs.offset + len(blobs) + 1]
        sent = np.diff(offsets) // _KEPT
        known = sent == 0
        raw = np.zeros((int(sent.sum()), 8), np.uint8)
        if len(raw):
            raw[:, :_KEPT] = np.frombuffer(blobs.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, _KEPT)
        row = np.repeat(np.arange(len(ids)), sent)
        inner = _gather(np.zeros(len(sent), np.int64), sent)
        keys = mix(raw.view("<u8").ravel() ^ mix(anchor[row].astype(np.uint64)))
        doc, place = ids[row], starts[row] + inner
        if last != anchor[0]:
            seen = tuple(x[:0] for x in seen)
        old = len(seen[0])
        keys, doc, place = (np.concatenate(pair) for pair in zip(seen, (keys, doc, place)))
        order = np.argsort(keys, kind="stable")
        first = np.ones(len(order), bool)
        first[1:] = keys[order[1:]] != keys[order[:-1]]
        lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        earlier = np.empty(len(order), bool)
        earlier[order] = (doc[order] != doc[lead]) | (place[order] != place[lead])
        # The next rows may go on with the last anchor: keep where its windows stand first.
        last = anchor[-1]
        keep = np.zeros(len(keys), bool)
        keep[order[first]] = True
        keep[old:] &= anchor[row] == last
        keep[:old] &= anchor[0] == last
        seen = keys[keep], doc[keep], place[keep]
        bits = np.where(earlier[old:], np.int64(1) << inner, 0)
        total = np.concatenate([[0], np.cumsum(bits)])
        ends = np.cumsum(sent)
        masks = np.where(known, (np.int64(1) << counts.astype(np.int64)) - 1, total[ends] - total[ends - sent])
        hit = masks != 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(versions[hit]), pa.array(starts[hit]), pa.array(masks[hit])],
                                         names=["doc_id", "version", "start", "mask"])


def find_repeats(docs: DataFrame, window: int = 20, anchor: int = 5) -> DataFrame:
    """For each document with repeated passages, the windows that also start earlier.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns ``doc_id``, ``version`` (a hash of
    the text) and ``factors``: structs of a first word and a mask whose bit ``i`` stands for the
    window that starts ``i`` words later.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), text_key().alias("version"), "text")
    passages = keyed.mapInArrow(_passages(window, anchor), _PASSAGES)
    blocks = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    factors = blocks.mapInArrow(_factor, _FACTORS)
    return factors.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "mask")).alias("factors"))


def remove_repeats(docs: DataFrame, window: int = 20, anchor: int = 5) -> DataFrame:
    """Remove every word in a window of words that also starts earlier in the corpus.

    Earlier is in a document with a smaller ``doc_id``, or further up in the same one; windows
    are judged on the texts as given.  ``text`` becomes the words left, joined by one space, and
    ``n_words`` and ``n_removed`` are added (they replace input columns of these names).
    Documents without text or with fewer words than a window lose nothing; a missing text
    becomes an empty one.  Documents without an id come last in the order, and rows that share
    an id don't count as earlier than each other.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    rows = docs.select(F.struct(*named(c for c in names if c.lower() != "text")).alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                       text_key().alias("version"))
    marked = rows.join(find_repeats(docs, window, anchor), ["doc_id", "version"], "left")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        words = Words(batch.column("text"), SPACED)
        factors = batch.column("factors")
        flat, owner = factors.flatten(), np.repeat(np.arange(len(factors)), factors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start, mask = flat.field("start").to_numpy(), flat.field("mask").to_numpy()
        at = np.concatenate([(words.first[owner] + start + i)[(mask >> i) & 1 == 1] for i in range(_LONGEST)])
        gone = covered(len(words.starts), at, window)
        texts, first = [], words.first.tolist()
        for d, (a, b) in enumerate(zip(words.cuts[:-1].tolist(), words.cuts[1:].tolist())):
            own = words.bytes[a:b].split()
            texts.append(b" ".join(compress(own, (~gone[first[d]:first[d + 1]]).tolist())))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts, pa.int64()), pa.array(sums_by_text(gone, words.first), pa.int64())]

    left = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    kept = add_columns(marked, left, cut, drop=("factors", "version", "doc_id"))
    return kept.select(*[F.col("text") if c.lower() == "text" else F.col("row")[c].alias(c) for c in names], "n_words", "n_removed")


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses as repeats of 20 words or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
