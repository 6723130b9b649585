"""Alignment of two tokenizers over the same texts.

Both cut a text's bytes at their own places.  Where tokens of both end at the same byte, they are
linked, and these bytes cut the text into groups of tokens that cover the same bytes.  How often
two ids are linked in the whole corpus shows which entry of one vocabulary stands for which of
the other.

The work on a batch of texts is done on flat Arrow columns: token ids with the text they come
from, ends by sums of token lengths within each text, links by a hash join on (text, end), and
counts by a grouping of the links, which Spark adds up over all batches.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from graphshard.llm.batches import add_columns, lists, pieces, stored

#: How texts are split before merging, as published with the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text, or links, that a task works on at once.
_AT_ONCE = 1 << 19
#: Linked pairs of ids that are sent to all tasks at once.
_PAIRS = 1 << 21

_IDS = T.ArrayType(T.IntegerType())
_ALIGNED = T.StructType([T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
                         T.StructField("links_a", _IDS), T.StructField("links_b", _IDS), T.StructField("groups", T.StringType())])


def _byte_of_character() -> dict[str, int]:
    """Bytes by the characters that stand for them in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own code, the others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level tokenizer (A) and one of sentence pieces (B), with the bytes of their tokens.

    A's merges must be listed in the order of the ids they give, as those of the usual
    vocabularies are: ids then are merge ranks, and the faster of the public libraries can encode.
    """

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        model, codes = json.loads(byte_level)["model"], _byte_of_character()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        ranks = {bytes(codes[c] for c in token): i for token, i in model["vocab"].items() if all(c in codes for c in token)}
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level vocabulary aren't in the order of its ids")
        special = ranks.keys() - {bytes([b]) for b in range(256)} - {bytes(codes[c] for c in "".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]}
        self.a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if t not in special}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        entries = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            entries[i] = token
        self.bytes_a = pa.array(entries, pa.large_binary())
        named = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(named)], pa.large_binary())
        # Each id as text with what may follow it in a list of groups.
        names_a, names_b = [str(i) for i in range(len(entries))], [str(i) for i in range(len(named))]
        self.names = pa.array([n + "," for n in names_a] + [n + "|" for n in names_a] + [n + "," for n in names_b] + [n + ";" for n in names_b] + names_b, pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return [self.a.encode_ordinary(" " + t) for t in texts], self.b.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


class _Tokens:
    """The tokens of all texts as flat columns."""

    def __init__(self, ids: list[list[int]], entries: pa.Array) -> None:
        self.counts = np.array([len(x) for x in ids], np.int64)
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.counts.sum())
        spelled = entries.take(pa.array(self.ids))
        _, offsets, data = spelled.buffers()
        self.places = np.frombuffer(offsets, np.int64)[:len(self.ids) + 1]
        self.data = memoryview(data or b"").cast("B")
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def spells(self, texts: list[str]) -> np.ndarray:
        """Whether the tokens of each text add up to a space and the text."""
        cuts = self.places[self.first].tolist()
        return np.array([bool(t) and self.data[a:b] == b" " + t.encode() for t, a, b in zip(texts, cuts, cuts[1:])], bool)

    def keep(self, good: np.ndarray) -> None:
        """Leave out the tokens of all other texts, and find where each token ends in its text."""
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ends = self.places[1:] - np.repeat(self.places[self.first[:-1]], self.counts)
        if not good.all():
            kept = good[self.text]
            self.text, self.ids, self.ends = self.text[kept], self.ids[kept], self.ends[kept]
            self.counts = np.where(good, self.counts, 0)

    def table(self, place: str) -> pa.Table:
        return pa.table({"text": self.text.astype(np.int32), "end": self.ends.astype(np.int32), place: np.arange(len(self.ids), dtype=np.int32)})


def _align(texts: pa.Array, tokenizers: Tokenizers) -> list[pa.Array]:
    plain, n = pc.fill_null(texts, "").to_pylist(), len(texts)
    a, b = (_Tokens(ids, entries) for ids, entries in zip(tokenizers.encode(plain), (tokenizers.bytes_a, tokenizers.bytes_b)))
    good = a.spells(plain) & b.spells(plain)
    for tokens in (a, b):
        tokens.keep(good)
    links = a.table("a").join(b.table("b"), ["text", "end"], join_type="inner", use_threads=False)
    link_a, link_b = links["a"].to_numpy(), links["b"].to_numpy()
    order = np.lexsort((link_b, link_a))
    link_a, link_b = link_a[order], link_b[order]
    text, end = a.text[link_a], a.ends[link_a]

    # A text's places follow those of the texts before it, so that one number tells text and end.
    length = np.zeros(n + 1, np.int64)
    np.maximum.at(length, a.text + 1, a.ends + 1)
    base = np.cumsum(length)
    cuts, first_of_cut = np.unique(base[text] + end, return_index=True)
    group_a, group_b = (np.searchsorted(cuts, base[x.text] + x.ends) for x in (a, b))
    start_a, start_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=len(cuts)))]) for g in (group_a, group_b))
    at_a, at_b = np.arange(len(a.ids)), np.arange(len(b.ids))
    last_a, last_b = at_a == start_a[group_a + 1] - 1, at_b == start_b[group_b + 1] - 1
    final = np.append(np.diff(b.text) != 0, True) if len(b.text) else np.zeros(0, bool)
    size_a, size_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    listed = np.empty(len(a.ids) + len(b.ids), np.int64)
    listed[at_a + start_b[group_a]] = a.ids + size_a * last_a
    listed[at_b + start_a[group_b + 1]] = 2 * size_a + b.ids + size_b * (last_b.astype(int) + final)
    _, offsets, data = tokenizers.names.take(pa.array(listed)).buffers()
    tokens_before = np.concatenate([[0], np.cumsum(a.counts + b.counts)])
    groups = pa.LargeStringArray.from_buffers(n, pa.py_buffer(np.frombuffer(offsets, np.int64)[tokens_before].copy()), data or pa.py_buffer(b""))

    linked = np.bincount(text, minlength=n)
    return [pa.array(a.counts), pa.array(b.counts), pa.array(np.bincount(text[first_of_cut], minlength=n)),
            *[lists(pa.array(ids.astype(np.int32)), linked) for ids in (a.ids[link_a], b.ids[link_b])], groups.cast(pa.string())]


def align_tokens(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """Encode each ``text`` with two tokenizers and link the tokens that end at the same byte.

    ``byte_level`` and ``piece_model`` are the contents of a byte-level BPE file (A, JSON) and a
    sentence-piece model (B).  A encodes the text after a space, as B puts one there itself.  Adds
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``links_a`` and ``links_b`` (the ids of each link)
    and ``groups``: the ids between common ends, as ``a1,a2|b1;a3|b2,b3``.  A text that is missing
    or empty, or that the tokens of one tokenizer don't spell out, has no tokens.  New columns
    replace input columns of their names; the text is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_model))  # two vocabularies

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return _align(batch.column("text"), _loaded(*shared.value))

    return add_columns(docs, _ALIGNED, compute, drop=("text",), at_once=_AT_ONCE)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a``, ``b``, ``n`` and ``best``, if no id has more links with ``b``."""
    def count(batches):
        for piece in chain.from_iterable(pieces(batch, "links_a", _AT_ONCE) for batch in batches):
            links = pa.table({"a": piece.column("links_a").flatten(), "b": piece.column("links_b").flatten()})
            yield from links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).select(["a", "b", "count_all"]).rename_columns(["a", "b", "n"]).combine_chunks().to_batches()

    counts = aligned.select("links_a", "links_b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))  # at most one row for each id of A


def add_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, a text's links whose pair is the best of its B id, and ``count_sum``, over the counts of its links.

    The pairs are sent to the tasks in blocks of bounded size, with a pass over the links for each.
    The links themselves are left out of the result.
    """
    counts = stored(counts, "link-counts")
    fields = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    blocks = max(-(-counts.count() // _PAIRS), 1)
    out = aligned.withColumns({f.name: F.lit(0).cast("long") for f in fields})
    for k in range(blocks):
        pairs = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == k).select(F.expr("shiftleft(cast(a as long), 32) + b").alias("pair"), "n", "best").toArrow().sort_by("pair")
        shared = aligned.sparkSession.sparkContext.broadcast([pairs[c].to_numpy() for c in pairs.column_names])

        def look_up(batch: pa.RecordBatch, shared=shared) -> list[pa.Array]:
            known, n, best = shared.value
            linked = [batch.column(c) for c in ("links_a", "links_b")]
            wanted = (linked[0].flatten().to_numpy().astype(np.int64) << 32) + linked[1].flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            found = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
            first = np.concatenate([[0], np.cumsum(linked[0].value_lengths().to_numpy(zero_copy_only=False))])
            out = []
            for name, values in (("n_best", best), ("count_sum", n)):
                sums = np.concatenate([[0], np.cumsum(np.where(found, values[at], 0) if len(known) else found)]).astype(np.int64)
                out.append(pa.array(batch.column(name).to_numpy() + sums[first[1:]] - sums[first[:-1]]))
            return out

        out = add_columns(stored(out, "counted-links") if k else out, fields, look_up, text="links_a",
                          drop=("links_a", "links_b") if k == blocks - 1 else (), at_once=_AT_ONCE)
    return out


def document_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers in ``folder`` (default: ``TOKENIZER_DIR``) line up in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, *files).withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    aligned = stored(aligned.withColumn("n_links", F.size("links_a").cast("long")).drop("groups"), "aligned")
    return add_link_counts(aligned, link_counts(aligned))
