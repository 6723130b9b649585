"""Byte-level BPE: encode texts to token ids by a public rank file, and decode them.

A piece of text is merged with a segment tree over its bytes.  A leaf holds the rank of the pair
that begins there, an inner node the smallest below it, so the root names the leftmost pair to
merge next, and a merge updates three leaves in logarithmic time.  Short pieces, which are nearly all,
are merged side by side in NumPy.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.batches import add_columns, lists

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is split before merging: the pattern published with the vocabulary, with white
#: space spelled out as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^WHITE\p{L}\p{N}]+|[WHITE]+(?![^WHITE])|[WHITE]+").replace("WHITE", _WHITE)

#: Pieces whose ids a Python worker remembers.
_REMEMBERED = 500_000
#: Pieces of more bytes are merged one by one, others so many at once.
_LONG = 64
_TOGETHER = 8192


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids, which are also their merge order."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: the leftmost pair of the lowest rank is merged until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size + size
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(start: int) -> int:
        """Rank and place of the pair that begins with the token at ``start``, as one number."""
        middle = ends[start]
        if middle < n and (rank := ranks.get(piece[start:ends[middle]])) is not None:
            return rank * size + start
        return none

    tree = [none] * (2 * size)
    tree[size:size + n] = map(pair, range(n))
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(leaf: int, value: int) -> None:
        node = size + leaf
        tree[node] = value
        while node > 1:
            least, other = tree[node], tree[node ^ 1]
            if other < least:
                least = other
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = least

    while (least := tree[1]) != none:
        start = least % size
        middle = ends[start]
        ends[start] = ends[middle]
        if ends[middle] < n:
            before[ends[middle]] = start
        put(middle, none)
        put(start, pair(start))
        if before[start] >= 0:
            put(before[start], pair(before[start]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class PairRanks:
    """The ranks of token pairs by token id, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * self.none + right] = rank
        self.keys = np.array(sorted(found), np.int64)
        self.ranks = np.array([found[key] for key in self.keys.tolist()] + [self.none], np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none``; an id of -1 is no token."""
        wanted = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.none + right)
        at = np.searchsorted(self.keys, wanted)
        at[self.keys.take(at, mode="clip") != wanted] = len(self.keys)
        return self.ranks[at]


def merge_short(pieces: list[bytes], pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """``merge`` for many pieces side by side: their ids one after another, and how many each has.

    Every piece has a row with its own segment tree, and each step merges one pair in every row.
    """
    size = 1 << (max(map(len, pieces)) - 1).bit_length()
    none, rows = pairs.none * size, np.arange(len(pieces))
    tokens = np.full((len(pieces), size + 1), -1, np.int32)
    inside = np.arange(size + 1) < np.fromiter(map(len, pieces), np.int64, len(pieces))[:, None]
    tokens[inside] = pairs.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    ends = np.tile(np.arange(1, size + 2, dtype=np.int32), (len(pieces), 1))
    before = ends - 2
    tree = np.empty((len(pieces), 2 * size), np.int32)
    tree[:, size:] = np.minimum(pairs(tokens[:, :-1], tokens[:, 1:]) * size + np.arange(size), none)
    half = size
    while half > 1:
        half //= 2
        tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])

    flat, depth = tree.ravel(), size.bit_length() - 1

    def put(rows: np.ndarray, leaves: np.ndarray, value: np.ndarray) -> None:
        base, node = rows * (2 * size), size + leaves
        flat[base + node] = value
        for _ in range(depth):
            value = np.minimum(value, flat[base + (node ^ 1)])
            node >>= 1
            flat[base + node] = value

    def put_pair(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        put(rows, left, np.minimum(pairs(tokens[rows, left], tokens[rows, right]) * size + left, none))

    while len(rows := rows[tree[rows, 1] < none]):
        rank, start = np.divmod(tree[rows, 1], size)
        middle = ends[rows, start]
        after = ends[rows, middle]
        tokens[rows, start], tokens[rows, middle] = rank, -1
        ends[rows, start], before[rows, after] = after, start
        put(rows, middle, np.full(len(rows), none, np.int32))
        put_pair(rows, start, after)
        inner = before[rows, start] >= 0
        put_pair(rows[inner], before[rows, start][inner], start[inner])
    left = tokens >= 0
    return tokens[left], left.sum(axis=1)


class _Pieces(dict):
    """Packed ids by piece; long pieces are worked out one by one and not remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks, self.pairs = ranks, PairRanks(ranks)

    def learn(self, pieces: set[str]) -> None:
        """Work out all short pieces that are not known yet."""
        new = pieces - self.keys()
        if len(self) + len(new) > _REMEMBERED:
            self.clear()
            new = pieces
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            data = piece.encode()
            if data in self.ranks:
                self[piece] = array("i", [self.ranks[data]]).tobytes()
            elif len(data) <= _LONG:
                by_size.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for alike in by_size.values():
            for at in range(0, len(alike), _TOGETHER):
                names, data = zip(*alike[at:at + _TOGETHER])
                ids, counts = merge_short(data, self.pairs)
                ids, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
                self.update(zip(names, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def __missing__(self, piece: str) -> bytes:
        return array("i", merge(piece.encode(), self.ranks)).tobytes()


@lru_cache(maxsize=1)
def _known_pieces(ranks: Broadcast) -> _Pieces:
    """The pieces this worker has met so far, also in earlier tasks of the same job."""
    return _Pieces(ranks.value)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids`` for the whole ``text``, without special tokens.

    A missing or empty text has no ids.  The new column replaces an input column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: fixed in size

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        split, known = regex.compile(PATTERN).findall, _known_pieces(shared)
        texts = [split(text or "") for text in batch.column("text").to_pylist()]
        known.learn(set().union(*texts))
        blobs = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
        return [lists(pa.array(np.frombuffer(b"".join(blobs), np.int32)), [len(b) // 4 for b in blobs])]

    return add_columns(docs, T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))]), compute)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for (none for missing ids).

    It is binary, as ids may end within a character, and replaces an input column of that name.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    state: list = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not state:
            token_of = {rank: token for token, rank in shared.value.items()}
            state.append(pa.array([token_of.get(i) for i in range(max(token_of, default=-1) + 1)], pa.binary()))
        ids = batch.column("token_ids")
        found = state[0].take(ids.flatten())
        if found.null_count:
            raise ValueError("an id has no token in this vocabulary")
        sizes = pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False)
        return [pc.binary_join(lists(found, sizes), b"")]

    return add_columns(tokens, T.StructType([T.StructField("decoded", T.BinaryType())]), compute, text="token_ids")


def default_ranks() -> dict[bytes, int]:
    """The 50,256-token vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of their decoded text."""
    ranks = default_ranks()
    coded = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
