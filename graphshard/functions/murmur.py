"""64-bit MurmurHash2 (the 64A variant) for turning natural keys into vertex ids.

Vertex ids of the graph store are 64-bit; text or binary natural keys are
mapped to ids with MurmurHash64A over their bytes (UTF-8 for text) with a fixed
seed.  Spark's built-in ``hash`` and ``xxhash64`` are other algorithms, so the
hash runs as an Arrow-batched UDF: each batch is hashed with NumPy over the
Arrow buffers directly, with no per-row Python.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Seed used by the store for vertex-id hashing.
VERTEX_ID_SEED = 0xC70F6907
# MurmurHash64A multiplier and shift.
_M = np.uint64(0xC6A4A7935BD1E995)
_R = np.uint64(47)
_BYTE_SHIFTS = np.arange(8, dtype=np.uint64) * np.uint64(8)


def _mix(k: np.ndarray) -> np.ndarray:
    k = k * _M
    k ^= k >> _R
    return k * _M


def murmur64a(values: pa.Array, seed: int = VERTEX_ID_SEED) -> pa.Array:
    """Hash every value of a string or binary Arrow array; nulls stay null."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    n = len(values)
    if n == 0:
        return pa.array([], type=pa.int64())
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64, count=n + 1, offset=values.offset * 8)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    nblocks = lengths // 8
    with np.errstate(over="ignore"):
        h = np.uint64(seed & 0xFFFFFFFF) ^ (lengths.astype(np.uint64) * _M)
        total = int(nblocks.sum())
        if total:
            # Mix every 8-byte block of every value at once, then fold the blocks
            # into the running hashes block by block; rows are ordered by block
            # count so the rows still active at step j are a prefix.
            first_block = np.concatenate(([0], np.cumsum(nblocks)[:-1]))
            block_start = np.repeat(starts, nblocks) + 8 * (np.arange(total) - np.repeat(first_block, nblocks))
            raw = data[block_start[:, None] + np.arange(8)]
            k = _mix(np.ascontiguousarray(raw).view("<u8").reshape(-1))
            order = np.argsort(-nblocks, kind="stable")
            sorted_blocks = nblocks[order]
            sorted_first = first_block[order]
            hs = h[order]
            ascending = sorted_blocks[::-1]
            for j in range(int(sorted_blocks[0])):
                active = n - int(np.searchsorted(ascending, j, side="right"))
                part = hs[:active] ^ k[sorted_first[:active] + j]
                hs[:active] = part * _M
            h[order] = hs
        rem = lengths & 7
        tail_start = starts + nblocks * 8
        tail = np.zeros(n, dtype=np.uint64)
        for b in range(7):
            has = rem > b
            if has.any():
                tail[has] ^= data[tail_start[has] + b].astype(np.uint64) << _BYTE_SHIFTS[b]
        has_tail = rem > 0
        h[has_tail] = (h[has_tail] ^ tail[has_tail]) * _M
        h ^= h >> _R
        h = h * _M
        h ^= h >> _R
    return pa.array(h.view(np.int64), type=pa.int64(), mask=values.is_null().to_numpy(zero_copy_only=False))


# Ship this module's code with the UDF, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(LongType())
def _murmur64a_udf(values: pa.Array) -> pa.Array:
    return murmur64a(values)


def vertex_id_hash(c: Column | str) -> Column:
    """Vertex id of a text or binary natural key, hashed exactly as stored."""
    return _murmur64a_udf(F.col(c) if isinstance(c, str) else c)
