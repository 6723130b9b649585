"""Shard layouts.

A layout fixes how many shards the graph store has (``shards``, written ``P``)
and how many output buckets each shard is split into (``buckets_per_shard``,
written ``S``).  Every record belongs to exactly one shard, chosen from its
owning vertex, and to one of the ``S`` buckets of that shard.  A bucket is the
unit of output: one key-sorted file per non-empty bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

# The shard number is stored as (shard << 8) | 1 in a 32-bit field and decoded
# with a signed shift, so it must stay below 2^23.
MAX_SHARDS = (1 << 23) - 1


@dataclass(frozen=True)
class Layout:
    """``shards`` graph shards, each split into ``buckets_per_shard`` buckets."""

    shards: int
    buckets_per_shard: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(f"shards must be in 1..{MAX_SHARDS}, got {self.shards}")
        if self.buckets_per_shard < 1:
            raise ValueError(f"buckets_per_shard must be positive, got {self.buckets_per_shard}")
        if self.buckets > (1 << 31) - 1:
            raise ValueError("shards * buckets_per_shard must fit a 32-bit integer")

    @property
    def buckets(self) -> int:
        """Total number of buckets, which is also the number of output tasks."""
        return self.shards * self.buckets_per_shard


# The layout of the example bulk-load job: 100 shards, one bucket each.
EXAMPLE = Layout(100, 1)
