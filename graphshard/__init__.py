"""graphshard: prepare property graphs for bulk loading into a sharded key/value store.

From edge and vertex tables the library derives vertex ids and versions,
validates and coerces properties, emits each edge in both directions, builds
binary keys, places records in shards and buckets, removes repeated keys and
writes one key-sorted file per bucket, in a single shuffle.  Companion jobs
decode, audit, look up, reshard and summarise the result.
"""

from graphshard.layout import EXAMPLE, Layout

__all__ = ["EXAMPLE", "Layout"]
