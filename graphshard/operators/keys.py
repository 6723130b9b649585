"""Binary record keys: encoding, decoding and classification.

Keys compare as unsigned bytes.  Edge keys are 40 bytes and vertex keys 24:

======  =====  =============================  ==============================
offset  width  edge key                       vertex key
======  =====  =============================  ==============================
0       4 LE   ``(shard << 8) | 1``           ``(shard << 8) | 1``
4       8 LE   source vertex                  vertex id
12      4 LE   ``edge_type | 0x40000000``     ``tag & 0xBFFFFFFF``
16      8      rank, LE                       version, **BE**
24      8 LE   destination vertex
32      8 BE   version
======  =====  =============================  ==============================

Only the version is big-endian, so the newest version (the smallest number)
comes first among the versions of one edge or vertex.  Keys are built as hex
text and turned into bytes with one ``unhex``; decoding goes back through
``hex`` and ``conv``.  A key's kind is decided by its length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphshard.functions.bits import _col, be_hex, byte_order, byte_swap, from_byte_order, le_hex, read_int32, read_int64
from graphshard.operators.placement import shard_of

EDGE_KEY_BYTES = 40
VERTEX_KEY_BYTES = 24
EDGE_TYPE_BIT = 0x40000000
TAG_MASK = 0xBFFFFFFF
MAX_TYPE = (1 << 30) - 1


def _shard_field(shard: Column) -> Column:
    return F.shiftleft(shard.cast("long"), 8).bitwiseOR(F.lit(1))


def edge_key_hex(shard, src, edge_type, rank, dst, version) -> Column:
    """Upper-case hex of the 40-byte edge key."""
    return F.concat(
        le_hex(_shard_field(_col(shard)), 4),
        le_hex(_col(src), 8),
        le_hex(_col(edge_type).cast("long").bitwiseOR(F.lit(EDGE_TYPE_BIT)), 4),
        le_hex(_col(rank), 8),
        le_hex(_col(dst), 8),
        be_hex(_col(version)),
    )


def vertex_key_hex(shard, vid, tag_id, version) -> Column:
    """Upper-case hex of the 24-byte vertex key."""
    return F.concat(
        le_hex(_shard_field(_col(shard)), 4),
        le_hex(_col(vid), 8),
        le_hex(_col(tag_id).cast("long").bitwiseAND(F.lit(TAG_MASK)), 4),
        be_hex(_col(version)),
    )


def encode_edge_keys(df: DataFrame, shards: int | Column, src: str = "src", edge_type: str = "edge_type",
                     rank: str = "rank", dst: str = "dst", version: str = "version",
                     shard: str | None = None) -> DataFrame:
    """Add the binary edge key ``key``; the shard comes from ``shard`` or from ``src``."""
    sh = F.col(shard) if shard else shard_of(src, shards)
    return df.withColumn("key", F.unhex(edge_key_hex(sh, src, edge_type, rank, dst, version)))


def encode_vertex_keys(df: DataFrame, shards: int | Column, vid: str = "vid", tag_id: str = "tag_id",
                       version: str = "version", shard: str | None = None) -> DataFrame:
    """Add the binary vertex key ``key``; the shard comes from ``shard`` or from ``vid``."""
    sh = F.col(shard) if shard else shard_of(vid, shards)
    return df.withColumn("key", F.unhex(vertex_key_hex(sh, vid, tag_id, version)))


def to_key_order(df: DataFrame, owner: str, label: str, is_edge: Column) -> DataFrame:
    """Replace the fields of keys by numbers that sort, one after the other, as the keys of a shard do.

    ``owner`` is the column of the first vertex, ``label`` that of the edge type or tag; ``rank``,
    ``dst`` and ``version`` are replaced where the rows have them.  Sorting by these numbers needs no
    keys beside the fields, so a sort holds shorter rows.
    """
    number = F.col(label).cast("long")
    bits = F.when(is_edge, number.bitwiseOR(F.lit(EDGE_TYPE_BIT))).otherwise(number.bitwiseAND(F.lit(TAG_MASK)))
    ids = [c for c in (owner, "rank", "dst") if c in df.columns]
    version = {"version": byte_order("version", little_endian=False)} if "version" in df.columns else {}
    return df.withColumns({**{c: byte_order(c) for c in ids}, label: byte_swap(bits, 4), **version})


def from_key_order(df: DataFrame, owner: str, label: str) -> DataFrame:
    """Restore the fields that ``to_key_order`` replaced."""
    raw = F.shiftright(F.shiftleft(byte_swap(label, 4), 32), 32).cast("int")
    ids = [c for c in (owner, "rank", "dst") if c in df.columns]
    version = {"version": from_byte_order("version", little_endian=False)} if "version" in df.columns else {}
    return df.withColumns({**{c: from_byte_order(c) for c in ids}, label: _without_edge_bit(raw), **version})


def key_order(df: DataFrame, owner: str, label: str) -> list[str]:
    """Columns that, after ``to_key_order``, sort rows as their keys do."""
    return [c for c in (owner, label, "rank", "dst", "version") if c in df.columns]


def key_shard(key: Column | str) -> Column:
    """Shard number embedded in a key (signed shift of its first field)."""
    return F.shiftright(read_int32(key, 0), 8).cast("int")


def _without_edge_bit(raw: Column) -> Column:
    return F.when(raw > 0, raw.bitwiseAND(F.lit(~EDGE_TYPE_BIT))).otherwise(raw)


def edge_type_of(key: Column | str) -> Column:
    """Signed edge type of an edge key: bit 30 is cleared for positive types only."""
    return _without_edge_bit(read_int32(key, 12))


def decode_edge_fields(key: Column | str) -> dict[str, Column]:
    """Columns recovered from a 40-byte edge key."""
    return {
        "src": read_int64(key, 4),
        "edge_type": edge_type_of(key),
        "rank": read_int64(key, 16),
        "dst": read_int64(key, 24),
        "version": read_int64(key, 32, little_endian=False),
    }


def decode_vertex_fields(key: Column | str) -> dict[str, Column]:
    """Columns recovered from a 24-byte vertex key."""
    return {
        "vid": read_int64(key, 4),
        "tag_id": read_int32(key, 12),
        "version": read_int64(key, 16, little_endian=False),
    }


def _require_length(key: Column, n: int, on_error: str) -> Column:
    ok = F.octet_length(key) == n
    if on_error == "fail":
        return F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"key is not {n} bytes: "), F.hex(key))).cast("boolean"))
    return ok


def decode_edge_keys(df: DataFrame, key: str = "key", on_error: str = "skip") -> DataFrame:
    """Add decoded edge fields; rows whose key is not 40 bytes are dropped or fail."""
    k = F.col(key)
    return df.where(_require_length(k, EDGE_KEY_BYTES, on_error)).withColumns(decode_edge_fields(k))


def decode_vertex_keys(df: DataFrame, key: str = "key", on_error: str = "skip") -> DataFrame:
    """Add decoded vertex fields; rows whose key is not 24 bytes are dropped or fail."""
    k = F.col(key)
    return df.where(_require_length(k, VERTEX_KEY_BYTES, on_error)).withColumns(decode_vertex_fields(k))


def key_kind(key: Column | str) -> Column:
    """``vertex`` for a 24-byte key, ``edge`` for 40 bytes, ``invalid`` otherwise."""
    n = F.octet_length(_col(key))
    return (F.when(n == VERTEX_KEY_BYTES, F.lit("vertex"))
            .when(n == EDGE_KEY_BYTES, F.lit("edge"))
            .otherwise(F.lit("invalid")))


def classify_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Add ``kind`` and, for valid keys, ``key_shard``, owner ``vid`` and ``version``."""
    k = F.col(key)
    kind = key_kind(k)
    valid = kind != "invalid"
    return df.withColumns({
        "kind": kind,
        "key_shard": F.when(valid, key_shard(k)),
        "vid": F.when(valid, read_int64(k, 4)),
        "version": F.when(kind == "vertex", read_int64(k, 16, little_endian=False))
                    .when(kind == "edge", read_int64(k, 32, little_endian=False)),
    })


def signed_type_or_tag(key: Column | str) -> Column:
    """Signed edge type of an edge key, or tag of a vertex key."""
    k = _col(key)
    n = F.octet_length(k)
    return F.when(n == EDGE_KEY_BYTES, edge_type_of(k)).when(n == VERTEX_KEY_BYTES, read_int32(k, 12))
