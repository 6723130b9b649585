"""Unsigned arithmetic and fixed-width byte fields as Spark columns.

Vertex ids are 64-bit values that the store reads as unsigned when it places
them, and keys are little-endian binary fields.  Spark has no unsigned types
and no byte-order functions, so these helpers express both with long
arithmetic, ``hex``/``unhex`` and ``conv``, which stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_MAX = (1 << 63) - 1


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def unsigned_mod(v: Column | str, n: Column | str | int) -> Column:
    """``u(v) mod n`` where ``u(v)`` reads the 64 bits of ``v`` as unsigned.

    ``n`` may be a literal or a column.  For a negative ``v`` the unsigned value
    is ``v + 2^64``, so the result is ``pmod(v, n) + (2^64 mod n)`` reduced once
    more; ``2^64 mod n`` is derived from ``(2^63 - 1) mod n`` in long arithmetic.
    """
    v = _col(v)
    if isinstance(n, int):
        two64 = (1 << 64) % n
        return F.pmod(F.pmod(v, F.lit(n).cast("long")) + F.when(v < 0, F.lit(two64)).otherwise(F.lit(0)),
                      F.lit(n).cast("long"))
    n = _col(n).cast("long")
    two63 = F.pmod(F.pmod(F.lit(INT64_MAX), n) + 1, n)
    two64 = F.pmod(two63 * 2, n)
    return F.pmod(F.pmod(v, n) + F.when(v < 0, two64).otherwise(F.lit(0).cast("long")), n)


def byte_swap(c: Column | str, width: int) -> Column:
    """Reverse the order of the low ``width`` bytes of an integer (as a long)."""
    x = _col(c).cast("long")
    parts = [F.shiftleft(F.shiftright(x, 8 * i).bitwiseAND(F.lit(0xFF)), 8 * (width - 1 - i)) for i in range(width)]
    out = parts[0]
    for p in parts[1:]:
        out = out.bitwiseOR(p)
    return out


def byte_order(c: Column | str, little_endian: bool = True) -> Column:
    """A long that sorts as the 8 bytes of ``c`` do, read as unsigned; applied to that long, ``from_byte_order`` gives ``c``."""
    value = byte_swap(c, 8) if little_endian else _col(c).cast("long")
    return value.bitwiseXOR(F.lit(-INT64_MAX - 1))


def from_byte_order(c: Column | str, little_endian: bool = True) -> Column:
    """The number that ``byte_order`` turned into ``c``."""
    value = _col(c).bitwiseXOR(F.lit(-INT64_MAX - 1))
    return byte_swap(value, 8) if little_endian else value


def le_hex(c: Column | str, width: int) -> Column:
    """Hex text of the low ``width`` bytes of ``c`` in little-endian order."""
    return F.lpad(F.hex(byte_swap(c, width)), 2 * width, "0")


def be_hex(c: Column | str) -> Column:
    """Hex text of the 8 bytes of ``c`` in big-endian order."""
    return F.lpad(F.hex(_col(c).cast("long")), 16, "0")


def read_int64(key: Column | str, offset: int, little_endian: bool = True) -> Column:
    """Signed 64-bit integer stored at ``offset`` of a binary column."""
    field = F.hex(F.substring(_col(key), offset + 1, 8))
    value = F.conv(field, 16, -10).cast("long")
    return byte_swap(value, 8) if little_endian else value


def read_int32(key: Column | str, offset: int, little_endian: bool = True) -> Column:
    """Signed 32-bit integer stored at ``offset`` of a binary column."""
    field = F.hex(F.substring(_col(key), offset + 1, 4))
    value = F.conv(field, 16, 10).cast("long")
    if little_endian:
        value = byte_swap(value, 4)
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")
