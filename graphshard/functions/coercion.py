"""Property coercion to the store's declared types, as column expressions.

A property schema is an ordered list of ``(column, declared_type)``.  The
declared types of the store are ``bool``, ``int``, ``timestamp`` (stored like
``int``), ``double`` and ``string``; the names are case-sensitive.  Coercion
fills a null with the type's default and converts the value by the rules
below; a value that cannot be converted is an error for its row.

==========  ==========  ===============================  ===========================  =============
input       bool        int / timestamp                  double                       string
==========  ==========  ===============================  ===========================  =============
null        false       0                                0.0                          ""
boolean     as is       1 or 0                           error                        error
integral    x != 0      widened                          converted                    decimal text
float/dbl   error       error                            widened                      JVM text
string      error       "" is 0, else signed, else       "" is 0.0, else JVM parse    as is
                        unsigned 64-bit text
binary      error       as string                        as string                    bytes as is
==========  ==========  ===============================  ===========================  =============

Integer text must match ``[+-]?[0-9]+`` with no spaces; values from 2^63 to
2^64-1 keep their bits (``18446744073709551615`` is -1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COERCIBLE_TYPES = ("bool", "int", "timestamp", "double", "string")
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
#: Decimal numbers as the JVM reads them, with its type suffixes and special values.
DOUBLE_TEXT_PATTERN = r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*\z"
_TWO_64 = 1 << 64
_TWO_63 = 1 << 63

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


@dataclass(frozen=True)
class Coerced:
    """A coerced value and the condition under which its row fails."""

    value: Column
    error: Column


def _never() -> Column:
    return F.lit(False)


def integer_text(s: Column) -> Column:
    """Signed 64-bit value of integer text, or null when it is not one.

    Text from 2^63 to 2^64-1 is read as unsigned and keeps its bits.
    """
    dec = s.try_cast("decimal(38,0)")
    two63 = F.lit(str(_TWO_63)).cast("decimal(38,0)")
    two64 = F.lit(str(_TWO_64)).cast("decimal(38,0)")
    unsigned = F.when((dec >= two63) & (dec < two64), (dec - two64).cast("long"))
    return F.when(s.rlike(INTEGER_TEXT_PATTERN), F.coalesce(s.try_cast("long"), unsigned))


def _text(c: Column, dtype: T.DataType) -> Column:
    return c.cast("string") if isinstance(dtype, T.BinaryType) else c


def coerce_value(c: Column, dtype: T.DataType, declared: str) -> Coerced:
    """Coerce one column of Spark type ``dtype`` to a declared store type."""
    if declared not in COERCIBLE_TYPES:
        raise ValueError(f"unknown declared type {declared!r}; expected one of {COERCIBLE_TYPES}")
    present = c.isNotNull()
    if declared == "bool":
        if isinstance(dtype, T.BooleanType):
            return Coerced(F.coalesce(c, F.lit(False)), _never())
        if isinstance(dtype, _INTEGRAL):
            return Coerced(F.coalesce(c != 0, F.lit(False)), _never())
        return Coerced(F.lit(False), present)
    if declared in ("int", "timestamp"):
        if isinstance(dtype, T.BooleanType):
            return Coerced(F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("long"), _never())
        if isinstance(dtype, _INTEGRAL):
            return Coerced(F.coalesce(c.cast("long"), F.lit(0).cast("long")), _never())
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            s = _text(c, dtype)
            parsed = F.when(s == "", F.lit(0).cast("long")).otherwise(integer_text(s))
            return Coerced(F.coalesce(parsed, F.lit(0).cast("long")), present & parsed.isNull())
        return Coerced(F.lit(0).cast("long"), present if not isinstance(dtype, T.NullType) else _never())
    if declared == "double":
        if isinstance(dtype, (*_INTEGRAL, *_FRACTIONAL)):
            return Coerced(F.coalesce(c.cast("double"), F.lit(0.0)), _never())
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            s = _text(c, dtype)
            parsed = F.when(s == "", F.lit(0.0)).otherwise(F.when(s.rlike(DOUBLE_TEXT_PATTERN), s.try_cast("double")))
            return Coerced(F.coalesce(parsed, F.lit(0.0)), present & parsed.isNull())
        return Coerced(F.lit(0.0), present if not isinstance(dtype, T.NullType) else _never())
    # string
    if isinstance(dtype, T.BinaryType):
        return Coerced(F.coalesce(c, F.lit(b"").cast("binary")), _never())
    if isinstance(dtype, T.StringType):
        return Coerced(F.coalesce(c, F.lit("")), _never())
    if isinstance(dtype, (*_INTEGRAL, *_FRACTIONAL)):
        return Coerced(F.coalesce(c.cast("string"), F.lit("")), _never())
    return Coerced(F.lit(""), present if not isinstance(dtype, T.NullType) else _never())


def default_filled(c: Column, dtype: T.DataType, declared: str) -> Column:
    """True where coercion replaces a missing value with the type's default.

    Missing means null, or empty text for a text column declared numeric.
    """
    missing = c.isNull()
    if declared in ("int", "timestamp", "double") and isinstance(dtype, (T.StringType, T.BinaryType)):
        missing = missing | (_text(c, dtype) == "")
    return missing


# Strict-check rules: which Spark types a declared type name (any case) accepts.
STRICT_FITS = {
    "bool": (T.BooleanType,),
    "int": (T.IntegerType, T.LongType),
    "timestamp": (T.IntegerType, T.LongType),
    "float": (T.FloatType,),
    "double": (T.DoubleType,),
    "string": (T.StringType, T.BinaryType),
}


def strictly_fits(dtype: T.DataType | None, declared: str) -> bool:
    """Whether a column type matches a declared type exactly, without conversion."""
    if dtype is None:
        return False
    return isinstance(dtype, STRICT_FITS.get(declared.lower(), ()))
