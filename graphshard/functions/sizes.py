"""Readable file sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units for powers of 1024, in order.
SIZE_UNITS = ["B", "kB", "MB", "GB", "TB", "PB", "EB", "ZB", "YB"]


def readable_size(n: Column) -> Column:
    """``bytes / 1024^g`` with three decimals and the unit at index ``g``; ``0 B`` for zero or less.

    ``g = floor(log10(bytes) / log10(1024))``.
    """
    g = F.floor(F.log10(n) / F.log10(F.lit(1024))).cast("int")
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    return F.when(n <= 0, F.lit("0 B")).otherwise(
        F.concat(F.format_string("%.3f", n / F.pow(F.lit(1024.0), g)), F.lit(" "), F.element_at(units, g + 1)))
