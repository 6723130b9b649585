"""Compact ``yyyyMMddHHmmss`` times and the versions derived from them.

Records are versioned by time so that the newest version of an edge or vertex
sorts first: ``version = 2^63 - 1 - epoch_seconds * 1_000_000``.  The text is a
prefix of ``yyyyMMddHHmmss`` (4 to 14 ASCII digits).  Missing fields take their
minimum and out-of-range fields roll over, so ``20200230`` is 1 March 2020 and
``20201301`` is 1 January 2021.  Times before 1970 are rejected.

The date arithmetic works on dates and epoch days only, so it never depends
on the session time zone and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphshard.functions.bits import INT64_MAX, _col

COMPACT_TIME_PATTERN = r"^[0-9]{4,14}\z"


def _any_seconds(text: Column | str, tz: str) -> Column:
    """Epoch seconds of a compact time, below 0 before 1970, or null when it is malformed.

    The fields are added to 1 January of the year with ``add_months`` and
    ``date_add``, which roll over out-of-range months and days; every field
    is read once, so the expression stays small.  ``tz`` is the zone the
    wall-clock text is written in.
    """
    s = _col(text)
    valid = s.rlike(COMPACT_TIME_PATTERN)
    n = F.length(s)

    def field(start: int, width: int, default: int) -> Column:
        return F.when(n >= start, F.substring(s, start, width).try_cast("int")).otherwise(F.lit(default))

    year = F.substring(s, 1, 4).try_cast("int")
    jan1 = F.when(valid & (year >= 1), F.make_date(year, F.lit(1), F.lit(1)))
    day = F.date_add(F.add_months(jan1, field(5, 2, 1) - 1), field(7, 2, 1) - 1)
    secs = (F.unix_date(day).cast("long") * 86400 + field(9, 2, 0).cast("long") * 3600
            + field(11, 2, 0).cast("long") * 60 + field(13, 2, 0).cast("long"))
    if tz.upper() != "UTC":
        secs = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(secs), tz))
    return secs


def compact_time_seconds(text: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds of a compact time, or null when it is malformed or before 1970."""
    secs = _any_seconds(text, tz)
    return F.when(secs >= 0, secs)


def compact_time_version(text: Column | str, tz: str = "UTC") -> Column:
    """Version of a compact time, or null when the text is rejected.

    Versions of times before 1970 are too large for 64 bits, which makes them null without a look
    at the seconds: that would compute them twice.
    """
    return F.try_subtract(F.lit(INT64_MAX), _any_seconds(text, tz) * 1000000)
