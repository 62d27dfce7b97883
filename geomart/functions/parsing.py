"""Tolerant parsing of feed text into typed values.

Feeds deliver junk ("n/a", "unknown", decimal commas, NaN, out-of-range
times).  Nothing here raises under ANSI mode: unreadable input becomes NULL,
or 0 for counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column) -> Column:
    """Text read as a plain decimal number, else NULL.

    A regular expression guards the cast: Spark's own cast would accept
    forms such as ``1d`` or `` 3.5 ``, which a feed must not.
    """
    col = as_column(c)
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))


def count_or_zero(c: str | Column) -> Column:
    """Text read as a plain decimal and truncated toward zero; junk gives 0."""
    return F.coalesce(decimal_or_null(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL."""
    col = as_column(c)
    return F.when(~F.isnan(col), col)


def strict_date(c: str | Column) -> Column:
    """The first ten characters read strictly as ``yyyy-MM-dd``, else NULL.

    A typed date passes through unchanged.
    """
    col = as_column(c)
    return F.to_date(F.try_to_timestamp(F.substring(col.cast("string"), 1, 10), F.lit("yyyy-MM-dd")))


def hhmm_timestamp(date_text: str | Column, hhmm: str | Column) -> Column:
    """UTC instant of a ``yyyy-MM-dd`` date at the time ``HHMM`` held as a number.

    ``5`` is 00:05 and ``1327`` is 13:27.  A NULL time means midnight.  An hour
    above 23, a minute above 59, a negative value or one above 9999 gives NULL.
    """
    day = strict_date(date_text)
    t = F.coalesce(as_column(hhmm).cast("bigint"), F.lit(0).cast("bigint"))
    hh = F.floor(t / 100)
    mm = t % 100
    valid = (t >= 0) & (t <= 9999) & (hh <= 23) & (mm <= 59)
    seconds = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mm * 60
    return F.when(valid & day.isNotNull(), F.timestamp_seconds(seconds))
