"""ISO-8601 calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.parsing import as_column


def day_of_week_iso(d: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(as_column(d)) + 5) % 7 + 1).cast("int")


def iso_year(d: str | Column) -> Column:
    """Week-numbering year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), as_column(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO week number; week 1 holds the year's first Thursday."""
    return F.weekofyear(as_column(d)).cast("int")


def iso_week_start(d: str | Column) -> Column:
    """Monday of the ISO week."""
    col = as_column(d)
    return F.date_sub(col, (F.dayofweek(col) + 5) % 7)
