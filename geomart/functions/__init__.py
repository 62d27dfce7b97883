"""Column-expression builders: parsing, calendar and statistical helpers.

All are built from Spark's own SQL functions, so they stay inside the JVM and
inside whole-stage code generation where Spark supports it.
"""

from geomart.functions.calendar import day_of_week_iso, iso_week, iso_week_start, iso_year
from geomart.functions.parsing import (
    as_column,
    count_or_zero,
    decimal_or_null,
    hhmm_timestamp,
    nan_to_null,
    strict_date,
)
from geomart.functions.stats import student_t_two_sided_p

__all__ = [
    "as_column",
    "count_or_zero",
    "day_of_week_iso",
    "decimal_or_null",
    "hhmm_timestamp",
    "iso_week",
    "iso_week_start",
    "iso_year",
    "nan_to_null",
    "strict_date",
    "student_t_two_sided_p",
]
