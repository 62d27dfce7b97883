"""Conform bronze records into typed silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.parsing import count_or_zero, decimal_or_null, hhmm_timestamp, nan_to_null, strict_date


def conform_incidents(latest: DataFrame, *carried: str) -> DataFrame:
    """Typed incident rows: strict dates, plain-decimal coordinates, integer counts.

    ``carried`` names bronze columns to keep after the silver ones.
    """
    return latest.select(
        "event_id_cnty",
        strict_date("event_date").alias("event_date"),
        "event_type", "sub_event_type", "actor1", "actor2", "admin1", "location",
        decimal_or_null("latitude").alias("latitude"),
        decimal_or_null("longitude").alias("longitude"),
        count_or_zero("fatalities").alias("fatalities"),
        "notes",
        *carried,
    )


def conform_fires(latest: DataFrame, *carried: str) -> DataFrame:
    """Typed detection rows: a UTC acquisition instant and NaN-free measures.

    ``carried`` names bronze columns to keep after the silver ones.
    """
    return latest.select(
        "latitude", "longitude",
        hhmm_timestamp("acq_date", "acq_time").alias("acq_datetime"),
        "acq_date",
        nan_to_null(F.col("bright_ti4")).alias("bright_ti4"),
        nan_to_null(F.col("frp")).alias("frp"),
        "confidence", "daynight", "satellite", "sensor_source",
        *carried,
    )
