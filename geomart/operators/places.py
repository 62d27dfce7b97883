"""Reports that tie incidents and detections to places instead of regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.stats import steady_sum
from geomart.operators.marts import window_bounds
from geomart.operators.proximity import near_counts, with_groups


def placed_incidents(silver_events: DataFrame, start: str | dt.date, days: int) -> DataFrame:
    """Incidents of the window that have a position."""
    lo, hi = window_bounds(start, days)
    return silver_events.where(F.col("event_date").between(F.lit(lo), F.lit(hi))
                               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def match_incidents(silver_events: DataFrame, silver_fires: DataFrame, start: str | dt.date, days: int,
                    km: float) -> DataFrame:
    """Each incident of the window with the detections of its day within ``km``: their number and the nearest."""
    incidents = placed_incidents(silver_events, start, days).withColumn("day", F.col("event_date"))
    fires = silver_fires.withColumn("day", F.to_date("acq_datetime"))
    near = near_counts(incidents, fires, km)
    return incidents.join(near, ["day", "latitude", "longitude"], "left").select(
        "event_id_cnty", "event_date", "oblast_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_fires"),
        "nearest_km")


def fires_by_lag(silver_events: DataFrame, silver_fires: DataFrame, start: str | dt.date, days: int, km: float,
                 lags: range) -> DataFrame:
    """Per event type and lag, the incidents that have a detection within ``km`` that many days later.

    ``n_started`` leaves out those that had one on the day before as well.
    Incidents of one type, place and day are counted first and looked up once.
    """
    place = ["event_type", "event_date", "latitude", "longitude"]
    incidents = placed_incidents(silver_events, start, days).groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    looked_at = F.explode(F.array(*[F.lit(k) for k in range(lags.start - 1, lags.stop)]))
    asked = incidents.withColumn("lag", looked_at).withColumn("day", F.date_add("event_date", F.col("lag")))
    first, last = window_bounds(start, days)
    fires = silver_fires.withColumn("day", F.to_date("acq_datetime")).where(F.col("day").between(
        F.lit(first + dt.timedelta(days=lags.start - 1)), F.lit(last + dt.timedelta(days=lags.stop - 1))))
    near = near_counts(asked, fires, km).select("day", "latitude", "longitude", F.lit(True).alias("fire"))
    seen = (asked.join(near, ["day", "latitude", "longitude"], "left").groupBy(*place, "n")
            .agg(F.collect_set(F.when(F.col("fire"), F.col("lag"))).alias("burning")))
    with_fire = F.array_contains("burning", F.col("lag"))
    started = with_fire & ~F.array_contains("burning", F.col("lag") - 1)
    return (seen.withColumn("lag", F.explode(F.array(*[F.lit(k) for k in lags]))).groupBy("event_type", "lag")
            .agg(F.sum("n").alias("n_incidents"),
                 F.sum(F.when(with_fire, F.col("n")).otherwise(0)).alias("n_with_fire"),
                 F.sum(F.when(started, F.col("n")).otherwise(0)).alias("n_started"))
            .withColumn("share", F.col("n_with_fire") / F.col("n_incidents")))


def distinct_fires(silver_fires: DataFrame, km: float) -> DataFrame:
    """One row per fire: the detections of a day that steps of at most ``km`` connect."""

    def is_finite(c: str):
        return F.col(c).isNotNull() & (F.abs(c) < float("inf"))

    seen = (silver_fires.where(F.col("acq_datetime").isNotNull() & is_finite("latitude") & is_finite("longitude"))
            .withColumn("day", F.to_date("acq_datetime")))
    return with_groups(seen, km).groupBy("day", "group").agg(
        F.min("acq_datetime").alias("first_seen"), F.max("acq_datetime").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("n_detections"),
        F.count_distinct("sensor_source").cast("bigint").alias("n_sensors"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.coalesce(steady_sum("frp"), F.lit(0.0)).alias("total_frp"),
    ).drop("group")
