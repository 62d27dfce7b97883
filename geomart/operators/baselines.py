"""Regions measured against their own usual level.

Marts hold no row for a quiet day or week, so quiet periods count as zeros
here: either by a window over calendar time, or on a grid of every region and
day.  Both are as small as the marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.operators.marts import window_bounds

ALL_REGIONS = "ALL"


def incident_surges(weekly: DataFrame, weeks: int, times: int) -> DataFrame:
    """Region-weeks with more incidents than any of the ``weeks`` before, and more than ``times`` their mean.

    Weeks without a full base, counted from the mart's first week, are left out.
    """
    day = F.unix_date("week_start")
    before = (Window.partitionBy("oblast_name", "oblast_pcode").orderBy(day).rangeBetween(-7 * weeks, -7))
    total = F.coalesce(F.sum("n_events").over(before), F.lit(0))
    first = weekly.select(F.min(day)).scalar()
    return (weekly.withColumns({"total": total, "max_before": F.coalesce(F.max("n_events").over(before), F.lit(0))})
            .where((day - first >= 7 * weeks) & (F.col("n_events") > F.col("max_before"))
                   & (F.col("n_events") * weeks > F.col("total") * times))
            .select("oblast_name", "oblast_pcode", "week_start", "iso_year", "iso_week", "n_events", "fatalities",
                    (F.col("total") / weeks).alias("mean_before"), F.col("max_before").cast("bigint").alias("max_before")))


def fires_above_baseline(regions: DataFrame, events_daily: DataFrame, detections_daily: DataFrame,
                         start: str | dt.date, days: int, around: int) -> DataFrame:
    """How often a region has more fires than usual for the season, on days with incidents and on other days.

    Usual is the median of the region's detections on the ``around`` days
    before and the ``around`` days after.  ``regions`` has one column,
    ``oblast_name``.  The last row, "ALL", takes all regions together.
    """
    lo, hi = window_bounds(start, days)
    margin = dt.timedelta(days=around)
    grid = regions.dropna().distinct().select(
        "oblast_name", F.explode(F.sequence(F.lit(lo - margin), F.lit(hi + margin))).alias("day"))
    counted = (grid.join(detections_daily.select("oblast_name", "day", "n_detections"), ["oblast_name", "day"], "left")
               .join(events_daily.select("oblast_name", "day", F.lit(True).alias("event")), ["oblast_name", "day"], "left")
               .select("oblast_name", "day", F.coalesce("n_detections", F.lit(0)).alias("fires"),
                       F.coalesce("event", F.lit(False)).alias("event")))
    by_day = Window.partitionBy("oblast_name").orderBy("day")
    near = F.array_sort(F.concat(F.collect_list("fires").over(by_day.rowsBetween(-around, -1)),
                                 F.collect_list("fires").over(by_day.rowsBetween(1, around))))
    usual = (F.get("near", F.lit(around - 1)) + F.get("near", F.lit(around))) / 2
    judged = (counted.withColumn("near", near).where(F.col("day").between(F.lit(lo), F.lit(hi)))
              .withColumn("raised", F.col("fires") > usual))
    counts = {"event_days": F.col("event"), "raised_event_days": F.col("event") & F.col("raised"),
              "other_days": ~F.col("event"), "raised_other_days": ~F.col("event") & F.col("raised")}
    per_region = judged.groupBy("oblast_name").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    together = per_region.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    return per_region.union(together.select(F.lit(ALL_REGIONS), *counts)).select(
        "*", F.try_divide("raised_event_days", "event_days").alias("event_rate"),
        F.try_divide("raised_other_days", "other_days").alias("other_rate"))
