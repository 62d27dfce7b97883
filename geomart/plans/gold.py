"""Gold builds: the weekly regional mart and the daily corroboration panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from geomart.operators.marts import corroboration_panel, daily_detections, daily_incidents, weekly_rollup

# The corroboration window: the span the detection backfill covers.
CORROBORATION_START = "2025-06-01"
CORROBORATION_DAYS = 30


def events_by_region_week(silver_events: DataFrame) -> DataFrame:
    return weekly_rollup(silver_events)


def thermal_event_corroboration(silver_events: DataFrame, silver_fires: DataFrame,
                                start: str | dt.date = CORROBORATION_START,
                                days: int = CORROBORATION_DAYS,
                                clip_detections: bool = False) -> DataFrame:
    """Region-day panel of incidents beside detections.

    Only incidents are held to the window by default; detections outside it
    become detection-only rows.  ``clip_detections`` holds both sides to it.
    """
    ev = daily_incidents(silver_events, start, days)
    fi = daily_detections(silver_fires, start=start if clip_detections else None,
                          days=days if clip_detections else None)
    return corroboration_panel(ev, fi)
