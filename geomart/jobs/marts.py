"""Jobs that build and read the conformed tables and the regional marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.calendar import day_of_week_iso, iso_week, iso_week_start, iso_year
from geomart.functions.parsing import decimal_or_null, strict_date
from geomart.operators import marts
from geomart.operators.dedup import dedup_latest
from geomart.operators.spatial import locate_positions
from geomart.plans.gold import CORROBORATION_DAYS, CORROBORATION_START
from geomart.plans.workspace import workspace
from geomart.sources.boundaries import read_regions, summarize_regions
from geomart.tables import BOUNDARY_FEATURES, FIRE_KEY, FIRE_LANDED, INCIDENT_KEY, INCIDENT_LANDED

log = logging.getLogger(__name__)


def _report_coverage(name: str, stored: DataFrame) -> None:
    r = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("oblast_name").isNull()).alias("u")).first()
    log.info("silver %s: %d rows, %d outside every region", name, r["n"], r["u"])


def silver_incidents(spark: SparkSession, inputs: str) -> DataFrame:
    """Rebuild and store the conformed incident table; return it as stored."""
    stored = workspace(spark, inputs).silver_events(rebuild=True)
    _report_coverage("events", stored)
    return stored


def silver_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Rebuild and store the conformed detection table; return it as stored."""
    stored = workspace(spark, inputs).silver_detections(rebuild=True)
    _report_coverage("detections", stored)
    return stored


def dedup_latest_incidents(spark: SparkSession, inputs: str) -> DataFrame:
    """Latest landed version of every incident record, kept whole.

    Rows of one record in one load are copies, so the load alone orders them.
    """
    return dedup_latest(workspace(spark, inputs).table(INCIDENT_LANDED), INCIDENT_KEY, tie_break=False)


def dedup_latest_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Latest landed version of every detection key, kept whole."""
    return dedup_latest(workspace(spark, inputs).table(FIRE_LANDED), FIRE_KEY)


def read_boundaries(spark: SparkSession, inputs: str) -> DataFrame:
    """Geometry summary of every region feature."""
    ws = workspace(spark, inputs)
    return summarize_regions(read_regions(ws.table(BOUNDARY_FEATURES)))


def locate_incidents(spark: SparkSession, inputs: str) -> DataFrame:
    """Region of every distinct readable incident position."""
    ws = workspace(spark, inputs)
    bronze = ws.table(INCIDENT_LANDED).select(
        decimal_or_null("longitude").alias("longitude"), decimal_or_null("latitude").alias("latitude"))
    return locate_positions(bronze, ws.region_index(), "longitude", "latitude")


def locate_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Region of every distinct detection position."""
    ws = workspace(spark, inputs)
    return locate_positions(ws.table(FIRE_LANDED), ws.region_index(), "longitude", "latitude")


def daily_incident_counts(spark: SparkSession, inputs: str) -> DataFrame:
    """Located incidents and fatalities per region and day inside the corroboration window."""
    ws = workspace(spark, inputs)
    return marts.daily_incidents(ws.silver_events(), CORROBORATION_START, CORROBORATION_DAYS)


def daily_fire_counts(spark: SparkSession, inputs: str) -> DataFrame:
    """Located detections and summed radiative power per region and UTC day, with no window."""
    ws = workspace(spark, inputs)
    return marts.daily_detections(ws.silver_detections())


def corroboration_mart(spark: SparkSession, inputs: str) -> DataFrame:
    """Rebuild and store the region-day corroboration panel; return it as stored.

    Logs the headline: event-days, corroborated days and their rate.
    """
    stored = workspace(spark, inputs).corroboration_mart(rebuild=True)
    r = marts.corroboration_rate(stored).first()
    log.info("corroboration: %d event-days, %d corroborated, rate %s", r["event_days"], r["corroborated_days"],
             r["rate"])
    return stored


def corroboration_rate(spark: SparkSession, inputs: str) -> DataFrame:
    """Headline: event-days, event-days with a detection, and their ratio."""
    return marts.corroboration_rate(workspace(spark, inputs).corroboration_mart())


# Window lengths compared by the sensitivity report, in days from the corroboration start.
WINDOW_LENGTHS = [7, 14, 30, 45]


def corroboration_window_sensitivity(spark: SparkSession, inputs: str) -> DataFrame:
    """Headline rate for windows of 7, 14, 30 and 45 days from the corroboration start.

    Shows how much the rate depends on the chosen span: event-days past the
    end of the detection coverage have nothing to be corroborated by.
    """
    ws = workspace(spark, inputs)
    return marts.rate_by_window_length(ws.silver_events(), ws.silver_detections(), CORROBORATION_START,
                                       WINDOW_LENGTHS)


def weekly_region_mart(spark: SparkSession, inputs: str) -> DataFrame:
    """Rebuild and store the weekly regional mart from the stored silver table."""
    ws = workspace(spark, inputs)
    return ws.weekly_mart(rebuild=True)


def weekly_corroboration(spark: SparkSession, inputs: str) -> DataFrame:
    """Incidents beside detections per region and ISO week over all dates, with a corroborated flag."""
    ws = workspace(spark, inputs)
    return marts.weekly_corroboration(ws.silver_events(), ws.silver_detections())


def iso_week_calendar(spark: SparkSession, inputs: str) -> DataFrame:
    """ISO calendar fields of every distinct readable incident date."""
    days = (workspace(spark, inputs).table(INCIDENT_LANDED)
            .select(strict_date("event_date").alias("day")).where(F.col("day").isNotNull()).distinct())
    return days.select("day", iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week"),
                       iso_week_start("day").alias("week_start"), day_of_week_iso("day").alias("day_of_week"))
