"""Jobs that compare incidents and detections place by place, and regions by their size and neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators import places, regions
from geomart.operators.marts import window_bounds
from geomart.plans.gold import CORROBORATION_DAYS, CORROBORATION_START
from geomart.plans.workspace import Workspace, workspace
from geomart.session import scratch_path
from geomart.sources.boundaries import read_regions
from geomart.sources.lake import Lake
from geomart.tables import BOUNDARY_FEATURES

# An incident and a detection this close may be one event.
MATCH_KM = 10.0
# Days after an incident on which fires near it are looked for.
FIRE_LAGS = range(-3, 4)
# Detections this close belong to one fire.
FIRE_KM = 1.0


def match_incidents_to_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Each incident of the corroboration window with the number of detections within 10 km on its day, and the
    distance of the nearest.
    """
    ws = workspace(spark, inputs)
    return places.match_incidents(ws.silver_events(), ws.silver_detections(), CORROBORATION_START,
                                  CORROBORATION_DAYS, MATCH_KM)


def fires_near_incidents_by_lag(spark: SparkSession, inputs: str) -> DataFrame:
    """Per event type, the share of incidents with fires within 10 km, from three days before to three days after."""
    ws = workspace(spark, inputs)
    return places.fires_by_lag(ws.silver_events(), ws.silver_detections(), CORROBORATION_START, CORROBORATION_DAYS,
                               MATCH_KM, FIRE_LAGS)


def repair_incident_positions(spark: SparkSession, inputs: str, lake: Lake | None = None) -> DataFrame:
    """Find positions for incidents that lack one, and build both gold marts with them in a lake of their own.

    Returns the repairs: one row per incident without a position in the silver table.
    """
    repaired = workspace(spark, inputs).view(lake or Lake(spark, scratch_path(spark, "repaired")), repaired=True)
    repaired.weekly_mart(rebuild=True)
    repaired.corroboration_mart(rebuild=True)
    return repaired.position_repairs()


def group_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Distinct fires: detections of a day joined by steps of at most 1 km, whatever their sensor."""
    return places.distinct_fires(workspace(spark, inputs).silver_detections(), FIRE_KM)


def _regions(ws: Workspace) -> DataFrame:
    return read_regions(ws.table(BOUNDARY_FEATURES))


def region_density(spark: SparkSession, inputs: str) -> DataFrame:
    """Each region's area on the globe, and its incidents and detections per 1,000 square kilometres."""
    ws = workspace(spark, inputs)
    return regions.region_density(_regions(ws), ws.corroboration_mart())


def spatial_lag_correlation(spark: SparkSession, inputs: str) -> DataFrame:
    """Whether incidents go with detections in their own region more than with those in the regions next door."""
    ws = workspace(spark, inputs)
    return regions.spatial_lag_correlation(_regions(ws), ws.corroboration_mart())


def corroboration_vs_chance(spark: SparkSession, inputs: str) -> DataFrame:
    """Each region's corroborated days beside the number that chance alone would give, and how likely that is."""
    lo, hi = window_bounds(CORROBORATION_START, CORROBORATION_DAYS)
    panel = workspace(spark, inputs).corroboration_mart().where(F.col("day").between(F.lit(lo), F.lit(hi)))
    return regions.corroboration_vs_chance(panel, CORROBORATION_DAYS)


def region_week_heatmap(spark: SparkSession, inputs: str) -> DataFrame:
    """Weekly incidents per region and ISO year as a grid, one column per ISO week."""
    return regions.region_week_heatmap(workspace(spark, inputs).weekly_mart())
