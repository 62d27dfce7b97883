"""Silver builds: bronze to conformed, located tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geomart.operators.conform import conform_fires, conform_incidents
from geomart.operators.dedup import dedup_latest
from geomart.operators.spatial import RegionIndex, attach_regions
from geomart.tables import FIRE_KEY, INCIDENT_KEY


def located_events(latest: DataFrame, index: RegionIndex, *carried: str) -> DataFrame:
    """Typed incidents with the region holding their point, and any bronze columns to carry along.

    The feed's own region label is kept as ``admin1`` but never decides the region.
    """
    return attach_regions(conform_incidents(latest, *carried), index, "longitude", "latitude")


def located_detections(latest: DataFrame, index: RegionIndex, *carried: str) -> DataFrame:
    """Detections with a UTC instant, clean measures and region, and any bronze columns to carry along."""
    return attach_regions(conform_fires(latest, *carried), index, "longitude", "latitude")


def silver_events(bronze_incidents: DataFrame, index: RegionIndex) -> DataFrame:
    """The latest version of every incident, typed and located.

    Rows of one record in one load are copies, so the winner needs no other
    column to break ties and only the columns that silver keeps are read.
    Dedup runs before the spatial join, so only surviving rows are located.
    """
    return located_events(dedup_latest(bronze_incidents, INCIDENT_KEY, tie_break=False), index)


def silver_detections(bronze_fires: DataFrame, index: RegionIndex) -> DataFrame:
    """The latest version of every detection, typed and located."""
    return located_detections(dedup_latest(bronze_fires, FIRE_KEY), index)
