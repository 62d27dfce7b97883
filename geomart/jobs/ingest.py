"""Jobs that read raw feed deliveries and land them in bronze."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from geomart.functions.parsing import strict_date
from geomart.operators.coverage import coverage_gaps
from geomart.plans.landing import (
    AREA, COUNTRIES, FEED_START, land_detections, land_incidents, landed_rows, mend_incidents, mended_rows,
)
from geomart.plans.workspace import workspace
from geomart.session import scratch_path
from geomart.sources import pages as pg
from geomart.sources import payloads as pl
from geomart.sources.lake import Lake
from geomart.tables import BACKFILL_REQUESTS, FIRE_LANDED, FIRE_PAYLOADS, INCIDENT_LANDED, INCIDENT_PAGES

log = logging.getLogger(__name__)


def flatten_incident_pages(spark: SparkSession, inputs: str) -> DataFrame:
    """Every record of every page's data array as one row of text fields, repeats kept."""
    return pg.flatten_pages(workspace(spark, inputs).table(INCIDENT_PAGES))


def filter_incident_feed(spark: SparkSession, inputs: str) -> DataFrame:
    """Page records of the configured countries dated on or after the feed's start."""
    recs = pg.flatten_pages(workspace(spark, inputs).table(INCIDENT_PAGES), keep=("page_id",))
    kept = pg.filter_feed(recs, COUNTRIES, FEED_START)
    return kept.select("page_id", "event_id_cnty", "country", strict_date("event_date").alias("event_date"))


def check_page_schema(spark: SparkSession, inputs: str) -> DataFrame:
    """Per pull: record count, extra, missing and non-text fields, and whether it may be landed."""
    return pg.pull_schema_check(workspace(spark, inputs).table(INCIDENT_PAGES))


def land_incident_pages(spark: SparkSession, inputs: str, lake: Lake | None = None) -> DataFrame:
    """Land every accepted pull that the lake lacks in its bronze incident table; return the landed rows."""
    ws = workspace(spark, inputs)
    lake = lake or Lake(spark, scratch_path(spark, "landing"))
    existing = ws.table(INCIDENT_LANDED)
    land_incidents(lake, ws.table(INCIDENT_PAGES), existing)
    return landed_rows(lake, INCIDENT_LANDED, existing)


def mend_rejected_pulls(spark: SparkSession, inputs: str, lake: Lake | None = None) -> DataFrame:
    """Land the pulls that the schema check rejects, with values as text and fields without a column kept in
    other_fields; return the mended rows.
    """
    ws = workspace(spark, inputs)
    lake = lake or Lake(spark, scratch_path(spark, "mending"))
    pages, existing = ws.table(INCIDENT_PAGES), ws.table(INCIDENT_LANDED)
    mend_incidents(lake, pages, existing)
    return mended_rows(lake, pages, existing)


def tile_backfill_requests(spark: SparkSession, inputs: str) -> DataFrame:
    """Each backfill request's chunks of at most chunk_days days; requests with a non-positive chunk size
    are logged as rejected.
    """
    tiles, rejected = pl.tile_requests(workspace(spark, inputs).table(BACKFILL_REQUESTS))
    bad = rejected.count()
    if bad:
        log.warning("rejected %d backfill requests with a non-positive chunk size", bad)
    return tiles


def fire_coverage_gaps(spark: SparkSession, inputs: str) -> DataFrame:
    """Runs of days for which a sensor was asked but delivered nothing, so that they can be requested again."""
    ws = workspace(spark, inputs)
    tiles, _ = pl.tile_requests(ws.table(BACKFILL_REQUESTS))
    return coverage_gaps(tiles, ws.table(FIRE_PAYLOADS), ws.table(FIRE_LANDED))


def parse_fire_payloads(spark: SparkSession, inputs: str) -> DataFrame:
    """Every data line of every non-notice payload, typed, matched to its own header."""
    return pl.parse_payloads(workspace(spark, inputs).table(FIRE_PAYLOADS))


def fires_in_bbox(spark: SparkSession, inputs: str) -> DataFrame:
    """Per payload: data lines, and lines inside the area and the chunk's days."""
    ws = workspace(spark, inputs)
    tiles, _ = pl.tile_requests(ws.table(BACKFILL_REQUESTS))
    return pl.payload_counts(ws.table(FIRE_PAYLOADS), tiles, AREA)


def land_fire_payloads(spark: SparkSession, inputs: str, lake: Lake | None = None) -> DataFrame:
    """Land the payloads that the lake lacks in its bronze detection table as one load; return the landed rows."""
    ws = workspace(spark, inputs)
    lake = lake or Lake(spark, scratch_path(spark, "landing"))
    existing = ws.table(FIRE_LANDED)
    land_detections(lake, ws.table(FIRE_PAYLOADS), ws.table(BACKFILL_REQUESTS), existing)
    return landed_rows(lake, FIRE_LANDED, existing)
