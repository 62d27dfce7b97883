"""Jobs over the lake itself: load history, time travel, ad hoc SQL, audits,
full rebuilds, incremental merges and exports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.functions.calendar import iso_week_start
from geomart.jobs import ingest
from geomart.operators import dedup, reports
from geomart.operators.marts import PANEL_KEY, panel_changes
from geomart.plans import gold, silver
from geomart.plans.landing import land_detections, land_incidents
from geomart.plans.refresh import Feed, refresh, stored_mart
from geomart.plans.upsert import VERSION, current_versions, merge_versions
from geomart.plans.workspace import (
    GOLD_CORROBORATION, GOLD_WEEKLY, SILVER_DETECTIONS, SILVER_EVENTS, Workspace, workspace,
)
from geomart.session import LAKE_CONF, scratch_path
from geomart.sources import lake as lk
from geomart.tables import (
    BACKFILL_REQUESTS, FIRE_KEY, FIRE_LANDED, FIRE_PAYLOADS, INCIDENT_FIELDS, INCIDENT_KEY, INCIDENT_LANDED,
    INCIDENT_PAGES,
)

log = logging.getLogger(__name__)

# The instant the as-of view is taken at (UTC).
AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)
# Query run by the ad hoc SQL job when none is given: loads per landing tag.
DEFAULT_SQL = "SELECT _source, COUNT(*) AS n_rows FROM t GROUP BY _source"
# Regions folded into their surrounding region for the dashboard exports.
ALIASES = {"Karsk": "Karsk Oblast"}
# The earlier of two builds that are compared is made of what was loaded up to this instant (UTC).
EARLIER_BUILD = dt.datetime(2025, 7, 10)
BUILT_TABLES = (SILVER_EVENTS, SILVER_DETECTIONS, GOLD_WEEKLY, GOLD_CORROBORATION)
STEPS = ("land_incidents", "land_detections", "silver", "gold")


def bronze_load_history(spark: SparkSession, inputs: str) -> DataFrame:
    """Each bronze table's loads as versions 0, 1, 2, ... with their row counts."""
    ws = workspace(spark, inputs)
    return lk.load_history({INCIDENT_LANDED: ws.table(INCIDENT_LANDED), FIRE_LANDED: ws.table(FIRE_LANDED)})


def bronze_as_of(spark: SparkSession, inputs: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The bronze incident table as it stood after the loads up to an instant (2024-01-01 UTC by default)."""
    return lk.bronze_as_of(workspace(spark, inputs).table(INCIDENT_LANDED), instant)


def adhoc_sql(spark: SparkSession, inputs: str, sql: str = DEFAULT_SQL, table: str = INCIDENT_LANDED,
              build: str | None = None, version: int | None = None) -> DataFrame:
    """Run SQL text against one input, bronze, silver or gold table bound as t (Spark SQL)."""
    return lk.adhoc_sql(spark, workspace(spark, inputs).find(table, build, version), sql)


def table_builds(spark: SparkSession, inputs: str) -> DataFrame:
    """The builds of every silver and gold table in the lake, which ad hoc SQL can read by version or name."""
    lake = workspace(spark, inputs).lake
    rows = [(*table, *version) for table in BUILT_TABLES for version in lake.versions(*table)]
    return spark.createDataFrame(rows, "layer string, table_name string, version bigint, build string, _built_at timestamp_ntz"
                                 ).withColumn("_built_at", F.col("_built_at").cast("timestamp"))


def sql_on_builds(lake: lk.Lake, sql: str) -> DataFrame:
    """Run SQL text on every build of every silver and gold table, each bound as t in turn.

    The results come under one another, each row with its table, version and
    build instant; columns that some results lack are NULL there.
    """
    parts = []
    for layer, table in BUILT_TABLES:
        for version, build, built_at in lake.versions(layer, table):
            found = lk.adhoc_sql(lake.spark, lake.read(layer, table, build=build), sql)
            parts.append(found.select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(version).cast("bigint").alias("version"),
                F.lit(built_at).cast("timestamp").alias("_built_at"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def sql_on_table_builds(spark: SparkSession, inputs: str, sql: str = "SELECT count(*) AS n FROM t",
                        earlier: dt.datetime = EARLIER_BUILD) -> DataFrame:
    """Build every silver and gold table as of an earlier instant and as of now, and run SQL text on each build."""
    lake = lk.Lake(spark, scratch_path(spark, "builds"))
    for as_of in (earlier, None):
        workspace(spark, inputs).view(lake, as_of).build_all()
    return sql_on_builds(lake, sql)


def mart_changes_between_builds(spark: SparkSession, inputs: str, earlier: dt.datetime = EARLIER_BUILD) -> DataFrame:
    """Region-days of the corroboration mart that changed between a build as of an earlier instant and one of now."""
    lake = lk.Lake(spark, scratch_path(spark, "builds"))
    for as_of in (earlier, None):
        workspace(spark, inputs).view(lake, as_of).corroboration_mart(rebuild=True)
    return panel_changes(lake.read(*GOLD_CORROBORATION, version=0), lake.read(*GOLD_CORROBORATION, version=1))


def dedup_funnel(spark: SparkSession, inputs: str) -> DataFrame:
    """Bronze rows before and after keeping one row per key, for each feed."""
    ws = workspace(spark, inputs)
    return dedup.dedup_funnel({INCIDENT_LANDED: (ws.table(INCIDENT_LANDED), INCIDENT_KEY),
                               FIRE_LANDED: (ws.table(FIRE_LANDED), FIRE_KEY)})


def revision_audit(spark: SparkSession, inputs: str) -> DataFrame:
    """Incident records delivered with more than one content, with first and last fatality counts."""
    audit = dedup.revision_audit(workspace(spark, inputs).table(INCIDENT_LANDED), "event_id_cnty",
                                 INCIDENT_FIELDS, "fatalities")
    return audit.select("event_id_cnty", "n_deliveries", "n_loads", "n_versions",
                        F.col("first_value").alias("first_fatalities"), F.col("last_value").alias("last_fatalities"))


def ingest_lag_profile(spark: SparkSession, inputs: str) -> DataFrame:
    """How late incident records arrive: keys per bucket of days between the event and its first landing."""
    lags = dedup.first_landing_lag(workspace(spark, inputs).table(INCIDENT_LANDED), "event_id_cnty", "event_date")
    return dedup.lag_buckets(lags)


def medallion_rebuild(spark: SparkSession, inputs: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """Run the named steps in order, by default all, and report the rows written to each table.

    ``land_incidents`` and ``land_detections`` land raw deliveries into the
    lake's bronze tables; ``silver`` rebuilds both silver tables from the
    input tables and what has landed; ``gold`` rebuilds both marts from the
    stored silver tables.  A failing step raises, so later steps do not run.
    All tables go to the lake that ``spark.geomart.lake`` names; without one,
    to a new lake, so that other jobs of the session see the inputs alone.
    """
    steps = STEPS if "all" in steps else steps
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown steps: {unknown}")
    ws = workspace(spark, inputs)
    if not spark.conf.get(LAKE_CONF, None):
        ws = ws.view(lk.Lake(spark, scratch_path(spark, "rebuild")))
    written: dict[tuple[str, str], int] = {}
    for step in steps:
        if step == "land_incidents":
            written["bronze", INCIDENT_LANDED] = land_incidents(ws.lake, ws.table(INCIDENT_PAGES), ws.table(INCIDENT_LANDED))
        elif step == "land_detections":
            written["bronze", FIRE_LANDED] = land_detections(
                ws.lake, ws.table(FIRE_PAYLOADS), ws.table(BACKFILL_REQUESTS), ws.table(FIRE_LANDED))
        elif step == "silver":
            written[SILVER_EVENTS] = ws.silver_events(rebuild=True).count()
            written[SILVER_DETECTIONS] = ws.silver_detections(rebuild=True).count()
        elif step == "gold":
            written[GOLD_WEEKLY] = ws.weekly_mart(rebuild=True).count()
            written[GOLD_CORROBORATION] = ws.corroboration_mart(rebuild=True).count()
    return spark.createDataFrame([(*table, n) for table, n in written.items()],
                                 "layer string, table_name string, n_rows bigint")


_WEEKLY_CSV = T.StructType([
    T.StructField("oblast_name", T.StringType()), T.StructField("iso_year", T.LongType()),
    T.StructField("iso_week", T.LongType()), T.StructField("week_start", T.DateType()),
    T.StructField("oblast_pcode", T.StringType()), T.StructField("n_events", T.LongType()),
    T.StructField("fatalities", T.LongType()),
])
_DAILY_CSV = T.StructType([
    T.StructField("oblast_name", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_events", T.LongType()), T.StructField("fatalities", T.LongType()),
    T.StructField("n_detections", T.LongType()), T.StructField("total_frp", T.DoubleType()),
    T.StructField("has_events", T.BooleanType()), T.StructField("has_detections", T.BooleanType()),
    T.StructField("corroborated", T.BooleanType()),
])


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .schema(schema).csv(path))


def export_weekly_csv(spark: SparkSession, inputs: str) -> DataFrame:
    """Fold aliased regions in the weekly mart and export one sorted CSV; return it as read back."""
    ws = workspace(spark, inputs)
    folded = reports.fold_weekly(ws.weekly_mart().drop("_built_at"), ALIASES)
    path = lk.export_csv(folded, f"{ws.lake.root}/exports/events_by_oblast_week_csv", ["oblast_name", "week_start"])
    return _read_csv(spark, path, _WEEKLY_CSV)


def export_daily_csv(spark: SparkSession, inputs: str) -> DataFrame:
    """Fold aliased regions in the daily mart and export one sorted CSV; return it as read back."""
    ws = workspace(spark, inputs)
    folded = reports.fold_daily(ws.corroboration_mart().drop("_built_at"), ALIASES)
    path = lk.export_csv(folded, f"{ws.lake.root}/exports/thermal_event_corroboration_csv", ["oblast_name", "day"])
    return _read_csv(spark, path, _DAILY_CSV)


def _merge_incidents(ws: Workspace, lake: lk.Lake, rows: DataFrame) -> str:
    """Merge bronze rows into the lake's incident versions; return where those are."""
    path, index = lake.path("silver", "event_versions"), ws.region_index()
    merge_versions(path, rows, INCIDENT_KEY, lambda d: silver.located_events(d, index, VERSION))
    return path


def _merge_fires(ws: Workspace, lake: lk.Lake, rows: DataFrame) -> str:
    """Merge bronze rows into the lake's detection versions; return where those are.

    They keep ``acq_time`` beside the silver columns, since the detection key
    needs it and the UTC instant does not preserve it.
    """
    path, index = lake.path("silver", "detection_versions"), ws.region_index()
    merge_versions(path, rows, FIRE_KEY, lambda d: silver.located_detections(d, index, "acq_time", VERSION))
    return path


def upsert_silver_incidents(spark: SparkSession, inputs: str) -> DataFrame:
    """Build silver incidents, land new pulls to bronze, merge them in; return the merged table."""
    ws = workspace(spark, inputs)
    lake = lk.Lake(spark, scratch_path(spark, "upsert"))
    _merge_incidents(ws, lake, ws.table(INCIDENT_LANDED))
    path = _merge_incidents(ws, lake, ingest.land_incident_pages(spark, inputs, lake=lake))
    return current_versions(spark, path, INCIDENT_KEY).drop(VERSION)


def upsert_silver_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Build silver detections, land new payloads to bronze, merge them in; return the merged table."""
    ws = workspace(spark, inputs)
    lake = lk.Lake(spark, scratch_path(spark, "upsert"))
    _merge_fires(ws, lake, ws.table(FIRE_LANDED))
    path = _merge_fires(ws, lake, ingest.land_fire_payloads(spark, inputs, lake=lake))
    return current_versions(spark, path, FIRE_KEY).drop(VERSION, "acq_time")


def refresh_marts(lake: lk.Lake, events: str, fires: str) -> dict[str, int]:
    """Bring both gold marts up to date with the silver versions at the two paths; return the rows written to each."""
    day = {"oblast_name": F.col("oblast_name"), "day": F.col("event_date")}
    seen = {"oblast_name": F.col("oblast_name"), "day": F.to_date("acq_datetime")}
    week = {"oblast_name": F.col("oblast_name"), "oblast_pcode": F.col("oblast_pcode"),
            "week_start": iso_week_start("event_date")}
    return {
        GOLD_CORROBORATION[1]: refresh(
            lake, GOLD_CORROBORATION[1],
            {"events": Feed(events, INCIDENT_KEY, day), "detections": Feed(fires, FIRE_KEY, seen)},
            gold.thermal_event_corroboration),
        GOLD_WEEKLY[1]: refresh(lake, GOLD_WEEKLY[1], {"events": Feed(events, INCIDENT_KEY, week)},
                                gold.events_by_region_week),
    }


def refresh_gold_marts(spark: SparkSession, inputs: str, lake: lk.Lake | None = None) -> DataFrame:
    """Build the gold marts, land new pulls and payloads, and recompute only the region-days and region-weeks that
    they affect; return the refreshed corroboration mart.
    """
    ws = workspace(spark, inputs)
    lake = lake or lk.Lake(spark, scratch_path(spark, "refresh"))
    refresh_marts(lake, _merge_incidents(ws, lake, ws.table(INCIDENT_LANDED)),
                  _merge_fires(ws, lake, ws.table(FIRE_LANDED)))
    written = refresh_marts(lake, _merge_incidents(ws, lake, ingest.land_incident_pages(spark, inputs, lake=lake)),
                            _merge_fires(ws, lake, ingest.land_fire_payloads(spark, inputs, lake=lake)))
    log.info("refreshed gold marts, rows written: %s", written)
    return stored_mart(lake, GOLD_CORROBORATION[1], PANEL_KEY)
