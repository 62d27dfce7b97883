"""Landing raw deliveries in a lake's bronze tables, each exactly once.

A lake logs, beside its bronze tables, which delivery (a page or a payload)
belongs to which load; a load is named by its instant.  The log is written
before the rows.  After a failure the same deliveries therefore get the same
instant again, and a load whose rows are already in bronze is skipped.  A
delivery that turns up after the rest of its batch has landed becomes a load of
its own, so none is lost.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.sources import pages as pg
from geomart.sources import payloads as pl
from geomart.sources.lake import Lake, new_run_id, path_exists
from geomart.tables import FIRE_LANDED, INCIDENT_LANDED

log = logging.getLogger(__name__)

# Feed configuration: countries kept, first event date kept, landing tags.
COUNTRIES = ["Valdoria"]
FEED_START = "2022-02-24"
INCIDENT_TAG = "incidents"
FIRE_TAG = "thermal"
# Area of interest: west, south, east, north (degrees, bounds included).
AREA = (14.0, 41.0, 32.5, 49.5)

LOG_SCHEMA = "delivery_id bigint, batch_id bigint, _ingested_at timestamp"


def open_loads(lake: Lake, table: str, deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """The deliveries whose rows bronze lacks, with the ``_ingested_at`` of their load.

    ``deliveries`` has ``delivery_id``, ``batch_id`` (deliveries that land
    together) and ``fetched_at``.  A new load is later than every load in
    ``existing``, in the lake's own bronze table and in its log.
    """
    spark, path = lake.spark, f"{lake.root}/landings/{table}"

    def logged() -> DataFrame:
        if path_exists(spark, path):
            return spark.read.schema(LOG_SCHEMA).parquet(path)
        return spark.createDataFrame([], LOG_SCHEMA)

    def same_delivery(a: DataFrame, b: DataFrame):
        return a["delivery_id"].eqNullSafe(b["delivery_id"]) & (a["batch_id"] == b["batch_id"])

    known = logged()
    loads = existing.select("_ingested_at").union(known.select("_ingested_at"))
    landed = None
    if lake.exists("bronze", table):
        landed = lake.read("bronze", table).select("_ingested_at")
        loads = loads.union(landed)
    new = deliveries.select("delivery_id", "batch_id", "fetched_at")
    new = new.join(known, same_delivery(new, known), "left_anti")
    instants = pg.pull_instants(new, loads.agg(F.max("_ingested_at").alias("latest")), "batch_id")
    (new.join(F.broadcast(instants), "batch_id").select("delivery_id", "batch_id", "_ingested_at").distinct()
     .write.mode("append").parquet(path))
    pending = logged()
    if landed is not None:
        pending = pending.join(landed.distinct(), "_ingested_at", "left_anti")
    return (deliveries.join(pending, same_delivery(deliveries, pending))
            .select(*[deliveries[c] for c in deliveries.columns], pending["_ingested_at"]))


def judged_pulls(lake: Lake, pages: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that bronze lacks, with the instant of their load, and the schema check of their pulls.

    Every pull has an instant in the order of fetching, whether it is
    accepted or not, so a pull that is mended later still takes its place
    between the others.  The verdicts go to the lake's audit folder.
    """
    deliveries = pages.where("pull_id IS NOT NULL").withColumns(
        {"delivery_id": F.col("page_id"), "batch_id": F.col("pull_id")})
    waiting = open_loads(lake, INCIDENT_LANDED, deliveries, existing)
    audit = f"{lake.root}/audit/incident_pull_check/{new_run_id()}"
    pg.pull_schema_check(waiting).write.mode("errorifexists").parquet(audit)
    return waiting, lake.spark.read.parquet(audit)


def land_incidents(lake: Lake, pages: DataFrame, existing: DataFrame) -> int:
    """Land the accepted pulls among ``pages``; return the rows written.

    A pull whose records have other fields than the feed's, or values that
    are not text, lands nothing; ``mend_incidents`` can land it.
    """
    waiting, check = judged_pulls(lake, pages, existing)
    rejected = check.where("NOT accepted").count()
    if rejected:
        log.warning("rejected %d incident pulls with a mismatched schema", rejected)
    accepted = waiting.join(F.broadcast(check.where("accepted").select("pull_id")), "pull_id")
    rows = pg.bronze_records(accepted, COUNTRIES, FEED_START, INCIDENT_TAG)
    return lake.append_bronze(rows, INCIDENT_LANDED, stored_schema=existing.schema)


def with_other_fields(existing: DataFrame) -> T.StructType:
    """The incident table's schema with the column that only mended rows fill, before the lineage columns."""
    at = existing.columns.index("_source")
    return T.StructType([*existing.schema[:at], T.StructField(pg.OTHER_FIELDS, T.StringType()), *existing.schema[at:]])


def mend_incidents(lake: Lake, pages: DataFrame, existing: DataFrame) -> int:
    """Land the pulls that the schema check rejects, made to fit the bronze table; return the rows written.

    Accepted pulls are left to ``land_incidents``.  A mended pull may land
    after later ones, with an earlier instant: a table that is kept up to date
    by load instants must then be rebuilt.
    """
    waiting, check = judged_pulls(lake, pages, existing)
    rejected = waiting.join(F.broadcast(check.where("NOT accepted").select("pull_id")), "pull_id")
    rows = pg.mended_records(rejected, COUNTRIES, FEED_START, INCIDENT_TAG)
    return lake.append_bronze(rows, INCIDENT_LANDED, stored_schema=with_other_fields(existing))


def mended_rows(lake: Lake, pages: DataFrame, existing: DataFrame) -> DataFrame:
    """What the lake's bronze table holds of the pulls that the schema check rejects."""
    schema = with_other_fields(existing)
    if not lake.exists("bronze", INCIDENT_LANDED):
        return lake.spark.createDataFrame([], schema)
    rejected = pg.pull_schema_check(pages).where("NOT accepted").select(F.col("pull_id").alias("batch_id"))
    loads = (lake.spark.read.schema(LOG_SCHEMA).parquet(f"{lake.root}/landings/{INCIDENT_LANDED}")
             .join(rejected, "batch_id").select("_ingested_at").distinct())
    rows = lake.spark.read.format(lake.fmt).schema(schema).load(lake.path("bronze", INCIDENT_LANDED))
    return rows.join(loads, "_ingested_at", "left_semi").select(*schema.names)


def land_detections(lake: Lake, payloads: DataFrame, requests: DataFrame, existing: DataFrame) -> int:
    """Land ``payloads`` as one load; return the rows written."""
    notices = payloads.where(pl.is_notice()).count()
    if notices:
        log.info("skipped %d no-data notices", notices)
    deliveries = payloads.withColumns({"delivery_id": F.col("payload_id"), "batch_id": F.lit(0).cast("bigint")})
    waiting = open_loads(lake, FIRE_LANDED, deliveries, existing)
    rows = pl.bronze_lines(waiting, requests, AREA, FIRE_TAG)
    return lake.append_bronze(rows, FIRE_LANDED, stored_schema=existing.schema)


def landed_rows(lake: Lake, table: str, existing: DataFrame) -> DataFrame:
    """What the lake has landed in a bronze table, with the columns of ``existing``."""
    if lake.exists("bronze", table):
        return lake.read("bronze", table).select(*existing.columns)
    return existing.limit(0)
