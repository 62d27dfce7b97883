"""Merging newly landed rows equals rebuilding silver over all of bronze."""

import os

from geomart.jobs import lakehouse
from geomart.plans import landing, silver
from geomart.plans.upsert import VERSION, current_versions, merge_versions
from geomart.plans.workspace import workspace
from geomart.sources import pages as pg
from geomart.sources import payloads as pl
from geomart.tables import BACKFILL_REQUESTS, FIRE_LANDED, FIRE_PAYLOADS, INCIDENT_LANDED, INCIDENT_PAGES


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_incident_upsert_equals_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ws = workspace(spark, folder)
    bronze = ws.table(INCIDENT_LANDED)
    landed, _ = pg.land_pages(ws.table(INCIDENT_PAGES), bronze, landing.COUNTRIES, landing.FEED_START, landing.INCIDENT_TAG)
    rebuilt = silver.silver_events(bronze.unionByName(landed), ws.region_index())
    merged = lakehouse.upsert_silver_incidents(spark, folder)
    assert merged.columns == rebuilt.columns
    assert rows(merged) == rows(rebuilt)


def test_fire_upsert_equals_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ws = workspace(spark, folder)
    bronze = ws.table(FIRE_LANDED)
    landed = pl.land_payloads(ws.table(FIRE_PAYLOADS), ws.table(BACKFILL_REQUESTS), bronze, landing.AREA, landing.FIRE_TAG)
    rebuilt = silver.silver_detections(bronze.unionByName(landed.select(*bronze.columns)), ws.region_index())
    merged = lakehouse.upsert_silver_fires(spark, folder)
    assert merged.columns == rebuilt.columns
    assert rows(merged) == rows(rebuilt)


def test_only_newer_versions_are_written(spark, tmp_dir):
    path = os.path.join(tmp_dir, "versions")

    def load(day, *keys):
        values = [(k, f"{k}{day}", f"2025-07-{day:02d}") for k in keys]
        return spark.createDataFrame(values, "k string, v string, t string").selectExpr("k", "v", f"timestamp(t) AS {VERSION}")

    first, second = load(1, "a", "b", None), load(2, "b", "c")
    for rows_of_load in (first, second, first, second):
        merge_versions(path, rows_of_load, ["k"], lambda d: d)
    assert spark.read.parquet(path).count() == 5
    assert rows(current_versions(spark, path, ["k"]).select("v")) == [("None1",), ("a1",), ("b2",), ("c2",)]
