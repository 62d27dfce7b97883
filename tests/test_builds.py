"""Stored builds keep their numbers, and a refreshed mart equals one built anew."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from geomart.jobs import lakehouse
from geomart.operators.marts import PANEL_KEY, panel_changes
from geomart.plans import gold
from geomart.plans.refresh import stored_mart
from geomart.plans.workspace import GOLD_CORROBORATION, GOLD_WEEKLY, Workspace
from geomart.sources.lake import Lake


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_build_from_the_merged_tables(spark, data_root, tmp_dir, scale):
    folder = os.path.join(data_root, scale)
    lake = Lake(spark, os.path.join(tmp_dir, "lake"))
    found = lakehouse.refresh_gold_marts(spark, folder, lake=lake)
    events = lakehouse.upsert_silver_incidents(spark, folder).checkpoint()
    whole = gold.thermal_event_corroboration(events, lakehouse.upsert_silver_fires(spark, folder))
    assert found.columns == whole.columns and rows(found) == rows(whole)
    weekly = gold.events_by_region_week(events)
    key = ["oblast_name", "oblast_pcode", "week_start"]
    assert rows(stored_mart(lake, GOLD_WEEKLY[1], key)) == rows(weekly)
    versions = spark.read.parquet(lake.path("gold", f"{GOLD_CORROBORATION[1]}_versions"))
    stored = versions.count()
    untouched = found.count() - versions.groupBy(*PANEL_KEY).count().where("count > 1").count()
    assert untouched > 0
    again = lakehouse.refresh_gold_marts(spark, folder, lake=lake)
    assert rows(again) == rows(whole)
    assert spark.read.parquet(lake.path("gold", f"{GOLD_CORROBORATION[1]}_versions")).count() == stored


def test_sql_on_versions_that_a_later_session_finds(spark, data_root, tmp_dir):
    folder, root = os.path.join(data_root, "sf0.001"), os.path.join(tmp_dir, "lake")
    ws = Workspace(spark, folder, lake_root=root)
    instant = dt.datetime(2025, 7, 10)
    ws.view(ws.lake, instant).build_all()
    ws.build_all()
    later = Workspace(spark, folder, lake_root=root)
    found = lakehouse.sql_on_builds(later.lake, "SELECT count(*) AS n, 1 AS one FROM t")
    by_table = {}
    for r in found.orderBy("version").collect():
        by_table.setdefault((r.layer, r.table_name), []).append((r.version, r._built_at, r.n))
    assert len(by_table) == 4
    for (layer, table), versions in by_table.items():
        assert [v[0] for v in versions] == [0, 1] and versions[0][1] < versions[1][1]
        assert later.find(f"{layer}/{table}").count() == versions[1][2]
        assert later.find(f"{layer}/{table}", version=0).count() == versions[0][2]
    bronze = later.table("incident_landed")
    first = bronze.agg(F.min("_ingested_at")).first()[0]
    assert later.find("bronze/incident_landed", version=0).count() == bronze.where(F.col("_ingested_at") == first).count()
    with pytest.raises(ValueError):
        later.lake.read(*GOLD_WEEKLY, version=2)


def test_panel_changes(spark):
    schema = ("oblast_name string, day date, n_events long, fatalities long, n_detections long, total_frp double, "
              "has_events boolean, has_detections boolean, corroborated boolean")
    day = dt.date(2025, 6, 1)

    def panel(*rows):
        return spark.createDataFrame([(name, day, *m, m[0] > 0, m[2] > 0, m[0] > 0 < m[2]) for name, m in rows], schema)

    before = panel(("same", (1, 2, 3, 0.3)), ("more", (1, 0, 0, 0.0)), ("gone", (2, 1, 0, 0.0)), ("warmer", (0, 0, 1, 1.0)))
    after = panel(("same", (1, 2, 3, 0.1 + 0.2)), ("more", (2, 0, 1, 5.0)), ("new", (0, 0, 4, 2.0)), ("warmer", (0, 0, 1, 1.1)))
    changes = {r.oblast_name: (r.change, r.n_events_before, r.n_events_after, r.total_frp_after, r.corroborated_after)
               for r in panel_changes(before, after).collect()}
    assert changes == {"more": ("revised", 1, 2, 5.0, True), "gone": ("removed", 2, 0, 0.0, False),
                       "new": ("added", 0, 0, 2.0, False), "warmer": ("revised", 0, 0, 1.1, False)}
    assert panel_changes(after, after).count() == 0
