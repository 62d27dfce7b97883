"""Rejected pulls and unreadable positions are mended, and what is built on them uses the result."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from geomart.operators.dedup import dedup_latest
from geomart.operators.repair import position_repairs
from geomart.plans.landing import land_incidents, mend_incidents, mended_rows
from geomart.plans.workspace import Workspace
from geomart.sources.lake import Lake
from geomart.tables import INCIDENT_FIELDS, INCIDENT_KEY, INCIDENT_LANDED

PAGES = "page_id bigint, pull_id bigint, fetched_at timestamp, http_status int, body string"
LOADED = dt.datetime(2025, 7, 12)


def record(key, **values):
    """A made-up incident record for the tests."""
    return {**dict.fromkeys(INCIDENT_FIELDS, ""), "event_id_cnty": key, "country": "Valdoria",
            "event_date": "2025-06-03", **values}


def page(number, pull, *records):
    return number, pull, dt.datetime(2025, 7, 20) + dt.timedelta(days=number), 200, json.dumps({"data": records})


@pytest.fixture
def existing(spark):
    schema = ", ".join(f"`{f}` string" for f in INCIDENT_FIELDS) + ", _source string, _ingested_at timestamp, ingest_date date"
    return spark.createDataFrame([tuple(record("OLD").values()) + ("incidents", LOADED, LOADED.date())], schema)


@pytest.mark.parametrize("mend_first", [False, True])
def test_mended_pulls_take_their_place_in_the_order_of_fetching(spark, existing, tmp_dir, mend_first):
    rows = [
        page(1, 1, record("A", notes="first"), record("B", notes="first")),
        page(2, 2, record("A", notes="second", fatalities=3.0, _source="x", extra=[1, None]),
             record("B", notes="second"), record("B", notes="second"), record("C", country="Ostmark"),
             {"event_id_cnty": "D", "country": "Valdoria", "event_date": "2025-06-03", "odd": None}),
        page(3, 3, record("A", notes="third")),
        page(4, 4),
    ]
    pages, lake = spark.createDataFrame(rows, PAGES), Lake(spark, tmp_dir)
    steps = [land_incidents, mend_incidents]
    written = {step: step(lake, pages, existing) for step in (reversed(steps) if mend_first else steps)}
    assert written == {land_incidents: 3, mend_incidents: 4}
    assert [step(lake, pages, existing) for step in steps] == [0, 0]

    mended = mended_rows(lake, pages, existing).collect()
    assert sorted(r["event_id_cnty"] for r in mended) == ["A", "B", "B", "D"]
    a, d = (next(r for r in mended if r["event_id_cnty"] == key) for key in "AD")
    assert a["fatalities"] == "3" and json.loads(a["other_fields"]) == {"_source": "x", "extra": [1, None]}
    assert a["_source"] == "incidents" and d["notes"] is None and json.loads(d["other_fields"]) == {"odd": None}
    assert {r["other_fields"] for r in mended if r["event_id_cnty"] == "B"} == {None}
    assert len({r["_ingested_at"] for r in mended}) == 1 and a["_ingested_at"] > LOADED

    bronze = existing.unionByName(lake.read("bronze", INCIDENT_LANDED).select(*existing.columns))
    latest = {r["event_id_cnty"]: r["notes"] for r in dedup_latest(bronze, INCIDENT_KEY, tie_break=False).collect()}
    assert latest == {"OLD": "", "A": "third", "B": "second", "D": None}


def test_gold_marts_can_use_repaired_positions(spark, data_root, tmp_dir):
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"), lake_root=os.path.join(tmp_dir, "plain"))
    repaired = ws.view(Lake(spark, os.path.join(tmp_dir, "repaired")), repaired=True)
    found = repaired.position_repairs().where("oblast_name IS NOT NULL")
    before, after = ws.silver_events(), repaired.silver_events()
    changed = after.drop("_built_at").exceptAll(before.drop("_built_at"))
    assert changed.count() == repaired.position_repairs().where("position_from != 'none'").count() > 0
    week = found.where("event_date IS NOT NULL").count()
    total = F.sum("n_events")
    assert repaired.weekly_mart().agg(total).first()[0] == ws.weekly_mart().agg(total).first()[0] + week


def test_positions_come_from_deliveries_then_towns(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"), lake_root="unused")
    day = dt.datetime(2025, 7, 1)
    rows = [
        ("own", day, "T", "R", "45,5", "20.5"), ("own", day + dt.timedelta(1), "T", "R", "n/a", "20.5"),
        ("comma", day, "T", "R", "44.0", "21,0"),
        ("near1", day, "T", "R", "46.0", "22.0"), ("near2", day, "T", "R", "45.0", "23.0"),
        ("moved", day, "T", "R", "45.0", "23.0"), ("moved", day + dt.timedelta(1), "U", "R", "45.0", "23.0"),
        ("lost", day, "T", "R", None, ""), ("case", day, "t", "R", None, None),
        ("empty", day, "", "R", "", ""), ("there", day, "", "R", "45.0", "23.0"),
        ("null", day, None, "R", "", ""), ("half", day, "V", "R", "45.0", None),
    ]
    bronze = spark.createDataFrame([(*r, "2025-06-01") for r in rows],
                                   "event_id_cnty string, _ingested_at timestamp, location string, admin2 string, "
                                   "latitude string, longitude string, event_date string")
    got = {r["event_id_cnty"]: (r["position_from"], r["latitude"], r["longitude"])
           for r in position_repairs(bronze, ws.region_index()).collect()}
    none = ("none", None, None)
    # Three incidents of the town have one position each; the smallest latitude wins.
    assert got == {"own": ("delivery", 45.5, 20.5), "comma": ("delivery", 44.0, 21.0), "lost": ("town", 44.0, 21.0),
                   "case": none, "empty": none, "null": none, "half": none}
