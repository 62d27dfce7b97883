import csv
import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from geomart.sources import lake as lk
from geomart.sources import pages as pg
from geomart.sources import payloads as pl
from geomart.tables import INCIDENT_FIELDS

FETCHED = dt.datetime(2025, 7, 20, 4, 0)


def record(key, country="Valdoria", date="2025-06-03", **extra):
    """A made-up incident record for the tests."""
    r = {f: "" for f in INCIDENT_FIELDS}
    r.update(event_id_cnty=key, country=country, event_date=date, fatalities="1", notes='said "no"\nthen left')
    r.update(extra)
    return r


def page(page_id, pull_id, records, status=200, fetched=FETCHED):
    body = {"status": status, "success": status == 200, "messages": []}
    if records is not None:
        body["data"] = records
    if status == 429:
        body = {"status": 429, "success": False, "error": {"message": "slow down"}}
    return (page_id, pull_id, fetched + dt.timedelta(minutes=page_id), status, json.dumps(body, ensure_ascii=page_id % 2 == 0))


@pytest.fixture
def pages(spark):
    rows = [
        page(1, 1, [record("K1"), record("K2", country="Ostmark"), record("K3", date="2021-01-01")]),
        page(2, 1, [record("K3"), record("K1"), record("K4", notes=None, city="Éva")]),
        page(3, 1, []),
        page(4, 2, [record("K5", fatalities=3, civilian_targeting="yes")]),
        page(5, 3, None, status=429),
    ]
    return spark.createDataFrame(rows, "page_id bigint, pull_id bigint, fetched_at timestamp, http_status int, body string")


def test_flatten_keeps_repeats_and_text(spark, pages):
    rows = pg.flatten_pages(pages).collect()
    assert len(rows) == 7
    k5 = [r for r in rows if r["event_id_cnty"] == "K5"][0]
    assert k5["fatalities"] == "3" and k5["civilian_targeting"] == "yes"
    k1 = [r for r in rows if r["event_id_cnty"] == "K1"]
    assert len(k1) == 2 and k1[0]["notes"] == 'said "no"\nthen left'


def test_feed_filter(spark, pages):
    kept = pg.filter_feed(pg.flatten_pages(pages), ["Valdoria"], "2022-02-24")
    assert sorted(r["event_id_cnty"] for r in kept.collect()) == ["K1", "K1", "K3", "K4", "K5"]


def test_pull_schema_check(spark, pages):
    got = {r["pull_id"]: tuple(r)[1:] for r in pg.pull_schema_check(pages).collect()}
    assert got[1] == (6, "city", "", "", False)
    assert got[2] == (1, "civilian_targeting", "", "fatalities", False)
    assert got[3][0] == 0 and got[3][2] == ",".join(sorted(INCIDENT_FIELDS)) and got[3][4] is False


def test_landing_rejects_whole_pulls(spark, pages):
    good = spark.createDataFrame([page(9, 7, [record("K9"), record("K9")])],
                                 "page_id bigint, pull_id bigint, fetched_at timestamp, http_status int, body string")
    existing = spark.createDataFrame([("X", dt.datetime(2025, 7, 12))], "k string, _ingested_at timestamp")
    landed, _ = pg.land_pages(pages.unionByName(good), existing, ["Valdoria"], "2022-02-24", "incidents")
    rows = landed.collect()
    assert [r["event_id_cnty"] for r in rows] == ["K9", "K9"]
    assert {r["_ingested_at"] for r in rows} == {FETCHED + dt.timedelta(minutes=9)}
    assert rows[0]["ingest_date"] == dt.date(2025, 7, 20) and rows[0]["_source"] == "incidents"


def test_tiling(spark):
    req = spark.createDataFrame([(1, "S", "2025-06-01", 12, 5), (2, "S", "2025-06-01", 0, 5), (3, "S", "2025-06-01", 4, 0)],
                                "request_id bigint, sensor_source string, start_date string, total_days int, chunk_days int")
    tiles, rejected = pl.tile_requests(req)
    got = sorted(tuple(r)[2:] for r in tiles.collect())
    assert got == [(0, dt.date(2025, 6, 1), 5), (1, dt.date(2025, 6, 6), 5), (2, dt.date(2025, 6, 11), 2)]
    assert [r["request_id"] for r in rejected.collect()] == [3]


def test_payload_parsing_by_header(spark):
    a = "latitude,longitude,acq_date,acq_time,frp\r\n45.0,20.0,2025-06-02,0005,1.5\r\n45.0,20.0,2025-06-02,0005,1.5\r\n"
    b = "frp,acq_time,acq_date,longitude,latitude,type\n,1327,2025-06-09,40.0,45.0,1\n\n"
    df = spark.createDataFrame([(1, 1, "A", 0, FETCHED, a), (2, 1, "B", 1, FETCHED, b), (3, 1, "B", 2, FETCHED, " No data ")],
                               "payload_id bigint, request_id bigint, sensor_source string, chunk_no int, "
                               "fetched_at timestamp, body string")
    rows = sorted(pl.parse_payloads(df).collect(), key=lambda r: r["payload_id"])
    assert [(r["payload_id"], r["acq_time"], r["frp"], r["longitude"], r["type"]) for r in rows] == [
        (1, 5, 1.5, 20.0, None), (1, 5, 1.5, 20.0, None), (2, 1327, None, 40.0, 1)]
    req = spark.createDataFrame([(1, "S", "2025-06-01", 10, 5)],
                                "request_id bigint, sensor_source string, start_date string, total_days int, chunk_days int")
    tiles, _ = pl.tile_requests(req)
    counts = {r["payload_id"]: (r["n_lines"], r["n_kept"]) for r in pl.payload_counts(df, tiles, (14.0, 41.0, 32.5, 49.5)).collect()}
    assert counts == {1: (2, 2), 2: (1, 0), 3: (0, 0)}


def test_bronze_append_guards(spark, tmp_dir):
    lake = lk.Lake(spark, tmp_dir)
    schema = "k string, _source string, _ingested_at timestamp, ingest_date date"
    empty = spark.createDataFrame([], schema)
    assert lake.append_bronze(empty, "t") == 0 and not lake.exists("bronze", "t")
    one = spark.createDataFrame([("a", "s", dt.datetime(2025, 1, 1, 5), dt.date(2025, 1, 1))], schema)
    assert lake.append_bronze(one, "t") == 1
    with pytest.raises(lk.SchemaMismatch):
        lake.append_bronze(one.withColumn("extra", F.lit(1)), "t")
    assert lake.append_bronze(one, "t") == 1
    hist = lk.load_history({"t": lake.read("bronze", "t")}).collect()
    assert [(r["version"], r["n_rows"]) for r in hist] == [(0, 2)]
    assert lk.bronze_as_of(lake.read("bronze", "t"), dt.datetime(2025, 1, 1, 4)).count() == 0


def test_csv_export_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("b", 'a"b', True, 0.125, 12000000.5), ("a", "x,y", False, None, 1.0)],
                               "k string, s string, f boolean, v double, big double")
    path = lk.export_csv(df, os.path.join(tmp_dir, "out"), ["k"])
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert '"a""b"' in text and "True" in text and "False" in text and "1.2E7" not in text
    rows = list(csv.reader(open(files[0], encoding="utf-8")))
    assert rows == [["k", "s", "f", "v", "big"], ["a", "x,y", "False", "", "1.0"], ["b", 'a"b', "True", "0.125", "12000000.5"]]


def test_two_batch_smoke_scenario(spark, tmp_dir):
    """Two made-up batches of three incident rows: six rows, two loads, grouped totals."""
    lake = lk.Lake(spark, tmp_dir)
    schema = "event_id_cnty string, event_type string, fatalities bigint, _source string, _ingested_at timestamp, ingest_date date"
    base = [("Battles", 3), ("Explosions/Remote violence", 0), ("Battles", 5)]
    for n, when in enumerate([dt.datetime(2024, 6, 4, 9), dt.datetime(2024, 6, 5, 9)]):
        rows = [(f"E{3 * n + i + 1}", t, f, "smoketest", when, when.date()) for i, (t, f) in enumerate(base)]
        lake.append_bronze(spark.createDataFrame(rows, schema), "events_smoketest")
    table = lake.read("bronze", "events_smoketest")
    assert table.count() == 6
    got = lk.adhoc_sql(spark, table, "SELECT event_type, COUNT(*) AS n, SUM(fatalities) AS f FROM t "
                                     "GROUP BY event_type ORDER BY n DESC").collect()
    assert [tuple(r) for r in got] == [("Battles", 4, 16), ("Explosions/Remote violence", 2, 0)]
    hist = lk.load_history({"events_smoketest": table}).collect()
    assert [(r["version"], r["n_rows"]) for r in hist] == [(0, 3), (1, 3)]


def test_rebuilds_keep_earlier_builds(spark, tmp_dir):
    lake = lk.Lake(spark, tmp_dir)
    lake.overwrite(spark.createDataFrame([(1,)], "v int"), "gold", "m", built_at=dt.datetime(2025, 1, 1))
    lake.overwrite(spark.createDataFrame([(2,), (3,)], "v int"), "gold", "m", built_at=dt.datetime(2025, 1, 2))
    builds = lake.builds("gold", "m")
    assert len(builds) == 2 and builds == sorted(builds)
    assert sorted(r["v"] for r in lake.read("gold", "m").collect()) == [2, 3]
    assert [r["v"] for r in lake.read("gold", "m", build=builds[0]).collect()] == [1]


def test_payload_values_may_be_quoted(spark):
    # A made-up payload whose text values are quoted, one holding a comma and a doubled quote.
    body = 'latitude,longitude,acq_date,acq_time,satellite,frp\n45.0,20.0,"2025-06-02",5,"N, ""20""",1.5\n'
    df = spark.createDataFrame([(1, "A", body)], "payload_id bigint, sensor_source string, body string")
    r = pl.parse_payloads(df).collect()[0]
    assert (r["acq_date"], r["satellite"], r["frp"], r["acq_time"]) == ("2025-06-02", 'N, "20"', 1.5, 5)


def test_json_numbers_become_their_shortest_text(spark):
    from geomart.sources.pages import flatten_pages

    body = '{"data": [{"a": 3, "b": 3.0, "c": 1e2, "d": "3.0", "e": null, "f": 0.50, "g": 1.5e10, "h": -2.50e-3}]}'
    row = flatten_pages(spark.createDataFrame([(1, body)], "page_id long, body string"), list("abcdefghi")).first()
    assert tuple(row)[1:] == ("3", "3", "100", "3.0", None, "0.5", "15000000000", "-0.0025", None)
