import datetime as dt
import json
import os

from geomart.plans.landing import land_incidents
from geomart.sources import pages as pg
from geomart.sources.lake import Lake
from geomart.streaming.landing import land_held_pages, start_incident_stream
from geomart.tables import INCIDENT_FIELDS

SCHEMA = "page_id bigint, pull_id bigint, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2025, 7, 19, 4, 0)


def make_pull(pull_id, keys, extra_field=False):
    """Pages of one made-up pull: two pages, the second repeating a record."""
    recs = []
    for k in keys:
        r = {f: "x" for f in INCIDENT_FIELDS}
        r.update(event_id_cnty=k, country="Valdoria", event_date="2025-06-10")
        if extra_field:
            r["civilian_targeting"] = "y"
        recs.append(r)
    fetched = T0 + dt.timedelta(days=7 * pull_id)
    return [(pull_id * 10 + 1, pull_id, fetched, 200, json.dumps({"data": recs})),
            (pull_id * 10 + 2, pull_id, fetched + dt.timedelta(seconds=5), 200, json.dumps({"data": recs[:1]}))]


def existing(spark):
    cols = ", ".join(f"{f} string" for f in INCIDENT_FIELDS)
    row = tuple(["OLD"] + ["x"] * (len(INCIDENT_FIELDS) - 1)) + ("incidents", dt.datetime(2025, 7, 12), dt.date(2025, 7, 12))
    return spark.createDataFrame([row], f"{cols}, _source string, _ingested_at timestamp, ingest_date date")


def write_pull(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_restart_lands_every_pull_once(spark, tmp_dir):
    src = os.path.join(tmp_dir, "pages")
    ex = existing(spark)
    pulls = [make_pull(1, ["A", "B"]), make_pull(2, ["C"]), make_pull(3, ["D"], extra_field=True), make_pull(4, ["A"])]
    lake = Lake(spark, os.path.join(tmp_dir, "lake"))
    ckpt = os.path.join(tmp_dir, "ckpt")
    write_pull(spark, src, pulls[0], "p1")
    write_pull(spark, src, pulls[1], "p2")
    start_incident_stream(spark, src + "/*", ex, lake, ckpt, files_per_batch=1).awaitTermination()
    first = lake.read("bronze", "incident_landed").count()
    # Stopped; more pulls arrive; the job restarts from its checkpoint.
    write_pull(spark, src, pulls[2], "p3")
    write_pull(spark, src, pulls[3], "p4")
    start_incident_stream(spark, src + "/*", ex, lake, ckpt, files_per_batch=1).awaitTermination()
    land_held_pages(lake, ex, ckpt)
    streamed = sorted((r["event_id_cnty"], r["_ingested_at"]) for r in lake.read("bronze", "incident_landed").collect())
    all_pages = spark.createDataFrame([r for p in pulls for r in p], SCHEMA)
    batch, _ = pg.land_pages(all_pages, ex, ["Valdoria"], "2022-02-24", "incidents")
    assert first == 3  # the last pull waits for more pages
    assert streamed == sorted((r["event_id_cnty"], r["_ingested_at"]) for r in batch.collect())
    assert len(streamed) == 5 + 2  # pull 3 is rejected whole


def landed(lake):
    return [(r["event_id_cnty"], r["_ingested_at"]) for r in lake.read("bronze", "incident_landed").collect()]


def test_landing_again_changes_nothing(spark, tmp_dir):
    lake = Lake(spark, os.path.join(tmp_dir, "lake"))
    ex = existing(spark)
    pages = spark.createDataFrame(make_pull(1, ["A", "B"]), SCHEMA)
    assert land_incidents(lake, pages, ex) == 3
    assert land_incidents(lake, pages, ex) == 0
    both = pages.union(spark.createDataFrame(make_pull(0, ["C"]), SCHEMA))
    assert land_incidents(lake, both, ex) == 2
    instants = dict(landed(lake))
    assert instants["C"] > instants["A"]  # landed later, though fetched earlier


def test_old_and_simultaneous_pulls_all_land(spark, tmp_dir):
    lake = Lake(spark, os.path.join(tmp_dir, "lake"))
    ex = existing(spark)
    for pull in (-5, -4, -3):  # fetched before the latest existing load
        land_incidents(lake, spark.createDataFrame(make_pull(pull, [f"P{pull}"]), SCHEMA), ex)
    same_time = [(i, i, T0, 200, make_pull(1, [f"S{i}"])[0][4]) for i in (7, 8)]
    for page in same_time:
        land_incidents(lake, spark.createDataFrame([page], SCHEMA), ex)
    rows = landed(lake)
    assert len(rows) == 3 * 2 + 2
    assert len({t for _, t in rows}) == 5
    assert min(t for _, t in rows) > dt.datetime(2025, 7, 12)


def test_pull_split_over_files_is_judged_whole(spark, tmp_dir):
    src, ckpt = os.path.join(tmp_dir, "pages"), os.path.join(tmp_dir, "ckpt")
    lake, ex = Lake(spark, os.path.join(tmp_dir, "lake")), existing(spark)
    good, bad = make_pull(1, ["A", "B"]), make_pull(2, ["C"])
    bad[1] = (*bad[1][:4], make_pull(2, ["C"], extra_field=True)[1][4])  # only the second page breaks the schema
    for n, page in enumerate([*good, *bad]):
        write_pull(spark, src, [page], f"p{n}")
        start_incident_stream(spark, src + "/*", ex, lake, ckpt, files_per_batch=1).awaitTermination()
    land_held_pages(lake, ex, ckpt)
    rows = landed(lake)
    assert sorted(k for k, _ in rows) == ["A", "A", "B"]
    assert len({t for _, t in rows}) == 1


def test_records_with_lineage_fields_are_rejected(spark, tmp_dir):
    body = json.loads(make_pull(1, ["A"])[0][4])
    body["data"][0]["_source"] = "incidents"
    page = (1, 1, T0, 200, json.dumps(body))
    lake = Lake(spark, os.path.join(tmp_dir, "lake"))
    assert land_incidents(lake, spark.createDataFrame([page], SCHEMA), existing(spark)) == 0
