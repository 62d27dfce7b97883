"""Jobs without reference SQL, checked by brute force on the same tables."""

import os

import numpy as np
import pandas as pd

from geomart.jobs import analysis, ingest, lakehouse, marts
from geomart.plans import gold


def test_rebuild_reports_the_rows_of_each_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["layer"], r["table_name"]): r["n_rows"] for r in lakehouse.medallion_rebuild(spark, folder).collect()}
    events = lakehouse.upsert_silver_incidents(spark, folder)
    fires = lakehouse.upsert_silver_fires(spark, folder)
    assert got == {
        ("bronze", "incident_landed"): ingest.land_incident_pages(spark, folder).count(),
        ("bronze", "fire_landed"): ingest.land_fire_payloads(spark, folder).count(),
        ("silver", "events"): events.count(),
        ("silver", "detections"): fires.count(),
        ("gold", "events_by_oblast_week"): gold.events_by_region_week(events).count(),
        ("gold", "thermal_event_corroboration"): gold.thermal_event_corroboration(events, fires).count(),
    }


def test_sketch_quantiles_are_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["sensor_source"]: r for r in analysis.fire_frp_quantiles_approx(spark, folder).collect()}
    fires = marts.silver_fires(spark, folder).select("sensor_source", "frp").toPandas()
    for sensor, rows in fires.dropna(subset=["frp"]).groupby("sensor_source"):
        v = np.sort(rows["frp"].to_numpy())
        r = got[sensor]
        assert r["n"] == len(v)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            below = np.searchsorted(v, r[name], side="left") / len(v)
            at_or_below = np.searchsorted(v, r[name], side="right") / len(v)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_pearson_and_spearman_match_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    mart = marts.corroboration_mart(spark, folder).select("n_events", "n_detections").toPandas()
    p = analysis.pearson_events_fires(spark, folder).collect()[0]
    s = analysis.spearman_events_fires(spark, folder).collect()[0]
    assert p["n"] == s["n"] == len(mart)
    assert abs(p["r"] - np.corrcoef(mart["n_events"], mart["n_detections"])[0, 1]) < 1e-9
    rho = mart["n_events"].rank().corr(mart["n_detections"].rank())
    assert abs(s["rho"] - rho) < 1e-9


def test_bootstrap_interval_matches_a_plain_resampling_bootstrap(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = analysis.spearman_bootstrap(spark, folder).collect()[0]
    mart = marts.corroboration_mart(spark, folder).select("n_events", "n_detections").toPandas()
    x = mart["n_events"].to_numpy(float)
    y = mart["n_detections"].to_numpy(float)
    rng = np.random.default_rng(42)
    rhos = []
    for _ in range(5000):
        i = rng.integers(0, len(x), len(x))
        xs, ys = x[i], y[i]
        if xs.min() < xs.max() and ys.min() < ys.max():
            rhos.append(pd.Series(xs).rank().corr(pd.Series(ys).rank()))
    lo, hi = np.percentile(rhos, [2.5, 97.5])
    assert got["n"] == len(x) and got["replicates"] == 5000
    assert abs(got["lo"] - lo) < 0.03 and abs(got["hi"] - hi) < 0.03


def test_as_of_read_prunes_by_landing_date(spark, data_root, tmp_dir):
    import datetime as dt

    from geomart.sources import lake as lk
    folder = os.path.join(data_root, "sf0.01")
    plan = lakehouse.bronze_as_of(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ingest_date" in plan.split("PushedFilters")[1].split("]")[0]
    # On a bronze table partitioned by landing date, later partitions are not read.
    table = lk.Lake(spark, tmp_dir)
    rows = spark.read.parquet(os.path.join(folder, "incident_landed.parquet"))
    table.append_bronze(rows, "incident_landed")
    cut = lk.bronze_as_of(table.read("bronze", "incident_landed"), dt.datetime(2024, 1, 1))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    assert cut.count() == lakehouse.bronze_as_of(spark, folder).count()
