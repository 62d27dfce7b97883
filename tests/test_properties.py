"""Property checks: the spatial join against brute force on random shapes,
conservation of totals through folds, and plans free of Python and of
single-partition shuffles over raw rows."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geomart.operators import marts, reports
from geomart.operators.spatial import build_region_index, point_in_polygon
from geomart.sources.boundaries import read_regions

from test_spatial import brute_force

grid = st.integers(min_value=0, max_value=40).map(lambda v: v / 8)


@st.composite
def region_sets(draw):
    """Up to four random simple polygons (star-shaped around a centre) on an eighth-degree grid."""
    shapes = []
    for i in range(draw(st.integers(1, 4))):
        cx, cy = draw(grid), draw(grid)
        n = draw(st.integers(3, 7))
        ring = []
        for k in range(n):
            r = draw(st.integers(1, 16)) / 8
            ang = 6.283185307179586 * k / n
            ring.append([round((cx + r * math.cos(ang)) * 8) / 8, round((cy + r * math.sin(ang)) * 8) / 8])
        ring.append(ring[0])
        shapes.append((i, f"S{i}", f"C{i}", json.dumps({"type": "Polygon", "coordinates": [ring]})))
    return shapes


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(shapes=region_sets(), cell=st.sampled_from([0.1, 0.37, 2.0]),
       pts=st.lists(st.tuples(grid, grid), min_size=20, max_size=60))
def test_point_in_polygon_matches_brute_force(spark, shapes, cell, pts):
    regions = read_regions(spark.createDataFrame(
        shapes, "feature_index int, shape_name string, shape_iso string, geometry string"))
    index = build_region_index(regions, cell_size=cell)
    vertices = [tuple(v) for s in shapes for v in json.loads(s[3])["coordinates"][0]]
    allpts = list(dict.fromkeys(pts + vertices))
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(allpts)], "id int, x double, y double")
    got = {r["id"]: r["feature_index"] for r in point_in_polygon(df, index, "x", "y").collect()}
    assert got == {i: brute_force(shapes, x, y) for i, (x, y) in enumerate(allpts)}


def test_folds_conserve_totals(spark):
    rows = [(n, dt.date(2025, 6, 1 + d), e, f, k, p) for n in ["Karsk", "Karsk Oblast", "Other"]
            for d in range(3) for e, f, k, p in [(d % 2, d, (d + 1) % 2, 0.5 * d)]]
    panel = marts.presence_flags(spark.createDataFrame(
        rows, "oblast_name string, day date, n_events bigint, fatalities bigint, n_detections bigint, total_frp double"))
    folded = reports.fold_daily(panel, {"Karsk": "Karsk Oblast"})
    a = panel.agg({"n_events": "sum", "fatalities": "sum", "n_detections": "sum", "total_frp": "sum"}).first()
    b = folded.agg({"n_events": "sum", "fatalities": "sum", "n_detections": "sum", "total_frp": "sum"}).first()
    assert a.asDict() == b.asDict()
    assert folded.where("oblast_name = 'Karsk'").count() == 0


def test_build_plans_have_no_python_and_no_single_partition(spark, data_root):
    import os

    from geomart.plans import gold, silver
    from geomart.plans.workspace import Workspace
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"))
    ev = silver.silver_events(ws.table("incident_landed"), ws.region_index())
    fi = silver.silver_detections(ws.table("fire_landed"), ws.region_index())
    for df in (ev, fi, gold.thermal_event_corroboration(ev, fi), gold.events_by_region_week(ev)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.integers(0, 3),
              st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
              st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_latest_version_matches_brute_force(spark, rows, parts):
    from geomart.operators.dedup import dedup_latest

    base = dt.datetime(2025, 1, 1)
    data = [(k, base + dt.timedelta(days=d), v, s) for k, d, v, s in rows]
    df = spark.createDataFrame(data, "k string, _ingested_at timestamp, v double, s string").repartition(parts)
    got = {r["k"]: (r["_ingested_at"], r["v"], r["s"]) for r in dedup_latest(df, ["k"]).collect()}

    def order(row):
        # Latest load first, then each remaining column descending, NULLs last, NaN above numbers.
        _, t, v, s = row
        vkey = (0, 0.0) if v is None else ((2, 0.0) if v != v else (1, v))
        skey = (0, "") if s is None else (1, s)
        return (t, vkey, skey)

    want = {}
    for row in data:
        if row[0] not in want or order(row) > order(want[row[0]]):
            want[row[0]] = row
    assert set(got) == set(want)
    for k, (t, v, s) in got.items():
        wt, wv, ws = want[k][1:]
        assert t == wt and s == ws and (v == wv or (v != v and wv != wv) or (v is None and wv is None))
