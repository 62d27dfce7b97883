import json
import random

import pytest

from geomart.operators.spatial import attach_regions, build_region_index, locate_positions, point_in_polygon
from geomart.sources.boundaries import read_regions, summarize_regions


def rect(x0, y0, w, h):
    return [[x0, y0], [x0 + w, y0], [x0 + w, y0 + h], [x0, y0 + h], [x0, y0]]


def features():
    """Small regions: a rectangle with a hole, one with a notch, one with an
    island, a plain one, and a city filling the first one's hole."""
    f0 = {"type": "Polygon", "coordinates": [rect(22, 44, 3.5, 1.5), rect(23, 44.5, 1, 0.5)[::-1]]}
    notch = [[25.5, 45.5], [26.25, 45.5], [29, 45.5], [29, 47], [28.25, 47], [27.25, 46], [26.25, 47],
             [25.5, 47], [25.5, 45.5]]
    f1 = {"type": "Polygon", "coordinates": [notch]}
    f2 = {"type": "MultiPolygon", "coordinates": [[rect(22, 50, 3.5, 1.5)], [rect(22, 52, 1, 0.25)]]}
    f3 = {"type": "Polygon", "coordinates": [rect(25.5, 44, 3.5, 1.5)]}
    f4 = {"type": "Polygon", "coordinates": [rect(23, 44.5, 1, 0.5)]}
    rows = [(i, f"R{i}", None if i == 3 else f"C-{i}", json.dumps(g)) for i, g in enumerate([f0, f1, f2, f3, f4])]
    return rows


@pytest.fixture(scope="module")
def regions(spark):
    df = spark.createDataFrame(features(), "feature_index int, shape_name string, shape_iso string, geometry string")
    return read_regions(df)


@pytest.fixture(scope="module")
def index(regions):
    return build_region_index(regions, cell_size=0.25)


CASES = [
    ((22.0, 44.0), 0),      # corner
    ((25.5, 44.5), 0),      # shared border: lowest index wins
    ((23.5, 44.75), 4),     # strictly inside the hole: the city
    ((23.0, 44.75), 0),     # on the hole's edge counts as inside
    ((27.25, 46.0), 1),     # notch tip (a vertex)
    ((27.25, 46.5), None),  # inside the notch
    ((22.5, 52.125), 2),    # island
    ((40.0, 45.0), None),   # outside every region
    ((float("nan"), 45.0), None),
    ((None, 45.0), None),
    ((1e300, 45.0), None),
]


def test_edge_cases(spark, index):
    df = spark.createDataFrame([(i, x, y) for i, ((x, y), _) in enumerate(CASES)], "id int, lon double, lat double")
    got = {r["id"]: r["feature_index"] for r in point_in_polygon(df, index, "lon", "lat").collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def brute_force(rows, x, y):
    for fi, _, _, geom in rows:
        g = json.loads(geom)
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        inside = False
        for ring in (r for p in polys for r in p):
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return fi
                if ((y1 > y) != (y2 > y)) and ((cross > 0) == (y2 > y1)):
                    inside = not inside
        if inside:
            return fi
    return None


@pytest.mark.parametrize("cell", [0.05, 0.3, 1.0, 7.0])
def test_matches_brute_force_for_any_cell_size(spark, regions, cell):
    rnd = random.Random(7)
    pts = [(i, rnd.choice([rnd.uniform(21, 30), round(rnd.uniform(21, 30) * 4) / 4]),
            rnd.choice([rnd.uniform(43, 53), round(rnd.uniform(43, 53) * 8) / 8])) for i in range(600)]
    df = spark.createDataFrame(pts, "id int, lon double, lat double").repartition(3)
    idx = build_region_index(regions, cell_size=cell)
    got = {r["id"]: r["feature_index"] for r in point_in_polygon(df, idx, "lon", "lat").collect()}
    rows = features()
    assert got == {i: brute_force(rows, x, y) for i, x, y in pts}


def test_attach_keeps_rows_and_names(spark, index):
    df = spark.createDataFrame([(1, 23.5, 44.75), (2, 40.0, 45.0), (2, 40.0, 45.0), (3, 26.0, 44.5)],
                               "id int, lon double, lat double")
    out = attach_regions(df, index, "lon", "lat").orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 23.5, 44.75, "R4", "C-4"), (2, 40.0, 45.0, None, None),
                                       (2, 40.0, 45.0, None, None), (3, 26.0, 44.5, "R3", None)]


def test_locate_positions_counts_rows(spark, index):
    df = spark.createDataFrame([(23.5, 44.75)] * 3 + [(None, 44.0), (40.0, 45.0)], "lon double, lat double")
    got = {(r["longitude"], r["latitude"]): (r["n_rows"], r["feature_index"])
           for r in locate_positions(df, index, "lon", "lat").collect()}
    assert got == {(23.5, 44.75): (3, 4), (40.0, 45.0): (1, None)}


def test_geometry_summary(spark, regions):
    got = {r["feature_index"]: tuple(r)[3:] for r in summarize_regions(regions).collect()}
    assert got[0] == ("Polygon", 1, 2, 10, 22.0, 44.0, 25.5, 45.5)
    assert got[2] == ("MultiPolygon", 2, 2, 10, 22.0, 50.0, 25.5, 52.25)


def test_no_python_and_no_nested_loop_join(spark, index):
    df = spark.createDataFrame([(1.0, 2.0)], "lon double, lat double")
    plan = attach_regions(df, index, "lon", "lat")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_shuffle_join_beyond_the_broadcast_limit(spark, regions):
    big = build_region_index(regions, cell_size=0.25, broadcast_limit=0)
    assert not big.broadcastable
    df = spark.createDataFrame([(i, x, y) for i, ((x, y), _) in enumerate(CASES)], "id int, lon double, lat double")
    out = attach_regions(df, big, "lon", "lat", keep_index="feature_index")
    assert {r["id"]: r["feature_index"] for r in out.collect()} == {i: want for i, (_, want) in enumerate(CASES)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
