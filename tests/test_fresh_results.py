import datetime as dt
import os
import shutil

import pytest

from geomart.operators.marts import daily_detections
from geomart.operators.reports import label_mismatch, remap_names
from geomart.operators.spatial import build_region_index
from geomart.plans.workspace import Workspace
from geomart.sources.boundaries import read_regions


def test_replaced_inputs_give_new_marts(spark, data_root, tmp_dir):
    tables = ["incident_landed", "fire_landed", "boundary_features"]
    inputs = os.path.join(tmp_dir, "inputs")
    os.mkdir(inputs)

    def deliver(scale):
        for name in tables:
            shutil.copyfile(f"{data_root}/{scale}/{name}.parquet", f"{inputs}/{name}.parquet")

    deliver("sf0.001")
    ws = Workspace(spark, inputs, lake_root=os.path.join(tmp_dir, "lake"))
    first = ws.corroboration_mart().count()
    builds = ws.lake.builds("gold", "thermal_event_corroboration")
    assert ws.corroboration_mart().count() == first
    assert ws.lake.builds("gold", "thermal_event_corroboration") == builds
    deliver("sf0.01")
    fresh = Workspace(spark, inputs, lake_root=os.path.join(tmp_dir, "other"))
    assert ws.corroboration_mart().count() == fresh.corroboration_mart().count() > first


def test_small_and_huge_radiative_power_is_summed(spark):
    at = dt.datetime(2025, 6, 1, 12)
    rows = [("small", at, 4e-7)] * 5 + [("huge", at, 1e33), ("none", at, None)]
    df = spark.createDataFrame(rows, "oblast_name string, acq_datetime timestamp, frp double")
    assert {r.oblast_name: r.total_frp for r in daily_detections(df).collect()} == {"small": 2e-6, "huge": 1e33, "none": 0}


def test_labels_match_whatever_white_space_surrounds_them(spark):
    df = spark.createDataFrame([("North", "\tnorth \n"), ("North", " NORTH"), ("North", "south")],
                               "oblast_name string, admin1 string")
    assert label_mismatch(df).first().n_mismatch == 1


def test_long_and_short_alias_maps_act_alike(spark):
    df = spark.createDataFrame([("n3",), ("other",), (None,)], "oblast_name string")
    for size in (5, 500):
        out = remap_names(df, {f"n{i}": f"m{i}" for i in range(size)})
        assert [r.oblast_name for r in out.collect()] == ["m3", "other", None]


def test_region_with_unusable_corner_is_refused(spark):
    ring = "[[0,0],[2e7,0],[2e7,1],[0,1],[0,0]]"
    row = (0, "R", None, '{"type":"Polygon","coordinates":[%s]}' % ring)
    df = spark.createDataFrame([row], "feature_index int, shape_name string, shape_iso string, geometry string")
    with pytest.raises(Exception, match="unusable coordinates"):
        build_region_index(read_regions(df))


def test_named_lake_serves_later_sessions(spark, data_root, tmp_dir):
    inputs, root = os.path.join(data_root, "sf0.001"), os.path.join(tmp_dir, "lake")
    first = Workspace(spark, inputs, lake_root=root)
    rows = first.corroboration_mart().count()
    later = Workspace(spark, inputs, lake_root=root)
    assert later.find("gold/thermal_event_corroboration").count() == rows
    builds = later.lake.builds("gold", "thermal_event_corroboration")
    assert len(builds) == 1
    later.corroboration_mart(rebuild=True)
    assert later.find("gold/thermal_event_corroboration", build=builds[0]).count() == rows
