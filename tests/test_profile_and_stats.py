import datetime as dt
import math
import random

import numpy as np
import pandas as pd

from geomart.operators import profile, stats
from geomart.operators.ranks import average_ranks, exact_quantiles


def test_describe_quartiles_and_std(spark):
    df = spark.createDataFrame([(float(v), v) for v in [1, 2, 3, 10]], "x double, y bigint")
    r = profile.describe(df, "t", ["x"]).collect()[0]
    assert (r["count"], r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert abs(r["std"] - 4.082483) < 1e-6


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([rnd.randint(0, 20), rnd.random() * 100]) for _ in range(777)]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, buckets=8).collect()[0]
    want = np.quantile(np.array(vals), probs)
    assert all(abs(got[f"q_{i}"] - w) < 1e-9 for i, w in enumerate(want))


def test_average_ranks_match_pandas(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(0, 30) for _ in range(500)]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r["v"]: r["rank"] for r in average_ranks(df, "v", buckets=6).collect()}
    want = pd.Series(vals, dtype=float).rank(method="average")
    assert all(got[float(v)] == w for v, w in zip(vals, want))
    tiny = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "v double")
    assert sorted(tuple(r)[:2] for r in average_ranks(tiny, "v").collect()) == [(1.0, 1.0), (2.0, 2.5), (5.0, 4.0)]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0)], "a double, b double")
    rows = profile.histogram(df, ["a", "b"], bins=40).collect()
    a = {r["bin"]: r["n"] for r in rows if r["measure"] == "a"}
    b = sorted((r for r in rows if r["measure"] == "b"), key=lambda r: r["bin"])
    assert len(a) == 40 and a[1] == 1 and a[40] == 1 and sum(a.values()) == 2
    assert b[0]["bin_lo"] == 2.5 and sum(r["n"] for r in b) == 2


def test_skewness(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, None), (10.0, 5.0, None)],
                               "a double, c double, s double")
    got = {r["measure"]: r["skewness"] for r in profile.skewness(df, ["a", "c", "s"]).collect()}
    assert abs(got["a"] - 1.763633) < 1e-6 and got["c"] == 0.0 and got["s"] is None


def test_pearson_known_answer_and_constant(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 3, 5), (3, 2, 5), (4, 4, 5)], "x bigint, y bigint, c bigint")
    r = stats.pearson(df, "x", "y").collect()[0]
    assert abs(r["r"] - 0.8) < 1e-12 and abs(r["p"] - 0.2) < 1e-9
    c = stats.pearson(df, "x", "c").collect()[0]
    assert c["r"] is None and c["p"] is None


def test_spearman_invariant_under_increasing_transform(spark):
    rnd = random.Random(11)
    pts = [(rnd.randint(0, 9), rnd.randint(0, 9)) for _ in range(200)]
    df = spark.createDataFrame([(float(x), float(y), math.exp(x), y ** 3.0) for x, y in pts], "x double, y double, ex double, y3 double")
    a = stats.spearman(df, "x", "y").collect()[0]
    b = stats.spearman(df, "ex", "y3").collect()[0]
    want = pd.Series([p[0] for p in pts]).rank().corr(pd.Series([p[1] for p in pts]).rank())
    assert abs(a["rho"] - want) < 1e-12 and abs(a["rho"] - b["rho"]) < 1e-12


def test_lag_by_position(spark):
    vals = [5, 1, 7, 3, 9, 2, 8, 4, 6, 0, 11, 10]
    start = dt.date(2025, 6, 1)
    days = [start + dt.timedelta(days=i) for i in range(len(vals))]
    delayed = [0, 0] + vals[:-2]
    df = spark.createDataFrame(list(zip(days, vals, delayed)), "day date, events bigint, detections bigint")
    got = {r["lag"]: (r["n_pairs"], r["rho"]) for r in stats.lagged_spearman(df, "day", "events", "detections",
                                                                               [-1, 0, 2]).collect()}
    assert got[2][0] == len(vals) - 2 and abs(got[2][1] - 1.0) < 1e-12
    assert got[-1][0] == len(vals) - 1


def test_bootstrap_independent_of_partitioning(spark):
    rnd = random.Random(2)
    rows = [(f"r{i % 7}", dt.date(2025, 6, 1) + dt.timedelta(days=i), rnd.randint(0, 5), rnd.randint(0, 8))
            for i in range(60)]
    df = spark.createDataFrame(rows, "oblast_name string, day date, n_events bigint, n_detections bigint")
    one = stats.bootstrap_spearman(df.repartition(1), "n_events", "n_detections", ["oblast_name", "day"], 200, 42)
    many = stats.bootstrap_spearman(df.repartition(8), "n_events", "n_detections", ["oblast_name", "day"], 200, 42)
    a, b = one.collect()[0], many.collect()[0]
    assert tuple(a) == tuple(b)
    assert a["n"] == 60 and a["replicates"] == 200 and 0 < a["n_used"] <= 200 and a["lo"] <= a["hi"]
    # The interval lies near a plain resampling bootstrap of the same data.
    x = np.array([r[2] for r in rows], float)
    y = np.array([r[3] for r in rows], float)
    g = np.random.default_rng(0)
    sims = []
    for _ in range(2000):
        i = g.integers(0, len(x), len(x))
        sims.append(pd.Series(x[i]).rank().corr(pd.Series(y[i]).rank()))
    lo, hi = np.nanpercentile(sims, [2.5, 97.5])
    assert abs(a["lo"] - lo) < 0.08 and abs(a["hi"] - hi) < 0.08


def test_loglog_fit(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (4, 8), (0, 3), (3, 0)], "e bigint, d bigint")
    r = stats.loglog_fit(df, "e", "d").collect()[0]
    assert r["n"] == 3 and abs(r["slope"] - 1) < 1e-12 and abs(r["intercept"] - math.log(2)) < 1e-12
    assert abs(r["r2"] - 1) < 1e-12


def test_calendar_lag_skips_missing_days(spark):
    start = dt.date(2025, 6, 1)
    days = [start + dt.timedelta(days=i) for i in [0, 1, 2, 4, 5, 6, 7, 9]]
    ev = {d: v for d, v in zip(days, [3, 1, 4, 1, 5, 9, 2, 6])}
    det = {d + dt.timedelta(days=1): v for d, v in ev.items()}
    rows = [(d, ev.get(d), det.get(d)) for d in sorted(set(ev) | set(det))]
    df = spark.createDataFrame(rows, "day date, events bigint, detections bigint")
    cal = {r["lag"]: (r["n_pairs"], r["rho"]) for r in stats.lagged_spearman(df, "day", "events", "detections", [1],
                                                                               by="calendar").collect()}
    assert cal[1][0] == len(ev) and abs(cal[1][1] - 1.0) < 1e-12
