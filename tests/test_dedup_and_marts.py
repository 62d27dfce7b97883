import datetime as dt

from pyspark.sql import functions as F

from geomart.operators import marts, reports
from geomart.operators.dedup import dedup_funnel, dedup_latest, first_landing_lag, lag_buckets, revision_audit

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)


def test_latest_load_wins_whole_row(spark):
    df = spark.createDataFrame([
        ("A", "48.1", "22.0", "3", T1), ("A", "n/a", "22.0", "4", T2), ("B", "1", "1", "1", T1),
        ("B", "1", "1", "1", T1),
    ], "k string, lat string, lon string, f string, _ingested_at timestamp")
    got = sorted(tuple(r) for r in dedup_latest(df, ["k"]).collect())
    assert got == [("A", "n/a", "22.0", "4", T2), ("B", "1", "1", "1", T1)]


def test_ties_break_on_remaining_columns_and_nulls_equal(spark):
    nan = float("nan")
    df = spark.createDataFrame([
        (None, 1.0, 5.0, T1), (None, 1.0, nan, T1), (None, 1.0, None, T1), (2.0, 1.0, 1.0, T1),
    ], "a double, b double, frp double, _ingested_at timestamp")
    got = dedup_latest(df, ["a", "b"]).orderBy("a").collect()
    assert len(got) == 2
    assert got[0]["a"] is None and got[0]["frp"] != got[0]["frp"]  # NaN sorts above numbers
    one = dedup_latest(df.repartition(1), ["a", "b"]).orderBy("a").collect()
    many = dedup_latest(df.repartition(7), ["a", "b"]).orderBy("a").collect()
    assert repr(one) == repr(many)


def test_dedup_is_idempotent(spark):
    df = spark.createDataFrame([("A", 1, T1), ("A", 2, T2), ("B", 3, T1)], "k string, v int, _ingested_at timestamp")
    once = dedup_latest(df, ["k"])
    assert sorted(once.collect()) == sorted(dedup_latest(once, ["k"]).collect())


def test_funnel_and_revisions(spark):
    df = spark.createDataFrame([
        ("A", "1", T1, dt.date(2025, 1, 1), "2024-12-30"), ("A", "1", T1, dt.date(2025, 1, 1), "2024-12-30"),
        ("A", "2", T2, dt.date(2025, 2, 1), "2024-12-30"), ("B", "0", T2, dt.date(2025, 2, 1), "bad"),
    ], "k string, fatalities string, _ingested_at timestamp, ingest_date date, event_date string")
    f = dedup_funnel({"t": (df, ["k"])}).collect()[0]
    assert (f["n_before"], f["n_after"], f["n_removed"]) == (4, 2, 2)
    audit = revision_audit(df, "k", ["k", "fatalities", "event_date"], "fatalities").collect()
    assert [(r["k"], r["n_deliveries"], r["n_loads"], r["n_versions"], r["first_value"], r["last_value"])
            for r in audit] == [("A", 3, 2, 2, "1", "2")]
    buckets = {r["lag_bucket"]: r["n_events"] for r in lag_buckets(first_landing_lag(df, "k", "event_date")).collect()}
    assert buckets == {"0-7": 1, "unknown": 1}


def silver_rows(spark):
    ev = spark.createDataFrame([
        ("e1", dt.date(2025, 6, 1), "R1", "C1", 2), ("e2", dt.date(2025, 6, 2), "R1", "C1", -1),
        ("e3", dt.date(2025, 7, 1), "R1", "C1", 5), ("e4", dt.date(2025, 6, 1), "R2", None, 1),
        ("e5", dt.date(2025, 6, 1), None, None, 9), ("e6", None, "R1", "C1", 1),
    ], "event_id_cnty string, event_date date, oblast_name string, oblast_pcode string, fatalities bigint")
    fi = spark.createDataFrame([
        (dt.datetime(2025, 6, 1, 3), "R1", None), (dt.datetime(2025, 6, 1, 23), "R1", None),
        (dt.datetime(2025, 7, 1, 0), "R1", 2.5), (dt.datetime(2025, 6, 3), "R1", 1.25),
        (None, "R1", 7.0), (dt.datetime(2025, 6, 2), None, 1.0), (dt.datetime(2025, 6, 3), "R1", 4.0),
    ], "acq_datetime timestamp, oblast_name string, frp double")
    return ev, fi


def test_corroboration_panel(spark):
    ev, fi = silver_rows(spark)
    panel = marts.corroboration_panel(marts.daily_incidents(ev, "2025-06-01", 30), marts.daily_detections(fi))
    got = sorted(tuple(r) for r in panel.collect())
    assert got == [
        ("R1", dt.date(2025, 6, 1), 1, 2, 2, 0.0, True, True, True),      # all-NULL frp sums to 0
        ("R1", dt.date(2025, 6, 2), 1, -1, 0, 0.0, True, False, False),
        ("R1", dt.date(2025, 6, 3), 0, 0, 2, 5.25, False, True, False),
        ("R1", dt.date(2025, 7, 1), 0, 0, 1, 2.5, False, True, False),    # detections are not windowed
        ("R2", dt.date(2025, 6, 1), 1, 1, 0, 0.0, True, False, False),
    ]
    rate = marts.corroboration_rate(panel).collect()[0]
    assert (rate["event_days"], rate["corroborated_days"], rate["rate"]) == (3, 1, 1 / 3)
    summary = {r["oblast_name"]: r for r in reports.region_summary(panel).collect()}
    assert summary["R1"]["corroboration_rate"] == 0.25 and summary["R2"]["det_per_event"] == 0.0
    states = {r["state"]: (r["n"], r["share"]) for r in reports.state_composition(reports.presence_state(panel)).collect()}
    assert states == {"both": (1, 0.2), "event only": (2, 0.4), "detection only": (2, 0.4)}


def test_weekly_needs_every_key(spark):
    ev, _ = silver_rows(spark)
    got = sorted(tuple(r) for r in marts.weekly_rollup(ev).collect())
    assert got == [("R1", "C1", 2025, 22, dt.date(2025, 5, 26), 1, 2), ("R1", "C1", 2025, 23, dt.date(2025, 6, 2), 1, -1),
                   ("R1", "C1", 2025, 27, dt.date(2025, 6, 30), 1, 5)]


def test_folding_merges_city_into_region(spark):
    panel = spark.createDataFrame([
        ("Karsk", dt.date(2025, 6, 1), 2, 1, 0, 0.0), ("Karsk Oblast", dt.date(2025, 6, 1), 0, 0, 3, 1.5),
    ], "oblast_name string, day date, n_events bigint, fatalities bigint, n_detections bigint, total_frp double")
    folded = reports.fold_daily(marts.presence_flags(panel), {"Karsk": "Karsk Oblast"}).collect()
    assert [tuple(r) for r in folded] == [("Karsk Oblast", dt.date(2025, 6, 1), 2, 1, 3, 1.5, True, True, True)]
    weekly = spark.createDataFrame([
        ("Karsk", "VL-30", 2025, 23, dt.date(2025, 6, 2), 2, 1), ("Karsk Oblast", "VL-11", 2025, 23, dt.date(2025, 6, 2), 1, 0),
        ("Karsk Oblast", "VL-11", 2025, 24, dt.date(2025, 6, 9), 4, 0),
    ], "oblast_name string, oblast_pcode string, iso_year bigint, iso_week bigint, week_start date, n_events bigint, "
       "fatalities bigint")
    got = sorted(tuple(r) for r in reports.fold_weekly(weekly, {"Karsk": "Karsk Oblast"}).collect())
    assert got == [("Karsk Oblast", 2025, 23, dt.date(2025, 6, 2), "VL-30", 3, 1),
                   ("Karsk Oblast", 2025, 24, dt.date(2025, 6, 9), "VL-11", 4, 0)]


def test_rates_of_listed_regions(spark):
    panel = marts.presence_flags(spark.createDataFrame([
        ("A", dt.date(2025, 6, 1), 1, 1), ("A", dt.date(2025, 6, 2), 1, 0), ("B", dt.date(2025, 6, 1), 0, 1),
    ], "oblast_name string, day date, n_events bigint, n_detections bigint"))
    got = {r["oblast_name"]: tuple(r)[1:] for r in reports.rate_by_region(panel, ["A", "B", "Z"]).collect()}
    assert got == {"A": (2, 1, 0.5), "B": (0, 0, None), "Z": (0, 0, None), "ALL": (2, 1, 0.5)}


def test_detection_key_counts_each_sensor(spark):
    from geomart.sources.payloads import parse_payloads
    from geomart.tables import FIRE_KEY
    body = "latitude,longitude,acq_date,acq_time,frp\n45.0,20.0,2025-06-02,0005,1.0\n"
    later = "latitude,longitude,acq_date,acq_time,frp\n45.0,20.0,2025-06-02,5,2.0\n"
    payloads = spark.createDataFrame(
        [(1, "A", body), (2, "A", later), (3, "B", body)], "payload_id bigint, sensor_source string, body string")
    lines = parse_payloads(payloads).withColumn(
        "_ingested_at", F.when(F.col("payload_id") == 2, F.lit(T2)).otherwise(F.lit(T1)))
    got = sorted((r["sensor_source"], r["frp"]) for r in dedup_latest(lines, FIRE_KEY).collect())
    assert got == [("A", 2.0), ("B", 1.0)]


def test_display_rounding_is_half_even_on_the_value(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "v double")
    got = [r[0] for r in df.select(reports.round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 0.14, 2.5]


def test_long_alias_maps_join_as_a_table(spark):
    df = spark.createDataFrame([("a1",), ("b",), (None,)], "oblast_name string")
    aliases = {f"a{i}": f"A{i}" for i in range(200)}
    got = [r[0] for r in reports.remap_names(df, aliases).collect()]
    assert sorted(got, key=str) == sorted(["A1", "b", None], key=str)


def test_hypergeometric_tail_matches_exact_fractions(spark):
    from fractions import Fraction
    from math import comb

    from geomart.functions.stats import hypergeometric_tail

    cases = [(m, d, x) for m in range(0, 31, 5) for d in range(0, 31, 6) for x in range(0, 31, 4)] + [(29, 29, 28), (15, 15, 15)]
    df = spark.createDataFrame(cases, "m long, d long, x long")
    for r in df.select("*", hypergeometric_tail(30, "m", "d", "x").alias("p")).collect():
        ways = sum(comb(r.m, i) * comb(30 - r.m, r.d - i) for i in range(r.x, min(r.m, r.d) + 1))
        assert abs(r.p - Fraction(ways, comb(30, r.d))) <= 1e-14 * max(r.p, 1e-300)


def test_sums_keep_small_values_and_do_not_depend_on_order(spark):
    from geomart.functions.stats import steady_sum

    values = [0.1, 0.2, 0.3, 4e-7, None]
    for v in (values, values[::-1]):
        assert spark.createDataFrame([(x,) for x in v], "v double").coalesce(1).agg(steady_sum("v")).first()[0] == 0.6000004
    assert spark.createDataFrame([(1e300,), (2.0,)], "v double").agg(steady_sum("v")).first()[0] == 1e300


def test_latest_versions_are_sorted_only_once_dealt_by_key(spark):
    df = spark.range(10).selectExpr("id % 3 AS k", "id AS _ingested_at", "'a long text' AS notes")
    plan = dedup_latest(df, ["k"], tie_break=False)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]
