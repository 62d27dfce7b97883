import datetime as dt

from pyspark.sql import functions as F

from geomart.functions import (
    count_or_zero, day_of_week_iso, decimal_or_null, hhmm_timestamp, iso_week, iso_week_start, iso_year,
    strict_date,
)


def test_counts_truncate_and_junk_is_zero(spark):
    df = spark.createDataFrame([(v,) for v in ["3.7", "-3.7", "", "NaN", "1d", None, "-1", "3.0", "unknown", " 2"]],
                               "v string")
    got = [r[0] for r in df.select(count_or_zero("v")).collect()]
    assert got == [3, -3, 0, 0, 0, 0, -1, 3, 0, 0]


def test_plain_decimals_only(spark):
    df = spark.createDataFrame([(v,) for v in ["47.6500", "-22.1", "48,1", "n/a", "", "1e3", "+5", None]], "v string")
    got = [r[0] for r in df.select(decimal_or_null("v")).collect()]
    assert got == [47.65, -22.1, None, None, None, None, 5.0, None]


def test_strict_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["2025-02-30", "2025-06", "bad", "2025-6-01", "2025-06-01T10:00", None]],
                               "v string")
    got = [r[0] for r in df.select(strict_date("v")).collect()]
    assert got == [None, None, None, None, dt.date(2025, 6, 1), None]


def test_hhmm_times(spark):
    df = spark.createDataFrame([("2025-06-01", t) for t in [1327, 5, None, 2400, 1275, 12345, -5]],
                               "d string, t bigint")
    got = [r[0] for r in df.select(hhmm_timestamp("d", "t")).collect()]
    base = dt.datetime(2025, 6, 1)
    assert got == [base.replace(hour=13, minute=27), base.replace(minute=5), base, None, None, None, None]


def test_iso_weeks(spark):
    days = [dt.date(2024, 12, 30), dt.date(2023, 1, 1), dt.date(2021, 1, 3), dt.date(2025, 6, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(iso_year("d"), iso_week("d"), iso_week_start("d"), day_of_week_iso("d")).collect()]
    assert got == [
        (2025, 1, dt.date(2024, 12, 30), 1),
        (2022, 52, dt.date(2022, 12, 26), 7),
        (2020, 53, dt.date(2020, 12, 28), 7),
        (2025, 23, dt.date(2025, 6, 2), 3),
    ]
    for d, (y, w, start, dow) in zip(days, got):
        assert d.isocalendar()[:3] == (y, w, dow)
        assert start == d - dt.timedelta(days=dow - 1)


def test_p_value_of_known_correlation(spark):
    from geomart.functions import student_t_two_sided_p
    df = spark.createDataFrame([(0.8, 4), (1.0, 10), (None, 10), (0.5, 2)], "r double, n bigint")
    got = [r[0] for r in df.select(student_t_two_sided_p(F.col("r"), F.col("n"))).collect()]
    assert abs(got[0] - 0.2) < 1e-9
    assert got[1:] == [0.0, None, None]


def t_two_sided_p(r, n):
    """Student's t two-sided p-value by the finite series for integer degrees of freedom."""
    import math
    df = n - 2
    t = r * math.sqrt(df / (1 - r * r))
    theta = math.atan(abs(t) / math.sqrt(df))
    c = math.cos(theta) ** 2
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, df // 2):
            term *= c * (2 * k - 1) / (2 * k)
            total += term
        a = math.sin(theta) * total
    else:
        term, total = 1.0, 1.0 if df > 1 else 0.0
        for k in range(1, (df - 1) // 2):
            term *= c * (2 * k) / (2 * k + 1)
            total += term
        a = 2 / math.pi * (theta + (math.sin(theta) * math.cos(theta) * total if df > 1 else 0.0))
    return 1 - a


def test_p_values_match_the_t_series(spark):
    import random
    from geomart.functions import student_t_two_sided_p
    rnd = random.Random(9)
    cases = [(rnd.uniform(-0.95, 0.95), rnd.randint(3, 60)) for _ in range(40)]
    df = spark.createDataFrame(cases, "r double, n bigint")
    got = [row[0] for row in df.select(student_t_two_sided_p(F.col("r"), F.col("n"))).collect()]
    for (r, n), p in zip(cases, got):
        assert abs(p - t_two_sided_p(r, n)) < 1e-9
