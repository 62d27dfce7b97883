"""Regional marts: daily and weekly roll-ups and the corroboration panel.

The panel is sparse: a region-day exists only when at least one feed has a
record there.  Both sides are aggregated before the full outer join, so the
join sees at most one row per region-day and side, and Spark runs every
aggregate as partial plus final (a busy region is pre-aggregated per task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.calendar import iso_week, iso_week_start, iso_year
from geomart.functions.stats import steady_sum


def window_bounds(start: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """[start, start + days - 1], both ends included."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    if days <= 0:
        raise ValueError("a window needs at least one day")
    return s, s + dt.timedelta(days=days - 1)


def daily_incidents(silver_events: DataFrame, start: str | dt.date, days: int,
                    region_col: str = "oblast_name") -> DataFrame:
    """Incidents and fatalities per region and day inside the window."""
    lo, hi = window_bounds(start, days)
    return (
        silver_events
        .where(F.col(region_col).isNotNull() & F.col("event_date").between(F.lit(lo), F.lit(hi)))
        .groupBy(F.col(region_col).alias("oblast_name"), F.col("event_date").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_events"),
             F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"))
    )


def daily_detections(silver_fires: DataFrame, region_col: str = "oblast_name",
                     start: str | dt.date | None = None, days: int | None = None) -> DataFrame:
    """Detections and summed radiative power per region and UTC day.

    No window applies unless one is given.  A region-day whose ``frp``
    values are all NULL has ``total_frp`` 0.
    """
    day = F.to_date(F.col("acq_datetime"))
    rows = silver_fires.where(F.col(region_col).isNotNull() & F.col("acq_datetime").isNotNull())
    if start is not None and days is not None:
        lo, hi = window_bounds(start, days)
        rows = rows.where(day.between(F.lit(lo), F.lit(hi)))
    return (
        rows.groupBy(F.col(region_col).alias("oblast_name"), day.alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_detections"),
             F.coalesce(steady_sum("frp"), F.lit(0.0)).alias("total_frp"))
    )


def presence_flags(df: DataFrame) -> DataFrame:
    """Set ``has_events``, ``has_detections`` and ``corroborated`` from the counts."""
    return df.withColumns({
        "has_events": F.col("n_events") > 0,
        "has_detections": F.col("n_detections") > 0,
    }).withColumn("corroborated", F.col("has_events") & F.col("has_detections"))


def corroboration_panel(events_daily: DataFrame, detections_daily: DataFrame) -> DataFrame:
    """Full outer join of the two daily sides, missing measures as 0, with flags."""
    joined = events_daily.join(detections_daily, ["oblast_name", "day"], "full")
    filled = joined.select(
        "oblast_name", "day",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("fatalities", F.lit(0)).cast("bigint").alias("fatalities"),
        F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
        F.coalesce("total_frp", F.lit(0.0)).cast("double").alias("total_frp"),
    )
    return presence_flags(filled)


PANEL_KEY = ["oblast_name", "day"]
PANEL_MEASURES = ["n_events", "fatalities", "n_detections", "total_frp"]
# Sums of the same values may differ by this share, depending on their order.
SAME_SUM = 1e-9


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Region-days that one build of the panel lacks, or whose measures differ between the two.

    ``change`` is ``added``, ``removed`` or ``revised``; a build without the
    region-day counts as zeros and false.
    """
    measures = [*PANEL_MEASURES, "corroborated"]

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(*PANEL_KEY, *[F.col(c).alias(f"{c}_{suffix}") for c in measures],
                         F.lit(True).alias(f"_{suffix}"))

    joined = side(before, "before").join(side(after, "after"), PANEL_KEY, "full")
    a, b = F.coalesce("total_frp_before", F.lit(0.0)), F.coalesce("total_frp_after", F.lit(0.0))
    differs = F.abs(a - b) > SAME_SUM * F.greatest(F.abs(a), F.abs(b))
    for c in PANEL_MEASURES[:3]:
        differs |= F.col(f"{c}_before") != F.col(f"{c}_after")
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").when(differs, "revised")
    return joined.withColumn("change", change).where("change IS NOT NULL").select(
        *PANEL_KEY, "change",
        *[F.coalesce(f"{c}_{s}", F.lit(False if c == "corroborated" else 0)).cast(after.schema[c].dataType)
          .alias(f"{c}_{s}") for c in measures for s in ("before", "after")])


def corroboration_rate(panel: DataFrame) -> DataFrame:
    """Event-days, corroborated days and their ratio (NULL with no event-days)."""
    return panel.agg(
        F.count_if("has_events").cast("bigint").alias("event_days"),
        F.count_if("corroborated").cast("bigint").alias("corroborated_days"),
    ).withColumn("rate", F.try_divide(F.col("corroborated_days").cast("double"), F.col("event_days")))


def rate_by_window_length(silver_events: DataFrame, silver_fires: DataFrame, start: str | dt.date,
                          lengths: list[int]) -> DataFrame:
    """Headline rate for windows of several lengths from one start day.

    Event-days and detection-days are reduced to distinct (region, day)
    first; each event-day is then counted once for every window that holds
    it, so all lengths come from one pass.
    """
    lo, hi = window_bounds(start, max(lengths))
    ev = (silver_events.where(F.col("oblast_name").isNotNull() & F.col("event_date").between(F.lit(lo), F.lit(hi)))
          .select("oblast_name", F.col("event_date").alias("day")).distinct())
    det_day = F.to_date("acq_datetime")
    seen = (silver_fires.where(F.col("oblast_name").isNotNull() & det_day.between(F.lit(lo), F.lit(hi)))
            .select("oblast_name", det_day.alias("day")).distinct().withColumn("seen", F.lit(True)))
    flagged = ev.join(seen, ["oblast_name", "day"], "left")
    lens = F.explode(F.array(*[F.lit(int(n)) for n in sorted(set(lengths))]))
    per = (flagged.select("day", "seen", lens.alias("window_days"))
           .where(F.datediff("day", F.lit(lo)) < F.col("window_days"))
           .groupBy("window_days")
           .agg(F.count(F.lit(1)).cast("bigint").alias("event_days"),
                F.count_if(F.coalesce("seen", F.lit(False))).cast("bigint").alias("corroborated_days")))
    spark = silver_events.sparkSession
    all_lens = spark.createDataFrame([(int(n),) for n in sorted(set(lengths))], "window_days int")
    out = all_lens.join(per, "window_days", "left")
    return out.select(
        F.col("window_days").cast("int").alias("window_days"),
        F.date_add(F.lit(lo), F.col("window_days") - 1).alias("window_end"),
        F.coalesce("event_days", F.lit(0)).cast("bigint").alias("event_days"),
        F.coalesce("corroborated_days", F.lit(0)).cast("bigint").alias("corroborated_days"),
    ).withColumn("rate", F.try_divide(F.col("corroborated_days").cast("double"), F.col("event_days")))


def weekly_rollup(silver_events: DataFrame) -> DataFrame:
    """Incidents and fatalities per region, region code and ISO week.

    Every grouping key must be present: a region with no code is left out.
    """
    d = F.col("event_date")
    return (
        silver_events
        .where(F.col("oblast_name").isNotNull() & F.col("oblast_pcode").isNotNull() & d.isNotNull())
        .groupBy("oblast_name", "oblast_pcode",
                 iso_year(d).cast("bigint").alias("iso_year"),
                 iso_week(d).cast("bigint").alias("iso_week"),
                 iso_week_start(d).alias("week_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_events"),
             F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"))
    )


def weekly_corroboration(silver_events: DataFrame, silver_fires: DataFrame) -> DataFrame:
    """Incidents beside detections per region and ISO week, over all dates."""
    ev_d = F.col("event_date")
    ev = (silver_events.where(F.col("oblast_name").isNotNull() & ev_d.isNotNull())
          .groupBy("oblast_name", iso_year(ev_d).alias("iso_year"), iso_week(ev_d).alias("iso_week"))
          .agg(F.count(F.lit(1)).cast("bigint").alias("n_events")))
    fd = F.to_date("acq_datetime")
    fi = (silver_fires.where(F.col("oblast_name").isNotNull() & F.col("acq_datetime").isNotNull())
          .groupBy("oblast_name", iso_year(fd).alias("iso_year"), iso_week(fd).alias("iso_week"))
          .agg(F.count(F.lit(1)).cast("bigint").alias("n_detections")))
    j = ev.join(fi, ["oblast_name", "iso_year", "iso_week"], "full")
    return j.select(
        "oblast_name", "iso_year", "iso_week",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
    ).withColumn("corroborated", (F.col("n_events") > 0) & (F.col("n_detections") > 0))
