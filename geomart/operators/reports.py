"""Summaries of the marts and silver tables for analysts and dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.operators.marts import presence_flags


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value.

    ``rint`` of the scaled double matches how a float formatter rounds 0.125
    to 0.12, where Spark's ``round`` (half up) would give 0.13.
    """
    scale = 10.0 ** digits
    return F.rint(c * scale) / scale


def presence_state(panel: DataFrame) -> DataFrame:
    """Label each region-day by which feeds are present."""
    state = (
        F.when(F.col("has_events") & F.col("has_detections"), "both")
        .when(F.col("has_events"), "event only")
        .when(F.col("has_detections"), "detection only")
        .otherwise("neither")
    )
    return panel.select("oblast_name", "day", state.alias("state"))


def state_composition(states: DataFrame, digits: int = 3) -> DataFrame:
    """Count and share of region-days per state (states that occur only)."""
    counts = states.groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # At most four rows after the aggregation, so one window over all of them.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("state", "n", round_half_even(F.col("n") / total, digits).alias("share"))


def region_summary(panel: DataFrame) -> DataFrame:
    """Per region: totals, its own corroboration rate over all its rows, days and detections per event."""
    return panel.groupBy("oblast_name").agg(
        F.sum("n_events").cast("bigint").alias("events"),
        F.sum("n_detections").cast("bigint").alias("detections"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
        F.avg(F.col("corroborated").cast("double")).alias("corroboration_rate"),
        F.countDistinct("day").cast("bigint").alias("days"),
    ).withColumn("det_per_event", F.try_divide(F.col("detections").cast("double"), F.col("events")))


def daily_totals(panel: DataFrame) -> DataFrame:
    """National series: incidents and detections per day over all regions."""
    return panel.groupBy("day").agg(F.sum("n_events").cast("bigint").alias("events"),
                                    F.sum("n_detections").cast("bigint").alias("detections"))


def category_summary(silver_events: DataFrame, category: str = "event_type") -> DataFrame:
    """Rows and total fatalities per category; NULL forms its own group."""
    return silver_events.groupBy(category).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"))


def rate_by_region(panel: DataFrame, regions: Sequence[str], all_label: str = "ALL") -> DataFrame:
    """Headline rate of each listed region and of all of them together.

    Listed regions without rows give 0, 0 and NULL.
    """
    spark = panel.sparkSession
    wanted = spark.createDataFrame([(r,) for r in regions], "oblast_name string")
    rows = panel.join(F.broadcast(wanted), "oblast_name")
    per = rows.groupBy("oblast_name").agg(F.count_if("has_events").alias("e"), F.count_if("corroborated").alias("c"))
    per = wanted.join(per, "oblast_name", "left")
    overall = per.agg(F.lit(all_label).alias("oblast_name"), F.sum("e").alias("e"), F.sum("c").alias("c"))
    both = per.unionByName(overall)
    return both.select(
        "oblast_name",
        F.coalesce("e", F.lit(0)).cast("bigint").alias("event_days"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("corroborated_days"),
    ).withColumn("rate", F.try_divide(F.col("corroborated_days").cast("double"), F.col("event_days")))


def corroboration_by_source(events_daily: DataFrame, silver_fires: DataFrame, source_col: str = "sensor_source") -> DataFrame:
    """Headline rate recomputed with each detection source alone.

    Detections are first reduced to distinct (source, region, day), then
    joined to the event-days.
    """
    seen = (silver_fires.where(F.col("oblast_name").isNotNull() & F.col("acq_datetime").isNotNull())
            .select(source_col, "oblast_name", F.to_date("acq_datetime").alias("day")).distinct())
    sources = silver_fires.select(source_col).where(F.col(source_col).isNotNull()).distinct()
    event_days = events_daily.select("oblast_name", "day").distinct()
    # A global count is exactly one row; it joins every source on a constant key.
    n_days = event_days.agg(F.count(F.lit(1)).cast("bigint").alias("event_days")).withColumn("__k", F.lit(1))
    hits = seen.join(event_days, ["oblast_name", "day"]).groupBy(source_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("corroborated_days"))
    out = (sources.join(hits, source_col, "left").withColumn("__k", F.lit(1))
           .join(F.broadcast(n_days), "__k"))
    return out.select(
        source_col, "event_days", F.coalesce("corroborated_days", F.lit(0)).cast("bigint").alias("corroborated_days"),
    ).withColumn("rate", F.try_divide(F.col("corroborated_days").cast("double"), F.col("event_days")))


def label_mismatch(silver_events: DataFrame, label_col: str = "admin1") -> DataFrame:
    """Per located region, how often the feed's own label disagrees with it.

    The label is trimmed and case-folded; a NULL or empty label is a mismatch.
    """
    label = F.lower(F.regexp_replace(label_col, r"(?U)^\s+|\s+$", ""))
    mismatch = label.isNull() | (label == "") | (label != F.lower(F.col("oblast_name")))
    return (silver_events.where(F.col("oblast_name").isNotNull())
            .groupBy("oblast_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_events"),
                 F.count_if(mismatch).cast("bigint").alias("n_mismatch"))
            .withColumn("share_mismatch", F.col("n_mismatch") / F.col("n_events")))


def remap_names(df: DataFrame, aliases: Mapping[str, str], col: str = "oblast_name") -> DataFrame:
    """Replace whole values from a map; other values pass through."""
    if not aliases:
        return df
    names = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return df.withColumn(col, F.coalesce(names[F.col(col)], F.col(col)))


def fold_weekly(weekly: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Fold aliased regions into their target and re-sum the weekly mart.

    The code kept is that of the row whose original name sorts first among
    rows with a code, so an aliased city's code wins in weeks it has rows.
    """
    mapped = weekly.withColumn("__orig", F.col("oblast_name")).transform(lambda d: remap_names(d, aliases))
    coded = F.when(F.col("oblast_pcode").isNotNull(), F.struct(F.col("__orig"), F.col("oblast_pcode")))
    g = mapped.groupBy("oblast_name", "iso_year", "iso_week", "week_start").agg(
        F.min(coded).alias("__c"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.sum("fatalities").cast("bigint").alias("fatalities"))
    return g.select("oblast_name", "iso_year", "iso_week", "week_start",
                    F.col("__c.oblast_pcode").alias("oblast_pcode"), "n_events", "fatalities")


def fold_daily(panel: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Fold aliased regions, re-sum the four measures and recompute the flags."""
    mapped = remap_names(panel, aliases)
    g = mapped.groupBy("oblast_name", "day").agg(
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
        F.sum("n_detections").cast("bigint").alias("n_detections"),
        F.sum("total_frp").cast("double").alias("total_frp"))
    return presence_flags(g)


def rate_vs_volume(summary: DataFrame, strip: str = " Oblast") -> DataFrame:
    """Each region's rate beside log10 of its incident volume, with a short label."""
    return summary.select(
        "oblast_name",
        F.replace(F.col("oblast_name"), F.lit(strip), F.lit("")).alias("label"),
        "events",
        F.when(F.col("events") > 0, F.log10(F.col("events").cast("double"))).alias("log10_events"),
        "corroboration_rate",
    )


def confound_ranking(summary: DataFrame, min_events: int = 50) -> DataFrame:
    """Regions with at least ``min_events`` incidents, ranked by detections per incident.

    The ranked set has one row per region, so the global ordering window
    runs over a small table.
    """
    base = summary.where(F.col("events") >= min_events)
    w = Window.orderBy(F.col("det_per_event").desc_nulls_last(), F.col("oblast_name").asc())
    return base.select("oblast_name", F.row_number().over(w).cast("int").alias("rank"),
                       "events", "detections", "det_per_event", "corroboration_rate")


def unmatched_coverage(tables: Mapping[str, DataFrame], region_col: str = "oblast_name") -> DataFrame:
    """Rows with no region against all rows, per named table."""
    parts = [df.agg(F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                    F.count_if(F.col(region_col).isNull()).cast("bigint").alias("n_unmatched"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share_unmatched", F.try_divide(F.col("n_unmatched").cast("double"), F.col("n_rows")))


def approx_quantiles(df: DataFrame, value: str, group: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact row count and sketch-based quantiles of ``value`` per group.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so its memory does not grow with the data; the rank error is about
    1 / accuracy of the row count.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), accuracy)
    g = rows.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q"))
    return g.select(group, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
