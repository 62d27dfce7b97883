"""Reports that set regions beside each other: by size, by neighbourhood and against chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.stats import hypergeometric_tail
from geomart.operators.proximity import EARTH_RADIUS_KM
from geomart.operators.stats import spearman
from geomart.sources.boundaries import region_edges

ALL_REGIONS = "ALL"
WEEKS = range(1, 54)


def ring_area(ring: Column) -> Column:
    """Square kilometres that a ring encloses on the sphere, whatever its direction.

    Edges run straight in longitude and latitude, so the strip between an edge
    and the equator has the width of the edge times the mean sine of its
    latitudes, which is the sine of the middle one times sin(h) / h, h being
    half the difference.
    """
    n = F.size(ring)

    def strip(i: Column) -> Column:
        a, b = ring[i], ring[(i + 1) % n]
        half = F.radians(b[1] - a[1]) / 2
        mean = F.sin(F.radians(a[1] + b[1]) / 2) * F.when(half == 0, 1.0).otherwise(F.sin(half) / half)
        return F.radians(b[0] - a[0]) * mean

    strips = F.when(n > 2, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), lambda total, i: total + strip(i)))
    return F.coalesce(F.abs(strips), F.lit(0.0)) * EARTH_RADIUS_KM**2


def region_areas(regions: DataFrame) -> DataFrame:
    """``oblast_name`` and ``area_km2`` of every named region: all its parts, without their holes."""

    def part(rings: Column) -> Column:
        holes = F.aggregate(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))), F.lit(0.0),
                            lambda total, ring: total + ring_area(ring))
        return F.when(F.size(rings) > 0, ring_area(rings[0]) - holes).otherwise(0.0)

    area = F.aggregate("polygons", F.lit(0.0), lambda total, rings: total + part(rings))
    return (regions.where(F.col("shape_name").isNotNull()).groupBy(F.col("shape_name").alias("oblast_name"))
            .agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("area_km2")))


def region_density(regions: DataFrame, panel: DataFrame) -> DataFrame:
    """Incidents and detections of each region per 1,000 square kilometres."""
    totals = panel.groupBy("oblast_name").agg(F.sum("n_events").alias("events"), F.sum("n_detections").alias("detections"))
    counted = region_areas(regions).join(totals, "oblast_name", "left").select(
        "oblast_name", "area_km2", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"))
    return counted.select("*", *[(F.try_divide(F.col(c), F.col("area_km2")) * 1000).alias(f"{c}_per_1000_km2")
                                 for c in ("events", "detections")])


def region_neighbours(regions: DataFrame) -> DataFrame:
    """``region`` and ``neighbour``: named regions that share a stretch of border, in both directions."""
    a, b = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    names = regions.where(F.col("shape_name").isNotNull()).select("feature_index", F.col("shape_name").alias("region"))
    edges = (region_edges(regions).where(a != b).join(names, "feature_index")
             .select("region", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    other = edges.withColumnRenamed("region", "neighbour")
    return edges.join(other, ["a", "b"]).where("region <> neighbour").select("region", "neighbour").distinct()


def spatial_lag_correlation(regions: DataFrame, panel: DataFrame) -> DataFrame:
    """Spearman correlation of a region-day's incidents with its own detections and with the mean of its neighbours'.

    A neighbour without a row that day counts as 0; regions without neighbours are left out.
    """
    near = region_neighbours(regions)
    near = near.join(near.groupBy("region").agg(F.count(F.lit(1)).alias("n_neighbours")), "region")
    days = panel.select(F.col("oblast_name").alias("region"), "day", "n_events", F.col("n_detections").alias("own"))
    theirs = panel.select(F.col("oblast_name").alias("neighbour"), "day", "n_detections")
    values = (days.join(near, "region").join(theirs, ["neighbour", "day"], "left")
              .groupBy("region", "day", "n_events", "own", "n_neighbours")
              .agg((F.coalesce(F.sum("n_detections"), F.lit(0)) / F.col("n_neighbours")).alias("neighbours")))
    long = values.select("n_events", F.inline(F.array(*[
        F.struct(F.lit(scope).alias("scope"), F.col(scope).cast("double").alias("value")) for scope in ("own", "neighbours")])))
    scopes = panel.sparkSession.createDataFrame([("own",), ("neighbours",)], "scope string")
    return scopes.join(spearman(long, "n_events", "value", ["scope"]), "scope", "left").select(
        "scope", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho", "p")


def corroboration_vs_chance(panel: DataFrame, days: int) -> DataFrame:
    """Corroborated days of each region beside the number expected if its fires fell on random days.

    ``panel`` covers a window of ``days`` days.  ``p`` is the probability of at
    least as many corroborated days by chance.  One more row sums all regions.
    """
    def tally(flag: str, name: str) -> Column:
        return F.count_if(flag).cast("bigint").alias(name)

    per = panel.groupBy("oblast_name").agg(tally("has_events", "event_days"), tally("has_detections", "fire_days"),
                                           tally("corroborated", "corroborated_days"))
    per = per.withColumn("expected_days", F.col("event_days") * F.col("fire_days") / F.lit(float(days)))
    counts = ["event_days", "fire_days", "corroborated_days"]
    total = per.agg(F.lit(ALL_REGIONS).alias("oblast_name"),
                    *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce(F.sum("expected_days"), F.lit(0.0)).alias("expected_days"))
    chance = hypergeometric_tail(days, "fire_days", "event_days", "corroborated_days")
    return (per.withColumn("p", chance).unionByName(total.withColumn("p", F.lit(None).cast("double")))
            .select("oblast_name", *counts, "expected_days",
                    F.try_divide(F.col("corroborated_days"), F.col("expected_days")).alias("lift"), "p"))


def region_week_heatmap(weekly: DataFrame) -> DataFrame:
    """Incidents of each region and ISO year with one column per ISO week, 0 where there are none."""
    cells = [F.coalesce(F.sum(F.when(F.col("iso_week") == w, F.col("n_events"))), F.lit(0)).cast("bigint").alias(f"w{w:02d}")
             for w in WEEKS]
    return weekly.groupBy("oblast_name", "oblast_pcode", "iso_year").agg(*cells)
