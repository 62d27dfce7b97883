"""Positions for incidents whose latest delivery has none that can be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.parsing import decimal_or_null, strict_date
from geomart.operators.spatial import RegionIndex, attach_regions

LOADED = "_ingested_at"


def tolerant_position() -> Column:
    """(latitude, longitude) of a bronze row, decimal commas allowed; NULL unless both can be read."""
    lat, lon = (decimal_or_null(F.replace(F.col(c), F.lit(","), F.lit("."))) for c in ("latitude", "longitude"))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("latitude"), lon.alias("longitude")))


def position_repairs(bronze: DataFrame, index: RegionIndex) -> DataFrame:
    """One row per incident whose latest delivery lacks a coordinate, with the best position known for it.

    That is the position of its latest delivery that has one, else the most
    frequent position of incidents in the same town (``location`` and
    ``admin2``), else none; ``position_from`` says which.  Deliveries are
    reduced to one row per incident, and incidents to one row per town, before
    anything is joined.
    """
    lacks = decimal_or_null("latitude").isNull() | decimal_or_null("longitude").isNull()
    rows = bronze.select("event_id_cnty", LOADED, tolerant_position().alias("position"), F.struct(
        strict_date("event_date").alias("event_date"), "location", "admin2", lacks.alias("lacks"),
        tolerant_position().alias("last_position")).alias("row"))
    incidents = rows.groupBy("event_id_cnty").agg(
        F.max_by("row", LOADED).alias("row"),
        F.max_by("position", F.when(F.col("position").isNotNull(), F.col(LOADED))).alias("delivered"),
    ).select("event_id_cnty", "row.*", "delivered")

    town = ["location", "admin2"]
    places = (incidents.where((F.col("location") != "") & (F.col("admin2") != "") & F.col("last_position").isNotNull())
              .groupBy(*town, "last_position").agg(F.count(F.lit(1)).alias("n")))
    towns = places.groupBy(*town).agg(F.min_by("last_position", F.struct(-F.col("n"), "last_position")).alias("usual"))
    found = incidents.where("lacks").join(towns, town, "left").select(
        "event_id_cnty", "event_date",
        F.when(F.col("delivered").isNotNull(), "delivery").when(F.col("usual").isNotNull(), "town").otherwise("none")
        .alias("position_from"),
        F.coalesce("delivered", "usual").alias("position"),
    ).select("event_id_cnty", "event_date", "position_from", F.col("position.latitude").alias("latitude"),
             F.col("position.longitude").alias("longitude"))
    return attach_regions(found, index, "longitude", "latitude")


def with_repaired_positions(silver_events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Silver incidents with the position and region of their repair, where one was found."""
    place = ["latitude", "longitude", "oblast_name", "oblast_pcode"]
    known = repairs.where("position_from != 'none'").select("event_id_cnty", F.struct(*place).alias("__repair"))
    return silver_events.join(known, "event_id_cnty", "left").select(*[
        F.when(F.col("__repair").isNotNull(), F.col("__repair")[c]).otherwise(F.col(c)).alias(c) if c in place else c
        for c in silver_events.columns])
