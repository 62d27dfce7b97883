"""Which requested days of detection data never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.parsing import strict_date
from geomart.sources.payloads import is_notice


def runs_of_days(days: DataFrame, by: str) -> DataFrame:
    """Unbroken runs among distinct (``by``, ``day``): first and last day and their number.

    Within a run, a day less its place in the order of days stays the same.
    """
    place = F.row_number().over(Window.partitionBy(by).orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", place)).groupBy(by, "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).cast("bigint").alias("n_days"))
            .drop("run"))


def coverage_gaps(tiles: DataFrame, payloads: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs of requested days without data, per sensor.

    ``tiles`` are the chunks of the requests.  A day is covered if a payload
    with data answers a chunk that includes it, even one without detections
    that day, or if ``landed`` has a detection of the sensor on it.
    """
    last = F.date_add("chunk_start", F.col("span_days") - 1)
    day = F.explode(F.sequence("chunk_start", last)).alias("day")
    asked = tiles.select("sensor_source", day).distinct()
    answered = tiles.join(payloads.where(~is_notice()).select("request_id", "chunk_no").distinct(),
                          ["request_id", "chunk_no"], "left_semi").select("sensor_source", day)
    seen = landed.select("sensor_source", "acq_date").distinct().select("sensor_source", strict_date("acq_date").alias("day"))
    missing = asked.join(answered.union(seen).distinct(), ["sensor_source", "day"], "left_anti")
    return runs_of_days(missing, "sensor_source")
