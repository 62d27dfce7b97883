"""Detection service payloads: headed CSV bodies, one per requested chunk.

A backfill request asks for ``total_days`` days from ``start_date`` in calls
of at most ``chunk_days`` days; each call's response is one payload row.
A body without the word ``latitude`` is a plain-text notice (no data).
Column order differs between sensors, so values are matched to the body's
own header line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.parsing import strict_date
from geomart.tables import FIRE_FIELDS

# Numeric detection columns and their types; everything else stays text.
NUMERIC_TYPES = {
    "latitude": "double", "longitude": "double", "bright_ti4": "double", "bright_ti5": "double",
    "scan": "double", "track": "double", "frp": "double", "acq_time": "bigint", "type": "int",
}
PARSED_FIELDS = [name for name, _ in FIRE_FIELDS] + ["type"]


def tile_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chunks of every valid request, and the requests rejected for chunk size <= 0.

    Chunk k starts on start + k * chunk_days and spans
    min(chunk_days, total_days - k * chunk_days) days, while
    k * chunk_days < total_days.
    """
    start = strict_date("start_date")
    t, c = F.col("total_days"), F.col("chunk_days")
    valid = requests.where((c > 0) & (t > 0) & start.isNotNull())
    n_chunks = F.ceil(t / c).cast("int")
    tiles = valid.select("request_id", "sensor_source", start.alias("__s"), t.alias("__t"), c.alias("__c"),
                         F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no"))
    tiles = tiles.select(
        "request_id", "sensor_source", F.col("chunk_no").cast("int").alias("chunk_no"),
        F.date_add("__s", F.col("chunk_no") * F.col("__c")).alias("chunk_start"),
        F.least(F.col("__c"), F.col("__t") - F.col("chunk_no") * F.col("__c")).cast("int").alias("span_days"),
    )
    rejected = requests.where(c <= 0).select("request_id", "sensor_source", "chunk_days")
    return tiles, rejected


def is_notice(body: str = "body"):
    return ~F.lower(F.col(body)).contains("latitude")


def parse_payloads(payloads: DataFrame, keep: Sequence[str] = ("payload_id", "sensor_source")) -> DataFrame:
    """One typed row per data line of every non-notice body, repeats included.

    Lines split on ``\\n`` or ``\\r\\n``; the first line is the header and
    blank lines are skipped.  Empty values are NULL; ``0005`` and ``5`` both
    read as 5.
    """
    bodies = payloads.where(~is_notice()).select(*keep, F.split("body", r"\r?\n").alias("__lines"))
    header = F.transform(F.split(F.col("__lines")[0], ","), lambda h: F.trim(h))
    # Where each field stands in this body's lines; -1 where the header lacks it.
    places = F.array(*[(F.array_position("__h", f) - 1).cast("int") for f in PARSED_FIELDS])
    lines = (bodies.withColumn("__h", header)
             .select(*keep, places.alias("__at"), F.posexplode("__lines").alias("__pos", "__line")))
    lines = lines.where((F.col("__pos") > 0) & (F.length(F.trim("__line")) > 0))
    # Lines without a double quote split on every comma; a quoted line splits
    # only on commas outside quotes, and its quoted values lose their quotes.
    quoted = F.transform(
        F.split("__line", r',(?=(?:[^"]*"[^"]*")*[^"]*$)'),
        lambda v: F.when(v.startswith('"') & v.endswith('"') & (F.length(v) >= 2),
                         F.replace(F.substring(v, 2, F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v))
    split = F.when(F.col("__line").contains('"'), quoted).otherwise(F.split("__line", ","))
    rec = lines.select(*keep, "__at", split.alias("__values"))

    def field(name: str):
        raw = F.get("__values", F.col("__at")[PARSED_FIELDS.index(name)])
        raw = F.when(F.length(raw) > 0, raw)
        t = NUMERIC_TYPES.get(name)
        if t == "double":
            return raw.try_cast("double").alias(name)
        if t in ("bigint", "int"):
            return raw.try_cast(t).alias(name)
        return raw.alias(name)

    return rec.select(*keep, *[field(f) for f in PARSED_FIELDS])


def payload_days(payloads: DataFrame, tiles: DataFrame) -> DataFrame:
    """Each payload with the first and last day of its chunk (NULLs if invalid)."""
    t = tiles.select("request_id", "chunk_no", "chunk_start",
                     F.date_add("chunk_start", F.col("span_days") - 1).alias("chunk_end"))
    return payloads.join(t, ["request_id", "chunk_no"], "left")


def in_area_and_chunk(west: float, south: float, east: float, north: float):
    """Predicate over parsed lines joined to their chunk days."""
    d = strict_date("acq_date")
    return (F.col("longitude").between(west, east) & F.col("latitude").between(south, north)
            & d.between(F.col("chunk_start"), F.col("chunk_end")))


def lines_in_area(payloads: DataFrame, tiles: DataFrame, area: tuple[float, float, float, float],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Parsed lines with a ``kept`` flag: inside the area and the payload's chunk days.

    The days join the payload row and travel with its lines, so lines are not shuffled to learn them.
    """
    dated = payload_days(payloads, tiles)
    parsed = parse_payloads(dated, keep=("payload_id", "sensor_source", "chunk_start", "chunk_end", *keep))
    return parsed.withColumn("kept", F.coalesce(in_area_and_chunk(*area), F.lit(False)))


def payload_counts(payloads: DataFrame, tiles: DataFrame, area: tuple[float, float, float, float]) -> DataFrame:
    """Per payload (notices included): data lines and lines kept by area and chunk days."""
    lines = lines_in_area(payloads, tiles, area)
    per = lines.groupBy("payload_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                                          F.count_if("kept").cast("bigint").alias("n_kept"))
    return (payloads.select("payload_id").join(per, "payload_id", "left")
            .select("payload_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept")))


def run_instant(payloads: DataFrame, existing: DataFrame) -> DataFrame:
    """One landing instant for a run: its latest fetch, raised above the latest existing load."""
    fetched = payloads.agg(F.max("fetched_at").alias("fetched")).withColumn("__k", F.lit(1))
    latest = existing.agg(F.max("_ingested_at").alias("latest")).withColumn("__k", F.lit(1))
    j = fetched.join(latest, "__k")
    instant = F.when(F.col("latest").isNull() | (F.col("fetched") > F.col("latest")), F.col("fetched")).otherwise(
        F.timestamp_micros(F.unix_micros("latest") + 1))
    return j.select(instant.alias("_ingested_at"))


def bronze_lines(payloads: DataFrame, requests: DataFrame, area: tuple[float, float, float, float],
                 tag: str) -> DataFrame:
    """Bronze rows of payloads that carry the ``_ingested_at`` of their load.

    Lines outside the area or the chunk's days are dropped, as are columns
    the bronze table lacks.
    """
    tiles, _ = tile_requests(requests)
    lines = lines_in_area(payloads, tiles, area, keep=("_ingested_at",)).where("kept")
    return lines.select(*[name for name, _ in FIRE_FIELDS], "sensor_source", F.lit(tag).alias("_source"),
                        "_ingested_at", F.to_date("_ingested_at").alias("ingest_date"))


def land_payloads(payloads: DataFrame, requests: DataFrame, existing: DataFrame,
                  area: tuple[float, float, float, float], tag: str) -> DataFrame:
    """Rows to append to the bronze detection table from one run of payloads, which share one instant."""
    instant = run_instant(payloads, existing).withColumn("__k", F.lit(1))
    timed = payloads.withColumn("__k", F.lit(1)).join(F.broadcast(instant), "__k")
    return bronze_lines(timed, requests, area, tag)
