"""Incident feed pages: JSON envelopes whose ``data`` array holds records.

A page table has one row per fetched page (``page_id``, ``pull_id``,
``fetched_at``, ``body``).  A pull is one landing batch.  Records are parsed
in the JVM with an explicit record schema; every field is kept as text, a
JSON number as its digits, and a JSON null or an absent field as NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.parsing import strict_date
from geomart.tables import INCIDENT_FIELDS

# A field some deliveries add to every record.
OPTIONAL_EXTRA_FIELDS = ["civilian_targeting"]
# Holds the fields of a mended record that the feed's table has no column for.
OTHER_FIELDS = "other_fields"


def record_schema(fields: Sequence[str]) -> str:
    cols = ", ".join(f"`{f}`: variant" for f in fields)
    return f"struct<data: array<struct<{cols}>>>"


def json_text(value: str | Column) -> Column:
    """A JSON value as text: a string as it is, a number as its shortest decimal text (3.0 and 3e0 give 3)."""
    text = F.try_variant_get(value, "$", "string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(plain, text)).otherwise(text)


def flatten_pages(pages: DataFrame, fields: Sequence[str] = (*INCIDENT_FIELDS, *OPTIONAL_EXTRA_FIELDS),
                  keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per element of each page's data array, all fields as text.

    A page without data, with a null or an empty array gives no rows; a
    record repeated on two pages gives two rows.
    """
    parsed = pages.select(*keep, F.from_json("body", record_schema(fields)).alias("__j"))
    return parsed.select(*keep, F.inline("__j.data")).select(*keep, *[json_text(f).alias(f) for f in fields])


def filter_feed(records: DataFrame, countries: Sequence[str], start: str | dt.date,
                date_col: str = "event_date", country_col: str = "country") -> DataFrame:
    """Records of the listed countries (exact text) dated on or after ``start``."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    d = strict_date(date_col)
    return records.where(F.col(country_col).isin(list(countries)) & (d >= F.lit(s)))


def pull_schema_check(pages: DataFrame, expected: Sequence[str] = INCIDENT_FIELDS,
                      pull_col: str = "pull_id") -> DataFrame:
    """Per pull: record count and the field-name and type differences to ``expected``.

    Records are read as ``map<string, variant>`` so each value's JSON type is
    visible; a non-null value that is not a JSON string makes its field
    non-text.  A field is extra when it is not expected, also if it is named
    like a lineage column, and missing when an expected field appears in no
    record.  A pull is accepted when no field is extra, missing or non-text.
    """
    recs = (pages.select(pull_col, F.from_json("body", "struct<data: array<map<string, variant>>>").alias("__j"))
            .select(pull_col, F.explode("__j.data").alias("rec")))
    non_text = F.map_keys(F.map_filter(
        "rec", lambda k, v: v.isNotNull() & ~F.schema_of_variant(v).isin("STRING", "VOID")))
    per_rec = recs.select(pull_col, F.map_keys("rec").alias("keys"), non_text.alias("bad"))
    keys = per_rec.select(pull_col, F.explode("keys").alias("k")).distinct()
    bad = per_rec.select(pull_col, F.explode("bad").alias("k")).distinct()
    n = per_rec.groupBy(pull_col).agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    fields = keys.groupBy(pull_col).agg(F.collect_set("k").alias("fields"))
    nontext = bad.groupBy(pull_col).agg(F.collect_set("k").alias("nontext"))
    pulls = pages.select(pull_col).distinct()
    exp = F.array(*[F.lit(f) for f in expected])
    j = pulls.join(n, pull_col, "left").join(fields, pull_col, "left").join(nontext, pull_col, "left")
    have = F.coalesce("fields", F.array().cast("array<string>"))
    extra = F.array_sort(F.array_except(have, exp))
    missing = F.array_sort(F.array_except(exp, have))
    ntext = F.array_sort(F.coalesce("nontext", F.array().cast("array<string>")))
    out = j.select(
        pull_col,
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.array_join(extra, ",").alias("extra_fields"),
        F.array_join(missing, ",").alias("missing_fields"),
        F.array_join(ntext, ",").alias("non_text_fields"),
    )
    return out.withColumn("accepted", (F.col("extra_fields") == "") & (F.col("missing_fields") == "")
                          & (F.col("non_text_fields") == ""))


def pull_instants(pages: DataFrame, latest_existing: DataFrame, pull_col: str = "pull_id") -> DataFrame:
    """One landing instant per pull, later than every existing load and different for every pull.

    A pull lands at its fetch completion (its latest page's ``fetched_at``),
    raised just above the pull before it, or the latest existing load, where
    that is not earlier.  ``latest_existing`` is a one-row frame with column
    ``latest``.
    """
    per_pull = pages.groupBy(pull_col).agg(F.max("fetched_at").alias("fetched"))
    # One row per pull of the batch: ordering them needs no partitioning.
    order = Window.orderBy("fetched", pull_col)
    ranked = per_pull.withColumn("__ord", F.row_number().over(order))
    j = ranked.withColumn("__k", F.lit(1)).join(F.broadcast(latest_existing.withColumn("__k", F.lit(1))), "__k")
    earliest = F.greatest(F.unix_micros("fetched"), F.unix_micros("latest") + 1, F.lit(0))
    instant = F.timestamp_micros(F.max(earliest - F.col("__ord")).over(order) + F.col("__ord"))
    return j.select(pull_col, instant.alias("_ingested_at"))


def bronze_records(pages: DataFrame, countries: Sequence[str], start: str | dt.date, tag: str,
                   fields: Sequence[str] = INCIDENT_FIELDS) -> DataFrame:
    """Bronze rows of pages that carry the ``_ingested_at`` of their load; repeated records are kept."""
    kept = filter_feed(flatten_pages(pages, fields, keep=("_ingested_at",)), countries, start)
    return kept.select(*fields, F.lit(tag).alias("_source"), "_ingested_at",
                       F.to_date("_ingested_at").alias("ingest_date"))


def mended_records(pages: DataFrame, countries: Sequence[str], start: str | dt.date, tag: str,
                   fields: Sequence[str] = INCIDENT_FIELDS) -> DataFrame:
    """Bronze rows of pages whose records have other fields than the feed's, or values that are not text.

    Values become text and absent fields NULL.  Fields without a column stay
    with their record as a JSON object in ``other_fields`` (NULL if none).
    """
    records = (pages.select("_ingested_at", F.from_json("body", "struct<data: array<map<string, variant>>>").alias("__j"))
               .select("_ingested_at", F.explode("__j.data").alias("rec")))
    others = F.map_filter("rec", lambda name, _: ~name.isin(list(fields)))
    typed = records.select("_ingested_at", *[json_text(F.col("rec")[f]).alias(f) for f in fields],
                           F.when(F.size(others) > 0, F.to_json(others)).alias(OTHER_FIELDS))
    return filter_feed(typed, countries, start).select(
        *fields, OTHER_FIELDS, F.lit(tag).alias("_source"), "_ingested_at",
        F.to_date("_ingested_at").alias("ingest_date"))


def land_pages(pages: DataFrame, existing: DataFrame, countries: Sequence[str], start: str | dt.date,
               tag: str, fields: Sequence[str] = INCIDENT_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Rows to append to the bronze incident table, and the per-pull check.

    Only accepted pulls land; every kept record becomes one row with its
    batch's lineage columns.  Verdicts and instants join the pages, not their
    many records.
    """
    check = pull_schema_check(pages, fields)
    instants = pull_instants(pages, existing.agg(F.max("_ingested_at").alias("latest")))
    accepted = check.where("accepted").select("pull_id").join(instants, "pull_id")
    return bronze_records(pages.join(F.broadcast(accepted), "pull_id"), countries, start, tag, fields), check
