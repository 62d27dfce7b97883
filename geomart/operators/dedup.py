"""Latest-version selection and delivery audits over append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.functions.parsing import strict_date


def dedup_latest(df: DataFrame, keys: Sequence[str], order_col: str = "_ingested_at",
                 tie_break: bool = True) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_col``.

    Ties within one load are broken on the remaining columns in table order,
    each descending with NULLs last (NaN sorts above every number), so the
    result never depends on partitioning.  A feed whose rows with equal key
    and load are copies can pass ``tie_break=False`` and sort on the load
    alone.  NULL key values compare equal.  The winning row is kept whole.

    Rows are dealt by key before anything is sorted.  Left to itself, Spark
    would also sort each input split to thin it out, and wide rows of a large
    split don't fit in memory, while few of them are older versions.  With
    floating-point keys it does so all the same: Spark normalises those for
    the window and would deal the rows a second time.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col] if tie_break else []
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    if not any(isinstance(df.schema[k].dataType, T.FractionalType) for k in keys):
        df = df.repartition(*keys)
    ranked = df.withColumn("__gm_rn", F.row_number().over(w))
    return ranked.where(F.col("__gm_rn") == 1).drop("__gm_rn")


def key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and distinct keys (NULLs equal) of a table, as one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_before"),
        F.count(F.lit(1)).cast("bigint").alias("n_after"),
    )


def dedup_funnel(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows before and after keeping one row per key, per named table."""
    parts = []
    for name, (df, keys) in tables.items():
        parts.append(key_count(df, keys).select(F.lit(name).alias("table_name"), "n_before", "n_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_removed", F.col("n_before") - F.col("n_after"))


def revision_audit(df: DataFrame, key: str, content_cols: Sequence[str], value_col: str,
                   order_col: str = "_ingested_at") -> DataFrame:
    """Keys delivered with at least two distinct contents.

    Per key: deliveries (rows), loads (distinct ``order_col``), versions
    (distinct contents, NULLs equal), and ``value_col`` in the earliest and
    latest load.  Contents are compared through a hash pre-aggregated per
    (key, load), so the shuffle carries one small row per key and load.
    """
    content = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in content_cols],
                         *[F.col(c).isNull() for c in content_cols])
    per_load = (
        df.select(F.col(key), F.col(order_col), content.alias("h"), F.col(value_col).alias("v"))
        .groupBy(key, order_col)
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("h").alias("hs"), F.min("v").alias("v"))
    )
    per_key = per_load.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("n_loads"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hs")))).cast("bigint").alias("n_versions"),
        F.min_by("v", order_col).alias("first_value"),
        F.max_by("v", order_col).alias("last_value"),
    )
    return per_key.where(F.col("n_versions") >= 2)


def first_landing_lag(df: DataFrame, key: str, date_col: str, order_col: str = "_ingested_at",
                      landed_date_col: str = "ingest_date") -> DataFrame:
    """Per key, days between the event date and the first landing."""
    first = df.groupBy(key).agg(
        F.min_by(F.struct(F.col(landed_date_col).alias("landed"), F.col(date_col).alias("d")), order_col).alias("r"))
    return first.select(key, F.datediff(F.col("r.landed"), strict_date(F.col("r.d"))).alias("lag_days"))


def lag_buckets(lags: DataFrame, lag_col: str = "lag_days") -> DataFrame:
    """Count keys per arrival-lag bucket (only buckets that occur)."""
    lag = F.col(lag_col)
    bucket = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "negative")
        .when(lag <= 7, "0-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .when(lag <= 365, "91-365")
        .otherwise(">365")
    )
    return lags.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))
