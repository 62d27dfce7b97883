"""Data-quality profiles of any table, returned in long format.

Each profile takes a table name (a label for the output) and a column list,
and computes all its figures in one aggregation pass where possible, then
unpivots them, so the work is a partial plus final aggregate regardless of
the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.operators.ranks import exact_quantiles


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_floating(df, c) else col.isNull()


def table_profile(df: DataFrame, table_name: str, type_names: dict[str, str] | None = None) -> DataFrame:
    """One row per column: position, name, type, the row count and non-null count."""
    cols = df.columns
    types = type_names or {}
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types.get(c, df.schema[c].dataType.simpleString())).alias("data_type"),
                 F.count(F.col(c)).cast("bigint").alias("non_null"))
        for i, c in enumerate(cols)
    ]
    agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.array(*entries).alias("cols"))
    return agg.select(F.lit(table_name).alias("table_name"), "n_rows", F.inline("cols")).select(
        "table_name", F.col("position").cast("int").alias("position"), "column_name", "data_type",
        "n_rows", "non_null")


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NaN counts as missing in a floating column)."""
    cols = list(cols or df.columns)
    entries = [F.struct(F.lit(c).alias("column_name"), F.count_if(_missing(df, c)).cast("bigint").alias("n_null"))
               for c in cols]
    return df.agg(F.array(*entries).alias("e")).select(F.lit(table_name).alias("table_name"), F.inline("e"))


def describe(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column.

    The quartiles come from exact order statistics with linear interpolation,
    computed without collecting a column into one task.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("v").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"]).select(
        "column_name", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(moments, "column_name", "left").join(quart, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def date_coverage(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Earliest and latest non-null date."""
    return df.agg(F.lit(table_name).alias("table_name"), F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def negative_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Cells below 0 over the listed columns that exist, summed."""
    present = [c for c in cols if c in df.columns]
    total = sum((F.count_if(F.col(c) < 0) for c in present), F.lit(0))
    return df.agg(F.lit(table_name).alias("table_name"), total.cast("bigint").alias("n_negative"))


def distinct_count(df: DataFrame, table_name: str, col: str, out: str = "n_regions") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.lit(table_name).alias("table_name"), F.count_distinct(col).cast("bigint").alias(out))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 40) -> DataFrame:
    """Equal-width bins per column, empty bins included.

    Bins span [min, max] (widened by 0.5 each side for a constant column);
    bin i holds lo + (i-1) w <= v < lo + i w, and the last bin also holds the
    maximum.  Bin edges are broadcast as one row per column, so counting is a
    map-side aggregation over the data.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = long.groupBy("measure").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(
        "measure",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(k):
        return F.col("lo") + (k - 1) * F.col("w")

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1
    b = (F.when(F.col("v") < edge(guess), guess - 1)
         .when(F.col("v") >= edge(guess + 1), guess + 1).otherwise(guess))
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = (long.join(F.broadcast(rng), "measure").select("measure", b.cast("int").alias("bin"))
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    all_bins = rng.select("measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness G1 per column.

    G1 = g1 * sqrt(n (n - 1)) / (n - 2) with g1 = m3 / m2^1.5 from central
    moments with divisor n; NULL below 3 values, 0 for a constant column.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull() & ~F.isnan("v"))
    g = long.groupBy("measure").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("v").alias("mean"),
                                    F.min("v").alias("lo"), F.max("v").alias("hi"))
    dev = long.join(F.broadcast(g.select("measure", "mean")), "measure").select(
        "measure", (F.col("v") - F.col("mean")).alias("d"))
    m = dev.groupBy("measure").agg(F.avg(F.col("d") * F.col("d")).alias("m2"),
                                   F.avg(F.col("d") * F.col("d") * F.col("d")).alias("m3"))
    j = g.join(m, "measure")
    n = F.col("n").cast("double")
    g1 = F.col("m3") / F.pow(F.col("m2"), 1.5)
    G1 = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    out = names.join(j, "measure", "left")
    return out.select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when((F.col("lo") == F.col("hi")) | (F.col("m2") <= 0), F.lit(0.0))
        .otherwise(G1).alias("skewness"))
