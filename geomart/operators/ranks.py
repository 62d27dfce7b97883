"""Ranks, positions and exact quantiles without a single-task global sort.

A window ordered over a whole table runs in one task.  Instead, values are
first reduced to distinct values with their multiplicities, cut into range
buckets at approximate quantiles, and a running sum is taken inside each
bucket (one window partition per group and bucket) plus the total of all
earlier buckets (a small window over one row per bucket).  The buckets only
spread the work; the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _group_key(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group:
        return df, list(group)
    return df.withColumn("__gm_g", F.lit(0)), ["__gm_g"]


def cumulative_counts(counts: DataFrame, value: str, weight: str, group: Sequence[str] = (),
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For distinct (group, value) rows with a weight, add ``before``: the total
    weight of smaller values in the same group, and ``total``: the group's weight.

    ``value`` must be numeric.  With ``buckets`` 0 the running sum is one
    window per group, for callers with many small groups.
    """
    df, g = _group_key(counts, group)
    if buckets <= 0:
        w = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        out = df.withColumn("before", F.coalesce(F.sum(weight).over(w), F.lit(0)))
        out = out.withColumn("total", F.sum(weight).over(Window.partitionBy(*g)))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        # Cut points only balance the buckets, so a coarse sketch suffices.
        cuts = df.groupBy(*g).agg(F.percentile_approx(F.col(value).cast("double"), probs, 1000).alias("__cuts"))
        if not group:
            cuts = F.broadcast(cuts)  # exactly one row
        with_b = df.join(cuts, g).withColumn(
            "__b", F.size(F.filter("__cuts", lambda c: c < F.col(value).cast("double")))).drop("__cuts")
        per_b = with_b.groupBy(*g, "__b").agg(F.sum(weight).alias("__bw"))
        wb = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_b.select(*g, "__b", F.coalesce(F.sum("__bw").over(wb), F.lit(0)).alias("__off"),
                               F.sum("__bw").over(Window.partitionBy(*g)).alias("total"))
        wi = Window.partitionBy(*g, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        inside = with_b.withColumn("__in", F.coalesce(F.sum(weight).over(wi), F.lit(0)))
        if not group:
            offsets = F.broadcast(offsets)  # one row per bucket
        out = (inside.join(offsets, [*g, "__b"])
               .withColumn("before", F.col("__off") + F.col("__in"))
               .drop("__b", "__off", "__in"))
    if not group:
        out = out.drop("__gm_g")
    return out


def average_ranks(df: DataFrame, value: str, group: Sequence[str] = (), weight: str | None = None,
                  out: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct (group, value) with the average rank of that value from 1 upward.

    Tied values share the mean of their positions (1, 2, 2, 5 rank as
    1, 2.5, 2.5, 4).  With ``weight``, each row counts that many times.
    """
    base = df.where(F.col(value).isNotNull())
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = base.groupBy(*group, value).agg(w.cast("double").alias("__w"))
    cum = cumulative_counts(counts, value, "__w", group, buckets)
    return cum.select(*group, value, (F.col("before") + (F.col("__w") + 1.0) / 2.0).alias(out),
                      F.col("__w").alias(f"{out}_weight"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, exactly.

    For n values sorted as v[0..n-1], quantile q is v[h] interpolated at
    h = (n - 1) q.  Returns one row per group with ``q_<i>`` columns.
    """
    base = df.where(F.col(value).isNotNull())
    counts = base.groupBy(*group, value).agg(F.count(F.lit(1)).cast("double").alias("__w"))
    cum = cumulative_counts(counts, value, "__w", group, buckets)

    def covers(k):
        return (F.col("before") <= k) & (k < F.col("before") + F.col("__w"))

    # Every quantile is tested against every distinct value in one pass.
    qs = F.array(*[F.struct(F.lit(i).alias("__qi"), F.lit(float(q)).alias("__q")) for i, q in enumerate(probs)])
    h = (F.col("total") - 1) * F.col("__q")
    lo_i, hi_i = F.floor(h), F.ceil(h)
    picks = cum.select(*group, value, "before", "__w", "total", F.inline(qs)).select(
        *group, "__qi", (h - lo_i).alias("__frac"),
        F.when(covers(lo_i), F.col(value)).alias("__lo"), F.when(covers(hi_i), F.col(value)).alias("__hi"),
    ).where(F.col("__lo").isNotNull() | F.col("__hi").isNotNull())
    per = picks.groupBy(*group, "__qi").agg(F.max("__lo").alias("lo"), F.max("__hi").alias("hi"),
                                            F.max("__frac").alias("frac"))
    per = per.withColumn("q", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac"))
    return per.groupBy(*group).agg(*[F.max(F.when(F.col("__qi") == i, F.col("q"))).cast("double").alias(f"q_{i}")
                                     for i in range(len(probs))])
