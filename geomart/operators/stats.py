"""Correlation statistics computed as distributed aggregations.

Pearson r is an aggregate of sums; Spearman rho is Pearson r of average
ranks (see ``ranks``); p-values come from Student's t through the
regularised incomplete beta function in the JVM.  Nothing is collected to
the driver to compute a statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.stats import student_t_two_sided_p
from geomart.operators.ranks import cumulative_counts
from geomart.session import checkpoint_dir


def _pearson_aggs(x: str, y: str, min_n: int) -> list[Column]:
    n = F.count(F.lit(1))
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.try_divide(F.covar_samp(x, y), sx * sy)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return [n.cast("bigint").alias("n"),
            F.when((n >= min_n) & ~constant & (sx > 0) & (sy > 0), r).alias("r")]


def pearson(df: DataFrame, x: str, y: str, group: Sequence[str] = (), min_n: int = 3,
            with_p: bool = True) -> DataFrame:
    """n, Pearson r and its two-sided p-value over rows where both are present.

    r (and p) are NULL when n < ``min_n`` or either column is constant; no
    error is raised.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *group, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    out = rows.groupBy(*group).agg(*_pearson_aggs("__x", "__y", min_n))
    if with_p:
        out = out.withColumn("p", student_t_two_sided_p("r", "n"))
    return out


def rank_correlation(pairs: DataFrame, group: Sequence[str] = (), min_n: int = 2, buckets: int = 64) -> DataFrame:
    """n and Spearman rho (Pearson r of average ranks) of pairs ``__x``, ``__y`` that count ``__w`` times each.

    The pairs are distinct per group.  So a value that most rows share, such
    as 0, meets only its distinct partners when the ranks are joined.  Ranks
    are measured from their mean, which is known beforehand.
    """
    sides = F.array(*[F.struct(F.lit(c).alias("__side"), F.col(c).alias("__v")) for c in ("__x", "__y")])
    # Both columns are ranked in one grouped pass over an unpivoted copy.
    counts = (pairs.select(*group, "__w", F.inline(sides)).groupBy(*group, "__side", "__v")
              .agg(F.sum("__w").cast("double").alias("__n")))
    ranks = cumulative_counts(counts, "__v", "__n", [*group, "__side"], buckets).select(
        *group, "__side", "__v", (F.col("before") + (F.col("__n") - F.col("total")) / 2).alias("__r")).checkpoint()

    def ranks_of(c: str) -> DataFrame:
        return ranks.where(F.col("__side") == c).select(*group, F.col("__v").alias(c), F.col("__r").alias(f"{c}_rank"))

    ranked = pairs.join(ranks_of("__x"), [*group, "__x"]).join(ranks_of("__y"), [*group, "__y"])
    w, rx, ry = F.col("__w"), F.col("__x_rank"), F.col("__y_rank")
    varies = (F.min("__x") < F.max("__x")) & (F.min("__y") < F.max("__y"))
    rho = F.try_divide(F.sum(w * rx * ry), F.sqrt(F.sum(w * rx * rx)) * F.sqrt(F.sum(w * ry * ry)))
    n = F.coalesce(F.sum(w), F.lit(0)).cast("bigint")
    return ranked.groupBy(*group).agg(
        n.alias("n"), F.when((n >= min_n) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho))).alias("rho"))


def spearman(df: DataFrame, x: str, y: str, group: Sequence[str] = (), min_n: int = 3,
             with_p: bool = True, buckets: int = 64) -> DataFrame:
    """n, Spearman rho and its p-value over rows where both are present."""
    checkpoint_dir(df.sparkSession)
    # Ranking and joining both read the pairs, so they are computed once.
    pairs = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
             .groupBy(*group, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
             .agg(F.count(F.lit(1)).alias("__w")).checkpoint())
    out = rank_correlation(pairs, group, min_n, buckets)
    if with_p:
        out = out.withColumn("p", student_t_two_sided_p("rho", "n"))
    return out


def spearman_matrix(df: DataFrame, cols: Sequence[str], min_n: int = 2) -> DataFrame:
    """Spearman rho for every ordered pair of ``cols``, diagonal included.

    Each row is unpivoted into one row per unordered pair, so all pairs are
    ranked in one grouped pass; the result is then mirrored.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                      for i, a in enumerate(cols) for b in cols[i:]])
    long = df.select(F.inline(pairs))
    rho = spearman(long, "x", "y", ["col_a", "col_b"], min_n=min_n, with_p=False)
    both_ways = F.array_distinct(F.array(
        F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    rho = rho.select("rho", F.inline(both_ways))
    all_pairs = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols],
                                                "col_a string, col_b string")
    return (all_pairs.join(rho, ["col_a", "col_b"], "left")
            .select("col_a", "col_b", "rho"))


def series_positions(series: DataFrame, order_col: str, out: str = "pos") -> DataFrame:
    """Number the rows of a series 1..n by ``order_col`` (distinct values)."""
    key = F.unix_date(F.col(order_col)) if dict(series.dtypes)[order_col] == "date" else F.col(order_col)
    keyed = series.withColumn("__k", key.cast("double")).withColumn("__one", F.lit(1.0))
    cum = cumulative_counts(keyed, "__k", "__one")
    return cum.withColumn(out, (F.col("before") + 1).cast("bigint")).drop("__k", "__one", "before", "total")


def lagged_spearman(series: DataFrame, order_col: str, a: str, b: str, lags: Sequence[int],
                    min_n: int = 2, with_p: bool = False, by: str = "position") -> DataFrame:
    """Spearman rho of ``a`` at step i against ``b`` at step i + k, per lag k.

    ``by="position"`` shifts by row position in ``order_col`` order, so
    missing days are not filled; ``by="calendar"`` shifts ``order_col`` (a
    date) by k days and pairs only days present on both sides.  Positive k
    means ``b`` follows ``a``.  Pairs of every lag are formed by one
    equi-join and ranked anew per lag.
    """
    checkpoint_dir(series.sparkSession)
    if by == "position":
        pos = series_positions(series, order_col).checkpoint()
        step = F.col("pos")
    elif by == "calendar":
        pos = series
        step = F.unix_date(F.col(order_col)).cast("bigint")
    else:
        raise ValueError("by must be 'position' or 'calendar'")
    left = pos.select(step.alias("i"), F.col(a).alias("__a"))
    right = pos.select(F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"),
                       step.alias("j"), F.col(b).alias("__b"))
    right = right.withColumn("i", F.col("j") - F.col("lag"))
    pairs = left.join(right, "i")
    rho = spearman(pairs, "__a", "__b", ["lag"], min_n=min_n, with_p=with_p)
    spark = series.sparkSession
    all_lags = spark.createDataFrame([(int(k),) for k in lags], "lag int")
    out = all_lags.join(rho, "lag", "left").select(
        F.col("lag").cast("int").alias("lag"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"), "rho",
        *(["p"] if with_p else []))
    return out


def loglog_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """OLS fit of ln(y) on ln(x) over rows where both are positive."""
    pts = df.where((F.col(x) > 0) & (F.col(y) > 0)).select(
        F.ln(F.col(x).cast("double")).alias("lx"), F.ln(F.col(y).cast("double")).alias("ly"))
    n = F.count(F.lit(1))
    ok = (n >= 2) & (F.min("lx") < F.max("lx"))
    return pts.agg(
        n.cast("bigint").alias("n"),
        F.when(ok, F.regr_slope("ly", "lx")).alias("slope"),
        F.when(ok, F.regr_intercept("ly", "lx")).alias("intercept"),
        F.when(ok, F.regr_r2("ly", "lx")).alias("r2"),
    )


def row_positions(df: DataFrame, key_cols: Sequence[str], out: str = "__pos") -> DataFrame:
    """Number rows 0..n-1 in an order fixed by their keys alone.

    The order is by a 64-bit hash of the key, then the key itself, so it
    does not depend on partitioning and needs no global sort: prefix sums
    run per hash-range bucket.
    """
    h = df.withColumn("__h", F.xxhash64(*key_cols))
    counts = h.groupBy("__h").agg(F.count(F.lit(1)).cast("double").alias("__w"))
    cum = cumulative_counts(counts, "__h", "__w").select("__h", "before")
    w = Window.partitionBy("__h").orderBy(*key_cols)
    return (h.join(cum, "__h")
            .withColumn(out, (F.col("before") + F.row_number().over(w) - 1).cast("bigint"))
            .drop("__h", "before"))


def bootstrap_spearman(df: DataFrame, x: str, y: str, key_cols: Sequence[str], replicates: int = 5000,
                       seed: int = 42, probs: Sequence[float] = (0.025, 0.975),
                       broadcast_rows: int = 2_000_000) -> DataFrame:
    """Percentile interval of Spearman rho over paired bootstrap resamples.

    Replicate b draws n row positions uniformly with replacement as
    ``pmod(xxhash64(seed, b, i), n)`` for i < n, so draws are repeatable and
    independent of partitioning.  Draws are reduced to a weight per
    (replicate, row); ranks are recomputed per replicate from the weights
    (average ranks for ties), and rho is the weighted Pearson r of the ranks.
    Replicates where either column is constant are skipped.  Up to
    ``broadcast_rows`` rows of three numbers (48 MB by default) are broadcast.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *key_cols, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    indexed = row_positions(rows, key_cols).select(F.col("__pos").alias("idx"), "__x", "__y").checkpoint()
    n = indexed.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, replicates, 0, None, None)],
                                     "n bigint, replicates bigint, n_used bigint, lo double, hi double")
    draws = (spark.range(replicates * n).select(F.expr(f"id div {n}").alias("b"), (F.col("id") % n).alias("i"))
             .select("b", F.pmod(F.xxhash64(F.lit(seed), "b", "i"), F.lit(n)).alias("idx")))
    side = F.broadcast(indexed) if n <= broadcast_rows else indexed
    # Each draw is mapped to its pair where it is made, then draws are
    # counted per (replicate, pair) with a map-side partial aggregation.
    weighted = (draws.join(side, "idx").groupBy("b", "__x", "__y")
                .agg(F.count(F.lit(1)).alias("__w")).checkpoint())
    rho = rank_correlation(weighted, ["b"], buckets=0)
    return rho.agg(
        F.lit(n).cast("bigint").alias("n"), F.lit(replicates).cast("bigint").alias("replicates"),
        F.count("rho").cast("bigint").alias("n_used"),
        F.percentile("rho", list(probs)).alias("__q"),
    ).select("n", "replicates", "n_used", F.col("__q")[0].alias("lo"), F.col("__q")[1].alias("hi"))
