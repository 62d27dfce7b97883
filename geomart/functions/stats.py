"""Statistical column expressions evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.parsing import as_column


# Doubles below this are summed as decimals with 18 places.
STEADY_BELOW = 1e9


def steady_sum(c: str) -> Column:
    """A sum of doubles that doesn't depend on the order of the rows.

    Decimals add without rounding.  Only if a value is too large for them the
    doubles themselves are added.
    """
    return F.when(F.max(F.abs(c)) < STEADY_BELOW,
                  F.sum(F.when(F.abs(c) < STEADY_BELOW, F.col(c)).cast("decimal(38,18)")).cast("double")
                  ).otherwise(F.sum(c))


def choose(n: Column, k: Column) -> Column:
    """Ways to choose k of n, exact up to 2**53; 0 if k is negative or above n."""
    steps = F.sequence(F.lit(1).cast("bigint"), F.greatest(k, F.lit(1)).cast("bigint"))
    ways = F.aggregate(steps, F.lit(1.0), lambda acc, j: acc * (n - k + j) / j)
    return F.when((k < 0) | (k > n), 0.0).when(k == 0, 1.0).otherwise(ways)


def hypergeometric_tail(total: int, marked: str | Column, drawn: str | Column, least: str | Column) -> Column:
    """Probability that ``drawn`` of ``total`` items, taken at random, hold at least ``least`` of the ``marked`` ones.

    All terms are positive, so small probabilities keep their digits.
    """
    m, d, x = (as_column(c).cast("bigint") for c in (marked, drawn, least))
    n = F.lit(total).cast("bigint")
    counts = F.when(x <= F.least(m, d), F.sequence(F.greatest(x, F.lit(0)), F.greatest(x, F.least(m, d))))
    hits = F.aggregate(counts, F.lit(0.0), lambda acc, i: acc + choose(m, i) * choose(n - m, d - i))
    return F.when(x <= 0, 1.0).otherwise(F.coalesce(hits, F.lit(0.0)) / choose(n, d))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function.

    Spark ships Apache Commons Math, so ``reflect`` evaluates it in the JVM.
    """
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def student_t_two_sided_p(r: str | Column, n: str | Column) -> Column:
    """Two-sided p-value of a correlation r over n pairs.

    Under the null of no correlation, t = r * sqrt((n - 2) / (1 - r^2)) has
    Student's t distribution with n - 2 degrees of freedom, and
    p = I_{1 - r^2}((n - 2) / 2, 1 / 2).  |r| = 1 gives 0; NULL r or n < 3
    gives NULL.
    """
    rc = as_column(r)
    nc = as_column(n)
    df = (nc - 2).cast("double")
    one_minus = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - rc * rc))
    p = regularized_beta(one_minus, df / 2.0, F.lit(0.5))
    return (
        F.when(rc.isNull() | (nc < 3), F.lit(None).cast("double"))
        .when(F.abs(rc) >= 1.0, F.lit(0.0))
        .otherwise(p)
    )
