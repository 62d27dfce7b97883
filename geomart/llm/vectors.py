"""Integer vectors, and the comparison of a set of queries with all of them.

Queries and rows are dealt into groups of bounded size, and every group of queries meets every group of
rows in a task of its own. A task holds two groups at most, whatever the tables' sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.llm.common import stored

#: Rows and queries that a task compares at most.
ROWS, QUERIES = 65_536, 16_384

#: Squared lengths below this keep every inner product within a long.
LONGEST = 2.0**62


def integer_vectors(table: DataFrame, factor: int, *carried: str) -> DataFrame:
    """vec_id, the carried columns and `packed`: floor(factor * x) of each component x, as 32-bit integers.

    Shorter vectors count as filled up with zeros. Rows take no part if the id, the vector or any component is null
    or a component isn't finite, nor if the vector is too long for its scores to fit a long.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x.cast("double") * factor) ** 2)
    usable = table.where((square < LONGEST) & F.col("vec_id").isNotNull())
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    @F.pandas_udf(T.BinaryType())
    def packed(vectors: pd.Series) -> pd.Series:
        def one(vector) -> bytes:
            whole = np.zeros(width, np.int32)
            whole[: len(vector)] = np.floor(np.asarray(vector, np.float64) * factor)
            return whole.tobytes()

        return vectors.map(one)

    return stored(usable.select(F.col("vec_id").cast("long"), *carried, packed("embedding").alias("packed")))


def unpacked(column: pd.Series) -> np.ndarray:
    """One integer vector a row."""
    return np.frombuffer(b"".join(column), np.int32).reshape(len(column), -1)


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every inner product, and every part of one, without rounding."""

    def longest(x: np.ndarray) -> float:
        return float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))

    most = 1.01 * longest(queries) * longest(rows)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def against_all(
    queries: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """What `compare` returns for every group of queries and every group of rows.

    Both tables must be stored ones, whose rows keep their order when a task runs again.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_groups = max(cores, ceil(rows.count() / ROWS))
    query_groups = max(1, ceil(queries.count() / QUERIES))

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        group = F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int")
        return df.withColumn(own, group).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(queries, "_queries", query_groups, "_rows", row_groups).groupBy("_queries", "_rows")
    right = dealt(rows, "_rows", row_groups, "_queries", query_groups).groupBy("_queries", "_rows")
    return left.cogroup(right).applyInPandas(compare, schema)


def first_rows(df: DataFrame, count: int, by: list[str], order: list[Column]) -> DataFrame:
    """The first rows of each group, with their `rank` from 1."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= count)


def highest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]
