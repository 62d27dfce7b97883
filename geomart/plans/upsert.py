"""Merging newly landed rows into a stored silver table by appending versions.

A table kept for merging holds every version of a key with the instant of the
load that brought it; the newest one is the key's current row.  A merge writes
only versions newer than what is stored, so running an earlier load again
changes nothing.  A rebuild of the silver table is what compacts it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geomart.operators.dedup import dedup_latest
from geomart.sources.lake import path_exists

VERSION = "_ingested_at"


def merge_versions(path: str, new_rows: DataFrame, keys: Sequence[str],
                   conform: Callable[[DataFrame], DataFrame]) -> None:
    """Append the newest version of each key of ``new_rows`` where it is newer than the stored one.

    ``new_rows`` are bronze rows; ``conform`` turns them into stored rows that
    still carry the key columns and the load instant.  NULL keys compare equal.
    """
    spark = new_rows.sparkSession
    newest = dedup_latest(new_rows, keys)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys, VERSION)
        covered = stored[VERSION] >= newest[VERSION]
        for k in keys:
            covered &= stored[k].eqNullSafe(newest[k])
        newest = newest.join(stored, covered, "left_anti")
    conform(newest).write.mode("append").parquet(path)


def current_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table as it stands: the newest version of every key."""
    return dedup_latest(spark.read.parquet(path), keys, VERSION, tie_break=False)
