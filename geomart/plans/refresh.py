"""Keeping a stored mart up to date by recomputing only the groups that new versions touch.

A mart kept this way holds every version of a group's row (its key, such as
region and day) with the instant it was written; a group that no longer has
records gets a version marked as removed.  A refresh looks at the silver
versions that came since the last one, finds the groups that any version of
those records ever counted in, and appends rows only where values changed.
What each refresh has seen is logged after its rows are written, so a refresh
that fails is repeated in full, and one without news writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.operators.dedup import dedup_latest
from geomart.plans.upsert import VERSION, current_versions
from geomart.session import checkpoint_dir
from geomart.sources.lake import Lake, path_exists, utc_now

LOG_SCHEMA = "feed string, through timestamp"


@dataclass(frozen=True)
class Feed:
    """A silver table kept as versions, and the mart group that each of its rows counts in."""

    path: str
    keys: Sequence[str]
    group: dict[str, Column]


def same_values(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def touched_groups(versions: DataFrame, feed: Feed, since: object) -> DataFrame:
    """Groups that any version of a record counts in which has a version later than ``since``."""
    new = versions.where(F.col(VERSION) > F.lit(since)).select(*feed.keys).distinct()
    every = versions.join(new, same_values(versions, new, feed.keys), "left_semi")
    return every.select(*[c.alias(name) for name, c in feed.group.items()]).dropna()


def current_rows(versions: DataFrame, feed: Feed, groups: DataFrame) -> DataFrame:
    """Current rows of the records that count in the given groups."""
    names = {f"__{name}": c for name, c in feed.group.items()}
    wanted = groups.select(*[F.col(name).alias(f"__{name}") for name in feed.group])
    ever = versions.withColumns(names).join(wanted, list(names), "left_semi").select(*feed.keys).distinct()
    latest = dedup_latest(versions.join(ever, same_values(versions, ever, feed.keys), "left_semi"), feed.keys, VERSION,
                          tie_break=False)
    return latest.withColumns(names).join(wanted, list(names), "left_semi").drop(*names)


def stored_mart(lake: Lake, mart: str, key: Sequence[str]) -> DataFrame:
    """The mart as it stands."""
    versions = lake.spark.read.parquet(lake.path("gold", f"{mart}_versions"))
    return dedup_latest(versions, key, "_built_at", tie_break=False).where("NOT _removed").drop("_removed", "_built_at")


def refresh(lake: Lake, mart: str, feeds: dict[str, Feed], build: Callable[..., DataFrame]) -> int:
    """Bring the mart up to date with its feeds; return the rows written.

    ``build`` makes the mart from the feeds' silver rows, in their order.  The
    first refresh builds it whole.
    """
    spark = lake.spark
    checkpoint_dir(spark)
    path, log = lake.path("gold", f"{mart}_versions"), f"{lake.root}/refreshes/{mart}"
    key = list(next(iter(feeds.values())).group)
    through = {name: spark.read.parquet(f.path).agg(F.max(VERSION)).first()[0] for name, f in feeds.items()}
    if path_exists(spark, log):
        seen = dict(spark.read.schema(LOG_SCHEMA).parquet(log).groupBy("feed").agg(F.max("through")).collect())
        news = [name for name in feeds if through[name] is not None and (not seen.get(name) or through[name] > seen[name])]
        if not news:
            return 0
        versions = {name: spark.read.parquet(f.path) for name, f in feeds.items()}
        start = F.lit("0001-01-01").cast("timestamp")
        groups = reduce(DataFrame.union, [touched_groups(versions[n], feeds[n], seen.get(n) or start) for n in news])
        groups = groups.distinct().checkpoint()
        fresh = build(*[current_rows(versions[name], f, groups) for name, f in feeds.items()]).checkpoint()
        old = stored_mart(lake, mart, key).join(groups, key, "left_semi").checkpoint()
        changed = fresh.join(old, same_values(fresh, old, fresh.columns), "left_anti").withColumn("_removed", F.lit(False))
        gone = old.join(fresh, key, "left_anti").select(*fresh.columns).withColumn("_removed", F.lit(True))
        rows = changed.union(gone)
    else:
        whole = [current_versions(spark, f.path, f.keys) for f in feeds.values()]
        rows = build(*whole).withColumn("_removed", F.lit(False))
    rows = rows.withColumn("_built_at", F.lit(utc_now()).cast("timestamp")).checkpoint()
    written = rows.count()
    if written or not path_exists(spark, path):
        rows.write.mode("append").parquet(path)
    spark.createDataFrame([(n, t) for n, t in through.items() if t is not None], LOG_SCHEMA).write.mode("append").parquet(log)
    return written
