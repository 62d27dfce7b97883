"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Names the root folder of a lake that outlives the session.
LAKE_CONF = "spark.geomart.lake"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Both feeds carry UTC instants and the marts are keyed by UTC day, so every
    job sets this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The setting is read from the session.  When it is unset, a folder in the
    warehouse serves, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_geomart"
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
