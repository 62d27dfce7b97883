"""Continuous landing of incident pages and detection payloads.

Raw deliveries are read with Structured Streaming's file source and landed by
``foreachBatch`` with the same code as the one-off landing jobs, which lands
every delivery exactly once.  Progress lives in the query's checkpoint folder,
so a restart resumes after the last committed micro-batch.

A pull of incident pages is accepted or rejected as a whole, but may arrive
over several micro-batches.  The pages of the latest pull are therefore held
back, in a folder beside the checkpoint, until a page of another pull arrives.
``land_held_pages`` lands them once no more are expected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.landing import land_detections, land_incidents, landed_rows
from geomart.session import scratch_path, use_utc
from geomart.sources.lake import Lake, child_folders, new_run_id, path_exists
from geomart.tables import (
    BACKFILL_REQUESTS, FIRE_LANDED, FIRE_PAYLOADS, INCIDENT_LANDED, INCIDENT_PAGES, read_table, table_path,
)

log = logging.getLogger(__name__)


def held_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-held"


def held_pages(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The pages held back after the last micro-batch, or after the last one before the given one."""
    for name in reversed(child_folders(spark, folder)):
        if (before is None or int(name.split("-")[0]) < before) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{name}")
    return None


def incident_page_writer(lake: Lake, existing: DataFrame, folder: str):
    """A ``foreachBatch`` function that lands complete pulls and holds back the latest one in ``folder``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        newest = F.max_by("pull_id", F.struct("fetched_at", "page_id")).alias("pull_id")
        latest_pull = batch.where("pull_id IS NOT NULL").agg(newest).first()["pull_id"]
        if latest_pull is None:
            return
        held = held_pages(lake.spark, folder, before=batch_id)
        pages = batch if held is None else held.unionByName(batch)
        pages.where(F.col("pull_id") == latest_pull).write.parquet(f"{folder}/{batch_id:012d}-{new_run_id()}")
        n = land_incidents(lake, pages.where(F.col("pull_id") != latest_pull), existing)
        log.info("batch %d landed %d incident rows", batch_id, n)

    return land


def land_held_pages(lake: Lake, existing: DataFrame, checkpoint: str) -> int:
    """Land the pull that a stopped stream still holds back; return the rows written."""
    pages = held_pages(lake.spark, held_folder(checkpoint))
    return 0 if pages is None else land_incidents(lake, pages, existing)


def fire_payload_writer(lake: Lake, existing: DataFrame, requests: DataFrame):
    """A ``foreachBatch`` function landing a micro-batch of payloads as one load."""

    def land(batch: DataFrame, batch_id: int) -> None:
        n = land_detections(lake, batch, requests, existing)
        log.info("batch %d landed %d detection rows", batch_id, n)

    return land


def _stream_reader(spark: SparkSession, source: str, files_per_batch: int | None):
    """A file-stream reader over ``source``: a folder of files, or one file.

    The file source watches folders; a single file is watched through its
    folder with a file-name filter.
    """
    files = spark.read.parquet(source).inputFiles()
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    folder = source.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(folder.rsplit("/", 1)[-1]) and "/" in folder:
        reader = reader.option("pathGlobFilter", folder.rsplit("/", 1)[-1])
        folder = folder.rsplit("/", 1)[0]
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader, folder


def _start(stream: DataFrame, land, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_incident_stream(spark: SparkSession, source: str, existing: DataFrame, lake: Lake, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start landing incident page files under ``source``; returns the StreamingQuery."""
    reader, folder = _stream_reader(spark, source, files_per_batch)
    land = incident_page_writer(lake, existing, held_folder(checkpoint))
    return _start(reader.parquet(folder), land, checkpoint, available_now)


def start_fire_stream(spark: SparkSession, source: str, existing: DataFrame, requests: DataFrame, lake: Lake,
                      checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start landing detection payload files under ``source``; returns the StreamingQuery."""
    reader, folder = _stream_reader(spark, source, files_per_batch)
    return _start(reader.parquet(folder), fire_payload_writer(lake, existing, requests), checkpoint, available_now)


def stream_land_incident_pages(spark: SparkSession, inputs: str) -> DataFrame:
    """Land the incident pages of an input folder as a stream; return the landed rows."""
    use_utc(spark)
    lake = Lake(spark, scratch_path(spark, "stream-landing"))
    existing = read_table(spark, inputs, INCIDENT_LANDED)
    checkpoint = f"{lake.root}/_checkpoints/incident_pages"
    start_incident_stream(spark, table_path(inputs, INCIDENT_PAGES), existing, lake, checkpoint).awaitTermination()
    land_held_pages(lake, existing, checkpoint)
    return landed_rows(lake, INCIDENT_LANDED, existing)


def stream_land_fire_payloads(spark: SparkSession, inputs: str) -> DataFrame:
    """Land the detection payloads of an input folder as a stream; return the landed rows."""
    use_utc(spark)
    lake = Lake(spark, scratch_path(spark, "stream-landing"))
    existing = read_table(spark, inputs, FIRE_LANDED)
    requests = read_table(spark, inputs, BACKFILL_REQUESTS)
    start_fire_stream(spark, table_path(inputs, FIRE_PAYLOADS), existing, requests, lake,
                      f"{lake.root}/_checkpoints/fire_payloads").awaitTermination()
    return landed_rows(lake, FIRE_LANDED, existing)
