"""Names and readers of the input tables.

A folder of inputs holds one Parquet dataset per table, named
``<table>.parquet``.  Readers take the folder as an argument; nothing here
knows where a particular deployment keeps its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_LANDED = "incident_landed"
INCIDENT_PAGES = "incident_pages"
FIRE_LANDED = "fire_landed"
FIRE_PAYLOADS = "fire_payloads"
BACKFILL_REQUESTS = "backfill_requests"
BOUNDARY_FEATURES = "boundary_features"

# Text fields of an incident record as the feed delivers them, in table order.
INCIDENT_FIELDS = [
    "event_id_cnty", "event_date", "year", "time_precision", "disorder_type",
    "event_type", "sub_event_type", "actor1", "actor2", "country", "admin1",
    "admin2", "location", "latitude", "longitude", "geo_precision", "source",
    "notes", "fatalities", "tags", "timestamp",
]

# Columns of a detection line, in bronze table order, with their types.
FIRE_FIELDS = [
    ("latitude", "double"), ("longitude", "double"), ("bright_ti4", "double"),
    ("scan", "double"), ("track", "double"), ("acq_date", "string"),
    ("acq_time", "bigint"), ("satellite", "string"), ("instrument", "string"),
    ("confidence", "string"), ("version", "string"), ("bright_ti5", "double"),
    ("frp", "double"), ("daynight", "string"),
]

INCIDENT_KEY = ["event_id_cnty"]
FIRE_KEY = ["latitude", "longitude", "acq_date", "acq_time", "sensor_source"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
