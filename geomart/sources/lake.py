"""Stored tables of the lakehouse: bronze appends, derived rebuilds and reads.

A lake is a folder ``<root>/<layer>/<table>`` per table.  Bronze tables are
append-only and partitioned by the UTC landing date, so an as-of read prunes
whole partitions.  Silver and gold tables are replaced whole on every build:
each build is written to its own folder ``<table>/_builds/<build id>`` and
becomes current once Spark has committed it, so readers never see a
half-written table, earlier builds stay readable, and nothing is deleted.
The storage format is a parameter (Parquet by default).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """An append whose columns or types do not fit the stored table."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def schema_differences(incoming: T.StructType, stored: T.StructType) -> list[str]:
    """Human-readable differences in names and types (order ignored)."""
    a = {f.name: f.dataType.simpleString() for f in incoming.fields}
    b = {f.name: f.dataType.simpleString() for f in stored.fields}
    out = [f"extra column {n}" for n in sorted(set(a) - set(b))]
    out += [f"missing column {n}" for n in sorted(set(b) - set(a))]
    out += [f"column {n} is {a[n]}, table has {b[n]}" for n in sorted(set(a) & set(b)) if a[n] != b[n]]
    return out


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it is missing)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


RUN_TIME = "%Y%m%dT%H%M%S%fZ"


def new_run_id(instant: dt.datetime | None = None) -> str:
    """A sortable, unique name for one write: UTC time, then a random suffix."""
    return (instant or utc_now()).strftime(RUN_TIME) + "-" + uuid.uuid4().hex[:8]


class Lake:
    """Tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def builds(self, layer: str, table: str) -> list[str]:
        """Committed builds of a derived table, oldest first."""
        base = f"{self.path(layer, table)}/_builds"
        return [b for b in child_folders(self.spark, base) if path_exists(self.spark, f"{base}/{b}/_SUCCESS")]

    def versions(self, layer: str, table: str) -> list[tuple[int, str, dt.datetime]]:
        """Version number, name and UTC instant of a derived table's builds; version 0 is the oldest."""
        return [(i, b, dt.datetime.strptime(b.split("-")[0], RUN_TIME)) for i, b in enumerate(self.builds(layer, table))]

    def read(self, layer: str, table: str, build: str | None = None, version: int | None = None) -> DataFrame:
        """The current state of a stored table, or an earlier build of a derived one by name or version number."""
        builds = self.builds(layer, table) if layer != "bronze" else []
        if version is not None:
            if not 0 <= version < len(builds):
                raise ValueError(f"{layer}/{table} has {len(builds)} versions, numbered from 0; there is no {version}")
            build = builds[version]
        if build is not None or builds:
            chosen = build or builds[-1]
            return self.spark.read.format(self.fmt).load(f"{self.path(layer, table)}/_builds/{chosen}")
        return self.spark.read.format(self.fmt).load(self.path(layer, table))

    def append_bronze(self, df: DataFrame, table: str, stored_schema: T.StructType | None = None) -> int:
        """Append rows that already carry lineage columns; return rows written.

        An empty batch writes nothing.  A batch whose schema does not fit the
        stored table (or ``stored_schema``) is rejected with ``SchemaMismatch``.
        """
        target = stored_schema
        if target is None and self.exists("bronze", table):
            target = self.read("bronze", table).schema
        if target is not None:
            diffs = schema_differences(df.schema, target)
            if diffs:
                raise SchemaMismatch("; ".join(diffs))
            df = df.select(*[F.col(f.name) for f in target.fields])
        if df.isEmpty():
            return 0
        seen = Observation("gm_bronze_append")
        observed = df.observe(seen, F.count(F.lit(1)).alias("n"))
        (observed.write.format(self.fmt).mode("append").partitionBy("ingest_date")
         .save(self.path("bronze", table)))
        return int(seen.get["n"])

    def overwrite(self, df: DataFrame, layer: str, table: str,
                  built_at: dt.datetime | None = None, partition_by: Sequence[str] = (), mark: str = "") -> DataFrame:
        """Replace a derived table's data and schema with a new build, stamped with one ``_built_at``.

        The build is written to a folder of its own and becomes the table's
        current state once committed.  ``mark`` ends the build's name and can
        tell what it was built from.  Returns the build read back, which cuts
        the lineage of everything built on it.
        """
        instant = built_at or utc_now()
        stamped = df.withColumn("_built_at", F.lit(instant).cast("timestamp"))
        build = "-".join(filter(None, (new_run_id(instant), mark)))
        writer = stamped.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path(layer, table)}/_builds/{build}")
        return self.read(layer, table, build=build).select(*stamped.columns)


def adhoc_sql(spark: SparkSession, table: DataFrame, sql: str, name: str = "t") -> DataFrame:
    """Run a user's SQL text with one table bound under ``name`` (Spark SQL dialect)."""
    table.createOrReplaceTempView(name)
    return spark.sql(sql)


def load_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Each bronze table's loads as versions 0, 1, 2, ... by load instant, then tag.

    Loads are few (one row per load), so numbering them is a small window per
    table after a partial aggregation of the rows.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.groupBy("_ingested_at", "_source")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                     .withColumn("table_name", F.lit(name)))
    loads = parts[0]
    for p in parts[1:]:
        loads = loads.unionByName(p)
    w = Window.partitionBy("table_name").orderBy("_ingested_at", "_source")
    return loads.select("table_name", (F.row_number().over(w) - 1).cast("bigint").alias("version"),
                        "_ingested_at", "_source", "n_rows")


def bronze_version(bronze: DataFrame, version: int) -> DataFrame:
    """A bronze table as it stood after the load that ``load_history`` gives this number."""
    loads = load_history({"t": bronze}).where(F.col("version") <= version).select("_ingested_at", "_source")
    return bronze.join(loads, ["_ingested_at", "_source"], "left_semi").select(*bronze.columns)


def bronze_as_of(bronze: DataFrame, instant: dt.datetime) -> DataFrame:
    """Bronze rows loaded at or before ``instant`` (UTC).

    The landing-date predicate prunes ``ingest_date`` partitions; the
    instant predicate keeps the exact cut within the last day.
    """
    ts = F.lit(instant).cast("timestamp")
    return bronze.where((F.col("ingest_date") <= F.lit(instant.date())) & (F.col("_ingested_at") <= ts))


def _csv_text(col: str, dtype: T.DataType):
    c = F.col(col)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "True").when(~c, "False").alias(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Plain decimal notation, as a spreadsheet or pandas reader expects.
        trimmed = F.regexp_replace(F.format_string("%.6f", c), r"(\.[0-9]*?)0+$", "$1")
        plain = (F.when(c.isNull(), F.lit(None).cast("string"))
                 .when(F.abs(c) < 1e7, c.cast("string"))
                 .otherwise(F.regexp_replace(trimmed, r"\.$", ".0")))
        return plain.alias(col)
    return c.cast("string").alias(col)


def export_csv(df: DataFrame, folder: str, order_by: Sequence[str]) -> str:
    """Write one sorted CSV file with a header and no index column; return its folder.

    Each export goes to a new folder under ``folder``, named by run, so no
    earlier export is replaced.  Booleans are written ``True``/``False`` and
    embedded quotes are doubled.  The exported marts are small (region by
    period), so the final sort runs in one task to give one file.
    """
    path = f"{folder.rstrip('/')}/{new_run_id()}"
    one = df.repartition(1).sortWithinPartitions(*order_by)
    text = one.select(*[_csv_text(f.name, f.dataType) for f in df.schema.fields])
    (text.write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("escapeQuotes", "true").option("emptyValue", "").option("nullValue", "")
     .csv(path))
    return path
