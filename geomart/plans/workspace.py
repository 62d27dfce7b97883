"""A workspace binds a folder of input tables to a lake of built tables.

Jobs over the same inputs in one Spark application share the workspace: the
region index is built once, and silver and gold tables are written once to
the lake and read back from storage by every later job, as reports read a
real lakehouse.  A job that is itself a build (silver, gold, rebuild) always
rewrites its table.

A lake named by ``spark.geomart.lake`` outlives the session: later sessions
over the same inputs read its tables and build only what has changed inputs.
"""

from __future__ import annotations

import copy
import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from geomart.operators.repair import position_repairs, with_repaired_positions
from geomart.operators.spatial import DEFAULT_CELL_SIZE, RegionIndex, build_region_index
from geomart.plans import gold, silver
from geomart.session import LAKE_CONF, scratch_path, use_utc
from geomart.sources.boundaries import read_regions
from geomart.sources.lake import Lake, bronze_as_of, bronze_version, utc_now
from geomart.tables import BOUNDARY_FEATURES, FIRE_LANDED, INCIDENT_LANDED, read_table

SILVER_EVENTS = ("silver", "events")
SILVER_DETECTIONS = ("silver", "detections")
GOLD_WEEKLY = ("gold", "events_by_oblast_week")
GOLD_CORROBORATION = ("gold", "thermal_event_corroboration")

# The input tables that each built table rests on.
SOURCES = {
    SILVER_EVENTS: (INCIDENT_LANDED, BOUNDARY_FEATURES),
    SILVER_DETECTIONS: (FIRE_LANDED, BOUNDARY_FEATURES),
    GOLD_WEEKLY: (INCIDENT_LANDED, BOUNDARY_FEATURES),
    GOLD_CORROBORATION: (INCIDENT_LANDED, FIRE_LANDED, BOUNDARY_FEATURES),
}


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files, bytes and newest change time under a path, from the file system's listing."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(at, True)
    count = size = newest = 0
    while files.hasNext():
        status = files.next()
        count, size = count + 1, size + status.getLen()
        newest = max(newest, status.getModificationTime())
    return count, size, newest


class Workspace:
    def __init__(self, spark: SparkSession, inputs: str, lake_root: str | None = None,
                 cell_size: float = DEFAULT_CELL_SIZE):
        use_utc(spark)
        self.spark = spark
        self.inputs = inputs
        self.lake = Lake(spark, lake_root or spark.conf.get(LAKE_CONF, None) or scratch_path(spark, "lake"))
        self.cell_size = cell_size
        self.as_of: dt.datetime | None = None
        self.repaired = False
        self._index: RegionIndex | None = None
        self._index_of: tuple = ()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.inputs, name)

    def bronze(self, name: str) -> DataFrame:
        """A bronze table: the input table plus any rows this lake has landed since."""
        rows = self.table(name)
        if self.lake.exists("bronze", name):
            rows = rows.unionByName(self.lake.read("bronze", name).select(*rows.columns))
        return rows if self.as_of is None else bronze_as_of(rows, self.as_of)

    def view(self, lake: Lake, as_of: dt.datetime | None = None, repaired: bool = False) -> Workspace:
        """The same inputs, built into another lake, from only what was loaded at or before ``as_of``.

        With ``repaired``, incidents without a readable position get the best one known for them.
        """
        self.region_index()
        other = copy.copy(self)
        other.lake, other.as_of, other.repaired = lake, as_of, repaired
        return other

    def state(self, *names: str) -> tuple:
        """Files, bytes and newest change of the input tables and of what this lake landed in them."""
        out = []
        for name in names:
            paths = [f"{self.inputs.rstrip('/')}/{name}.parquet"]
            if self.lake.exists("bronze", name):
                paths.append(self.lake.path("bronze", name))
            out.extend(folder_state(self.spark, path) for path in paths)
        return tuple(out)

    def region_index(self) -> RegionIndex:
        state = self.state(BOUNDARY_FEATURES)
        if self._index is None or self._index_of != state:
            self._index_of = state
            self._index = build_region_index(read_regions(self.table(BOUNDARY_FEATURES)), self.cell_size)
        return self._index

    def _stored(self, key: tuple[str, str], build, rebuild: bool, built_at: dt.datetime | None) -> DataFrame:
        """The stored table, built anew when asked for or when an input has changed since."""
        origin = repr((self.inputs, self.cell_size, self.as_of, self.repaired, self.state(*SOURCES[key])))
        mark = hashlib.sha256(origin.encode()).hexdigest()[:16]
        builds = self.lake.builds(*key)
        if rebuild or not builds or not builds[-1].endswith(mark):
            return self.lake.overwrite(build(), *key, built_at=built_at or utc_now(), mark=mark)
        return self.lake.read(*key, build=builds[-1])

    def find(self, name: str, build: str | None = None, version: int | None = None) -> DataFrame:
        """An input table by name, or a stored one by layer and name (``gold/events_by_oblast_week``).

        Of a silver or gold table, ``build`` or ``version`` picks an earlier
        build; of a bronze one, ``version`` gives its state after that load.
        """
        builders = {SILVER_EVENTS: self.silver_events, SILVER_DETECTIONS: self.silver_detections,
                    GOLD_WEEKLY: self.weekly_mart, GOLD_CORROBORATION: self.corroboration_mart}
        key = tuple(name.split("/"))
        if key in builders:
            earlier = build is not None or version is not None
            return self.lake.read(*key, build=build, version=version) if earlier else builders[key]()
        rows = self.bronze(key[1]) if key[0] == "bronze" else self.table(name)
        return rows if version is None else bronze_version(rows, version)

    def position_repairs(self) -> DataFrame:
        """Positions for the incidents whose latest delivery has none that can be read."""
        return position_repairs(self.bronze(INCIDENT_LANDED), self.region_index())

    def silver_events(self, rebuild: bool = False, built_at: dt.datetime | None = None) -> DataFrame:
        def build() -> DataFrame:
            events = silver.silver_events(self.bronze(INCIDENT_LANDED), self.region_index())
            return with_repaired_positions(events, self.position_repairs()) if self.repaired else events

        return self._stored(SILVER_EVENTS, build, rebuild, built_at)

    def silver_detections(self, rebuild: bool = False, built_at: dt.datetime | None = None) -> DataFrame:
        return self._stored(SILVER_DETECTIONS,
                            lambda: silver.silver_detections(self.bronze(FIRE_LANDED), self.region_index()),
                            rebuild, built_at)

    def weekly_mart(self, rebuild: bool = False, built_at: dt.datetime | None = None) -> DataFrame:
        return self._stored(GOLD_WEEKLY, lambda: gold.events_by_region_week(self.silver_events()),
                            rebuild, built_at)

    def build_all(self, built_at: dt.datetime | None = None) -> None:
        """Build and store every silver and gold table anew."""
        for build in (self.silver_events, self.silver_detections, self.weekly_mart, self.corroboration_mart):
            build(rebuild=True, built_at=built_at)

    def corroboration_mart(self, rebuild: bool = False, built_at: dt.datetime | None = None) -> DataFrame:
        return self._stored(GOLD_CORROBORATION,
                            lambda: gold.thermal_event_corroboration(self.silver_events(), self.silver_detections()),
                            rebuild, built_at)


_WORKSPACES: dict[tuple[str, str, str | None], Workspace] = {}


def workspace(spark: SparkSession, inputs: str) -> Workspace:
    """The shared workspace of this application for an input folder."""
    key = (spark.sparkContext.applicationId, inputs.rstrip("/"), spark.conf.get(LAKE_CONF, None))
    ws = _WORKSPACES.get(key)
    if ws is None:
        ws = Workspace(spark, inputs)
        _WORKSPACES[key] = ws
    use_utc(spark)
    return ws
