"""Which points lie near each other on the globe, and which groups they form.

Positions are taken as points in space, and space is cut into cubes.  Points
within a distance lie in the same cube or in one a few steps away, so an
equi-join on the cube finds every close pair, alike at the poles, at the date
line and at cube edges.  Distances are great-circle distances on a sphere.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.operators.components import components
from geomart.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
# Cubes are a little larger than the distance asks for, so rounding loses no pair.
ROOM = 1.0 + 1e-9
AXES = ("x", "y", "z")
# Points of cubes further apart than this many steps are never linked, as a cube's diagonal is the distance asked for.
REACH = 2
# Cubes a side of the blocks in which cubes meet.
BLOCK = 16


def on_globe(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Both coordinates are present and name a place on the globe."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula, stable for close points."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def chord_km(arc_km: float) -> float:
    """The straight distance between points an arc apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def in_space() -> list[Column]:
    """(latitude, longitude) as kilometres from the centre of the globe along three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_KM * p for p in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def cubes(side_km: float) -> list[Column]:
    """The cube holding (latitude, longitude), as one integer per axis."""
    return [F.floor(p / side_km).cast("int").alias(axis) for axis, p in zip(AXES, in_space())]


def shifted(steps: list[tuple[int, int, int]]) -> Column:
    """One row for each cube that lies the given steps from (x, y, z)."""
    return F.inline(F.array(*[F.struct(*[(F.col(a) + d).alias(a) for a, d in zip(AXES, step)]) for step in steps]))


def near_counts(places: DataFrame, points: DataFrame, km: float) -> DataFrame:
    """Points within ``km`` of each place on the same day.

    Both tables have ``day``, ``latitude`` and ``longitude``.  Returns one row
    per distinct place and day with a point nearby: ``n`` points (repeats
    counted) and ``nearest_km``.  Equal places and equal points are reduced
    to one row first, so a town with many records is looked up once a day.
    """
    keys = ["day", "latitude", "longitude"]
    side = chord_km(km) * ROOM
    asked = places.where(on_globe() & F.col("day").isNotNull()).select(*keys).distinct()
    found = (points.where(on_globe() & F.col("day").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .select("day", "n", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), *cubes(side)))
    probes = (asked.select(*keys, *cubes(side))
              .select(*keys, shifted(list(product((-1, 0, 1), repeat=3)))))
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    return (probes.join(found, ["day", *AXES]).withColumn("km", apart).where(F.col("km") <= km)
            .groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"), F.min("km").alias("nearest_km")))


def _trees(links: list[list[int]]) -> list[tuple[int, int]]:
    """Each node of a few links with the least node that they connect it to."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return [(node, top(node)) for node in list(above)]


def in_blocks(cells: DataFrame, *reach: tuple[int, int]) -> DataFrame:
    """Cells with the blocks that hold any cell from so many steps below to so many above them, a row for each."""
    for axis, (below, above) in zip(AXES, reach):
        first, last = [F.floor((F.col(axis) + d) / BLOCK).cast("int") for d in (-below, above)]
        cells = cells.withColumn(f"block_{axis}", F.explode(F.sequence(first, last)))
    return cells


def _cell_links(cells: DataFrame, km: float) -> DataFrame:
    """Cells at most ``REACH`` steps apart, compared by their outermost points.

    They meet in blocks of ``BLOCK`` cells a side: each cell is in its own
    block, and its copies in those next door only if it lies near their edge.
    A block's links are reduced at once to ``trees`` (node, root), so a crowded
    place leaves one row a cell instead of one a link.  ``open`` has the pairs
    (a, b) that only the cells' other points can decide.
    """
    keys = ["day", *[f"block_{axis}" for axis in AXES]]
    ours = in_blocks(cells, (0, 0), (0, 0), (0, 0)).select(*keys, F.struct(*AXES, "node", "ends", "whole").alias("p"))
    # Of two cells, the later one in the order of (x, y, z) looks for the block of the earlier one.
    theirs = in_blocks(cells, (REACH, 0), (REACH, REACH), (REACH, REACH)).select(
        *keys, F.struct(*AXES, "node", "ends", "whole").alias("q"))
    later = F.struct(*[F.col(f"q.{axis}") for axis in AXES]) > F.struct(*[F.col(f"p.{axis}") for axis in AXES])
    for axis in AXES:
        later = (F.abs(F.col(f"q.{axis}") - F.col(f"p.{axis}")) <= REACH) & later
    linked = F.exists("p.ends", lambda a: F.exists("q.ends", lambda b: distance_km(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= km))
    pair = F.struct(F.col("p.node").alias("a"), F.col("q.node").alias("b"))
    trees = F.udf(_trees, "array<struct<node: bigint, root: bigint>>", useArrow=False)
    return (ours.join(theirs, keys).where(later)
            .select(*keys, pair.alias("pair"), linked.alias("linked"), (F.col("p.whole") & F.col("q.whole")).alias("whole"))
            .where("linked OR NOT whole").groupBy(*keys)
            .agg(F.collect_list(F.when(F.col("linked"), F.array("pair.a", "pair.b"))).alias("links"),
                 F.collect_list(F.when(~F.col("linked"), F.col("pair"))).alias("open"))
            .select(trees("links").alias("trees"), "open"))


def with_groups(points: DataFrame, km: float, out: str = "group") -> DataFrame:
    """Add the group of each point: points of one day that steps of at most ``km`` connect.

    ``points`` has ``day`` and finite ``latitude`` and ``longitude``; repeated
    points are in one group.  Cubes are so small that their points are surely
    linked, so only cubes need connecting.  Two cubes are linked at once if
    any of their outermost points are near enough, which settles crowded
    places.  Only cubes still apart after that have all their distinct points
    compared.
    """
    checkpoint_dir(points.sparkSession)
    side = chord_km(km) / math.sqrt(3) / ROOM
    place = F.struct("latitude", "longitude")
    located = points.select("day", "latitude", "longitude", *cubes(side)).distinct()
    ends = [end(place, p) for p in in_space() for end in (F.min_by, F.max_by)]
    cells = (located.groupBy("day", *AXES)
             .agg(F.array_distinct(F.array(*ends)).alias("ends"), F.count(F.lit(1)).alias("n"))
             .withColumn("whole", F.col("n") == F.size("ends")).drop("n")
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    found = _cell_links(cells, km).checkpoint()

    # A cell near an edge is in the trees of several blocks, which joins their roots.
    roots = (found.select(F.inline("trees")).groupBy("node")
             .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")))
    joined = components(roots.where(F.size("roots") > 1).select(F.col("root").alias("a"), F.explode("roots").alias("b")))
    sure = (cells.select("day", *AXES, "node").join(roots.select("node", "root"), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .join(joined.withColumnRenamed("node", "root"), "root", "left")
            .select("day", *AXES, "node", F.coalesce("component", "root").alias("sure")).checkpoint())

    def named(node: str, alias: str) -> DataFrame:
        return sure.select(F.col("node").alias(node), F.col("sure").alias(alias))

    apart = (found.select(F.inline("open")).join(named("a", "of_a"), "a").join(named("b", "of_b"), "b")
             .where("of_a <> of_b"))
    members = located.join(cells, ["day", *AXES]).select("node", "latitude", "longitude")
    ours = members.select(F.col("node").alias("a"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    near = distance_km(F.col("lat1"), F.col("lon1"), F.col("latitude"), F.col("longitude")) <= km
    more = (apart.join(ours, "a").join(members.withColumnRenamed("node", "b"), "b").where(near)
            .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
    groups = sure.join(components(more).withColumnRenamed("node", "sure"), "sure", "left").select(
        "day", *AXES, F.coalesce("component", "sure").alias(out))
    return (points.select("*", F.struct(*cubes(side)).alias("__cube")).select("*", "__cube.*").drop("__cube")
            .join(groups, ["day", *AXES]).select(*points.columns, out))
