"""Distributed point-in-polygon assignment.

Spark has no spatial predicate, so the region set is turned into a grid index
that an ordinary equi-join can use:

* The plane is cut into square cells of ``cell_size`` degrees.  A cell whose
  closed area touches no edge of a feature lies wholly inside or wholly
  outside it; along each latitude row that status flips only where the
  feature's boundary crosses the row's centre line, so inside cells come out
  as column runs.  ``inner_f`` is the lowest feature wholly containing a cell.
* For a cell that edges of a feature touch, the cell keeps the edges that
  touch it, for an exact test, and reduces the feature's edges wholly east of
  it in its latitude row to a parity step function of latitude (a base parity
  and a few breakpoints), so a point's work does not grow with the edges
  between it and the feature's far side.
* The index has one row per cell, so points join it without fanning out.  Its
  size depends only on the geometry and the cell size, never on the data; it
  is measured and broadcast only below a limit, and shuffle-joined beyond it.

A point inside an interior cell needs no geometry at all; only points in
border cells run the exact crossing-number test, written with Spark's
higher-order array functions.  Borders count as inside and the lowest
feature index wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.sources.boundaries import region_edges

# Beyond this many degrees from the origin a point is treated as junk; a region
# with such a corner cannot be gridded and is refused.
COORD_LIMIT = 1.0e7
DEFAULT_CELL_SIZE = 0.1
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


@dataclass
class RegionIndex:
    """A grid index over a region set, ready to join points against."""

    cells: DataFrame  # cx, cy, inner_f, cands: array<struct<f, edges, base, steps>>
    features: DataFrame  # feature_index, shape_name, shape_iso
    cell_size: float
    broadcastable: bool
    n_cells: int
    n_edge_refs: int


def _cross(px: Column, py: Column, e: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_border(px: Column, py: Column, e: Column) -> Column:
    """The point lies on the closed segment e."""
    return (
        (_cross(px, py, e) == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crosses_east_ray(px: Column, py: Column, e: Column) -> Column:
    """The horizontal ray from the point towards +x crosses segment e.

    Half-open in y, so a ray through a shared vertex counts once.
    """
    return ((e["y1"] > py) != (e["y2"] > py)) & ((_cross(px, py, e) > 0) == (e["y2"] > e["y1"]))


def _cell(v: Column, size: float) -> Column:
    return F.when(v.between(-COORD_LIMIT, COORD_LIMIT), F.floor(v / F.lit(size)))


def build_region_index(regions: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
                       broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> RegionIndex:
    """Build the grid index of a region set read by ``read_regions``.

    The index is checkpointed to the shared checkpoint folder, so it is
    computed once and its size can be measured before deciding to broadcast.
    """
    s = float(cell_size)
    edges = region_edges(regions)
    for end in ("x1", "y1", "x2", "y2"):
        # Without one of its edges a polygon would be open and contain nothing.
        refuse = F.raise_error(F.concat(F.lit("region with unusable coordinates: feature "), F.col("feature_index")))
        edges = edges.withColumn(
            end, F.when(F.col(end).between(-COORD_LIMIT, COORD_LIMIT), F.col(end)).otherwise(refuse.cast("double")))
    e = edges.select(
        F.col("feature_index").alias("f"),
        F.struct("x1", "y1", "x2", "y2").alias("edge"),
        _cell(F.least("x1", "x2"), s).alias("ecx0"), _cell(F.greatest("x1", "x2"), s).alias("ecx1"),
        _cell(F.least("y1", "y2"), s).alias("ecy0"), _cell(F.greatest("y1", "y2"), s).alias("ecy1"),
    )
    # Each edge once per latitude row its bounding box touches.
    edge_rows = e.select("f", F.explode(F.sequence("ecy0", "ecy1")).alias("cy"), "ecx0", "ecx1", "edge")
    # Edges touching each cell are tested exactly for each point of it.
    local_edges = (edge_rows.select("f", "cy", F.explode(F.sequence("ecx0", "ecx1")).alias("cx"), "edge")
                   .groupBy("f", "cx", "cy").agg(F.collect_list("edge").alias("edges")))
    border_cells = local_edges.select("f", "cx", "cy")
    # An edge wholly east of a cell (its first column beyond the cell's) is
    # crossed by a point's eastward ray exactly when the point's latitude lies
    # in [low end, high end) of the edge.  The parity of those crossings is a
    # step function of latitude: an end below the cell's row always counts,
    # one above never does, and ends inside the row flip the parity; ends
    # shared by two such edges cancel.  So a cell keeps a base parity and a
    # few breakpoints.  Whether an end counts for column cx depends only on
    # how many of its occurrences start east of cx, which is odd on runs of
    # columns read off the occurrences' first columns sorted from east to
    # west, as for the inside cells below.
    ends = (edge_rows.select("f", "cy", F.col("ecx0").alias("e"),
                             F.explode(F.array(F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")))
                             .alias("v"))
            .withColumn("vrow", _cell(F.col("v"), s))
            .where(F.col("vrow") <= F.col("cy"))
            .select("f", "cy", "e", (F.col("vrow") < F.col("cy")).alias("below"),
                    F.when(F.col("vrow") == F.col("cy"), F.col("v")).alias("v")))
    west = edge_rows.groupBy("f", "cy").agg(F.min("ecx0").alias("west"))
    by_end = Window.partitionBy("f", "cy", "below", "v").orderBy(F.col("e").desc())
    end_runs = (ends.withColumn("k", F.row_number().over(by_end))
                .withColumn("lo", F.lead("e").over(by_end))
                .where(F.col("k") % 2 == 1)
                .join(west, ["f", "cy"])
                .withColumn("lo", F.coalesce("lo", "west"))
                .where(F.col("lo") <= F.col("e") - 1))
    east = (end_runs.select("f", "cy", "below", "v", F.explode(F.sequence("lo", F.col("e") - 1)).alias("cx"))
            .join(border_cells, ["f", "cx", "cy"])
            .groupBy("f", "cx", "cy")
            .agg(F.max(F.col("below").cast("int")).alias("base"),
                 F.collect_list(F.when(~F.col("below"), F.col("v"))).alias("steps")))
    border_edges = (local_edges.join(east, ["f", "cx", "cy"], "left")
                    .select("f", "cx", "cy", "edges", F.coalesce("base", F.lit(0)).alias("base"),
                            F.coalesce("steps", F.array().cast("array<double>")).alias("steps")))
    # A cell that no edge of a feature touches is wholly inside or outside
    # it, and every edge of its row lies wholly west or wholly east of it.
    # Its status is the parity of the row's edges east of it that cross the
    # row's centre line, so along a row it flips at each such edge's first
    # column: inside runs are column ranges read off the sorted crossings.
    yc = (F.col("cy") + 0.5) * s
    centre = (edge_rows.where((F.col("edge.y1") > yc) != (F.col("edge.y2") > yc))
              .select("f", "cy", F.col("ecx0").alias("e")))
    by_row = Window.partitionBy("f", "cy").orderBy(F.col("e").desc())
    runs = (centre.withColumn("k", F.row_number().over(by_row))
            .withColumn("lo", F.lead("e").over(by_row))
            .where((F.col("k") % 2 == 1) & F.col("lo").isNotNull() & (F.col("lo") <= F.col("e") - 1)))
    inside_cells = (runs.select("f", "cy", F.explode(F.sequence("lo", F.col("e") - 1)).alias("cx"))
                    .join(border_cells, ["f", "cx", "cy"], "left_anti"))
    interior = inside_cells.groupBy("cx", "cy").agg(F.min("f").alias("inner_f"))
    border = border_edges.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("f", "edges", "base", "steps")).alias("cands"))
    cells = (
        interior.join(border, ["cx", "cy"], "full")
        .select(
            "cx", "cy", "inner_f",
            # A border candidate above the interior winner can never win.
            F.filter("cands", lambda c: F.col("inner_f").isNull() | (c["f"] < F.col("inner_f"))).alias("cands"),
        )
    ).checkpoint(eager=True)
    stats = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.aggregate("cands", F.lit(0).cast("bigint"),
                                     lambda acc, c: acc + F.size(c["edges"]) + F.size(c["steps"]))),
                   F.lit(0)).alias("m"),
    ).first()
    n_cells, n_refs = int(stats["n"]), int(stats["m"])
    # Rough in-memory size: a few longs per cell, four doubles per edge.
    est_bytes = 48 * n_cells + 40 * n_refs
    features = regions.select("feature_index", "shape_name", "shape_iso")
    return RegionIndex(cells, features, s, est_bytes <= broadcast_limit, n_cells, n_refs)


def point_in_polygon(df: DataFrame, index: RegionIndex, lon_col: str, lat_col: str,
                     out_col: str = "feature_index") -> DataFrame:
    """Add ``out_col``: the lowest feature containing (lon, lat), else NULL.

    Points on a border count as inside; points strictly inside a hole do
    not.  NULL, NaN, infinite or absurd coordinates match nothing.  Row count
    is unchanged.
    """
    s = index.cell_size
    px, py = F.col(lon_col).cast("double"), F.col(lat_col).cast("double")
    keyed = df.withColumns({"__gm_cx": _cell(px, s), "__gm_cy": _cell(py, s)})
    cells = index.cells.select(
        F.col("cx").alias("__gm_cx"), F.col("cy").alias("__gm_cy"),
        F.col("inner_f").alias("__gm_inner"), F.col("cands").alias("__gm_cands"))
    if index.broadcastable:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, ["__gm_cx", "__gm_cy"], "left")
    hits = F.filter(
        "__gm_cands",
        lambda c: F.exists(c["edges"], lambda e: on_border(px, py, e))
        | ((F.size(F.filter(c["edges"], lambda e: crosses_east_ray(px, py, e)))
            + c["base"] + F.size(F.filter(c["steps"], lambda v: v <= py))) % 2 == 1),
    )
    border_f = F.when(F.size("__gm_cands") > 0, F.array_min(F.transform(hits, lambda c: c["f"])))
    return joined.withColumn(out_col, F.least(F.col("__gm_inner"), border_f).cast("int")).drop(
        "__gm_cx", "__gm_cy", "__gm_inner", "__gm_cands")


def attach_regions(df: DataFrame, index: RegionIndex, lon_col: str, lat_col: str,
                   name_col: str = "oblast_name", code_col: str = "oblast_pcode",
                   keep_index: str | None = None) -> DataFrame:
    """Add region name and code columns for each point (NULLs when unmatched)."""
    fcol = keep_index or "__gm_f"
    located = point_in_polygon(df, index, lon_col, lat_col, fcol)
    names = index.features.select(
        F.col("feature_index").alias(fcol), F.col("shape_name").alias(name_col),
        F.col("shape_iso").alias(code_col))
    if index.broadcastable:
        # One row per region: never larger than the measured cell index.
        names = F.broadcast(names)
    out = located.join(names, fcol, "left")
    cols = [c for c in df.columns] + ([fcol] if keep_index else []) + [name_col, code_col]
    return out.select(*cols)


def locate_positions(df: DataFrame, index: RegionIndex, lon_col: str, lat_col: str) -> DataFrame:
    """One row per distinct (longitude, latitude) with its row count and region.

    Rows with a NULL coordinate are skipped.  The distinct positions are
    found with a partial (map-side) aggregation, so a position shared by a
    large share of rows costs one row per task before the shuffle.
    """
    pos = (
        df.select(F.col(lon_col).cast("double").alias("longitude"), F.col(lat_col).cast("double").alias("latitude"))
        .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    located = attach_regions(pos, index, "longitude", "latitude", keep_index="feature_index")
    return located.select("longitude", "latitude", "n_rows", "feature_index", "oblast_name", "oblast_pcode")
