"""Region polygons delivered as GeoJSON geometry text, one feature per row.

A geometry is a ``Polygon`` (rings of ``[lon, lat]`` positions, outer ring
first, then holes) or a ``MultiPolygon`` (a list of such polygons).  Both are
normalised to one shape, ``array<array<array<array<double>>>>`` (polygons,
rings, positions, coordinates), with ``from_json`` in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def geometry_polygons(geometry: str | Column) -> tuple[Column, Column]:
    """(GeoJSON type, polygons) of a geometry text column.

    The coordinates member is first read as raw JSON text, then parsed three
    levels deep for a Polygon and four for a MultiPolygon.
    """
    g = F.from_json(F.col(geometry) if isinstance(geometry, str) else geometry,
                    "struct<type: string, coordinates: string>")
    gtype = g.getField("type")
    coords = g.getField("coordinates")
    polys = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    )
    return gtype, polys


def read_regions(features: DataFrame, *, index_col: str = "feature_index",
                 name_col: str = "shape_name", code_col: str = "shape_iso",
                 geometry_col: str = "geometry") -> DataFrame:
    """One row per feature: index, name, code, GeoJSON type and polygons."""
    gtype, polys = geometry_polygons(geometry_col)
    return features.select(
        F.col(index_col).cast("int").alias("feature_index"),
        F.col(name_col).alias("shape_name"),
        F.col(code_col).alias("shape_iso"),
        gtype.alias("geometry_type"),
        polys.alias("polygons"),
    )


def summarize_regions(regions: DataFrame) -> DataFrame:
    """Per feature: polygon, ring and vertex counts and the bounding box.

    Vertices count every listed position, the repeated closing one included.
    """
    rings = F.flatten(F.col("polygons"))
    positions = F.flatten(rings)
    lons = F.transform(positions, lambda p: p[0])
    lats = F.transform(positions, lambda p: p[1])
    return regions.select(
        "feature_index", "shape_name", "shape_iso", "geometry_type",
        F.size("polygons").cast("int").alias("n_polygons"),
        F.size(rings).cast("int").alias("n_rings"),
        F.size(positions).cast("int").alias("n_vertices"),
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def region_edges(regions: DataFrame) -> DataFrame:
    """One row per polygon edge: ``feature_index, x1, y1, x2, y2``.

    Holes and the parts of a MultiPolygon contribute their edges too, so an
    even-odd crossing count over a feature's edges tests membership in the
    whole feature.  A ring whose last position differs from its first is
    closed.
    """
    ring = F.col("ring")
    n = F.size(ring)
    closed = F.when(
        (n > 0) & (ring[0] == ring[n - 1]), ring
    ).otherwise(F.concat(ring, F.array(ring[0])))
    with_rings = regions.select(
        "feature_index", F.explode(F.flatten("polygons")).alias("ring")
    ).where(F.size("ring") >= 2).select("feature_index", closed.alias("ring"))
    edges = F.transform(
        F.sequence(F.lit(0), F.size("ring") - 2),
        lambda i: F.struct(
            F.col("ring")[i][0].alias("x1"), F.col("ring")[i][1].alias("y1"),
            F.col("ring")[i + 1][0].alias("x2"), F.col("ring")[i + 1][1].alias("y2"),
        ),
    )
    return with_rings.select("feature_index", F.inline(edges))
