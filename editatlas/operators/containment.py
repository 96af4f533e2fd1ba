"""Point-in-polygon spatial joins, implemented as equi-joins on grid cells.

Polygons are split into latitude bands. A ray cast east from a point intersects only edges in the
point's band, so each index row stores just those edges and the test needs no aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.geometry import grid_index, point_in_polygon, ring_edges
from editatlas.operators.joins import prepare_lookup

# Narrow bands limit the edges per row for detailed coastlines; hexagons have only six edges.
BORDER_BAND_DEGREES = 0.5
HEXAGON_BAND_DEGREES = 4.0
GRID_COLUMN_DEGREES = 16.0


def extract_layer_edges(layer: DataFrame, ids: Sequence[str] = ("gid",)) -> DataFrame:
    """Return one row per edge, with its feature ids, ``part``, ``ring`` (0: exterior) and ``step``."""
    return (
        layer.select(*ids, F.posexplode_outer("shape").alias("part", "rings"))
        .select(*ids, "part", F.posexplode("rings").alias("ring", "positions"))
        .select(
            *ids,
            "part",
            "ring",
            F.posexplode(ring_edges("positions")).alias("step", "edge"),
        )
        .select(*ids, "part", "ring", "step", "edge.*")
    )


def _column(x: str) -> str:
    return grid_index(x, GRID_COLUMN_DEGREES, 180)


def _explode_grid_columns(intervals: DataFrame) -> DataFrame:
    """Explode each row into one row per grid column between its ``_west`` and ``_east`` bounds."""
    grid_columns = f"sequence({_column('_west')}, {_column('_east')})"
    return intervals.selectExpr("*", f"explode({grid_columns}) AS _column")


def _assign_grid_cells(points: DataFrame, band_degrees: float) -> DataFrame:
    """Add each point's grid cell, dropping points with a null coordinate."""
    return points.filter("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "*",
        "double(lon) AS _x",
        "double(lat) AS _y",
        f"{grid_index('double(lat)', band_degrees, 1000)} AS _band",
        f"{_column('double(lon)')} AS _column",
    )


def _edges_by_band(
    layer: DataFrame, ids: Sequence[str], band_degrees: float
) -> DataFrame:
    start_band, end_band = (grid_index(y, band_degrees, 1000) for y in ("y1", "y2"))
    return extract_layer_edges(layer, ids).selectExpr(
        "*", f"explode(sequence({start_band}, {end_band})) AS _band"
    )


class ShapeIndex:
    """Reusable spatial index over a layer's ``shape`` column for exact point-in-polygon joins."""

    def __init__(
        self,
        layer: DataFrame,
        ids: Sequence[str] = ("gid",),
        band_degrees: float = BORDER_BAND_DEGREES,
    ):
        self._ids = ids
        self._band_degrees = band_degrees
        bands = (
            _edges_by_band(layer, ids, band_degrees)
            .groupBy(*ids, "part", "_band", "ring")
            .agg(
                F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
                F.expr("min(least(x1, x2)) AS west"),
                F.expr("max(greatest(x1, x2)) AS east"),
            )
            .groupBy(*ids, "part", "_band")
            .agg(
                F.expr("collect_list(struct(ring > 0 AS is_hole, edges)) AS _rings"),
                F.expr("sum(size(edges)) AS _num_edges"),
                F.expr("min(west) FILTER (WHERE ring = 0) AS _west"),
                F.expr("max(east) FILTER (WHERE ring = 0) AS _east"),
            )
            .filter("_west IS NOT NULL")
            .drop("part")
        )
        self._cells = prepare_lookup(
            _explode_grid_columns(bands), row_bytes="160 + 48 * _num_edges"
        )

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each row of ``points`` (``lon``, ``lat``) to every feature that strictly contains it.

        Points on an edge, in a hole or with a null coordinate do not match. Rows must be distinct.
        """
        return (
            _assign_grid_cells(points, self._band_degrees)
            .join(self._cells, ["_band", "_column"])
            .filter(
                F.expr("_x > _west AND _x < _east")
                & point_in_polygon("_rings", "_x", "_y")
            )
            .select(*points.columns, *self._ids)
            .distinct()
        )


def approx_containment_join(
    points: DataFrame, layer: DataFrame, tolerance: float
) -> DataFrame:
    """Approximate ``ShapeIndex.containing``, allowing errors within ``tolerance`` degrees of a ring.

    Each point is snapped to the scanline through the middle of its band, which is less than
    ``tolerance`` away. The scanline intervals inside each polygon are precomputed, so a point needs
    two comparisons per interval and no edge intersection tests.
    """
    band_degrees = 1.9 * tolerance
    scanline_keys = ["gid", "part", "_band"]
    ring_window = Window.partitionBy(*scanline_keys, "ring").orderBy("_west")
    scanline_window = Window.partitionBy(*scanline_keys).orderBy("_west")
    crossing_sign = F.row_number().over(ring_window) % 2 * 2 - 1
    intervals = (
        _edges_by_band(layer, ["gid"], band_degrees)
        .selectExpr("*", f"(_band + 0.5D) * {band_degrees}D AS y")
        .filter("y1 <= y AND y < y2")
        .selectExpr(
            *scanline_keys, "ring", "x1 + (y - y1) / (y2 - y1) * (x2 - x1) AS _west"
        )
        .withColumn("change", crossing_sign * F.expr("if(ring = 0, 1, -1)"))
        .withColumn("depth", F.sum("change").over(scanline_window))
        .withColumn("_east", F.lead("_west").over(scanline_window))
        .filter("depth = 1 AND _east > _west")
        .select("gid", "_band", "_west", "_east")
    )
    return (
        _assign_grid_cells(points, band_degrees)
        .join(
            prepare_lookup(_explode_grid_columns(intervals), row_bytes="64"),
            ["_band", "_column"],
        )
        .filter("_x >= _west AND _x < _east")
        .select(*points.columns, "gid")
        .distinct()
    )
