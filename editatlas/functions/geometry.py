"""Planar geometry on nested arrays.

A shape is an array of polygons, a polygon is an array of rings (exterior first, then holes), and a
ring is an array of ``[lon, lat]`` positions. Coordinates do not wrap at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_TYPE = "array<array<array<double>>>"
SHAPE_TYPE = f"array<{POLYGON_TYPE}>"


def parse_shape(geojson: str) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into a shape, or null if it is invalid.

    A valid shape is non-empty, and every ring is closed and has at least four positions.
    """
    return F.expr(f"""get(filter(
        array(CASE get_json_object({geojson}, '$.type')
            WHEN 'Polygon'
            THEN array(from_json({geojson}, 'coordinates {POLYGON_TYPE}').coordinates)
            WHEN 'MultiPolygon'
            THEN from_json({geojson}, 'coordinates {SHAPE_TYPE}').coordinates END),
        parts -> size(parts) > 0 AND forall(parts,
            rings -> size(rings) > 0 AND forall(rings,
                ring -> size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)
                    AND forall(ring, p -> abs(get(p, 0)) + abs(get(p, 1)) < double('inf'))))
    ), 0)""")


def ring_edges(ring: str) -> Column:
    """Return a ring's edges as ``(x1, y1, x2, y2)``, oriented so that ``y1 <= y2``.

    Adjacent polygons traverse a shared edge in opposite directions. Normalizing the orientation
    gives both the same rounding errors, so no point is matched to both polygons.
    """
    return F.expr(f"""zip_with(
        slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1),
        (a, b) -> if(a[1] <= b[1],
            named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1]),
            named_struct('x1', b[0], 'y1', b[1], 'x2', a[0], 'y2', a[1])))""")


def point_in_polygon(rings: str, x: str, y: str) -> Column:
    """Check whether a point is strictly inside a polygon's exterior and strictly outside its holes.

    ``rings`` is an array of ``(is_hole, edges)`` that must include every edge reaching latitude
    ``y``. Uses ray casting: an eastward ray from inside a ring crosses it an odd number of times.
    For a point on an edge, the crossing count and the result are null. Crossings are tested with
    the sign of a cross product, which avoids division.
    """
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - ({x} - e.x1) * (e.y2 - e.y1))"
    crossings = f"""aggregate(ring.edges, 0, (n, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR {x} > greatest(e.x1, e.x2) THEN n
        WHEN {x} < least(e.x1, e.x2) OR {cross_product} > 0 THEN if({y} < e.y2, n + 1, n)
        WHEN {cross_product} < 0 THEN n END)"""
    return F.expr(f"forall({rings}, ring -> {crossings} % 2 = if(ring.is_hole, 0, 1))")


def edge_distance(x: str, y: str) -> Column:
    """Return the distance from a point to the segment in columns ``x1``, ``y1``, ``x2``, ``y2``."""
    dx, dy = "(x2 - x1)", "(y2 - y1)"
    squared_length = f"({dx} * {dx} + {dy} * {dy})"
    projection = f"(({x} - x1) * {dx} + ({y} - y1) * {dy}) / {squared_length}"
    clamped = f"if({squared_length} = 0, 0D, least(1D, greatest(0D, {projection})))"
    offset_x = f"({x} - x1 - {clamped} * {dx})"
    offset_y = f"({y} - y1 - {clamped} * {dy})"
    return F.expr(f"sqrt({offset_x} * {offset_x} + {offset_y} * {offset_y})")


def grid_index(degrees: str, cell_size: float, limit: int) -> str:
    """Return SQL for a coordinate's grid cell index, after clamping it to ``[-limit, limit]``."""
    return f"int(floor(least(greatest({degrees}, -{limit}D), {limit}D) / {cell_size}D))"
