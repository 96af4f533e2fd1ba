"""Exact nearest-boundary search with grid-based pruning and no distance limit.

Rings are split into short runs of edges, which are pruned over successively finer grid cells around
the points. A run remains a candidate for a cell only if its distance lower bound does not exceed
the smallest upper bound of any run. Exact distances are then computed from each point to the few
candidates remaining for its cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.geometry import edge_distance, grid_index
from editatlas.operators.containment import extract_layer_edges
from editatlas.operators.joins import prepare_lookup
from editatlas.runtime import run_concurrently, materialize_with_metrics

# Each cell size must evenly divide the previous one.
CELL_DEGREES = (32.0, 4.0, 0.5)
EDGES_PER_RUN = 32
# Distances that differ by at most this many degrees are treated as equal.
TOLERANCE = 1e-9

_RUN_KEYS = ["gid", "part", "ring", "run"]
_BBOX_COLUMNS = ["west", "east", "south", "north", "anchor"]


def _cell_expr(size: float) -> str:
    """Return SQL for the south-west corner of the cell containing the point ``(_x, _y)``."""
    x, y = (f"{grid_index(axis, size, 1000)} * {size}D" for axis in ("_x", "_y"))
    return f"named_struct('x', {x}, 'y', {y})"


def _build_edge_runs(layer: DataFrame) -> DataFrame:
    return (
        extract_layer_edges(layer)
        .selectExpr("*", f"step DIV {EDGES_PER_RUN} AS run")
        .groupBy(*_RUN_KEYS)
        .agg(
            F.expr("min(least(x1, x2)) AS west"),
            F.expr("max(greatest(x1, x2)) AS east"),
            F.expr("min(y1) AS south"),
            F.expr("max(y2) AS north"),
            F.expr("min(struct(x1 AS x, y1 AS y)) AS anchor"),
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
        )
    )


def _prune_candidates(candidates: DataFrame, size: float) -> DataFrame:
    lower_bound = f"""sqrt(
        pow(greatest(west - cell.x - {size}D, cell.x - east, 0D), 2)
        + pow(greatest(south - cell.y - {size}D, cell.y - north, 0D), 2))"""
    upper_bound = f"""sqrt(
        pow(greatest(anchor.x - cell.x, cell.x + {size}D - anchor.x), 2)
        + pow(greatest(anchor.y - cell.y, cell.y + {size}D - anchor.y), 2))"""
    return (
        candidates.withColumn(
            "best", F.min(F.expr(upper_bound)).over(Window.partitionBy("cell"))
        )
        .filter(f"{lower_bound} <= best + {2 * TOLERANCE}")
        .select("cell", *_RUN_KEYS, *_BBOX_COLUMNS)
    )


def find_nearest_features(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Add the ``gid`` of the feature with the nearest ring and its planar ``distance`` in degrees.

    ``points`` must be distinct, with ``lon`` and ``lat`` below 1000 in absolute value. Rows with a
    null coordinate are dropped. Ties are broken by the lowest ``gid``.
    """
    keys = points.columns
    valid_points = points.filter("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "*", "double(lon) AS _x", "double(lat) AS _y"
    )
    coarsest = CELL_DEGREES[0]
    finest = CELL_DEGREES[-1]
    runs, (valid_points, metrics) = run_concurrently(
        points.sparkSession,
        lambda: prepare_lookup(
            _build_edge_runs(layer), row_bytes="160 + 48 * size(edges)"
        ),
        lambda: materialize_with_metrics(
            valid_points, cells=f"to_json(collect_set({_cell_expr(coarsest)}))"
        ),
    )
    coarsest_cells = F.from_json(
        F.lit(metrics["cells"]), "array<struct<x: double, y: double>>"
    )
    candidates = _prune_candidates(
        runs.withColumn("cell", F.explode(coarsest_cells)), coarsest
    )
    for parent_size, size in zip(CELL_DEGREES, CELL_DEGREES[1:]):
        cells = valid_points.selectExpr(
            f"{_cell_expr(parent_size)} AS outer", f"{_cell_expr(size)} AS cell"
        ).distinct()
        child_candidates = candidates.withColumnRenamed("cell", "outer").join(
            cells, "outer"
        )
        candidates = _prune_candidates(child_candidates, size)

    return (
        valid_points.selectExpr("*", f"{_cell_expr(finest)} AS cell")
        .join(
            prepare_lookup(candidates.select("cell", *_RUN_KEYS), row_bytes="96"),
            "cell",
        )
        .join(runs, _RUN_KEYS)
        .selectExpr(*keys, "_x", "_y", "gid", "inline(edges)")
        .groupBy(*keys, "gid")
        .agg(F.min(edge_distance("_x", "_y")).alias("distance"))
        .withColumn("best", F.min("distance").over(Window.partitionBy(*keys)))
        .filter(f"distance <= best + {TOLERANCE}")
        .groupBy(*keys)
        .agg(
            F.expr("min(gid) AS gid"),
            F.expr(f"min(if(best < {TOLERANCE}, 0D, best)) AS distance"),
        )
    )
