"""Fixed-radius neighbour search by great-circle distance, without enumerating point pairs.

Points are converted to 3D Cartesian coordinates, so the antimeridian and poles need no special
handling. Duplicates are merged into one weighted point, and points are bucketed into grid cubes.
Cube pairs entirely within the radius are counted from their totals. Pairs partially within the
radius are subdivided and compared again if either cube is dense. Only sparse pairs partially
within the radius are compared point by point, using small matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators.components import with_component
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.wikis import union_all
from editatlas.runtime import materialize, materialize_with_metrics

EARTH_RADIUS_KM = 6371.0
IS_ON_GLOBE = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

# Cubes with more points than this are dense and are split by SUBDIVISION_FACTOR along each axis.
SPARSE_CUBE_MEMBERS = 1024
SUBDIVISION_FACTOR = 4
# Stop subdividing below this size, where double precision can no longer distinguish positions.
MIN_CUBE_KM = 1e-11

_AXES = ("x", "y", "z")
_MEMBER_CHUNK_SIZE = 256


def count_within_radius(
    points: DataFrame,
    label_col: str,
    radius_km: float,
    sparse_members: int = SPARSE_CUBE_MEMBERS,
) -> DataFrame:
    """Compute ``num_points`` per ``label_col`` within the radius of each distinct ``(lat, lon)``.

    The count includes the point itself.
    """
    grouped = points.groupBy("lat", "lon", F.col(label_col).alias("label"))
    members = materialize(
        _with_cartesian_coords(grouped.agg(F.expr("count(*) AS weight")))
    )
    return (
        _reach(
            members,
            ["lat", "lon"],
            _chord_length(radius_km),
            sparse_members,
            exhaustive=True,
        )
        .groupBy("lat", "lon", F.col("label").alias(label_col))
        .agg(F.expr("sum(weight) AS num_points"))
    )


def cluster_within_radius(
    points: DataFrame, radius_km: float, sparse_members: int = SPARSE_CUBE_MEMBERS
) -> DataFrame:
    """Assign a connected ``component`` to each distinct ``(lat, lon)``.

    Points are linked if they are within the radius. All points in a cube half as wide as the radius
    are always connected, so these cubes serve as the graph's nodes, each with few neighbours.
    """
    chord = _chord_length(radius_km)
    locations = _with_cartesian_coords(points.select("lat", "lon").distinct())
    label_expr = f"string({_cube_expr(chord / 2)}) AS label"
    members = materialize(
        locations.selectExpr("*", label_expr, "label AS own", "1L AS weight")
    )
    neighbours = _reach(members, ["own"], chord, sparse_members, exhaustive=False)
    edges = neighbours.selectExpr("own AS a", "label AS b")
    return with_component(members, "label", edges).select("lat", "lon", "component")


def _chord_length(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def _cube_expr(side_km: float) -> str:
    """Return SQL for the index of the grid cube containing a point."""
    return f"struct({', '.join(f'floor({axis} / {side_km!r}D) AS {axis}' for axis in _AXES)})"


def _summarize_cubes(bucketed: DataFrame) -> DataFrame:
    """Compute each cube's point count, bounding box and total weight per label."""
    bbox = {
        f"{bound}_{axis}": (bound, axis) for bound in ("min", "max") for axis in _AXES
    }
    return (
        bucketed.groupBy("parent", "cube", "label")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(weight) AS weight"),
            *[
                F.expr(f"{bound}({axis}) AS {name}")
                for name, (bound, axis) in bbox.items()
            ],
        )
        .groupBy("parent", "cube")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("collect_list(struct(label, weight)) AS totals"),
            F.expr("if(count(*) = 1, max(label), NULL) AS only_label"),
            *[
                F.expr(f"{bound}({name}) AS {name}")
                for name, (bound, _) in bbox.items()
            ],
        )
    )


def _find_candidate_cube_pairs(
    cubes: DataFrame, parent_pairs: DataFrame | None, side_km: float, chord: float
) -> DataFrame:
    """Find cube pairs ``(a, b)`` whose bounding boxes are within ``chord`` of each other.

    ``is_whole`` marks pairs that are entirely within range. Candidates are the children of the
    unresolved ``parent_pairs`` from the coarser grid, or all neighbouring cubes on the first pass.
    """

    def in_range(gap_template: str) -> str:
        squared_distance = " + ".join(
            f"pow({gap_template.format(axis)}, 2)" for axis in _AXES
        )
        return f"{squared_distance} <= {chord * chord!r}D"

    left, right = (
        cubes.drop("totals").selectExpr(f"struct(*) AS {n}") for n in ("own", "other")
    )
    if parent_pairs is None:
        for axis in _AXES:
            min_index = F.floor((F.col(f"own.min_{axis}") - chord) / side_km)
            max_index = F.floor((F.col(f"own.max_{axis}") + chord) / side_km)
            left = left.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
        probes = left.select("own", F.struct(*_AXES).alias("b"))
    else:
        probes = parent_pairs.join(left, F.expr("a = own.parent"))
    return (
        probes.join(right, F.expr("b = other.parent"))
        .filter(
            in_range(
                "greatest(other.min_{0} - own.max_{0}, own.min_{0} - other.max_{0}, 0D)"
            )
        )
        .selectExpr(
            "own.cube AS a",
            "other.cube AS b",
            "own.only_label AS label_a",
            "other.only_label AS label_b",
            "greatest(own.size, other.size) AS size",
            in_range(
                "greatest(other.max_{0} - own.min_{0}, own.max_{0} - other.min_{0})"
            )
            + " AS is_whole",
        )
    )


def _reach(
    members: DataFrame,
    keys: list[str],
    chord: float,
    sparse_members: int,
    exhaustive: bool,
) -> DataFrame:
    """Return partial sums ``(*keys, label, weight)`` of the weight within range of each point.

    Unless ``exhaustive`` is set, label pairs already known to be in range are not compared further.
    """
    side_km = parent_side_km = 2 * chord
    parent_pairs, results = None, []
    while True:
        grid_exprs = (
            f"{_cube_expr(parent_side_km)} AS parent",
            f"{_cube_expr(side_km)} AS cube",
        )
        bucketed = members.selectExpr("*", *grid_exprs)
        cubes = materialize(_summarize_cubes(bucketed))
        is_dense = f"size > {sparse_members}" if side_km >= MIN_CUBE_KM else "false"
        pairs, metrics = materialize_with_metrics(
            _find_candidate_cube_pairs(cubes, parent_pairs, side_km, chord),
            sparse=f"count_if(NOT is_whole AND NOT {is_dense})",
            crowded=f"count_if(NOT is_whole AND {is_dense})",
        )
        full_pairs = pairs.filter("is_whole")
        partial_pairs = pairs.filter("NOT is_whole")
        if not exhaustive:
            linked = full_pairs.select("label_a", "label_b").distinct()
            partial_pairs = skew_aware_join(
                partial_pairs, linked, linked.columns, "left_anti"
            )
        results.append(_count_from_cube_totals(full_pairs, cubes, bucketed, keys))
        if metrics["sparse"]:
            results.append(
                _count_pairwise(
                    partial_pairs.filter(f"NOT {is_dense}"), bucketed, keys, chord
                )
            )
        if not metrics["crowded"]:
            return union_all(results)
        parent_pairs = partial_pairs.filter(is_dense).select("a", "b")
        split_cubes = parent_pairs.selectExpr("explode(array(a, b)) AS cube")
        members = materialize(
            bucketed.join(split_cubes, "cube", "left_semi").drop("parent", "cube")
        )
        parent_side_km = side_km
        side_km = side_km / SUBDIVISION_FACTOR


def _count_from_cube_totals(
    pairs: DataFrame, cubes: DataFrame, bucketed: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum the weights of cubes entirely in range of each cube ``a`` and join them to its points."""
    neighbour_totals = (
        pairs.join(cubes.selectExpr("cube AS b", "totals"), "b")
        .selectExpr("a AS cube", "inline(totals)")
        .groupBy("cube", "label")
        .agg(F.expr("sum(weight) AS weight"))
    )
    member_keys = bucketed.select("cube", *keys).distinct()
    return member_keys.join(neighbour_totals, "cube").select(*keys, "label", "weight")


def _count_pairwise(
    pairs: DataFrame, bucketed: DataFrame, keys: list[str], chord: float
) -> DataFrame:
    """Compare sparse cubes point by point. One cube pair per row keeps rows and groups small."""

    def get_members(side: str) -> DataFrame:
        return bucketed.withColumnRenamed("cube", side).join(
            pairs.select(side), side, "left_semi"
        )

    queries = (
        get_members("a")
        .groupBy("a")
        .agg(F.collect_set(F.struct(*_AXES, *keys)).alias("own"))
    )
    candidates_agg = F.collect_list(F.struct(*_AXES, "label", "weight")).alias("others")
    return (
        pairs.join(get_members("b").groupBy("b").agg(candidates_agg), "b")
        .repartition("a")
        .join(queries, "a")
        .sortWithinPartitions("a")
        .select("a", "own", "others")
        .mapInArrow(
            _make_pairwise_counter(keys, chord),
            bucketed.select(*keys, "label", "weight").schema,
        )
    )


def _make_pairwise_counter(
    keys: list[str], chord: float
) -> Callable[[Iterator], Iterator]:
    """Build an Arrow mapper that sums in-range ``others`` weights per ``own`` point and label.

    The mapper calls nothing else in this package, so executors do not need the package installed.
    """

    def to_coords(positions: pa.StructArray) -> np.ndarray:
        return np.column_stack([positions.field(axis).to_numpy() for axis in _AXES])

    def sum_weights_in_range(
        queries: pa.StructArray, candidates: pa.StructArray
    ) -> pa.RecordBatch:
        left_xyz = to_coords(queries)
        right_xyz = to_coords(candidates)
        # Shift to a local origin to avoid precision loss when expanding the squared distances.
        left_xyz, right_xyz = left_xyz - left_xyz[0], right_xyz - left_xyz[0]
        threshold = chord**2 - (left_xyz**2).sum(axis=1, keepdims=True)
        labels = candidates.field("label").dictionary_encode(null_encoding="encode")
        codes = labels.indices.to_numpy()
        weights = candidates.field("weight").to_numpy().astype(float)
        totals = np.zeros((len(left_xyz), len(labels.dictionary)))
        for start in range(0, len(right_xyz), _MEMBER_CHUNK_SIZE):
            chunk = slice(start, start + _MEMBER_CHUNK_SIZE)
            in_range = (right_xyz[chunk] ** 2).sum(axis=1) - 2 * left_xyz @ right_xyz[
                chunk
            ].T <= threshold
            label_weights = (
                codes[chunk, None] == np.arange(totals.shape[1])
            ) * weights[chunk, None]
            totals += in_range.astype(float) @ label_weights
        rows, columns = np.nonzero(totals)
        arrays = [queries.field(name).take(rows) for name in keys]
        arrays += [
            labels.dictionary.take(columns),
            totals[rows, columns].astype(np.int64),
        ]
        return pa.record_batch(arrays, names=[*keys, "label", "weight"])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(to_coords(batch["a"]), axis=0).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                candidates = batch["others"][start:stop].flatten()
                yield sum_weights_in_range(batch["own"][start].values, candidates)

    return process_batches
