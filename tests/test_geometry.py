import math
import random

import pytest

from editatlas.literals import small_table
from editatlas.operators.containment import ShapeIndex, approx_containment_join
from editatlas.operators.joins import BROADCAST_LIMIT_SETTING
from editatlas.operators.nearest import find_nearest_features
from editatlas.sources.boundaries import (
    fix_country_codes,
    parse_layer,
    read_feature_files,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_rectangle_ring,
    make_multipolygon_geojson,
    make_polygon_geojson,
    table,
)


def star(rng, x, y, radius, num_vertices):
    """Generate a random star-shaped ring with vertices snapped to a quarter-degree grid."""
    ring = []
    for index in range(num_vertices):
        distance = radius * rng.uniform(0.4, 1)
        angle = 2 * math.pi * index / num_vertices
        vertex = (x + distance * math.cos(angle), y + distance * math.sin(angle))
        ring.append([round(4 * value) / 4 for value in vertex])
    return ring + ring[:1]


RNG = random.Random(3)
SHAPES = {
    1: [
        [make_rectangle_ring(0, 0, 10, 10), make_rectangle_ring(4, 4, 6, 6)],
        [[[20, 5], [25, 0], [30, 5], [25, 10], [20, 5]]],
    ],
    2: [[star(RNG, 12, 3, 14, 70), star(RNG, 12, 3, 4, 9)]],
    # Overlapping polygons, and holes that overlap each other and the exterior ring.
    3: [
        [
            make_rectangle_ring(-9, -9, -1, -1),
            make_rectangle_ring(-8, -8, -5, -5),
            make_rectangle_ring(-6, -6, 2, -3),
        ],
        [make_rectangle_ring(-3, -3, 1, 1)],
    ],
    4: [
        [make_rectangle_ring(170, -5, 190, 5)],
        [make_rectangle_ring(-190, -5, -170, 5)],
        [make_rectangle_ring(300, 100, 1e7, 101)],
    ],
}
POINTS = [(RNG.randint(-24, 64) / 2, RNG.randint(-24, 36) / 2) for _ in range(500)]
POINTS += [
    (2, 4),
    (25, 5),
    (0, 5),
    (0, 0),
    (4, 5),
    (5, 5),
    (185, 0),
    (-180, 0),
    (999, 100.5),
]
POINTS += [(-999, -999), (100, 80), *map(tuple, SHAPES[2][0][0][:9])]


def layer(spark, geojson_by_gid):
    return parse_layer(
        small_table(spark, geojson_by_gid.items(), "gid bigint, geojson string")
    )


@pytest.fixture
def shapes(spark):
    return layer(
        spark,
        {gid: make_multipolygon_geojson(*shape) for gid, shape in SHAPES.items()}
        | {9: None},
    )


@pytest.fixture
def points(spark):
    rows = [
        (point_id, *point)
        for point_id, point in enumerate([*POINTS, (None, 1), (1, None)])
    ]
    return small_table(spark, rows, "id int, lon decimal(11,8), lat decimal(11,8)")


@pytest.fixture(scope="module")
def contained():
    return {
        (point_id, gid)
        for point_id, point in enumerate(POINTS)
        for gid, shape in SHAPES.items()
        if brute_force.contains(shape, *point)
    }


@pytest.mark.parametrize("broadcast_limit, band", [(10**9, 0.5), (0, 4.0)])
def test_containment_is_exact(
    points, shapes, contained, setting, broadcast_limit, band
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    actual = ShapeIndex(shapes, band_degrees=band).containing(points)
    assert_same_rows(actual.select("id", "gid"), contained)


def test_approx_containment_differs_only_near_boundaries(points, shapes, contained):
    actual = set(
        map(
            tuple,
            approx_containment_join(points, shapes, 0.05).select("id", "gid").collect(),
        )
    )
    for point_id, gid in actual ^ contained:
        assert brute_force.ring_distance(SHAPES[gid], *POINTS[point_id]) <= 0.05


def test_nearest_feature_at_any_distance(points, shapes):
    expected = []
    for point_id, point in enumerate(POINTS):
        distances = {
            gid: brute_force.ring_distance(shape, *point)
            for gid, shape in SHAPES.items()
        }
        min_distance = min(distances.values())
        gid = min(
            gid
            for gid, distance in distances.items()
            if distance <= min_distance + 1e-9
        )
        expected.append((point_id, gid, min_distance))
    assert_same_rows(
        find_nearest_features(points, shapes).select("id", "gid", "distance"), expected
    )


def test_nearest_features_returns_empty_without_shapes(spark, points):
    assert find_nearest_features(points, layer(spark, {1: None})).isEmpty()


def test_invalid_shapes_parse_as_null(spark):
    ring = make_rectangle_ring(0, 0, 1, 1)
    invalid = [
        None,
        "",
        make_polygon_geojson(ring)[:-5],
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Polygon"}',
        make_polygon_geojson(),
        make_multipolygon_geojson(),
        make_multipolygon_geojson(ring),
        make_polygon_geojson(ring[:-1]),
        make_polygon_geojson([[0, 0], [1, 1], [0, 0]]),
        make_polygon_geojson(ring, [[0, 0], [1], [1, 1], [0, 0]]),
        make_polygon_geojson([[0, 0], [1, None], [1, 1], [0, 0]]),
    ]
    valid = [
        make_polygon_geojson(ring),
        make_multipolygon_geojson([ring], [ring]),
        make_polygon_geojson([[*p, 7] for p in ring]),
    ]
    parsed = layer(spark, dict(enumerate(invalid + valid))).orderBy("gid").collect()
    assert [row.shape is None for row in parsed] == [True] * len(invalid) + [
        False
    ] * len(valid)


def test_country_codes_are_patched_by_exact_name(spark):
    names = ["France", "Norway", "france", None]
    countries = table(spark, "countries", [(0, name, "-99", "-99") for name in names])
    assert_same_rows(
        fix_country_codes(countries).select("iso_a2", "iso_a3"),
        [("FR", "FRA"), ("NO", "NOR"), ("-99", "-99"), ("-99", "-99")],
    )


def test_reads_feature_files(spark, tmp_path):
    path = tmp_path / "layer.geojsonl"
    path.write_text(
        f'{{"properties": {{"gid": 1, "name": "A"}}, "geometry": {make_polygon_geojson(make_rectangle_ring(0, 0, 1, 1))}}}\n'
        '{"id": 2, "properties": {"other": 5}, "geometry": null}\n'
    )
    features = parse_layer(read_feature_files(spark, str(path), "name string"))
    assert_same_rows(
        features,
        [(1, "A", [[make_rectangle_ring(0.0, 0.0, 1.0, 1.0)]]), (2, None, None)],
    )
