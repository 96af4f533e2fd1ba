import itertools
import random
from collections import Counter

import numpy as np
import pytest

from editatlas.literals import small_table
from editatlas.operators.proximity import cluster_within_radius, count_within_radius
from tests import brute_force
from tests.support import assert_same_rows


def make_points():
    """Generate a dense cluster, duplicates at (0, 0), and antimeridian and polar clusters."""
    rng = random.Random(6)
    coords = [(rng.gauss(48, 0.006), rng.gauss(11, 0.009)) for _ in range(350)]
    coords += [(0, 0)] * 40 + [(90, 0), (90, 77), (10, 180), (10, -180)]
    coords += [(10, (rng.gauss(0, 0.005) % 360) - 180) for _ in range(40)]
    coords += [(90 - rng.uniform(0, 0.008), rng.uniform(-180, 180)) for _ in range(40)]
    return [
        (*(round(float(c), 8) for c in coord), rng.choice("abc")) for coord in coords
    ]


POINTS = make_points()
DISTINCT_COORDINATES = sorted({point[:2] for point in POINTS})


@pytest.fixture
def points(spark):
    return small_table(spark, POINTS, "lat double, lon double, wiki string")


@pytest.mark.parametrize("sparse_members", [6, 1000])
def test_count_within_radius_matches_brute_force(points, sparse_members):
    expected = Counter(
        (*coord, wiki)
        for coord in DISTINCT_COORDINATES
        for lat, lon, wiki in POINTS
        if brute_force.haversine_km(coord, (lat, lon)) <= 1
    )
    actual_df = count_within_radius(points, "wiki", 1.0, sparse_members)
    assert_same_rows(actual_df, [(*key, count) for key, count in expected.items()])


@pytest.mark.parametrize("sparse_members", [1, 1000])
def test_cluster_within_radius_matches_connected_components(points, sparse_members):
    pairs = itertools.combinations(DISTINCT_COORDINATES, 2)
    edges = [pair for pair in pairs if brute_force.haversine_km(*pair) <= 0.1]
    expected = brute_force.components(DISTINCT_COORDINATES, edges)
    actual = sorted(cluster_within_radius(points, 0.1, sparse_members).collect())
    representatives = {}
    assert {
        row[:2]: representatives.setdefault(row.component, row[:2]) for row in actual
    } == expected
    assert len(actual) == len(DISTINCT_COORDINATES)


def test_count_within_radius_is_exact_for_dense_distinct_points(spark):
    rng = np.random.default_rng(7)
    coords = rng.uniform((48, 11), (48.02, 11.03), (3000, 2))
    lat, lon = np.radians(coords).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    expected = (2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 1).sum(axis=1).tolist()
    rows = [(*coord, "aawiki") for coord in coords.tolist()]
    points_df = small_table(spark, rows, "lat double, lon double, wiki string")
    actual_df = count_within_radius(points_df, "wiki", 1.0, sparse_members=300)
    assert_same_rows(actual_df, [(*row, count) for row, count in zip(rows, expected)])
