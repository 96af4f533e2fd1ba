"""Check that approximate queries stay within their stated error bounds."""

import bisect
import itertools
import math

import pytest

from editatlas.plans.estimates import queries
from editatlas.reports import estimates
from tests import brute_force
from tests.support import SqlDefinitionEvaluator, connect_duckdb


@pytest.fixture(scope="module")
def exact(medium_data):
    evaluator = SqlDefinitionEvaluator(connect_duckdb(medium_data))
    return lambda statement: evaluator.rows("distinct_revisions", statement)


def test_distinct_editors(spark, medium_data, exact):
    rows = exact(
        """SELECT wiki, year, count(*), count(DISTINCT editor) FROM {} WHERE editor != ''
        GROUP BY GROUPING SETS ((wiki, year), (wiki))"""
    )
    result = queries.approx_distinct_editors(spark, medium_data)
    actual = {row[:3]: row[3] for row in result.collect()}
    assert set(actual) == {row[:3] for row in rows}
    assert all(abs(actual[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in rows)


def assert_overlap_estimates(result, ips_by_wiki):
    actual = {row[:2]: row[2:] for row in result.collect()}
    assert sorted(actual) == list(itertools.combinations(sorted(ips_by_wiki), 2))
    for (a, b), (approx_union, approx_intersection) in actual.items():
        union = len(ips_by_wiki[a] | ips_by_wiki[b])
        intersection = len(ips_by_wiki[a] & ips_by_wiki[b])
        assert 0 <= approx_intersection <= approx_union
        assert abs(approx_union - union) <= max(2, 0.05 * union)
        assert abs(approx_intersection - intersection) <= max(
            2, 0.05 * math.sqrt(union * intersection)
        )


def test_edition_overlap(spark, medium_data, exact):
    rows = exact("SELECT wiki, list(ip) FROM {} WHERE ip != '' GROUP BY wiki")
    ips_by_wiki = {wiki: set(addresses) for wiki, addresses in rows}
    assert_overlap_estimates(
        queries.approx_edition_overlap(spark, medium_data), ips_by_wiki
    )


def test_overlap_of_sets_exceeding_sketch_size(spark):
    id_ranges = {"a": (0, 300_000), "b": (200_000, 400_000), "c": (399_000, 401_000)}
    dfs = [
        spark.range(*bounds).selectExpr(f"'{wiki}' wiki", "string(id) ip")
        for wiki, bounds in id_ranges.items()
    ]
    result = estimates.estimate_edition_overlap(dfs[0].union(dfs[1]).union(dfs[2]))
    assert_overlap_estimates(
        result, {wiki: set(range(*bounds)) for wiki, bounds in id_ranges.items()}
    )


def test_edit_gap_quantiles(spark, medium_data, exact):
    gaps = dict(exact("""SELECT wiki, list(gap ORDER BY gap) FROM (
                SELECT wiki,
                    floor(epoch(ts - lag(ts) OVER (PARTITION BY wiki, page ORDER BY ts))) AS gap
                FROM {} WHERE ns = 0) WHERE gap IS NOT NULL GROUP BY wiki"""))
    rows = sorted(queries.approx_edit_gap_quantiles(spark, medium_data).collect())
    assert [row[:2] for row in rows] == list(
        itertools.product(sorted(gaps), (25, 50, 75, 90, 99))
    )
    for wiki, percentile, count, gap in rows:
        lower_rank = bisect.bisect_left(gaps[wiki], gap)
        upper_rank = bisect.bisect_right(gaps[wiki], gap)
        assert count == len(gaps[wiki]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / count - 0.5
            <= percentile
            <= 100 * upper_rank / count + 0.5
        )


def test_frequent_editors(spark, medium_data, exact):
    result = queries.approx_frequent_editors(spark, medium_data)
    actual = {row[:2]: row[2:] for row in result.collect()}
    counts = exact(
        """SELECT wiki, editor, count(*), sum(count(*)) OVER (PARTITION BY wiki)
        FROM {} GROUP BY wiki, editor"""
    )
    for wiki, editor, count, total in counts:
        if (wiki, editor) in actual:
            estimate, reported_total = actual.pop((wiki, editor))
            assert editor and count >= 0.005 * total and reported_total == total
            assert abs(estimate - count) <= 0.005 * total
        else:
            assert not editor or count < 0.01 * total
    assert not actual


def test_tag_country(spark, small_data):
    evaluator = SqlDefinitionEvaluator(connect_duckdb(small_data))
    expected = set(evaluator.rows("point_in_polygon"))
    actual = [
        row[:3] for row in queries.approx_tag_country(spark, small_data).collect()
    ]
    assert len(actual) == len(set(actual))
    for wiki, tag_id, gid in expected.symmetric_difference(actual):
        ((x, y, rings),) = evaluator.rows(
            "boundary_rings",
            f"""SELECT gt_lon::DOUBLE, gt_lat::DOUBLE, list(positions) FROM boundary_rings
            JOIN geo_tags ON wiki = '{wiki}' AND gt_id = {tag_id}
            WHERE layer = 'countries' AND gid = {gid} GROUP BY gt_lon, gt_lat""",
        )
        assert brute_force.ring_distance([rings], x, y) <= 0.05
