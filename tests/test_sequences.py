"""Test that sequence operators return the same results regardless of segment size."""

import random

import pytest

from editatlas.literals import small_table
from editatlas.operators.sequences import (
    SEGMENT_SETTING,
    document_order,
    find_previous_matches,
    split_by_length,
    with_neighbours,
)
from tests.support import assert_same_rows

SCHEMA = "wiki string, page bigint, pos bigint, revision bigint, value string"


def make_pages():
    """Generate pages of varying length and start offset, with gaps, ties and negative positions."""
    rng = random.Random(4)
    pages = []
    for page in range(40):
        pos, rows = rng.choice([-7, 0, 0, 50]), []
        for revision in range(rng.randint(1, 60)):
            pos += rng.choice([0, 1, 1, 1, 1, 2, 25])
            rows.append(
                ("aawiki", page, pos, revision, rng.choice([*"aaabbcdefg", None]))
            )
        pages.append(rows)
    return pages


PAGES = make_pages()


@pytest.fixture(params=[1, 12, 10**6])
def rows(request, spark, setting):
    setting(SEGMENT_SETTING, request.param)
    return small_table(
        spark, [row for page in PAGES for row in page], SCHEMA
    ).repartition(3)


def test_neighbours_and_ordinals(spark, rows):
    actual_df = with_neighbours(
        rows, document_order(), ["revision"], ["revision"], numbered=True, look_back=3
    )
    expected = [
        (
            row[1],
            n,
            n + 1,
            *[k if 0 <= k < len(page) else None for k in (n - 3, n - 1, n + 1)],
        )
        for page in PAGES
        for n, row in enumerate(page)
    ]
    neighbour_cols = [f"{name}.revision" for name in ("before_3", "before", "after")]
    assert_same_rows(
        actual_df.select("page", "revision", "ordinal", *neighbour_cols), expected
    )


def test_find_previous_matches(spark, rows):
    ordering = document_order()
    segmented_df = with_neighbours(rows, ordering, ["value"])
    actual_df = find_previous_matches(segmented_df, ordering, "value", ["revision"])
    expected = []
    for page in PAGES:
        last_revision_by_value = {}
        for _, page_id, _, revision, value in page:
            if value is not None and value in last_revision_by_value:
                expected.append((page_id, revision, last_revision_by_value[value]))
            last_revision_by_value[value] = revision
    assert_same_rows(actual_df.select("page", "revision", "earlier.revision"), expected)


@pytest.mark.parametrize("pos", ["id", "id * 100000", "7L", "-id"])
def test_window_partition_size_is_bounded_for_long_histories(spark, setting, pos):
    setting(SEGMENT_SETTING, 500)
    df = spark.range(50_000).selectExpr(
        "'aawiki' wiki", "1L page", f"{pos} pos", "id revision"
    )
    partition_sizes_df = (
        with_neighbours(df, document_order(), ["revision"]).groupBy("_lane").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 500 + 2 * 100


def test_split_by_length_separates_only_pages_exceeding_segment_size(spark, setting):
    df = spark.range(21).selectExpr(
        "'aawiki' wiki", "if(id < 10, 1, 2) page", "id revision"
    )
    setting(SEGMENT_SETTING, 10)
    short_df, long_df = split_by_length(df, ["wiki", "page"])
    assert_same_rows(short_df, [("aawiki", 1, revision) for revision in range(10)])
    assert_same_rows(long_df, [("aawiki", 2, revision) for revision in range(10, 21)])
    setting(SEGMENT_SETTING, 11)
    short_df, long_df = split_by_length(df, ["wiki", "page"])
    assert short_df.count() == 21 and long_df is None
