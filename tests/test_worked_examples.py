"""Test queries against hand-computed results, including ties and nulls."""

import datetime as dt

import pytest

from editatlas.plans.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import DELIVERY_DATE, assert_same_rows


def make_revision(wiki, ns, page, revision, year):
    return (
        wiki,
        ns,
        page,
        revision,
        revision,
        1,
        None,
        dt.datetime(year, 12, 31, 23),
        "x",
        DELIVERY_DATE,
    )


def tag(tag_id, page):
    return ("aawiki", tag_id, page, "earth", False, *[None] * 7)


# Page 1 leaves the article namespace and has a duplicate first revision and two tags
# with null coordinates.
TABLES = {
    "revision_history": [
        *[make_revision("aawiki", 0, 1, 10, 2018)] * 2,
        make_revision("aawiki", 4, 1, 11, 2023),
        make_revision("aawiki", 0, 2, 12, 2019),
        make_revision("bbwiki", 1, 1, 10, 2020),
    ],
    "wiki_pages": [("aawiki", 1, 4, "A", None)] * 2 + [("aawiki", 2, 0, "B", None)],
    "geo_tags": [tag(5, 1), tag(5, 1), tag(6, 1), tag(7, 9)],
}
EXPECTED = {
    "year_spine": [(2018,), (2019,), (2020,)],
    "page_years": [
        (2018, "aawiki", 1, True),
        (2019, "aawiki", 1, False),
        (2020, "aawiki", 1, False),
        (2019, "aawiki", 2, True),
        (2020, "aawiki", 2, False),
        (2020, "bbwiki", 1, True),
    ],
    "wiki_stats": [
        ("aawiki", 2, 2, 1, 0.5, None, None),
        ("bbwiki", 1, 0, None, None, None, None),
    ],
    "constraint_check": [
        ("repeated_revision", "aawiki", 1, 10, 2),
        ("repeated_tag", "aawiki", 1, 5, 2),
        ("repeated_page", "aawiki", 1, None, 2),
        ("revisions_without_page", "bbwiki", 1, None, 1),
        ("tags_without_page", "aawiki", 9, None, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, tmp_path, name):
    assert_same_rows(
        discover_queries()[name](spark, write_tables(tmp_path, TABLES)), EXPECTED[name]
    )
