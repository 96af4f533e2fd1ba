"""Test reports against hand-computed results for a small synthetic dataset."""

import datetime as dt
from decimal import Decimal

import pytest

from editatlas.operators.joins import build_edition_pairs
from editatlas.plans.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import (
    DELIVERY_DATE,
    assert_same_rows,
    make_rectangle_ring,
    make_polygon_geojson,
)

AA, BB, CC = "aawiki", "bbwiki", "ccwiki"
UNLISTED = NOWHERE = (None, None)
IP_BY_COUNTRY = {"AA": "192.0.2.1", "BB": "192.0.2.200", "NA": "198.51.100.1"}


def make_revision(wiki, page, revision, year, account=None, origin=None, ns=0):
    timestamp = dt.datetime(year, 12, 31, 23)
    return (
        wiki,
        ns,
        page,
        revision,
        revision,
        account,
        IP_BY_COUNTRY.get(origin),
        timestamp,
        "",
        DELIVERY_DATE,
    )


def tag(wiki, tag_id, page, lon):
    return (wiki, tag_id, page, "earth", False, 1.0, lon, *[None] * 5)


def make_profile(wiki, page, page_metadata, years, counts, coords, gids):
    timestamps = [dt.datetime(year, 12, 31, 23) for year in years]
    decimal_coords = [None if value is None else Decimal(value) for value in coords]
    return (wiki, page, *page_metadata, *timestamps, *counts, *decimal_coords, gids, 0)


def make_strip_polygon(west, east):
    return make_polygon_geojson(make_rectangle_ring(west, 0, east, 4))


# The countries overlap from longitude 3 to 4, and longitude 0 is a border. The last page is
# created in 2020, so the yearly series end there.
TABLES = {
    "revision_history": [
        make_revision(AA, 1, 1, 2018, account=0),
        *[make_revision(AA, 1, 2, 2018, account=0)] * 2,
        make_revision(AA, 1, 3, 2022, account=7),
        *[make_revision(AA, 1, 4, 2018, origin="AA")] * 2,
        make_revision(AA, 1, 5, 2019, origin="BB"),
        make_revision(AA, 2, 6, 2020, account=0),
        make_revision(AA, 2, 7, 2020, account=8),
        make_revision(AA, 2, 8, 2021, origin="AA"),
        make_revision(AA, 3, 9, 2020, account=7),
        make_revision(AA, 4, 10, 2018, account=9, ns=1),
        make_revision(BB, 1, 1, 2019, account=7),
        make_revision(BB, 1, 2, 2019, origin="NA"),
        make_revision(BB, 1, 3, 2019),
        make_revision(BB, 2, 4, 2020, account=7),
        *[make_revision(CC, page, page, 2020) for page in range(1, 6)],
    ],
    "wiki_pages": [*[(AA, 1, 0, "One", None)] * 2, (AA, 2, 0, "Two", "One")],
    "geo_tags": [
        *[
            tag(AA, page, page, lon)
            for page, lon in ((1, 1.0), (2, 3.5), (3, 6.0), (4, 1.0))
        ],
        *[tag(BB, 1, 1, 1.0)] * 5,
        tag(BB, 2, 2, 0.0),
        *[tag(CC, page, page, lon) for page, lon in ((1, 6.0), (2, 7.0), (5, None))],
        *[tag(CC, tag_id, 4, 1.0) for tag_id in range(10, 15)],
    ],
    "countries": [
        (1, "West", "AA", "AAA", 2_000_000, make_strip_polygon(0, 4)),
        (2, "East", "BB", "BBB", -99, make_strip_polygon(3, 8)),
        (3, "Nowhere", "-99", "-99", 1000, None),
    ],
    "provinces": [
        (1, "Coast", "West", make_strip_polygon(0, 2)),
        (2, "Coast", "East", make_strip_polygon(5, 8)),
        (3, None, None, None),
    ],
    "hexbins": [
        ("hexbins2", gid, make_strip_polygon(*lon_bounds))
        for gid, lon_bounds in enumerate([(0, 2), (2, 4), (4, 5), (5, 8)], start=1)
    ],
    "ip_blocks": [
        ("192.0.2.0/24", "AA", None),
        ("192.0.2.128/25", "BB", "AA"),
        ("198.51.100.0/24", "NA", None),
    ],
    "editions": [
        (code, None, None, None, pages, edits, None)
        for code, pages, edits in (
            ("aa", "1,000", "20"),
            ("bb", "--", "0"),
            ("dd", "3", "4"),
        )
    ],
}
EXPECTED = {
    "country_coverage": [
        (1, "West", 3, 2, 11, 4, 1.5),
        (2, "East", 4, 2, 6, 3, None),
        (3, "Nowhere", 0, 0, 0, 0, 0.0),
    ],
    "province_dominant_edition": [
        (1, "Coast", "West", 2, 2, AA, 0.5),
        (2, "Coast", "East", 3, 2, CC, 2 / 3),
        (3, None, None, 0, 0, None, None),
    ],
    "edition_country_focus": [
        (AA, 1, 2, 0.5, 3 / 7, 7 / 6),
        (AA, 2, 2, 0.5, 4 / 7, 7 / 8),
        (BB, 1, 1, 1.0, 3 / 7, 7 / 3),
        (CC, 2, 2, 1.0, 4 / 7, 7 / 4),
    ],
    "edition_similarity": [
        (AA, BB, 1, 0.5, 0.5**0.5),
        (AA, CC, 1, 0.5, 0.5**0.5),
        (BB, CC, 0, 0.0, 0.0),
    ],
    "contributor_country_focus": [
        (AA, 0, 3, 2, 2, 1, 1.0),
        (AA, 7, 2, 2, 2, 1, 0.5),
        (AA, 8, 1, 1, 2, 1, 1.0),
        (BB, 7, 1, 1, 1, 1, 1.0),
    ],
    "contributor_concentration": [(1, 4, 6, 0.5, 1, 0.25), (2, 3, 3, 1 / 3, 2, 0.0)],
    "edition_growth": [
        (AA, 2018, 2, 2, 1, 1, 1, 1),
        (AA, 2019, 0, 2, 0, 1, 0, 1),
        (AA, 2020, 2, 4, 2, 3, 2, 3),
        (BB, 2019, 1, 1, 1, 1, 1, 1),
        (BB, 2020, 1, 2, 1, 2, 1, 2),
        (CC, 2020, 5, 5, 5, 5, 3, 3),
    ],
    "annual_page_activity": [
        (AA, 1, 2018, 3, 1, 1, 3, 0),
        (AA, 1, 2019, 1, 1, 0, 4, 0),
        (AA, 1, 2020, 0, 0, 0, 4, 1),
        (AA, 2, 2020, 2, 0, 2, 2, 0),
        (AA, 3, 2020, 1, 0, 1, 1, 0),
        (AA, 4, 2018, 1, 0, 1, 1, 0),
        (AA, 4, 2019, 0, 0, 0, 1, 1),
        (AA, 4, 2020, 0, 0, 0, 1, 2),
        (BB, 1, 2019, 3, 2, 1, 3, 0),
        (BB, 1, 2020, 0, 0, 0, 3, 1),
        (BB, 2, 2020, 1, 0, 1, 1, 0),
        *[(CC, page, 2020, 1, 1, 0, 1, 0) for page in range(1, 6)],
    ],
    "country_growth": [
        (1, 2018, 1, 1, 1, 1.0),
        (1, 2019, 1, 2, 2, 1.0),
        (1, 2020, 1, 3, 2, 3 / 7),
        (2, 2020, 4, 4, 2, 4 / 7),
    ],
    "contributor_retention": [
        (AA, 2018, 2018, 1, 1, 1.0),
        (AA, 2018, 2020, 1, 1, 1.0),
        (AA, 2020, 2020, 2, 2, 1.0),
        (AA, 2020, 2022, 2, 1, 0.5),
        (BB, 2019, 2019, 1, 1, 1.0),
        (BB, 2019, 2020, 1, 1, 1.0),
    ],
    "edition_completeness": [
        (AA, "aa", 1000, 20, 4, 10, 0.5),
        (BB, "bb", None, 0, 2, 4, None),
        (CC, None, None, None, 5, 5, None),
        ("ddwiki", "dd", 3, 4, 0, 0, 0.0),
    ],
    "country_edit_balance": [
        ("AA", 2, 1, 2, -1),
        ("BB", 0, 1, 1, 0),
        ("NA", 0, 1, 0, 1),
    ],
    "editor_countries_by_year": [
        (AA, 2018, "AA", 1, 1, 1.0, None),
        (AA, 2019, "BB", 1, 1, 1.0, 0.0),
        (AA, 2021, "AA", 1, 1, 1.0, None),
        (BB, 2019, "NA", 1, 1, 1.0, None),
    ],
    "geotag_funnel": [
        (AA, 3, 0, 0, 0, 0, 2, 1),
        (BB, 2, 0, 0, 0, 1, 1, 0),
        (CC, 5, 1, 1, 1, 0, 2, 0),
    ],
    "place_diffusion": [(AA, 2, 2, 0.0), (BB, 1, 0, 365.0), (CC, 1, 1, 0.0)],
    "article_profile": [
        make_profile(AA, 1, ("One", False), (2018, 2022), (5, 2, 2, 2), (1, 1), "1"),
        make_profile(AA, 2, ("Two", True), (2020, 2021), (3, 1, 2, 1), (1, 3.5), "1,2"),
        make_profile(AA, 3, UNLISTED, (2020, 2020), (1, 0, 1, 0), (1, 6), "2"),
        make_profile(BB, 1, UNLISTED, (2019, 2019), (3, 2, 1, 1), (1, 1), "1"),
        make_profile(BB, 2, UNLISTED, (2020, 2020), (1, 0, 1, 0), (1, 0), ""),
        make_profile(CC, 1, UNLISTED, (2020, 2020), (1, 1, 0, 0), (1, 6), "2"),
        make_profile(CC, 2, UNLISTED, (2020, 2020), (1, 1, 0, 0), (1, 7), "2"),
        make_profile(CC, 3, UNLISTED, (2020, 2020), (1, 1, 0, 0), NOWHERE, ""),
        make_profile(CC, 4, UNLISTED, (2020, 2020), (1, 1, 0, 0), NOWHERE, ""),
        make_profile(CC, 5, UNLISTED, (2020, 2020), (1, 1, 0, 0), (1, None), ""),
    ],
    "hexbin_regions": [
        (AA, "hexbins2", 1, 2, 2),
        (AA, "hexbins2", 4, 1, 1),
        (BB, "hexbins2", 1, 1, 1),
        (CC, "hexbins2", 4, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("world"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_results(spark, world, name):
    assert_same_rows(discover_queries()[name](spark, world), EXPECTED[name])


def test_excluded_revert_pair_is_recomputed_each_year(spark, tmp_path):
    # All revisions share a SHA-1, so from the third on each one reverts its predecessor.
    accounts_by_year = {2018: [1, 1, 2, 1, 2], 2019: [3, 2], 2021: [3, 2], 2022: [1]}
    edits = [
        (year, account)
        for year, accounts in accounts_by_year.items()
        for account in accounts
    ]
    records = [
        (*make_revision(AA, 1, n, *edit)[:-2], "x", DELIVERY_DATE)
        for n, edit in enumerate(edits)
    ]
    data_dir = write_tables(tmp_path, {"revision_history": records * 2})
    assert_same_rows(
        discover_queries()["controversy_by_year"](spark, data_dir),
        [
            (AA, 1, 2019, 2, 3, 6),  # the first pair has more reverts
            (AA, 1, 2021, 2, 3, 27),  # the second pair now has more reverts
            (AA, 1, 2022, 2, 3, 24),  # tied on reverts; the first pair has more edits
        ],
    )


def test_repairs_geotags_only_when_swap_or_sign_flip_matches_declared_country(
    spark, tmp_path
):
    repairable_cases = [(6, 1, "bb"), (1, -6, "BB"), (-1, 6, " BB"), (-1, -6, "BB")]
    no_repair_cases = [
        (1, 2, "AA"),
        (50, 50, "BB"),
        (6, 1, ""),
        (6, 1, None),
        (None, 1, "AA"),
    ]
    tags = [
        (
            AA,
            page,
            page,
            "earth",
            True,
            lat,
            lon,
            None,
            None,
            None,
            declared_country,
            None,
        )
        for page, (lat, lon, declared_country) in enumerate(
            repairable_cases + no_repair_cases
        )
    ]
    records = [make_revision(AA, page, page, 2020) for page in range(len(tags))]
    data_dir = write_tables(
        tmp_path, TABLES | {"revision_history": records, "geo_tags": tags}
    )
    repairs = ["swap", "negate_lon", "negate_lat", "negate_both"]
    assert_same_rows(
        discover_queries()["geotag_repairs"](spark, data_dir),
        [
            (AA, page, page, "BB", repair, Decimal(1), Decimal(6))
            for page, repair in enumerate(repairs)
        ],
    )


def test_builds_all_pairs_for_thousands_of_editions(spark):
    editions_df = spark.range(5001).selectExpr("concat(id, 'wiki') AS wiki")
    assert build_edition_pairs(editions_df).count() == 5001 * 5000 // 2
