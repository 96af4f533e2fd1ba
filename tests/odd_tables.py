"""Small synthetic input tables with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import duckdb

from editatlas.sources.tables import SCHEMAS
from tests.support import (
    make_rectangle_ring,
    create_input_table,
    make_multipolygon_geojson,
    make_polygon_geojson,
)

WIKIS = ["aawiki", "Aawiki", "b_bwiki", "éwiki", "𐌱wiki", "ｚwiki", "notes", "o'k/wiki"]
PAGES = [-1, 0, *range(1, 14), 2**40]
ACCOUNTS = [0, 9, 9, 10, 10, -5, 2**40, None, None, None]
IP_ADDRESSES = [
    "10.0.0.1",
    "10.1.0.1",
    "::FFFF:10.1.2.3",
    "10.2.0.0",
    "2001:db8::",
    "9",
    "",
    None,
]
POSITIONS = [-70_000, 0, 0, 65_530, 10**15]
EDIT_INTERVALS_SECONDS = [
    0,
    0.5,
    1,
    60,
    60,
    60,
    3599.5,
    3600,
    3600.25,
    -90.75,
    400 * 86400,
]
DELIVERY_DATES = [dt.date(2023, 12, 20)] * 4 + [dt.date(2024, 1, 20)]
COORDINATES = [None, *"0 1 1.0005 1.001 2 3 4 5 7.5 -1 -2 90 -180 180 400".split()]


def _history(rng: random.Random, wiki: str, page: int) -> list[tuple]:
    choice = rng.choice
    ns = choice([0, 0, 0, 0, 1])
    pos = choice(POSITIONS)
    ts = dt.datetime(rng.randint(2010, 2018), 3, 11, 1, 30)
    rows = []
    for revision in rng.sample(range(-5, 500), choice([0, 1, 2, 6, 25, 90])):
        pos += choice([0, 1, 1, 1, 1, 1, 3, 40_000])
        ts += dt.timedelta(seconds=choice(EDIT_INTERVALS_SECONDS))
        ns = choice([ns] * 30 + [0, 4])
        account = choice(ACCOUNTS)
        ip = choice(IP_ADDRESSES) if account is None or rng.random() < 0.1 else None
        sha1 = choice(["a", "a", "a", "A", "a ", "b", "b", "", None])
        rows.append(
            (
                wiki,
                ns,
                page,
                pos,
                revision,
                account,
                ip,
                ts,
                sha1,
                choice(DELIVERY_DATES),
            )
        )
    return rows


def _generate_geotags(rng: random.Random, wiki: str) -> list[tuple]:
    choice = rng.choice

    def sample_coordinate() -> Decimal | None:
        text = choice(COORDINATES + COORDINATES[2:8] * 2)
        return text and Decimal(text)

    return [
        (
            wiki,
            tag_id,
            choice([*PAGES, 99]),
            choice(["earth"] * 6 + ["Earth", ""]),
            choice([True, False]),
        )
        + (
            sample_coordinate(),
            sample_coordinate(),
            choice([None, -1]),
            None,
            choice([None, "", "n"]),
        )
        + (choice([None, "", " ", " fr ", "NA", "nö", "-99"]), None)
        for tag_id in rng.sample(range(-5, 99), 45)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the record and lookup tables, keyed by table name."""
    rng = random.Random(seed)
    pages = [(wiki, page) for wiki in WIKIS for page in PAGES]
    records = {
        "revision_history": [row for page in pages for row in _history(rng, *page)],
        "geo_tags": [
            row
            for wiki in [*WIKIS[1:], "unknownwiki"]
            for row in _generate_geotags(rng, wiki)
        ],
        "wiki_pages": [
            (*page, rng.choice([0, 0, 4]), "T", rng.choice([None, ""]))
            for page in rng.sample(pages, 90)
        ],
    }
    exterior = make_rectangle_ring(0, 0, 4, 4)
    hole = make_rectangle_ring(2.5, 2.5, 3.5, 3.5)
    multipolygon = make_multipolygon_geojson(
        [make_rectangle_ring(170, -1, 180, 6)],
        [make_rectangle_ring(-181, -1, -170, 6)],
        [make_rectangle_ring(4, 0, 8, 8)],
    )
    lookups = {
        "ip_blocks": [
            ("10.0.0.0/8", "FR", "XX"),
            ("10.1.0.0/16", "NA", None),
            ("10.1.0.9/16", "ZZ", None),
            ("10.2.0.0/32", None, "XX"),
            ("::/0", "-99", None),
            ("10.0.0.1", "XX", None),
        ],
        "countries": [
            (10, "France", "-99", "-99", 5, make_polygon_geojson(exterior, hole)),
            (
                9,
                "Overlap",
                "NA",
                None,
                0,
                make_polygon_geojson(make_rectangle_ring(0.5, 0.5, 2, 6)),
            ),
            (
                -1,
                "Twin",
                "NA",
                None,
                -99,
                make_polygon_geojson(make_rectangle_ring(0.5, 0.5, 6, 1.5)),
            ),
            (2**40, None, "-99", None, None, multipolygon),
            (
                3,
                "Uncoded",
                None,
                None,
                1,
                make_polygon_geojson(make_rectangle_ring(0, 4, 4, 8)),
            ),
            (4, "Norway", None, None, 1, None),
        ],
        "provinces": [
            (
                1,
                "P",
                "France",
                make_polygon_geojson([[0, 0], [4, 4], [0, 4], [0, 4], [0, 0]]),
            ),
            (2, "P", None, make_polygon_geojson([[0, 0], [8, 0], [4, 4], [0, 0]])),
            (3, None, None, multipolygon),
            (4, "Open", None, make_polygon_geojson(exterior[:-1])),
        ],
        "hexbins": [
            (
                layer,
                10 * x + y,
                make_polygon_geojson(
                    make_rectangle_ring(
                        x - shift, y - shift, x + 2 - shift, y + 2 - shift
                    )
                ),
            )
            for layer, shift in (("hexbins2", 0), ("hexbins5", 0.5))
            for x in range(0, 8, 2)
            for y in range(0, 8, 2)
        ],
        "editions": [
            (code, None, "", "--", " 1,0 ", edits, None)
            for code, edits in (
                ("aa", "0"),
                ("b-b", "7"),
                ("b_b", "1e3"),
                ("none", "12"),
            )
        ],
    }
    return lookups | {
        name: rows + rng.choices(rows, k=60) for name, rows in records.items()
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; any missing from ``tables`` are written empty."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        create_input_table(connection, name, tables.get(name, []))
        connection.execute(f"COPY {name} TO '{output_dir / name}.parquet'")
    return str(output_dir)
