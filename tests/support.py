"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from editatlas.literals import small_table
from editatlas.plans.catalog import resolve_sql_dependencies
from editatlas.sources.tables import SCHEMAS

START_TIME = dt.datetime(2020, 1, 1)
DELIVERY_DATE = dt.date(2020, 1, 20)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def create_input_table(
    connection: duckdb.DuckDBPyConnection, name: str, rows: list[tuple]
) -> None:
    """Create an input table in DuckDB."""
    connection.execute(f"CREATE TABLE {name} ({SCHEMAS[name].replace('_ntz', '')})")
    if rows:
        columns = {str(index): list(values) for index, values in enumerate(zip(*rows))}
        connection.register(f"new_{name}", pa.table(columns))
        connection.execute(f"INSERT INTO {name} SELECT * FROM new_{name}")


class SqlDefinitionEvaluator:
    """Evaluates SQL definitions in DuckDB, materializing each step only once."""

    def __init__(self, connection: duckdb.DuckDBPyConnection):
        self._connection = connection
        self._made: set[str] = set()

    def rows(self, name: str, statement: str = "SELECT * FROM {}") -> list[tuple]:
        for step, sql in resolve_sql_dependencies(name).items():
            if step not in self._made:
                self._connection.execute(f"CREATE TABLE {step} AS {sql}")
                self._made.add(step)
        return self._connection.execute(statement.format(name)).fetchall()

    def columns(self, name: str) -> list[str]:
        return [row[0] for row in self.rows(name, "DESCRIBE {}")]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by a null-safe key that tolerates float rounding errors."""

    def sort_key(row: tuple) -> list:
        non_float_values = [(v is None, v) for v in row if not isinstance(v, float)]
        return [
            repr(non_float_values),
            [round(v, 6) for v in row if isinstance(v, float)],
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build an input table from tuples, padding omitted trailing columns with nulls."""
    return small_table(spark, rows, SCHEMAS[name])


def make_revision_records(
    page: int,
    editors: str,
    hashes: str,
    wiki: str = "aawiki",
    ns: int = 0,
    step: int = 1,
) -> list[tuple]:
    """Build revision records a minute apart, one per character of ``editors`` and ``hashes``.

    Upper-case editors are registered accounts and lower-case ones are IP addresses. A dash marks a
    hidden editor or a null hash, and an underscore marks an empty hash.
    """
    return [
        (
            wiki,
            ns,
            page,
            index * step,
            page * 1000 + index,
            ord(editor) if editor.isupper() else None,
            f"192.0.2.{ord(editor)}" if editor.islower() else None,
            START_TIME + dt.timedelta(minutes=index),
            {"-": None, "_": ""}.get(sha1, sha1),
            DELIVERY_DATE,
        )
        for index, (editor, sha1) in enumerate(zip(editors, hashes, strict=True))
    ]


def make_rectangle_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    """Return a closed rectangular ring."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon_geojson(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_multipolygon_geojson(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def page_xml(records: list[tuple]) -> str:
    """Serialize one page's revision records as an XML ``<page>`` element."""
    revisions = []
    for _, _, _, _, revision, account, ip, ts, sha1, _ in records:
        editor = (
            f"<ip>{ip}</ip>" if ip else "" if account is None else f"<id>{account}</id>"
        )
        revisions.append(
            f"<revision><id>{revision}</id><timestamp>{ts.isoformat()}Z</timestamp>"
            f"<contributor>{editor}</contributor><sha1>{sha1 or ''}</sha1></revision>"
        )
    return f"<page><ns>{records[0][1]}</ns><id>{records[0][2]}</id>{''.join(revisions)}</page>"


def make_insert_statement(*tags: tuple) -> str:
    """Build a dump INSERT statement for primary earth tags given as ``(id, page, lat, lon)``."""
    tuples = [
        f"({i},{p},'earth',1,{lat},{lon}{',NULL' * 5})" for i, p, lat, lon in tags
    ]
    return f"INSERT INTO `geo_tags` VALUES {','.join(tuples)};"


def write_dump(
    output_dir: Path, wiki: str, date: str, pages: list[str], sql_lines: list[str]
) -> None:
    """Write a dump's gzipped revision history XML and geotag SQL files."""
    body = "\n".join(pages)
    history = f'<mediawiki xmlns="urn:example">\n<siteinfo/>\n{body}\n</mediawiki>\n'
    contents = {
        "stub-meta-history.xml": history,
        "geo_tags.sql": "\n".join(["-- tags", *sql_lines]),
    }
    output_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        (output_dir / f"{wiki}-{date}-{name}.gz").write_bytes(
            gzip.compress(text.encode())
        )
