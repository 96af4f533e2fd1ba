"""Dump sources backed by raw tables or a folder of published dump files."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.literals import empty_table, small_table
from editatlas.runtime import materialize
from editatlas.sources.history_xml import DUMP_KEYS, ELEMENT_KEYS
from editatlas.storage import files

# File names encode the wiki, the date and, for multipart dumps of large wikis, the part number.
_FILE_NAME_TEMPLATE = r"(.+)-(\d{{4}}-?\d\d-?\d\d)-{}(\d{{0,4}})\.{}(?:\.gz|\.bz2)?"
HISTORY_FILE_PATTERN = _FILE_NAME_TEMPLATE.format("stub-meta-history", "xml")
GEOTAG_FILE_PATTERN = _FILE_NAME_TEMPLATE.format("geo_tags", "sql")
REVISION_FILE_PATTERN = _FILE_NAME_TEMPLATE.format("history-revisions", "csv")
SCORE_FILE_PATTERN = _FILE_NAME_TEMPLATE.format("controversy_scores", "csv")

# A manifest listing every file in a dump, such as the published checksum file.
_MANIFEST_PATTERN = r"(.+)-(\d{4}-?\d\d-?\d\d)-(?:files|md5sums|sha1sums)\.txt"

_CHUNK_SCHEMA = (
    "name string, wiki string, dump_date date, seq bigint, is_cut boolean, text string"
)
_PAGE_END = "</page>"
_PAGE_START = r"<(?:[\w.-]++:)?page[\s/>]"
_ROOT_END = r"</(?:[\w.-]++:)?mediawiki>\s*\z|^\s*</[\w:.-]+>\s*\z"
_ERROR_MESSAGE_EXPR = "name || ' is missing or ends too early'"

Wikis = Collection[str] | None


class DumpSource(Protocol):
    """A source of raw dump rows, optionally filtered by wiki and date."""

    def history(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        """Return history rows as ``(wiki, dump_date, seq, page_xml)``."""

    def geotags(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        """Return geotag lines as ``(wiki, dump_date, line_no, raw_line)``."""

    def available(self) -> list[tuple[str, dt.date]]:
        """List the wiki and date of every dump with history data."""


@dataclass(frozen=True)
class DumpTables:
    """A dump source backed by DataFrames of raw rows."""

    history_xml: DataFrame
    geotag_sql: DataFrame

    def history(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        return _filter_dumps(self.history_xml, wikis, date)

    def geotags(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        return _filter_dumps(self.geotag_sql, wikis, date)

    def available(self) -> list[tuple[str, dt.date]]:
        return sorted(
            map(tuple, self.history_xml.select(*DUMP_KEYS).distinct().collect())
        )


def _filter_dumps(df: DataFrame, wikis: Wikis, date: dt.date | None) -> DataFrame:
    if wikis is not None:
        df = df.filter(F.col("wiki").isin(list(wikis)))
    return df if date is None else df.filter(f"dump_date = DATE '{date}'")


class _DumpFile(NamedTuple):
    """Metadata for a dump file. Part 0 denotes a single-file dump."""

    name: str
    wiki: str
    dump_date: dt.date
    part: int


@dataclass(frozen=True)
class DumpFolder:
    """Files like ``<wiki>-<date>-stub-meta-history.xml.gz`` and ``<wiki>-<date>-geo_tags.sql.gz``.

    Gzip cannot be split, so the task that reads a file only cuts it into rows and stores them.
    Parsing then runs on all cores. Plain and bzip2 files are read in parallel from the start.

    A whole file is preferred to numbered parts. Parts alone count only if a listing
    ``<wiki>-<date>-files.txt`` (or ``md5sums``, ``sha1sums``) shows that none is missing. A file
    that is missing or cannot be read to its end gives a bad record, which rejects just its dump.
    """

    spark: SparkSession
    folder: str

    def history(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        """Read one row per page, adding a bad record for each missing part or truncated file."""
        dump_files = self._files(HISTORY_FILE_PATTERN, wikis, date)
        chunks, failed_files = self._read(
            dump_files, HISTORY_FILE_PATTERN, _PAGE_END, cut_before=_PAGE_START
        )
        chunks = chunks.selectExpr(
            "*", f"NOT is_cut AND text RLIKE r'{_ROOT_END}' AS is_end"
        )
        file_stats = materialize(
            chunks.groupBy("name").agg(
                F.expr("min(seq) AS first"), F.expr("max(is_end) AS ended")
            )
        )
        is_header = (
            f"seq = first AND NOT text RLIKE r'^{_PAGE_START}' AND (is_cut OR is_end)"
        )
        page_xml_expr = f"""CASE WHEN is_end THEN regexp_replace(text, r'{_ROOT_END}', '')
            WHEN is_cut THEN text ELSE text || '{_PAGE_END}' END"""
        pages = (
            chunks.join(F.broadcast(file_stats), "name")
            .filter(f"NOT ({is_header})")
            .selectExpr(*ELEMENT_KEYS, f"{page_xml_expr} AS page_xml")
            .filter(r"NOT page_xml RLIKE r'(?s)^(?:\s++|(?><!--.*?-->))*+\z'")
        )
        incomplete_files = self._table(sorted({*dump_files, *failed_files})).join(
            file_stats.filter("ended"), "name", "left_anti"
        )
        bad_records = incomplete_files.selectExpr(
            *DUMP_KEYS, "-1 - part AS seq", f"{_ERROR_MESSAGE_EXPR} AS page_xml"
        )
        return pages.unionByName(bad_records)

    def geotags(self, wikis: Wikis = None, date: dt.date | None = None) -> DataFrame:
        truncated_tuple_expr = f"'INSERT VALUES (' || {_ERROR_MESSAGE_EXPR}"
        lines = self._lines(GEOTAG_FILE_PATTERN, wikis, date, truncated_tuple_expr)
        return lines.selectExpr(*DUMP_KEYS, "line_no", "binary(raw_line) AS raw_line")

    def revision_exports(
        self, wikis: Wikis = None, date: dt.date | None = None
    ) -> DataFrame:
        """``(wiki, line_no, raw_line)`` of each ``<wiki>-<date>-history-revisions.csv.gz``."""
        return self._lines(
            REVISION_FILE_PATTERN, wikis, date, _ERROR_MESSAGE_EXPR
        ).drop("dump_date")

    def score_exports(
        self, wikis: Wikis = None, date: dt.date | None = None
    ) -> DataFrame:
        """``(wiki, line_no, raw_line)`` of each ``<wiki>-<date>-controversy_scores.csv.gz``."""
        return self._lines(SCORE_FILE_PATTERN, wikis, date, _ERROR_MESSAGE_EXPR).drop(
            "dump_date"
        )

    def available(self) -> list[tuple[str, dt.date]]:
        return sorted(
            {(file.wiki, file.dump_date) for file in self._files(HISTORY_FILE_PATTERN)}
        )

    def _files(
        self, pattern: str, wikis: Wikis = None, date: dt.date | None = None
    ) -> list[_DumpFile]:
        parts_by_dump: dict[tuple, dict[int, _DumpFile]] = defaultdict(dict)
        for file in _match_dump_files(
            files.list_names(self.spark, self.folder), pattern
        ):
            if (wikis is None or file.wiki in wikis) and date in (None, file.dump_date):
                parts_by_dump[file.wiki, file.dump_date].setdefault(file.part, file)
        return [
            f
            for parts in parts_by_dump.values()
            for f in parts.values()
            if not f.part or 0 not in parts
        ]

    def _missing(self, dump_files: list[_DumpFile], pattern: str) -> list[_DumpFile]:
        """Return missing parts, plus a placeholder for each multipart dump without a manifest."""
        expected_parts: dict[tuple, list[_DumpFile]] = {
            file[1:3]: [] for file in dump_files if file.part
        }
        for name in files.list_names(self.spark, self.folder):
            match = re.fullmatch(_MANIFEST_PATTERN, name)
            if (
                match
                and (dump_key := (match[1], parse_date(match[2]))) in expected_parts
            ):
                lines = files.read_text(
                    self.spark, f"{self.folder}/{name}"
                ).splitlines()
                names = [re.sub(r"^[0-9a-f]{32,}\s+\*?", "", line) for line in lines]
                expected_parts[dump_key] += [
                    f
                    for f in _match_dump_files(names, pattern)
                    if f.part and f[1:3] == dump_key
                ]
        existing_keys = {file[1:] for file in dump_files}
        missing_parts = {
            f[1:]: f
            for parts in expected_parts.values()
            for f in parts
            if f[1:] not in existing_keys
        }
        missing_manifests = [
            _DumpFile("the list of parts", *dump_key, 0)
            for dump_key, parts in expected_parts.items()
            if not parts
        ]
        return [*missing_parts.values(), *missing_manifests]

    def _table(self, dump_files: list[_DumpFile]) -> DataFrame:
        return small_table(
            self.spark,
            dump_files,
            "name string, wiki string, dump_date date, part long",
        )

    def _lines(
        self, pattern: str, wikis: Wikis, date: dt.date | None, error_expr: str
    ) -> DataFrame:
        chunks, failed_files = self._read(
            self._files(pattern, wikis, date), pattern, "\n"
        )
        bad_records = self._table(failed_files).selectExpr(
            *DUMP_KEYS, "-1 - part AS line_no", f"{error_expr} AS raw_line"
        )
        return chunks.selectExpr(
            *DUMP_KEYS, "seq AS line_no", "text AS raw_line"
        ).unionByName(bad_records)

    def _read(
        self,
        dump_files: list[_DumpFile],
        pattern: str,
        separator: str,
        cut_before: str | None = None,
    ) -> tuple[DataFrame, list[_DumpFile]]:
        """Return the chunks of all fully readable files and a list of missing or unreadable files.

        All files are read in one job. Only if that fails is each one checked on the executors.
        """
        missing_files = self._missing(dump_files, pattern)
        try:
            return self._pieces(dump_files, separator, cut_before), missing_files
        except Py4JJavaError as error:
            if not _is_read_failure(error):
                raise
        unreadable_files = [
            file for file in dump_files if not self._is_readable(file, separator)
        ]
        readable_files = [file for file in dump_files if file not in unreadable_files]
        return (
            self._pieces(readable_files, separator, cut_before),
            missing_files + unreadable_files,
        )

    def _is_readable(self, file: _DumpFile, separator: str) -> bool:
        try:
            self._text([file], separator).count()
        except Py4JJavaError as error:
            if not _is_read_failure(error):
                raise
            return False
        return True

    def _text(self, dump_files: list[_DumpFile], separator: str) -> DataFrame:
        paths = [f"{self.folder}/{file.name}" for file in dump_files]
        return self.spark.read.option("ignoreCorruptFiles", False).text(
            paths, lineSep=separator
        )

    def _pieces(
        self, dump_files: list[_DumpFile], separator: str, cut_before: str | None
    ) -> DataFrame:
        """Split files on ``separator`` into ``text`` chunks, with ``seq`` increasing in each dump.

        ``is_cut`` marks chunks that end before a ``cut_before`` match rather than at a separator.
        An input split has more bytes than chunks, so its offset plus a row counter preserves
        file order.
        """
        if not dump_files:
            return empty_table(self.spark, _CHUNK_SCHEMA)
        chunks_expr = (
            f"split(value, r'(?={cut_before})')" if cut_before else "array(value)"
        )
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        return materialize(
            self._text(dump_files, separator)
            .selectExpr(
                f"{chunks_expr} AS cuts",
                f"{file_name_expr} AS name",
                "_metadata.file_block_start AS start",
            )
            .selectExpr("name", "start", "size(cuts) AS count", "cuts")
            .selectExpr("* EXCEPT (cuts)", "posexplode_outer(cuts) AS (number, text)")
            .selectExpr(
                "*", f"start + (monotonically_increasing_id() & {2**33 - 1}) AS place"
            )
            .join(F.broadcast(self._table(dump_files)), "name", "left")
            .selectExpr(
                "name",
                *DUMP_KEYS,
                "shiftleft(part, 48) + place AS seq",
                "number < count - 1 AS is_cut",
                "text",
            )
        )


def parse_date(text: str) -> dt.date:
    """Parse a dump date such as ``20240120`` or ``2024-01-20``."""
    return dt.datetime.strptime(text.replace("-", ""), "%Y%m%d").date()


def _match_dump_files(names: list[str], pattern: str) -> list[_DumpFile]:
    matches = filter(None, (re.fullmatch(pattern, name) for name in names))
    return [_DumpFile(m[0], m[1], parse_date(m[2]), int(m[3] or 0)) for m in matches]


def _is_read_failure(error: Py4JJavaError) -> bool:
    return "FAILED_READ_FILE" in str(error)
