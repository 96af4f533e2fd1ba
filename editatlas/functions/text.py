"""Helpers for wiki names, strict string parsing and formatting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format of dumps and CSV exports, as a Spark datetime pattern and as a regex.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Storage size units (powers of 1024) and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240

# Suffix that distinguishes language editions from other projects.
WIKI_SUFFIX = "wiki"


def wiki_name(code: str) -> Column:
    """Convert an edition code to the name used in dumps and tables: ``ab-cd`` -> ``ab_cdwiki``."""
    return F.expr(
        f"concat(regexp_replace({code}, '[^A-Za-z0-9]', '_'), '{WIKI_SUFFIX}')"
    )


def is_language_edition(wiki: str = "wiki") -> Column:
    """Check whether a wiki is a language edition, and so included in the cross-wiki relations."""
    return F.expr(f"endswith({wiki}, '{WIKI_SUFFIX}')")


def quoted(value: object) -> str:
    """Return a value as a SQL string literal with special characters escaped."""
    return (
        "'"
        + re.sub(r"[\\'$]", lambda match: rf"\u{ord(match[0]):04x}", str(value))
        + "'"
    )


def is_one_of(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build an ``IN`` predicate for a few rows, compared as strings. Supports partition pruning."""
    in_list = ", ".join(quoted("/".join(map(str, row))) for row in rows)
    return F.expr(
        f"concat_ws('/', {', '.join(columns)}) IN ({in_list})" if in_list else "false"
    )


def parse_as(text: str, sql_type: str) -> str:
    """Return SQL that parses dump text as ``sql_type``, yielding null for invalid values."""
    if sql_type == "timestamp_ntz":
        timestamp_expr = f"try_cast(left({text}, 19) AS timestamp_ntz)"
        return f"CASE WHEN {text} RLIKE r'{_TIME_PATTERN}' THEN {timestamp_expr} END"
    if sql_type == "boolean":
        return f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    return f"try_cast({text} AS {sql_type})"


def checked_bigint(decimal_expr: str, keys: Sequence[str]) -> str:
    """Return SQL casting an integral decimal to bigint. Overflow raises an error with the keys."""
    error_message = (
        f"'a number exceeds 64 bits for ' || to_json(struct({', '.join(keys)}))"
    )
    return f"coalesce(try_cast({decimal_expr} AS bigint), raise_error({error_message}))"


def parse_formatted_count(text: str) -> Column:
    """Parse a count with thousands separators, such as ``1,234,567``; null if invalid."""
    digits = rf"regexp_extract(trim(replace({text}, ',', '')), r'^[0-9]{{1,18}}\z', 0)"
    return F.expr(f"CAST(nullif({digits}, '') AS bigint)")


def strip_invalid_utf8(raw: str) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences.

    Spark can only replace invalid bytes with U+FFFD, so replacement characters already present in
    the input are escaped first and restored afterwards.
    """
    text = f"CAST({raw} AS string)"
    escaped = f"replace(replace({text}, '~', '~0'), '\ufffd', '~1')"
    cleaned = f"replace(make_valid_utf8({escaped}), '\ufffd', '')"
    restored = f"replace(replace({cleaned}, '~1', '\ufffd'), '~0', '~')"
    return F.expr(f"if(is_valid_utf8({text}), {text}, {restored})")


def size_pretty(num_bytes: str) -> Column:
    """Format a byte count in the smallest unit that gives a value under 10240, rounded half up."""
    branches = []
    for power, unit in enumerate(SIZE_UNITS):
        divisor = 1024**power
        scaled = f"(({num_bytes} + {divisor // 2}L) DIV {divisor}L)"
        clause = (
            "ELSE"
            if unit == SIZE_UNITS[-1]
            else f"WHEN {scaled} < {SIZE_UNIT_THRESHOLD} THEN"
        )
        branches.append(f"{clause} concat({scaled}, ' {unit}')")
    return F.expr(f"CASE {' '.join(branches)} END")


def concat_sorted_distinct(value: str) -> Column:
    """Aggregate distinct values into a comma-separated string, in ascending order."""
    return F.expr(
        f"array_join(CAST(sort_array(collect_set({value})) AS array<string>), ',')"
    )
