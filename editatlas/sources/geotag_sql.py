"""Parse MySQL geotag dumps from ``(wiki, dump_date, line_no, raw_line)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.functions.text import parse_as, strip_invalid_utf8
from editatlas.runtime import materialize_with_keys, ensure_parallelism
from editatlas.sources.history_xml import DUMP_KEYS
from editatlas.sources.tables import TAG_FIELDS

REQUIRED_FIELDS = ("gt_id", "gt_page_id", "gt_globe", "gt_primary")

# MySQL backslash escapes, mapped by position to their decoded characters. Any other escaped
# character decodes to itself, except that % and _ keep their backslash.
_ESCAPE_LETTERS = "0bnrtZ"
_ESCAPED_CHARACTERS = r"\u0000\b\n\r\t\u001a"

# Possessive quantifiers avoid backtracking and stack overflows on megabyte-long lines.
_STRING_LITERAL = r"'(?:[^'\\]++|\\.|'')*+'"
_TUPLE_BODY = rf"(?:[^'()]++|{_STRING_LITERAL})*+"
_FULL_OR_PARTIAL_TUPLE = rf"(?s)\({_TUPLE_BODY}(?:\)|'.*)?"
_FIELD = rf"\s*+({_STRING_LITERAL}|[^,'()\s]*+)\s*+"
_FULL_TUPLE = rf"(?s)^\({_TUPLE_BODY}\)\z"
_ALL_FIELDS = rf"(?s)^\({_FIELD}(?:,{_FIELD}){{{len(TAG_FIELDS) - 1}}}\)\z"


def _unquote(literal: str) -> str:
    """Build SQL that unquotes and unescapes a MySQL string literal; null for unquoted input."""
    body = f"substr({literal}, 2, length({literal}) - 2)"
    tokens = rf"""regexp_extract_all({body}, r"(?s)\\.|''|[^\\']++", 0)"""
    decoded = rf"""CASE WHEN piece = "''" THEN "'"
        WHEN NOT startswith(piece, '\\') OR piece IN (r'\%', r'\_') THEN piece
        WHEN instr('{_ESCAPE_LETTERS}', substr(piece, 2)) = 0 THEN substr(piece, 2)
        ELSE substr('{_ESCAPED_CHARACTERS}', instr('{_ESCAPE_LETTERS}', substr(piece, 2)), 1) END"""
    return rf"""CASE WHEN NOT startswith({literal}, "'") THEN NULL
        WHEN NOT contains({body}, '\\') AND NOT contains({body}, "'") THEN {body}
        ELSE array_join(transform({tokens}, piece -> {decoded}), '') END"""


def _parse_literal(literal: str, sql_type: str) -> str:
    """Build SQL that parses a MySQL literal as ``sql_type``; null for NULL or invalid input."""
    if sql_type == "string":
        return _unquote(literal)
    return parse_as(f"nullif({literal}, 'NULL')", sql_type)


def _validation_error() -> Column:
    checks = [
        "WHEN tuple IS NULL THEN NULL",
        f"""WHEN fields IS NULL AND NOT tuple RLIKE r"{_FULL_TUPLE}" THEN 'cut off'""",
        f"WHEN fields IS NULL THEN 'not {len(TAG_FIELDS)} fields'",
    ]
    for index, name in enumerate(TAG_FIELDS):
        checks.append(
            f"WHEN {name} IS NULL AND fields[{index}] != 'NULL' THEN 'invalid {name}'"
        )
        if name in REQUIRED_FIELDS:
            checks.append(f"WHEN {name} IS NULL THEN 'missing {name}'")
    return F.expr(f"CASE {' '.join(checks)} END")


def parse_tuples(lines: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Parse INSERT statements and return the materialized tuples and their distinct dump keys.

    Each tuple becomes one typed row. Invalid tuples have an error in ``problem`` and their raw
    text in ``record``. A line without tuples produces one row with ``is_tuple`` false, so empty
    dumps are still detected. Commas, parentheses and semicolons inside quoted strings are not
    treated as delimiters.
    """
    line_keys = [*DUMP_KEYS, "line_no"]
    values_expr = "if(startswith(text, 'INSERT'), substr(text, nullif(instr(text, 'VALUES'), 0)), NULL)"
    tuples_expr = (
        f"""regexp_extract_all({values_expr}, r"{_FULL_OR_PARTIAL_TUPLE}", 0)"""
    )
    fields_expr = f"""regexp_extract_all(tuple, r"(?s)[(,]{_FIELD}", 1)"""
    typed_columns = [
        f"{_parse_literal(f'fields[{index}]', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(TAG_FIELDS.items())
    ]
    parsed = (
        ensure_parallelism(lines, *line_keys)
        .select(*line_keys, strip_invalid_utf8("raw_line").alias("text"))
        .selectExpr(*line_keys, f"explode_outer({tuples_expr}) AS tuple")
        .selectExpr(
            "*", f"""if(tuple RLIKE r"{_ALL_FIELDS}", {fields_expr}, NULL) AS fields"""
        )
        .selectExpr("*", *typed_columns)
        .withColumn("problem", _validation_error())
        .selectExpr(
            *line_keys,
            "tuple IS NOT NULL AS is_tuple",
            *TAG_FIELDS,
            "problem",
            "CASE WHEN problem IS NOT NULL THEN tuple END AS record",
        )
    )
    return materialize_with_keys(parsed, DUMP_KEYS)


def select_valid_tags(tuples: DataFrame) -> DataFrame:
    """Select the valid geotags and their dump keys from the parsed tuples."""
    return tuples.filter("is_tuple AND problem IS NULL").select(*DUMP_KEYS, *TAG_FIELDS)
