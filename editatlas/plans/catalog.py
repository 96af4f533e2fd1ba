"""Find queries and their SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def discover_sql_files() -> dict[str, Path]:
    """Return all SQL file paths keyed by name, including files used only as dependencies."""
    return {path.stem: path for path in sorted(_PLANS_DIR.glob("*/*.sql"))}


def resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies in topological order.

    A file declares its dependencies with a ``-- uses: a, b`` line.
    """
    sql = discover_sql_files()[name].read_text(encoding="utf-8")
    definitions = {}
    for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
        if dependency:
            definitions |= resolve_sql_dependencies(dependency)
    return definitions | {name: sql}


def build_sql_statement(name: str) -> str:
    """Build a single DuckDB statement for a query, reading views named after the input tables."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_sql_dependencies(name).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
