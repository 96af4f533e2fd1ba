"""Helpers for parsing DDL schemas and building small DataFrames from literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@cache
def schema_of(columns: str) -> StructType:
    """The schema that a list like ``"wiki string, page bigint"`` declares."""
    return StructType.fromDDL(columns)


def empty_table(spark: SparkSession, columns: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema."""
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS struct<{columns}>) AS row")
        .select("row.*")
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal, so reading them needs no Python workers."""
    column_names = schema_of(columns).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows], default=str)
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{columns}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
