"""Data quality checks for duplicate keys, orphaned page ids and nulls in required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS
from editatlas.operators.wikis import tagged_union

REQUIRED_REVISION_COLUMNS = ("wiki", "ns", "page", "pos", "revision", "ts", "dump_date")
REQUIRED_PAGE_COLUMNS = ("wiki", "page", "ns", "title")
REQUIRED_TAG_COLUMNS = ("wiki", "gt_id", "gt_page_id", "gt_globe", "gt_primary")


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr("count(*) AS num_rows"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``num_rows``."""
    return _count_rows_per_key(df, keys).filter("num_rows > 1")


def find_orphan_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``df`` that are missing from ``reference_df``, with their ``num_rows``."""
    return _count_rows_per_key(df, keys).join(
        reference_df.select(*keys).distinct(), list(keys), "left_anti"
    )


def find_keys_with_nulls(
    df: DataFrame, keys: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Count the rows with a null in any required column, as ``num_rows`` per key."""
    return _count_rows_per_key(
        df.filter(" OR ".join(f"{name} IS NULL" for name in required_columns)), keys
    )


def check_records(
    revisions: DataFrame, pages: DataFrame, geo_tags: DataFrame
) -> DataFrame:
    """Validate revision, page and tag records, returning one row per violated rule and key."""
    revisions = revisions.selectExpr("*", "revision AS id")
    tags = geo_tags.selectExpr("*", "gt_page_id AS page", "gt_id AS id")
    record_keys = (*PAGE_KEYS, "id")
    violations = {
        "repeated_revision": find_duplicate_keys(revisions, record_keys),
        "repeated_tag": tags.groupBy("wiki", "id")
        .agg(F.expr("min(page) AS page"), F.expr("count(*) AS num_rows"))
        .filter("num_rows > 1"),
        "repeated_page": find_duplicate_keys(pages, PAGE_KEYS),
        "revisions_without_page": find_orphan_keys(revisions, pages, PAGE_KEYS),
        "tags_without_page": find_orphan_keys(tags, pages, PAGE_KEYS),
        "incomplete_revision": find_keys_with_nulls(
            revisions, record_keys, REQUIRED_REVISION_COLUMNS
        ),
        "incomplete_tag": find_keys_with_nulls(tags, record_keys, REQUIRED_TAG_COLUMNS),
        "incomplete_page": find_keys_with_nulls(
            pages, PAGE_KEYS, REQUIRED_PAGE_COLUMNS
        ),
    }
    return tagged_union(violations, "rule").select("rule", *record_keys, "num_rows")
