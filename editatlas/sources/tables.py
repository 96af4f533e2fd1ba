"""Schemas and readers for input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Geotag fields, in the order they appear in dumps.
TAG_FIELDS = {
    "gt_id": "bigint",
    "gt_page_id": "bigint",
    "gt_globe": "string",
    "gt_primary": "boolean",
    "gt_lat": "decimal(11,8)",
    "gt_lon": "decimal(11,8)",
    "gt_dim": "int",
    "gt_type": "string",
    "gt_name": "string",
    "gt_country": "string",
    "gt_region": "string",
}
TAG_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in TAG_FIELDS.items())

SCHEMAS = {
    "revision_history": """wiki string, ns int, page bigint, pos bigint, revision bigint,
        contributor bigint, ip string, ts timestamp_ntz, sha1 string, dump_date date""",
    "wiki_pages": "wiki string, page bigint, ns int, title string, redirect string",
    "geo_tags": f"wiki string, {TAG_SCHEMA}",
    "history_xml": "wiki string, dump_date date, seq bigint, page_xml string",
    "geotag_sql": "wiki string, dump_date date, line_no bigint, raw_line binary",
    "revision_csv": "wiki string, line_no bigint, raw_line string",
    "score_csv": "wiki string, line_no bigint, raw_line string",
    "ip_blocks": "network string, iso2 string, registered_iso2 string",
    "countries": """gid bigint, name string, iso_a2 string, iso_a3 string, pop_est bigint,
        geojson string""",
    "provinces": "gid bigint, name string, country_name string, geojson string",
    "hexbins": "layer string, gid bigint, geojson string",
    "editions": """code string, lang_name string, local_name string, articles string,
        total_pages string, edits string, accounts string""",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, without deduplicating."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def distinct_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate revisions, keeping only the revision key and the given columns.

    Records that share a key are exact duplicates, so a plain ``distinct`` is enough. It allows
    partial aggregation before the shuffle and predicate pushdown to the scan.
    """
    return revisions.select("wiki", "page", "revision", *columns).distinct()
