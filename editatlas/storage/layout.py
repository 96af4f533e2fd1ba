"""Table definitions for the store. No table contains an editor's IP address."""

from __future__ import annotations

from dataclasses import dataclass

from editatlas.functions.geometry import SHAPE_TYPE
from editatlas.sources.tables import TAG_SCHEMA


@dataclass(frozen=True)
class Table:
    """Definition of a stored table that can be overwritten in full or by partition.

    ``unit`` lists the partition columns. Each partition is written to separate files unless the
    table is ``compact``.
    """

    name: str
    columns: str
    unit: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compact: bool = False
    file_format: str = "parquet"


def _per_wiki_table(name: str, schema_ddl: str, *sort_by: str, **options) -> Table:
    return Table(name, f"wiki string, {schema_ddl}", ("wiki",), sort_by, **options)


def _per_dump_table(name: str, schema_ddl: str, *sort_by: str, **options) -> Table:
    schema_ddl = f"wiki string, dump_date date, {schema_ddl}"
    return Table(name, schema_ddl, ("wiki", "dump_date"), sort_by, **options)


def custom_layer_tables(name: str, properties_ddl: str) -> tuple[Table, Table]:
    """Return the feature table and the article-to-feature mapping table for a custom layer."""
    schema_ddl = f"gid bigint, properties struct<{properties_ddl}>, shape {SHAPE_TYPE}"
    mapping = _per_wiki_table(
        f"layer_articles/{name}", "page bigint, gid bigint", "page", "gid"
    )
    return Table(f"layers/{name}", schema_ddl), mapping


_ARTICLE_TAG_SCHEMA = """id bigint, page bigint, is_primary boolean, lat decimal(11,8), lon decimal(11,8),
    dim int, type string, name string, country string, region string"""
_SCORE_SCHEMA = "ns int, page bigint, controversy_score bigint"
_QUARANTINE_SCHEMA = "kind string, position bigint, reason string, record string"

# Lookup tables shared by all wikis.
COUNTRIES = Table(
    "countries",
    f"gid bigint, name string, iso_a2 string, iso_a3 string, pop_est bigint, shape {SHAPE_TYPE}",
)
PROVINCES = Table(
    "provinces", f"gid bigint, name string, country_name string, shape {SHAPE_TYPE}"
)
HEXBINS = Table(
    "hexbins", f"layer string, gid bigint, shape {SHAPE_TYPE}", ("layer",), ("gid",)
)
IP_RANGES = Table(
    "ip_ranges",
    "network string, family int, prefix_len int, lo string, hi string, iso2 string",
)
IP_RUNS = Table("ip_runs", "lo string, hi string, iso2 string", sort_by=("lo",))
UNKNOWN_LOCATIONS = Table("unknown_locations", "network string, location_id string")
MALFORMED_NETWORKS = Table("malformed_networks", "network string, iso2 string")

# The eight tables written for each loaded wiki.
REVISIONS = _per_wiki_table(
    "revisions",
    "ns int, page bigint, revision bigint, contributor bigint, iso2 string, ts timestamp_ntz",
    "ns",
    "page",
    "revision",
)
GEO_TAGS = _per_wiki_table("geo_tags", TAG_SCHEMA, "gt_id")
PAGE_CONTROVERSY = _per_wiki_table("page_controversy", _SCORE_SCHEMA, "page")
PAGE_STATS = _per_wiki_table(
    "page_stats",
    "ns int, page bigint, created_at timestamp_ntz, num_revisions bigint",
    "page",
)
ARTICLE_GEOTAGS = _per_wiki_table("article_geotags", _ARTICLE_TAG_SCHEMA, "page", "id")
ARTICLE_GEOTAG_PRIMARY = _per_wiki_table(
    "article_geotag_primary", _ARTICLE_TAG_SCHEMA, "page"
)
ARTICLE_COUNTRY = _per_wiki_table(
    "article_country", "page bigint, gid bigint", "page", "gid"
)
ARTICLE_PROVINCE = _per_wiki_table(
    "article_province", "page bigint, gid bigint", "page", "gid"
)
WIKI_TABLES = (
    REVISIONS,
    GEO_TAGS,
    PAGE_CONTROVERSY,
    PAGE_STATS,
    ARTICLE_GEOTAGS,
    ARTICLE_GEOTAG_PRIMARY,
    ARTICLE_COUNTRY,
    ARTICLE_PROVINCE,
)

# The five derived cross-wiki tables.
ARTICLE_REG_EDITS = Table(
    "article_reg_edits",
    "wiki string, page bigint, contributor bigint, num_revisions bigint",
)
ARTICLE_ANON_EDITS = Table(
    "article_anon_edits", "wiki string, page bigint, iso2 string, num_revisions bigint"
)
COUNTRY_ANON_EDITS = Table(
    "country_anon_edits",
    """wiki string, country_gid bigint, editor_iso2 string, num_articles bigint,
    num_revisions bigint""",
)
PAGE_YEARS = Table(
    "page_years", "year int, wiki string, page bigint, is_first_year boolean"
)
WIKI_STATS = Table(
    "wiki_stats",
    """wiki string, size string, num_pages bigint, num_articles bigint, num_gt_articles bigint,
    share_gt_articles double, num_controv_articles bigint, share_controv_articles double""",
    sort_by=("wiki",),
)
CROSS_WIKI_TABLES = (
    ARTICLE_REG_EDITS,
    ARTICLE_ANON_EDITS,
    COUNTRY_ANON_EDITS,
    PAGE_YEARS,
    WIKI_STATS,
)

# Tables that retain every dump, partitioned by wiki and dump date.
REVISION_EXPORT = _per_dump_table(
    "revisions_csv",
    """ns int, pageid bigint, revisionid bigint, contributorid bigint, iso2 string,
    timestamp timestamp_ntz""",
    "pageid",
    "revisionid",
    file_format="csv",
)
SCORE_EXPORT = _per_dump_table(
    "controversy_csv",
    "ns int, pageid bigint, controversy bigint",
    "pageid",
    file_format="csv",
)
PAGE_CONTROVERSY_BY_DUMP = _per_dump_table(
    "by_dump/page_controversy", _SCORE_SCHEMA, "page"
)
GEO_TAGS_BY_DUMP = _per_dump_table("by_dump/geo_tags", TAG_SCHEMA, "gt_id")

# Data quality reports, and quarantined records with their rejection reasons.
DUMP_REPORTS = _per_dump_table(
    "dump_reports",
    """num_pages bigint, bad_pages bigint, num_revisions bigint, repeated_revisions bigint,
    num_tags bigint, bad_tags bigint, repeated_tags bigint, sound boolean""",
    compact=True,
)
HISTORY_QUARANTINE = _per_dump_table(
    "quarantine/history", _QUARANTINE_SCHEMA, compact=True
)
GEOTAG_QUARANTINE = _per_dump_table(
    "quarantine/geotags", _QUARANTINE_SCHEMA, compact=True
)
REVISION_CSV_QUARANTINE = _per_wiki_table(
    "quarantine/revisions_csv", _QUARANTINE_SCHEMA, compact=True
)
SCORE_CSV_QUARANTINE = _per_wiki_table(
    "quarantine/controversy_csv", _QUARANTINE_SCHEMA, compact=True
)

# Output tables of individual reports and models.
ARTICLE_PROFILE = _per_wiki_table(
    "article_profile",
    """page bigint, title string, is_redirect boolean, created_at timestamp_ntz,
    last_edited_at timestamp_ntz, num_revisions bigint, num_anon_revisions bigint,
    num_contributors bigint, num_editor_countries bigint, lat decimal(11,8), lon decimal(11,8),
    country_gids string, controversy_score bigint""",
    "page",
)
EDITOR_SKETCHES = Table(
    "editor_sketches", "wiki string, year int, num_revisions bigint, editors binary"
)
ORIGIN_COUNTS = Table(
    "origin_counts", "wiki string, page bigint, iso2 string, edits bigint"
)
MODEL_QUALITY = Table(
    "model_quality",
    "model string, metric string, value double",
    ("model",),
    compact=True,
)
CLUSTER_CENTRES = Table("cluster_centres", "cluster int, wiki string, share double")
