"""Parse history dumps from ``(wiki, dump_date, seq, page_xml)`` rows, one per ``<page>`` element.

The output has one row per element, with ``ns``, ``page``, ``num_revisions`` and a ``revisions``
array. Invalid pages have an error in ``problem`` instead of revisions, and their raw XML in
``record`` with IP addresses masked. Revisions of oversized pages are stored in additional rows
flagged with ``is_fragment``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.addresses import mask_addresses
from editatlas.functions.text import parse_as
from editatlas.runtime import materialize, materialize_with_metrics, ensure_parallelism

# A dump is one snapshot of one wiki. ``seq`` identifies a page element even if page ids repeat.
DUMP_KEYS = ("wiki", "dump_date")
ELEMENT_KEYS = (*DUMP_KEYS, "seq")

# Larger pages are split into fragments of about this size and parsed in parallel. Spark's XML
# parser would otherwise run in a single task, in time quadratic in the number of revisions.
FRAGMENT_SETTING = "spark.editatlas.xmlFragmentBytes"
DEFAULT_FRAGMENT_BYTES = 2 * 1024**2

_CONTRIBUTOR_SCHEMA = "id: string, ip: string"
_REVISION_SCHEMA = f"id: string, timestamp: string, contributor: struct<{_CONTRIBUTOR_SCHEMA}>, sha1: string"
_PAGE_SCHEMA = f"ns: string, id: string, revision: array<struct<{_REVISION_SCHEMA}>>"
# Each row is wrapped in a synthetic root element to detect content outside its single page.
_DOCUMENT_SCHEMA = (
    f"page array<struct<{_PAGE_SCHEMA}>>, stray_text string, malformed string"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "valueTag": "stray_text",
    "excludeAttribute": "true",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

_TYPED_REVISIONS = f"""transform(coalesce(element.revision, array()), r -> struct(
    {parse_as("r.id", "bigint")} AS revision,
    {parse_as("r.contributor.id", "bigint")} AS contributor,
    nullif(r.contributor.ip, '') AS ip,
    {parse_as("r.timestamp", "timestamp_ntz")} AS ts,
    nullif(r.sha1, '') AS sha1))"""

_PARSE_ERROR_EXPR = f"""CASE
    WHEN document IS NULL OR document.malformed IS NOT NULL THEN 'malformed XML'
    WHEN element IS NULL OR size(document.page) > 1 OR document.stray_text RLIKE r'\\S'
    THEN 'not one page element'
    WHEN exists(revisions, r -> r.revision IS NULL) THEN 'missing or invalid revision id'
    WHEN exists(revisions, r -> r.ts IS NULL) THEN 'missing or invalid timestamp'
    WHEN exists(element.revision.contributor.id,
        id -> id != '' AND {parse_as("id", "bigint")} IS NULL)
    THEN 'invalid contributor id' END"""

# Errors in the order ``_PARSE_ERROR_EXPR`` checks them. A bad split can cause the first two.
_PARSE_ERROR_MESSAGES = """array('malformed XML', 'not one page element', 'missing or invalid revision id',
    'missing or invalid timestamp', 'invalid contributor id')"""

_OPENING_TAG = r"""<([^\s<>!?/]++)(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_REVISION_BOUNDARY = (
    r"</(?:[\w.-]++:)?revision\s*+>(?=\s*+<(?:!--|(?:[\w.-]++:)?revision[\s>]))"
)

_VALIDATION_ERROR_EXPR = """CASE WHEN flaw IS NOT NULL THEN flaw
    WHEN ns IS NULL THEN 'missing or invalid namespace'
    WHEN page IS NULL THEN 'missing or invalid page id' END"""


def parse_pages(elements: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Parse page elements and return the materialized pages and their distinct dump keys."""
    fragment_size = int(
        elements.sparkSession.conf.get(FRAGMENT_SETTING, str(DEFAULT_FRAGMENT_BYTES))
    )
    is_oversized = f"octet_length(page_xml) > {fragment_size}"
    parser_input = ensure_parallelism(elements, *ELEMENT_KEYS).selectExpr(
        *ELEMENT_KEYS,
        f"if({is_oversized}, page_xml, NULL) AS long_xml",
        "if(long_xml IS NULL, page_xml, '<page/>') AS xml",
    )
    pages, metrics = materialize_with_metrics(
        _validate_pages(_parse(parser_input), "long_xml"),
        dumps=f"collect_set(struct({', '.join(DUMP_KEYS)}))",
        long_pages="count(long_xml)",
    )
    if metrics["long_pages"]:
        oversized_pages = pages.filter("long_xml IS NOT NULL").selectExpr(
            *ELEMENT_KEYS, "long_xml AS xml"
        )
        parsed_oversized = _parse_in_fragments(oversized_pages, fragment_size)
        pages = pages.filter("long_xml IS NULL").unionByName(
            parsed_oversized, allowMissingColumns=True
        )
    return pages.drop("long_xml"), sorted(map(tuple, metrics["dumps"]))


def flatten_revisions(pages: DataFrame) -> DataFrame:
    """Explode valid pages to one row per revision, with a zero-based ``pos`` in document order."""
    return pages.selectExpr("*", "posexplode(revisions) AS (number, r)").selectExpr(
        *ELEMENT_KEYS, "first_pos + number AS pos", "ns", "page", "r.*"
    )


def _parse(df: DataFrame) -> DataFrame:
    """Parse ``xml`` into page columns, recording any markup or revision error in ``flaw``."""
    document = F.from_xml(
        F.expr("concat('<dump>', xml, '</dump>')"), _DOCUMENT_SCHEMA, _XML_OPTIONS
    )
    return (
        df.withColumn("document", document)
        .selectExpr("*", "get(document.page, 0) AS element")
        .selectExpr(
            "*",
            f"{parse_as('element.ns', 'int')} AS ns",
            f"{parse_as('element.id', 'bigint')} AS page",
            f"{_TYPED_REVISIONS} AS revisions",
        )
        .selectExpr(
            "*", "size(revisions) AS num_revisions", f"{_PARSE_ERROR_EXPR} AS flaw"
        )
    )


def _validate_pages(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    return pages.selectExpr("*", f"{_VALIDATION_ERROR_EXPR} AS problem").select(
        *ELEMENT_KEYS,
        "ns",
        "page",
        F.expr("if(problem IS NULL, num_revisions, 0) AS num_revisions"),
        F.expr("if(problem IS NULL, revisions, NULL) AS revisions"),
        F.expr("0 AS first_pos"),
        F.expr("false AS is_fragment"),
        "problem",
        F.when(F.expr("problem IS NOT NULL"), mask_addresses("xml")).alias("record"),
        *passthrough_columns,
    )


def _split_into_fragments(pages: DataFrame, fragment_size: int) -> DataFrame:
    """Split pages at revision boundaries and add the missing page tags to each fragment."""
    fragments_expr = f"regexp_extract_all(xml, r'(?s).{{1,{fragment_size}}}+(?:.*?{_REVISION_BOUNDARY}|.*)', 0)"
    with_opening_tag = "if(fragment = 0, piece, concat(opening, piece))"
    return (
        pages.select(
            *ELEMENT_KEYS,
            F.regexp_extract("xml", _OPENING_TAG, 0).alias("opening"),
            F.format_string("</%s>", F.regexp_extract("xml", _OPENING_TAG, 1)).alias(
                "closing"
            ),
            F.expr(fragments_expr).alias("pieces"),
        )
        .selectExpr("*", "size(pieces) - 1 AS last")
        .selectExpr(
            "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (fragment, piece)"
        )
        .repartition(*ELEMENT_KEYS, "fragment")
        .selectExpr(
            *ELEMENT_KEYS,
            "fragment",
            f"{with_opening_tag} || if(fragment = last, '', closing) AS xml",
        )
    )


def _parse_in_fragments(pages: DataFrame, fragment_size: int) -> DataFrame:
    """Parse oversized pages in fragments, aggregating counts and errors per page but not revisions.

    If every fragment is well-formed, every split fell between two children of the page. Otherwise
    a split may have fallen inside a comment or nested element, so the page is reparsed unsplit.
    """
    fragment_keys = [*ELEMENT_KEYS, "fragment"]
    summary_columns = [
        "ns",
        "page",
        "num_revisions",
        f"int(array_position({_PARSE_ERROR_MESSAGES}, flaw)) AS flaw_number",
    ]
    presence_flags = [
        "element.ns IS NOT NULL AS has_ns",
        "element.id IS NOT NULL AS has_id",
    ]
    fragments = materialize(
        _parse(_split_into_fragments(pages, fragment_size)).selectExpr(
            *fragment_keys, *summary_columns, *presence_flags, "revisions"
        )
    )
    page_summaries = fragments.groupBy(*ELEMENT_KEYS).agg(
        F.expr("max_by(ns, fragment) FILTER (WHERE has_ns) AS ns"),
        F.expr("max_by(page, fragment) FILTER (WHERE has_id) AS page"),
        F.expr("int(sum(num_revisions)) AS num_revisions"),
        F.expr(f"get({_PARSE_ERROR_MESSAGES}, min(flaw_number) - 1) AS flaw"),
        F.expr("coalesce(min(flaw_number) <= 2, false) AS is_doubtful"),
    )
    pages_with_summary = pages.join(page_summaries, list(ELEMENT_KEYS))
    validated_pages = _validate_pages(
        pages_with_summary.filter("NOT is_doubtful").withColumn(
            "revisions", F.lit(None)
        )
    )
    page_metadata = materialize(validated_pages.drop("revisions"))
    reparsed_pages = _validate_pages(
        _parse(pages_with_summary.filter("is_doubtful").select(*ELEMENT_KEYS, "xml"))
    )
    running_total = F.sum("num_revisions").over(
        Window.partitionBy(*ELEMENT_KEYS).orderBy("fragment")
    )
    first_pos = (running_total - F.col("num_revisions")).cast("int")
    offsets = fragments.select(*fragment_keys, first_pos.alias("first_pos"))
    valid_pages = page_metadata.filter("problem IS NULL").selectExpr(
        *ELEMENT_KEYS, "ns", "page", "0 AS num_revisions", "true AS is_fragment"
    )
    revision_data = fragments.select(*fragment_keys, "revisions").join(
        offsets.join(valid_pages, list(ELEMENT_KEYS)), fragment_keys
    )
    revision_data = materialize(
        reparsed_pages.unionByName(revision_data, allowMissingColumns=True)
    )
    return page_metadata.unionByName(revision_data, allowMissingColumns=True)
