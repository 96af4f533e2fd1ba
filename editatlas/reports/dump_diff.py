"""Differences between consecutive history dumps of each edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.operators.joins import skew_aware_join, prepare_lookup
from editatlas.sources.history_xml import DUMP_KEYS, ELEMENT_KEYS


def history_dump_diff(pages: DataFrame) -> DataFrame:
    """Return the pages added, deleted or changed since each wiki's previous dump.

    ``pages`` holds parsed pages; dumps containing an invalid page are skipped. Each dump is the
    new side of one comparison and the old side of the next, so a single aggregation by revision
    covers both sides.
    """
    date_window = Window.partitionBy("wiki").orderBy("dump_date")
    comparison_sides = (
        pages.groupBy(*DUMP_KEYS)
        .agg(F.expr("count(problem) AS bad_pages"))
        .filter("bad_pages = 0")
        .withColumn("previous", F.lag("dump_date").over(date_window))
        .withColumn("next", F.lead("dump_date").over(date_window))
        .selectExpr(
            *DUMP_KEYS,
            "stack(2, true, nvl2(previous, dump_date, NULL), false, next) AS (is_new, later)",
        )
        .filter("later IS NOT NULL")
    )
    content_expr = "struct(r.contributor, r.ip, r.ts, r.sha1)"
    first_occurrences = pages.groupBy(*DUMP_KEYS, "page").agg(F.expr("min(seq) AS seq"))
    revision_pairs = (
        skew_aware_join(pages, first_occurrences, ELEMENT_KEYS, "left_semi")
        .join(prepare_lookup(comparison_sides, row_bytes="96"), list(DUMP_KEYS))
        .selectExpr("*", "posexplode_outer(revisions) AS (pos, r)")
        .groupBy("wiki", "later", "page", "r.revision")
        .agg(
            F.expr("max(ns) FILTER (WHERE NOT is_new) AS old_ns"),
            F.expr("max(ns) FILTER (WHERE is_new) AS new_ns"),
            F.expr(
                f"min_by({content_expr}, first_pos + pos) FILTER (WHERE NOT is_new) AS old"
            ),
            F.expr(
                f"min_by({content_expr}, first_pos + pos) FILTER (WHERE is_new) AS new"
            ),
        )
    )
    diff_exprs = {
        "old_ns": "max(old_ns)",
        "new_ns": "max(new_ns)",
        "revisions_added": "count_if(old IS NULL AND new IS NOT NULL)",
        "revisions_removed": "count_if(old IS NOT NULL AND new IS NULL)",
        "revisions_altered": "count_if(old != new)",
    }
    change_expr = """CASE WHEN old_ns IS NULL THEN 'added' WHEN new_ns IS NULL THEN 'deleted'
        WHEN old_ns != new_ns OR revisions_added + revisions_removed + revisions_altered > 0
        THEN 'changed' END"""
    return (
        revision_pairs.groupBy("wiki", "later", "page")
        .agg(*[F.expr(expr).alias(name) for name, expr in diff_exprs.items()])
        .selectExpr(
            "wiki",
            "later AS dump_date",
            "page",
            f"{change_expr} AS change",
            *diff_exprs,
        )
        .filter("change IS NOT NULL")
    )
