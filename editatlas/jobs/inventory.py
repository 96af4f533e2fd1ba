"""Per-page and per-wiki summaries of a store's contents, built from all eight tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.text import checked_bigint
from editatlas.functions.text import concat_sorted_distinct
from editatlas.jobs.load import get_loaded_dump_dates
from editatlas.literals import small_table
from editatlas.operators import PAGE_KEYS
from editatlas.operators.wikis import union_all
from editatlas.storage import layout
from editatlas.storage.store import Store

TOTAL_SCORE = "coalesce(sum(CAST(controversy_score AS decimal(19, 0))), 0)"


def _loaded_dumps_df(store: Store) -> DataFrame:
    return small_table(
        store.spark, get_loaded_dump_dates(store).items(), "wiki string, dump_date date"
    )


def page_inventory(store: Store) -> DataFrame:
    """Return each scored page with its creation time, revision counts, score, tags and regions."""
    group_cols = ["wiki", "ns", "page"]
    read = store.read
    activity_df = (
        union_all(
            [
                read(layout.PAGE_CONTROVERSY),
                read(layout.PAGE_STATS),
                read(layout.REVISIONS)
                .filter("iso2 IS NOT NULL")
                .select(*group_cols, "iso2"),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("min(created_at) AS created_at"),
            F.expr("coalesce(sum(num_revisions), 0) AS num_revisions"),
            F.expr("count(iso2) AS num_located"),
            F.expr("max(controversy_score) AS controversy_score"),
        )
        .filter("controversy_score IS NOT NULL")
    )
    locations_df = (
        union_all(
            [
                read(layout.ARTICLE_GEOTAGS).selectExpr(*PAGE_KEYS, "id AS tag"),
                read(layout.ARTICLE_GEOTAG_PRIMARY).selectExpr(
                    *PAGE_KEYS, "id AS primary_tag"
                ),
                read(layout.ARTICLE_COUNTRY).selectExpr(*PAGE_KEYS, "gid AS country"),
                read(layout.ARTICLE_PROVINCE).selectExpr(*PAGE_KEYS, "gid AS province"),
            ]
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("count(tag) AS num_tags"),
            F.expr("max(primary_tag) AS primary_tag"),
            concat_sorted_distinct("country").alias("country_gids"),
            concat_sorted_distinct("province").alias("province_gids"),
        )
    )
    return (
        activity_df.join(locations_df, list(PAGE_KEYS), "left")
        .join(F.broadcast(_loaded_dumps_df(store)), "wiki", "left")
        .fillna({"num_tags": 0, "country_gids": "", "province_gids": ""})
        .select(
            "wiki", "dump_date", *activity_df.columns[1:], *locations_df.columns[2:]
        )
    )


def wiki_inventory(store: Store) -> DataFrame:
    """Return each wiki loaded from a dump, with its dump date and table row counts."""
    metrics = {
        "num_tags": layout.GEO_TAGS,
        "num_primary": layout.ARTICLE_GEOTAG_PRIMARY,
        "num_in_country": layout.ARTICLE_COUNTRY,
        "num_in_province": layout.ARTICLE_PROVINCE,
    }
    return (
        union_all(
            [
                _loaded_dumps_df(store),
                store.read(layout.REVISIONS).select("wiki", "ts"),
                store.read(layout.PAGE_CONTROVERSY).select("wiki", "controversy_score"),
                *[
                    store.read(t).selectExpr("wiki", f"1 AS {name}")
                    for name, t in metrics.items()
                ],
            ]
        )
        .groupBy("wiki")
        .agg(
            F.expr("max(dump_date) AS dump_date"),
            F.expr("count(ts) AS num_revisions"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(controversy_score) AS num_pages"),
            F.expr(f"{checked_bigint(TOTAL_SCORE, ['wiki'])} AS total_score"),
            *[F.expr(f"count({name}) AS {name}") for name in metrics],
        )
    )


def export_inventory(
    store: Store, exports: Store, date: dt.date, statuses: DataFrame
) -> DataFrame:
    """Report each dump's ``status`` from ``statuses`` with its exported and stored row counts."""
    date_filter = F.col("dump_date") == date
    dfs = [
        statuses,
        exports.read(layout.REVISION_EXPORT)
        .filter(date_filter)
        .selectExpr("wiki", "1 AS revision_line"),
        exports.read(layout.SCORE_EXPORT)
        .filter(date_filter)
        .selectExpr("wiki", "1 AS score_line"),
        store.read(layout.REVISIONS).select("wiki", "contributor", "iso2", "ts"),
        store.read(layout.PAGE_STATS).select("wiki", "page"),
        store.read(layout.PAGE_CONTROVERSY).select("wiki", "controversy_score"),
    ]
    return (
        union_all(dfs)
        .groupBy("wiki", F.lit(date).alias("dump_date"))
        .agg(
            F.expr("max(status) AS status"),
            F.expr("count(revision_line) AS exported_revisions"),
            F.expr("count(score_line) AS exported_scores"),
            F.expr("count(ts) AS num_revisions"),
            F.expr("count(ts) - count(contributor) AS num_anon"),
            F.expr("count(iso2) AS num_located"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(page) AS num_edited_pages"),
            F.expr("count(controversy_score) AS num_scores"),
            F.expr(f"{checked_bigint(TOTAL_SCORE, ['wiki'])} AS total_score"),
        )
    )
