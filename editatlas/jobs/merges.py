"""Incrementally merge new dumps into stored tables without a full rebuild.

Only changed rows are written. Each table records its latest merged dump date as a watermark, so
a run processes only later dumps and reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.jobs.validation import check_geotags
from editatlas.operators import PAGE_KEYS, edits
from editatlas.operators.controversy import contested_pages, with_scores
from editatlas.operators.geoip import IpCountryMap
from editatlas.runtime import run_concurrently, materialize
from editatlas.sources.geotag_sql import select_valid_tags
from editatlas.sources.tables import TAG_SCHEMA, TAG_FIELDS, distinct_revisions
from editatlas.storage.changes import KeyedTable
from editatlas.storage.store import Store


def get_latest_dump_date(records: DataFrame) -> dt.date | None:
    """Return the latest ``dump_date`` in the revision records."""
    return records.agg(F.max("dump_date")).first()[0]


def _get_merge_watermark(table: KeyedTable) -> str:
    return max(table.labels(), default="")


def _filter_unmerged(table: KeyedTable, records: DataFrame) -> DataFrame:
    watermark = _get_merge_watermark(table)
    return records.filter(f"dump_date > DATE '{watermark}'") if watermark else records


def get_affected_pages(
    new_records: DataFrame, all_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of pages with new records, and all records for those pages.

    Both are materialized so downstream steps do not inherit the join's one partition per page.
    """
    affected_pages = materialize(new_records.select(*PAGE_KEYS).distinct())
    return affected_pages, materialize(
        all_records.join(affected_pages, list(PAGE_KEYS), "left_semi")
    )


def add_stored_counts(table: KeyedTable, counts: DataFrame) -> DataFrame:
    """Sum new and stored ``num_revisions`` per key; ``stored_revisions`` keeps the old count."""
    counts = materialize(counts)
    stored_counts = table.lookup(counts).selectExpr(
        *table.keys, "num_revisions", "num_revisions AS old"
    )
    return (
        counts.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(
            F.expr("sum(num_revisions) AS num_revisions"),
            F.expr("sum(old) AS stored_revisions"),
        )
    )


class ArticleEditTables:
    """Article revision counts, by account for registered editors and by country for anonymous."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, editor_col: str, editor_type: str) -> KeyedTable:
            schema = f"""wiki string, page bigint, {editor_col} {editor_type}, num_revisions bigint,
                stored_revisions bigint, delivery string"""
            return KeyedTable(spark, f"{root}/{name}", schema, [*PAGE_KEYS, editor_col])

        self._spark = spark
        self.registered = make_table("article_reg_edits", "contributor", "bigint")
        self.anonymous = make_table("article_anon_edits", "iso2", "string")

    def catch_up(self, records: DataFrame, ip_map: IpCountryMap) -> None:
        """Add revision counts from records newer than each table's watermark."""
        latest_dump_date = str(get_latest_dump_date(records) or "")

        def count_by_account(new_records: DataFrame) -> DataFrame:
            return edits.article_reg_edits(
                distinct_revisions(new_records, "ns", "contributor")
            )

        def count_by_country(new_records: DataFrame) -> DataFrame:
            geolocated = ip_map.locate(
                new_records.select(*PAGE_KEYS, "revision", "ns", "contributor", "ip")
            )
            return edits.article_anon_edits(geolocated)

        def upsert_counts(
            table: KeyedTable, count_fn: Callable[[DataFrame], DataFrame]
        ) -> None:
            if latest_dump_date > _get_merge_watermark(table):
                counts = count_fn(_filter_unmerged(table, records))
                totals = add_stored_counts(table, counts) if table.labels() else counts
                table.upsert(
                    totals.withColumn("delivery", F.lit(latest_dump_date)),
                    latest_dump_date,
                )

        run_concurrently(
            self._spark,
            lambda: upsert_counts(self.registered, count_by_account),
            lambda: upsert_counts(self.anonymous, count_by_country),
        )

    def read(self) -> DataFrame:
        """Return the union of both tables, with the latest merge's ``action`` for each row."""
        action = (
            F.when(F.col("delivery") != _get_merge_watermark(self.registered), "kept")
            .when(F.col("stored_revisions").isNull(), "inserted")
            .otherwise("updated")
        )
        counts = self.registered.read().unionByName(
            self.anonymous.read(), allowMissingColumns=True
        )
        return counts.select(
            *PAGE_KEYS, "contributor", "iso2", "num_revisions", action.alias("action")
        )


class ScoreTable:
    """The controversy score of every edited page."""

    def __init__(self, spark: SparkSession, root: str):
        schema = """wiki string, page bigint, controversy_score bigint, old_score bigint,
            delivery string"""
        self.table = KeyedTable(spark, f"{root}/page_controversy", schema, PAGE_KEYS)

    def catch_up(self, records: DataFrame) -> None:
        """Recompute scores only for pages affected by new dumps, using their full history."""
        latest_dump_date = str(get_latest_dump_date(records) or "")
        if latest_dump_date <= _get_merge_watermark(self.table):
            return
        history = records.select(
            *PAGE_KEYS, "revision", "pos", "contributor", "ip", "sha1"
        )
        if self.table.labels():
            pages, history = get_affected_pages(
                _filter_unmerged(self.table, records), history
            )
            old_scores = self.table.lookup(pages).selectExpr(
                *PAGE_KEYS, "controversy_score AS old_score"
            )
            pages = pages.join(old_scores, list(PAGE_KEYS), "left")
        else:
            pages = records.select(*PAGE_KEYS).distinct()
        scores = with_scores(pages, contested_pages(history.distinct()))
        self.table.upsert(
            scores.withColumn("delivery", F.lit(latest_dump_date)), latest_dump_date
        )

    def read(self) -> DataFrame:
        """Return each page's score before and after the latest merge, with a ``rescored`` flag."""
        is_rescored = F.col("delivery") == _get_merge_watermark(self.table)
        old_score_expr = "if(rescored, old_score, controversy_score) AS old_score"
        scores = self.table.read().withColumn("rescored", is_rescored)
        return scores.selectExpr(
            *PAGE_KEYS, old_score_expr, "controversy_score", "rescored"
        )


class TagHistoryTable:
    """Every geotag seen in a dump, with first-seen and last-changed dates and a soft-delete flag."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"wiki string, {TAG_SCHEMA}, first_seen date, last_changed date, deleted boolean"
        self._store = Store(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/geo_tag_history", schema, ["wiki", "gt_id"]
        )

    def merge(self, geotag_sql: DataFrame) -> None:
        """Merge, in date order, each valid dump that is newer than its wiki's watermark."""
        dumps = check_geotags(self._store, geotag_sql)
        watermarks = dict(label.rsplit("/", 1) for label in sorted(self.table.labels()))
        pending = [
            (w, date) for w, date in dumps.accepted if str(date) > watermarks.get(w, "")
        ]
        for date in sorted({date for _, date in pending}):
            self._apply(
                select_valid_tags(dumps.rows),
                date,
                [w for w, d in pending if d == date],
            )

    def _apply(self, tags: DataFrame, date: dt.date, wikis: list[str]) -> None:
        date_literal = f"DATE '{date}'"
        wiki_filter = F.col("wiki").isin(wikis)
        tag_struct = f"struct({', '.join(TAG_FIELDS)})"
        new_tags = tags.filter(wiki_filter).filter(f"dump_date = {date_literal}")
        old_tags = self.table.read().filter(wiki_filter)
        changes = (
            new_tags.selectExpr("wiki", "gt_id", f"{tag_struct} AS new")
            .join(
                old_tags.selectExpr(
                    "wiki", "gt_id", f"{tag_struct} AS old", "first_seen", "deleted"
                ),
                ["wiki", "gt_id"],
                "full",
            )
            .filter("NOT (new <=> CASE WHEN NOT deleted THEN old END)")
            .selectExpr(
                "wiki",
                "inline(array(coalesce(new, old)))",
                f"coalesce(first_seen, {date_literal}) AS first_seen",
                f"{date_literal} AS last_changed",
                "new IS NULL AS deleted",
            )
        )
        self.table.upsert(changes, *[f"{wiki}/{date}" for wiki in wikis])
