"""Queries that build a stored table incrementally and return its final state.

Streaming queries backfill an input table through their job, restarting it between input batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.jobs.merges import (
    ArticleEditTables,
    ScoreTable,
    TagHistoryTable,
    get_latest_dump_date,
)
from editatlas.plans.dataset import open_dataset
from editatlas.runtime import run_concurrently, materialize, resolve_output_folder
from editatlas.streaming.geotags import ArticlePlacementStream
from editatlas.streaming.pages import DumpIngestStream
from editatlas.streaming.revisions import (
    ControversyStream,
    EditBurstStream,
    MonthlyCountryEditsStream,
    PageStatsStream,
)


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of XML pages, keeping the latest version of each geolocated revision."""
    dataset = open_dataset(spark, data_dir)
    job = DumpIngestStream(
        spark, resolve_output_folder(spark, out_dir, "stream"), dataset.ip_map
    )
    return job.backfill(dataset.table("history_xml")).drop("seq", "pos")


def stream_page_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each page's first edit, last edit and revision count."""
    job = PageStatsStream(spark, resolve_output_folder(spark, out_dir, "stream"))
    return job.backfill(open_dataset(spark, data_dir).records())


def stream_country_edits_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly anonymous edit counts by article country and editor country."""
    dataset = open_dataset(spark, data_dir).prepare("ip_map", "article_country")
    output_root = resolve_output_folder(spark, out_dir, "stream")
    job = MonthlyCountryEditsStream(
        spark, output_root, dataset.article_country, dataset.ip_map
    )
    return job.backfill(dataset.records())


def stream_page_controversy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update controversy scores, handling out-of-order revisions."""
    job = ControversyStream(spark, resolve_output_folder(spark, out_dir, "stream"))
    return job.backfill(open_dataset(spark, data_dir).records())


def stream_article_placement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each article's primary geotag and countries from a stream of geotags."""
    dataset = open_dataset(spark, data_dir)
    articles, country_index = run_concurrently(
        spark, lambda: materialize(dataset.articles()), lambda: dataset.country_index
    )
    output_root = resolve_output_folder(spark, out_dir, "stream")
    return ArticlePlacementStream(spark, output_root, articles, country_index).backfill(
        dataset.table("geo_tags")
    )


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of multi-editor edit bursts, a real-time indicator of edit wars."""
    job = EditBurstStream(spark, resolve_output_folder(spark, out_dir, "stream"))
    return job.backfill(open_dataset(spark, data_dir).records())


def merge_article_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-article edit counts, merge in the latest dump and report the changes."""
    dataset = open_dataset(spark, data_dir)
    tables = ArticleEditTables(spark, resolve_output_folder(spark, out_dir, "merge"))
    tables.catch_up(_exclude_latest_dump(dataset.records()), dataset.ip_map)
    tables.catch_up(dataset.records(), dataset.ip_map)
    return tables.read()


def rescore_changed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write controversy scores, then rescore only the pages affected by the latest dump."""
    records = open_dataset(spark, data_dir).records()
    score_table = ScoreTable(spark, resolve_output_folder(spark, out_dir, "merge"))
    score_table.catch_up(_exclude_latest_dump(records))
    score_table.catch_up(records)
    return score_table.read()


def merge_geo_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge geotag snapshots into a table tracking when each tag was added, updated or deleted."""
    tag_history = TagHistoryTable(spark, resolve_output_folder(spark, out_dir, "merge"))
    tag_history.merge(open_dataset(spark, data_dir).table("geotag_sql"))
    return tag_history.table.read().select(
        "wiki",
        "gt_id",
        "gt_page_id",
        "gt_lat",
        "gt_lon",
        "first_seen",
        "last_changed",
        "deleted",
    )


def _exclude_latest_dump(records: DataFrame) -> DataFrame:
    return records.filter(F.col("dump_date") < F.lit(get_latest_dump_date(records)))
