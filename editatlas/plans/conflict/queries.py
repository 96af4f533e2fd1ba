"""Queries on reverts and controversy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.functions import revisions
from editatlas.operators import PAGE_KEYS, camps, controversy, edits, reverts
from editatlas.plans.dataset import open_dataset
from editatlas.reports import conflicts


def editor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's editor identity for scoring: an account, an IP address or unknown."""
    history = open_dataset(spark, data_dir).revisions("contributor", "ip")
    return history.select(*PAGE_KEYS, "revision", revisions.editor_identity())


def parent_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision with the content hash of its parent revision."""
    history = open_dataset(spark, data_dir).revisions("pos", "sha1")
    return reverts.with_parent_hash(history).select(*PAGE_KEYS, "revision", "prev_sha1")


def editor_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions per page and editor (account, IP address or unknown)."""
    return open_dataset(spark, data_dir).edit_counts()


def revert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reverts used for controversy scoring, with the reverting and reverted editors."""
    return open_dataset(spark, data_dir).revert_events()


def revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's directed, weighted revert graph, with both editors' edit counts."""
    history = open_dataset(spark, data_dir).stored_history
    edit_counts = reverts.count_editor_edits(history)
    return reverts.aggregate_revert_pairs(reverts.revert_events(history), edit_counts)


def mutual_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of editors who reverted each other on the same page."""
    return open_dataset(spark, data_dir).mutual_reverts()


def pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each mutual pair's reverts by the edit count of its less active editor."""
    return open_dataset(spark, data_dir).pair_weights()


def mutual_editor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual revert pairs and their editors per contested page."""
    return open_dataset(spark, data_dir).contested_pages().drop("controversy_score")


def drop_top_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs used for scoring, excluding each page's pair with the most reverts."""
    return (
        mutual_revert_pairs(spark, data_dir)
        .filter("NOT dropped")
        .drop("num_editors", "dropped")
    )


def mutual_revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score into weighted editor pairs, flagging the excluded pair."""
    return controversy.explain_pairs(open_dataset(spark, data_dir).pair_weights())


def page_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controversy score of every page, regardless of history length."""
    return open_dataset(spark, data_dir).page_controversy()


def top_controversial_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most controversial articles per edition."""
    dataset = open_dataset(spark, data_dir)
    return conflicts.top_controversial_articles(
        dataset.page_controversy(),
        dataset.table("wiki_pages"),
        edits.count_page_revisions(dataset.revisions()),
    )


def controversy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries with the most contested articles per edition."""
    dataset = open_dataset(spark, data_dir).prepare("article_country", "scores")
    wiki_pages = dataset.table("wiki_pages")
    return conflicts.controversy_by_country(
        dataset.article_country, dataset.scores, wiki_pages
    )


def hexbin_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contested articles from all editions on both hexagon grids."""
    dataset = open_dataset(spark, data_dir).prepare("article_hexagon", "scores")
    return conflicts.hexbin_controversy(dataset.article_hexagon, dataset.scores)


def controversy_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's cumulative controversy score by year."""
    return controversy.scores_by_year(open_dataset(spark, data_dir).history("ts"))


def content_restorations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that restore an earlier version, with the amount undone and time elapsed."""
    history = open_dataset(spark, data_dir).revisions("pos", "ts", "sha1")
    return reverts.find_content_restorations(history)


def restoration_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute controversy scores from content restorations for pages with a mutual revert pair."""
    history = open_dataset(spark, data_dir).stored_history
    mutual_pairs = controversy.mutual_reverts(reverts.restoration_events(history))
    weighted_pairs = controversy.pair_weights(
        mutual_pairs, reverts.count_editor_edits(history)
    )
    return controversy.score_pairs(weighted_pairs)


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors into connected components of each edition's mutual revert graph."""
    return conflicts.conflict_groups(open_dataset(spark, data_dir).mutual_reverts())


def revert_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the editors in each edition's revert graph."""
    return conflicts.revert_rank(open_dataset(spark, data_dir).revert_events())


def conflict_camps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each contested page's mutually reverting editors into two opposing groups."""
    return camps.conflict_camps(open_dataset(spark, data_dir).mutual_reverts())
