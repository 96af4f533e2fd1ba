"""Queries that compare coverage across countries, provinces, editions and contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.plans.dataset import open_dataset, output_store
from editatlas.reports import coverage
from editatlas.storage import layout


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's total and per capita coverage across all editions."""
    dataset = open_dataset(spark, data_dir)
    revisions = dataset.revisions("ns", "contributor")
    return coverage.country_coverage(
        dataset.countries(), dataset.article_country, revisions
    )


def province_dominant_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edition with the most articles about each province."""
    dataset = open_dataset(spark, data_dir)
    return coverage.province_dominant_edition(
        dataset.table("provinces"), dataset.placed_in("provinces")
    )


def edition_country_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edition's coverage of each country with the baseline across all editions."""
    return coverage.edition_country_focus(
        open_dataset(spark, data_dir).placed_in("countries")
    )


def edition_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise similarity between editions based on province coverage."""
    return coverage.edition_similarity(
        open_dataset(spark, data_dir).placed_in("provinces")
    )


def contributor_country_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each registered contributor's edits are by country."""
    dataset = open_dataset(spark, data_dir)
    return coverage.contributor_country_focus(
        dataset.reg_edits(), dataset.placed_in("countries")
    )


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the edits about each country are among registered contributors."""
    dataset = open_dataset(spark, data_dir)
    return coverage.contributor_concentration(
        dataset.reg_edits(), dataset.article_country
    )


def article_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a wide research table with each article's age, editors, location and controversy."""
    dataset = open_dataset(spark, data_dir).prepare(
        "ip_map", "article_country", "scores"
    )
    profile = coverage.article_profile(
        dataset.located_revisions("ts"),
        dataset.table("wiki_pages"),
        dataset.article_points,
        dataset.article_country,
        dataset.scores,
    )
    store = output_store(spark, out_dir)
    return store.replace(layout.ARTICLE_PROFILE, profile)
