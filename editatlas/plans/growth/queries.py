"""Yearly time series queries on pages, editions, countries and contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.operators import years
from editatlas.plans.dataset import open_dataset
from editatlas.reports import growth
from editatlas.sources.editions import parse_editions


def year_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the years covered by the series, from the earliest to the latest page creation."""
    return years.year_spine(open_dataset(spark, data_dir).first_edits())


def page_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per page and year since its creation, flagging the creation year."""
    return years.page_years(open_dataset(spark, data_dir).first_edits())


def edition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edition's yearly growth in pages, articles and geotagged articles."""
    dataset = open_dataset(spark, data_dir)
    return growth.edition_growth(dataset.page_stats(), dataset.primary_tags())


def annual_page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's yearly activity since its creation, including years with no edits."""
    return growth.annual_page_activity(
        open_dataset(spark, data_dir).revisions("ts", "contributor")
    )


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly growth in coverage across all editions."""
    dataset = open_dataset(spark, data_dir)
    return growth.country_growth(dataset.page_stats(), dataset.placed_in("countries"))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of article contributors per edition and yearly cohort."""
    return growth.contributor_retention(open_dataset(spark, data_dir).records())


def edition_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edition's revision records with its published page and edit counts."""
    dataset = open_dataset(spark, data_dir)
    return growth.edition_completeness(
        parse_editions(dataset.table("editions")), dataset.revisions()
    )
