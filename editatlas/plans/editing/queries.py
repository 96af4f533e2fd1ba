"""Queries on revisions, editors and the countries of origin of anonymous edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.operators import edits, wikis
from editatlas.plans.dataset import open_dataset
from editatlas.reports import distances, origins
from editatlas.sources.boundaries import fix_country_codes


def geoip_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions with the editor's IP address replaced by its country code."""
    return open_dataset(spark, data_dir).located_revisions("ts")


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocated revisions of articles, including redirects."""
    return edits.filter_article_revisions(geoip_country(spark, data_dir))


def article_anon_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anonymous article revisions with the editor's country."""
    return edits.article_anon_revisions(geoip_country(spark, data_dir))


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's creation time and revision count."""
    return open_dataset(spark, data_dir).page_stats()


def article_reg_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions per article and registered contributor."""
    return open_dataset(spark, data_dir).reg_edits()


def article_anon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous revisions per article and editor country."""
    return open_dataset(spark, data_dir).anon_edits()


def country_anon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anonymous edits by edition, article country and editor country."""
    return open_dataset(spark, data_dir).country_anon_edits()


def wiki_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and articles with revisions per edition."""
    return wikis.count_wiki_pages(open_dataset(spark, data_dir).first_edits())


def wiki_geotagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles with a primary geotag per edition."""
    return wikis.count_geotagged_articles(open_dataset(spark, data_dir).primary_tags())


def wiki_controversial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each edition's articles with a controversy score of at least 1000."""
    return wikis.count_controversial_articles(
        open_dataset(spark, data_dir).page_controversy()
    )


def wiki_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page and article counts with geotagged and controversial shares, ordered by wiki."""
    dataset = open_dataset(spark, data_dir)
    stats = wikis.wiki_stats(
        dataset.first_edits(), dataset.primary_tags(), dataset.page_controversy()
    )
    return stats.orderBy("wiki")


def geoip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report GeoIP coverage of article revisions per edition and year, with reasons for misses."""
    dataset = open_dataset(spark, data_dir)
    return origins.geoip_coverage(dataset.records(), dataset.ip_map)


def undone_edits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute immediate revert rates of anonymous article edits per edition and editor country."""
    dataset = open_dataset(spark, data_dir)
    return origins.undone_edits_by_country(dataset.history("ns"), dataset.ip_map)


def local_edit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of anonymous edits about each country that originate there, per edition."""
    dataset = open_dataset(spark, data_dir)
    return origins.local_edit_share(dataset.country_anon_edits(), dataset.countries())


def country_edit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's anonymous edits about other countries with their edits about it."""
    dataset = open_dataset(spark, data_dir).prepare("ip_map", "article_country")
    return origins.country_edit_balance(
        dataset.anon_edits(), dataset.article_country, dataset.countries()
    )


def top_editor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five editor countries by anonymous edit count for each article country."""
    return origins.top_editor_countries(country_anon_edits(spark, data_dir))


def editor_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of anonymous editors' countries per edition and year."""
    return origins.editor_countries_by_year(geoip_country(spark, data_dir))


def editor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distances from anonymous editors to article locations per edition and year."""
    dataset = open_dataset(spark, data_dir)
    anon_revisions = edits.article_anon_revisions(dataset.located_revisions("ts"))
    countries = fix_country_codes(dataset.layer("countries"))
    return distances.editor_distance(
        anon_revisions, dataset.primary_tags("lat", "lon"), countries
    )
