"""Geospatial queries on article locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.operators import geotags
from editatlas.plans.dataset import open_dataset, output_store
from editatlas.reports import places
from editatlas.runtime import run_concurrently
from editatlas.storage import layout


def article_geotags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Earth geotags of articles, partitioned by wiki and sorted by page and id."""
    dataset = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    tags = geotags.article_geotags(dataset.table("geo_tags"), dataset.articles())
    return store.replace(layout.ARTICLE_GEOTAGS, tags)


def few_tag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Earth geotags of articles with at most four such tags."""
    dataset = open_dataset(spark, data_dir)
    return geotags.filter_pages_by_tag_count(
        geotags.article_geotags(dataset.table("geo_tags"), dataset.articles())
    )


def article_geotag_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's primary geotag, excluding list articles (more than four tags)."""
    return open_dataset(spark, data_dir).primary_tags(*geotags.TAG_ATTRIBUTES)


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the Earth geotags of all pages to exactly the countries that strictly contain them."""
    dataset = open_dataset(spark, data_dir)
    tags = geotags.select_earth_tags(dataset.table("geo_tags"), ["lat", "lon"])
    return dataset.country_index.containing(tags).select("wiki", "id", "gid")


def article_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to the countries that strictly contain its primary geotag."""
    return open_dataset(spark, data_dir).placed_in("countries")


def article_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to the provinces that strictly contain its primary geotag."""
    return open_dataset(spark, data_dir).placed_in("provinces")


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and their revisions per cell of both hexagon grids."""
    dataset = open_dataset(spark, data_dir)
    return places.hexbin_density(
        dataset.article_hexagon, dataset.revisions("ns", "contributor")
    )


def hexbin_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous regions of hexagons covered by each edition."""
    dataset = open_dataset(spark, data_dir)
    article_hexagons, neighbours = run_concurrently(
        spark,
        lambda: dataset.article_hexagon,
        lambda: places.hexagon_neighbours(dataset.layer("hexbins")),
    )
    return places.hexbin_regions(article_hexagons, neighbours)


def nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest country for articles located at sea, in a lake or exactly on a border."""
    dataset = open_dataset(spark, data_dir)
    article_countries = dataset.placed_in("countries")
    return places.nearest_country(
        dataset.article_points, article_countries, dataset.layer("countries")
    )


def nearby_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the other articles and editions within one kilometre of each geotagged article."""
    return places.nearby_articles(open_dataset(spark, data_dir).article_points)


def cross_wiki_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles from all editions into places by linking those at most 100 metres apart."""
    return places.cross_wiki_places(open_dataset(spark, data_dir).article_points)


def place_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which editions cover shared places first and the time lag of the others."""
    dataset = open_dataset(spark, data_dir)
    return places.place_diffusion(
        places.cross_wiki_places(dataset.article_points), dataset.page_stats()
    )


def geotag_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct lat/lon swaps and sign errors that put geotags outside their declared country."""
    dataset = open_dataset(spark, data_dir).prepare("article_points", "country_index")
    return places.geotag_repairs(
        dataset.article_points, dataset.country_index, dataset.countries()
    )


def geotag_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary geotags whose declared country does not match their coordinates."""
    dataset = open_dataset(spark, data_dir)
    article_countries = dataset.placed_in("countries")
    return places.geotag_country_mismatch(
        dataset.article_points, article_countries, dataset.countries()
    )


def geotag_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles matched to a country and articles dropped at each stage, per edition."""
    dataset = open_dataset(spark, data_dir)
    tags = geotags.select_earth_tags(dataset.table("geo_tags"), ["lat", "lon"])
    return places.geotag_funnel(dataset.articles(), tags, dataset.country_index)
