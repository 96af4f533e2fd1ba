"""Streaming job that maps articles to countries using their geotags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.operators import PAGE_KEYS
from editatlas.operators.containment import ShapeIndex
from editatlas.operators.geotags import MAX_TAGS, select_earth_tags, select_top_tags
from editatlas.storage.changes import KeyedTable
from editatlas.streaming.base import TableStream


class ArticlePlacementStream(TableStream):
    """Maintains each article's primary geotag and the countries that contain it.

    The state for each page is its tag count and top-ranked tag. A new top-ranked tag updates the
    page's location, and exceeding ``MAX_TAGS`` removes the page permanently.
    """

    input_table = "geo_tags"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, articles: DataFrame, countries: ShapeIndex
    ):
        schema_ddl = """wiki string, page bigint, gid bigint, id bigint, lat decimal(11,8),
            lon decimal(11,8)"""
        super().__init__(
            spark,
            root,
            KeyedTable(spark, f"{root}/article_country", schema_ddl, PAGE_KEYS),
        )
        self._articles = articles
        self._countries = countries

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_top_tags(select_earth_tags(stream_df, ["lat", "lon"]))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        touched_pages = batch_df.join(self._articles, list(PAGE_KEYS), "left_semi")
        primary_tags = touched_pages.filter(f"num_tags <= {MAX_TAGS}").select(
            *PAGE_KEYS, "tag.*"
        )
        self.table.replace(
            touched_pages, self._countries.containing(primary_tags), label
        )
