"""Filter geotags and select the primary tag for each article."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS
from editatlas.operators.containment import ShapeIndex
from editatlas.operators.joins import skew_aware_join

EARTH = "earth"
# Pages with more earth tags than this are treated as lists of places, not single-place articles.
MAX_TAGS = 4

TAG_ATTRIBUTES = ("lat", "lon", "dim", "type", "name", "country", "region")


def select_earth_tags(
    geo_tags: DataFrame, attributes: Sequence[str] = TAG_ATTRIBUTES
) -> DataFrame:
    """Select distinct tags whose globe is exactly ``earth`` and shorten their column names."""
    return (
        geo_tags.filter(f"gt_globe = '{EARTH}'")
        .selectExpr(
            "wiki",
            "gt_id AS id",
            "gt_page_id AS page",
            "gt_primary AS is_primary",
            *[f"gt_{name} AS {name}" for name in attributes],
        )
        .distinct()
    )


def article_geotags(geo_tags: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the earth tags for ``articles``, including tags without coordinates."""
    tags = select_earth_tags(geo_tags)
    return skew_aware_join(tags, articles, PAGE_KEYS, "left_semi").select(*tags.columns)


def filter_pages_by_tag_count(tags: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """Return all tags for pages with at most ``max_tags`` tags."""
    eligible_pages = tags.groupBy(*PAGE_KEYS).count().filter(f"count <= {max_tags}")
    return skew_aware_join(tags, eligible_pages, PAGE_KEYS, "left_semi").select(
        *tags.columns
    )


def select_top_tags(tags: DataFrame) -> DataFrame:
    """Return ``num_tags`` and the top ``tag`` struct per page: primary first, then lowest id."""
    tag_fields = ", ".join(name for name in tags.columns if name not in PAGE_KEYS)
    return tags.groupBy(*PAGE_KEYS).agg(
        F.expr("count(*) AS num_tags"),
        F.expr(f"min_by(struct({tag_fields}), struct(NOT is_primary, id)) AS tag"),
    )


def primary_tags(tags: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """Return the top-ranked tag for each page with at most ``max_tags`` tags."""
    top_tags = select_top_tags(tags).filter(f"num_tags <= {max_tags}")
    return top_tags.select(
        [name if name in PAGE_KEYS else f"tag.{name}" for name in tags.columns]
    )


def place_articles(primary: DataFrame, shapes: ShapeIndex) -> DataFrame:
    """Map each article to the id of every feature that strictly contains its primary tag."""
    return shapes.containing(primary.select(*PAGE_KEYS, "lat", "lon")).drop(
        "lat", "lon"
    )
