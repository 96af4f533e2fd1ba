"""DataFrame unions and per-edition statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ARTICLE
from editatlas.functions.text import is_language_edition
from editatlas.operators.controversy import CONTROVERSIAL_SCORE


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(
    dfs_by_name: Mapping[str, DataFrame], tag_column: str = "wiki"
) -> DataFrame:
    """Apply ``union_all``, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*")
        for name, df in dfs_by_name.items()
    )


def list_wikis(sources: Mapping[str, DataFrame]) -> DataFrame:
    """List language editions found in any source, numbered by name, with ``in_<source>`` flags."""
    wiki_names = {
        source: df.selectExpr("wiki AS name") for source, df in sources.items()
    }
    source_flags = [
        F.bool_or(F.col("source") == source).alias(f"in_{source}") for source in sources
    ]
    by_edition = (
        tagged_union(wiki_names, "source")
        .filter(is_language_edition("name"))
        .groupBy("name")
    )
    # An unpartitioned window is safe here because there is only one row per edition.
    sort_order = F.row_number().over(Window.orderBy("name")).alias("sort_order")
    return by_edition.agg(*source_flags).select(
        "name", sort_order, *[f"in_{source}" for source in sources]
    )


def count_wiki_pages(page_stats: DataFrame) -> DataFrame:
    """Count the distinct pages and articles with revisions per wiki."""
    return page_stats.groupBy("wiki").agg(
        F.expr("count(DISTINCT page) AS num_pages"),
        F.expr(f"count_if({IS_ARTICLE}) AS num_articles"),
    )


def count_geotagged_articles(primary_tags: DataFrame) -> DataFrame:
    """Count articles with a primary geotag per wiki, including tags outside any country."""
    return primary_tags.groupBy("wiki").agg(F.expr("count(*) AS num_gt_articles"))


def count_controversial_articles(
    scores: DataFrame, threshold: int = CONTROVERSIAL_SCORE
) -> DataFrame:
    """Count distinct articles per wiki with a controversy score of at least ``threshold``."""
    return (
        scores.filter(f"{IS_ARTICLE} AND controversy_score >= {threshold}")
        .groupBy("wiki")
        .agg(F.expr("count(DISTINCT page) AS num_controv_articles"))
    )


def wiki_stats(
    page_stats: DataFrame,
    primary_tags: DataFrame,
    scores: DataFrame,
    threshold: int = CONTROVERSIAL_SCORE,
) -> DataFrame:
    """Compute page and article counts and geotagged and controversial article shares per wiki.

    Only wikis with revisions are included. If a wiki has no geotagged or no controversial
    articles, the corresponding count and share are null.
    """
    return (
        count_wiki_pages(page_stats)
        .join(count_geotagged_articles(primary_tags), "wiki", "left")
        .join(count_controversial_articles(scores, threshold), "wiki", "left")
        .selectExpr(
            "wiki",
            "num_pages",
            "num_articles",
            "num_gt_articles",
            "try_divide(num_gt_articles, num_articles) AS share_gt_articles",
            "num_controv_articles",
            "try_divide(num_controv_articles, num_articles) AS share_controv_articles",
        )
    )
