"""Aggregations over geolocated revisions: ``(wiki, ns, page, revision, contributor, iso2, ts)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ANONYMOUS, IS_ARTICLE, IS_REGISTERED
from editatlas.operators import PAGE_KEYS

_NUM_REVISIONS = "count(*) AS num_revisions"


def filter_article_revisions(revisions: DataFrame) -> DataFrame:
    """Filter revisions to the article namespace and drop ``ns``."""
    return revisions.filter(IS_ARTICLE).drop("ns")


def article_anon_revisions(revisions: DataFrame) -> DataFrame:
    """Filter to anonymous article revisions and drop ``contributor``."""
    return filter_article_revisions(revisions).filter(IS_ANONYMOUS).drop("contributor")


def articles(revisions: DataFrame) -> DataFrame:
    """Return distinct pages with an article-namespace revision. Also accepts page statistics."""
    return revisions.filter(IS_ARTICLE).select(*PAGE_KEYS).distinct()


def page_stats(revisions: DataFrame) -> DataFrame:
    """Compute the earliest timestamp and revision count per page and namespace."""
    return revisions.groupBy("wiki", "ns", "page").agg(
        F.expr("min(ts) AS created_at"), F.expr(_NUM_REVISIONS)
    )


def count_page_revisions(revisions: DataFrame) -> DataFrame:
    """Count revisions per page across all namespaces."""
    return revisions.groupBy(*PAGE_KEYS).agg(F.expr(_NUM_REVISIONS))


def article_reg_edits(revisions: DataFrame) -> DataFrame:
    """Count revisions per article and registered contributor."""
    registered = filter_article_revisions(revisions).filter(IS_REGISTERED)
    return registered.groupBy(*PAGE_KEYS, "contributor").agg(F.expr(_NUM_REVISIONS))


def article_anon_edits(revisions: DataFrame) -> DataFrame:
    """Count anonymous revisions per article and editor country. Null countries form one group."""
    return (
        article_anon_revisions(revisions)
        .groupBy(*PAGE_KEYS, "iso2")
        .agg(F.expr(_NUM_REVISIONS))
    )


def country_anon_edits(anon_edits: DataFrame, article_country: DataFrame) -> DataFrame:
    """Aggregate anonymous edits by wiki, article country and editor country.

    The input is pre-aggregated to at most one row per article and editor country, so long histories
    do not skew the join and ``count(*)`` gives the number of distinct articles.
    """
    return (
        anon_edits.join(article_country, list(PAGE_KEYS))
        .groupBy("wiki", F.expr("gid AS country_gid"), F.expr("iso2 AS editor_iso2"))
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr("sum(num_revisions) AS num_revisions"),
        )
    )
