"""Yearly growth reports for editions, pages, countries and contributor cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ANONYMOUS, IS_ARTICLE, IS_REGISTERED
from editatlas.operators import PAGE_KEYS
from editatlas.operators.years import get_creation_years, last_year, fill_yearly_series
from editatlas.runtime import materialize


def edition_growth(page_stats: DataFrame, primary_tags: DataFrame) -> DataFrame:
    """Count new and cumulative pages, articles and geotagged articles per wiki and year."""
    new_counts = materialize(
        page_stats.groupBy(*PAGE_KEYS)
        .agg(
            F.expr("year(min(created_at)) AS year"),
            F.expr(f"bool_or({IS_ARTICLE}) AS is_article"),
        )
        .join(primary_tags.select(*PAGE_KEYS, "id"), list(PAGE_KEYS), "left")
        .groupBy("wiki", "year")
        .agg(
            F.expr("count(*) AS new_pages"),
            F.expr("count_if(is_article) AS new_articles"),
            F.expr("count(id) AS new_geotagged"),
        )
    )
    total_cols = {
        f"new_{kind}": f"total_{kind}" for kind in ("pages", "articles", "geotagged")
    }
    series = fill_yearly_series(new_counts, ["wiki"], total_cols, last_year(new_counts))
    return series.select(
        "wiki", "year", *[name for pair in total_cols.items() for name in pair]
    )


def annual_page_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions and accounts per page and year since creation, including inactive years."""
    activity = materialize(
        revisions.groupBy(*PAGE_KEYS, F.expr("year(ts) AS year")).agg(
            F.expr("count(*) AS num_revisions"),
            F.expr(f"count_if({IS_ANONYMOUS}) AS num_anon_revisions"),
            F.expr("count(DISTINCT contributor) AS num_contributors"),
        )
    )
    creation_years = activity.groupBy(*PAGE_KEYS).agg(F.expr("min(year) AS year"))
    return fill_yearly_series(
        activity,
        PAGE_KEYS,
        {"num_revisions": "total_revisions"},
        last_year(creation_years),
    )


def country_growth(page_stats: DataFrame, article_country: DataFrame) -> DataFrame:
    """Return article counts, wiki counts and global article share per country and year."""
    creation_years = materialize(get_creation_years(page_stats))
    new_counts = (
        creation_years.join(article_country, list(PAGE_KEYS))
        .groupBy("gid", "wiki", "year")
        .count()
        .withColumn("first_year", F.min("year").over(Window.partitionBy("gid", "wiki")))
        .groupBy("gid", "year")
        .agg(
            F.expr("sum(count) AS new_articles"),
            F.expr("count_if(year = first_year) AS new_wikis"),
        )
    )
    total_cols = {"new_articles": "total_articles", "new_wikis": "num_wikis"}
    global_total = F.sum("total_articles").over(Window.partitionBy("year"))
    return (
        fill_yearly_series(new_counts, ["gid"], total_cols, last_year(creation_years))
        .select("gid", "year", "new_articles", *total_cols.values())
        .withColumn("share_of_world", F.col("total_articles") / global_total)
    )


def contributor_retention(revisions: DataFrame) -> DataFrame:
    """Compute yearly account retention, with cohorts defined by the year of first article edit."""
    account_window = Window.partitionBy("wiki", "contributor")
    cohort_window = Window.partitionBy("wiki", "cohort_year")
    return (
        revisions.filter(f"{IS_ARTICLE} AND {IS_REGISTERED}")
        .selectExpr("wiki", "contributor", "year(ts) AS year")
        .distinct()
        .withColumn("cohort_year", F.min("year").over(account_window))
        .groupBy("wiki", "cohort_year", "year")
        .agg(F.expr("count(*) AS num_active"))
        .withColumn("cohort_size", F.max("num_active").over(cohort_window))
        .selectExpr(
            "* EXCEPT (num_active)",
            "num_active",
            "num_active / cohort_size AS retention",
        )
    )


def edition_completeness(editions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare loaded page and revision counts with published counts, including unlisted wikis."""
    loaded_counts = revisions.groupBy("wiki").agg(
        F.expr("count(DISTINCT page) AS num_pages"), F.expr("count(*) AS num_revisions")
    )
    return (
        editions.selectExpr(
            "wiki", "code", "total_pages AS listed_pages", "edits AS listed_edits"
        )
        .join(loaded_counts, "wiki", "full")
        .fillna(0, ["num_pages", "num_revisions"])
        .selectExpr("*", "try_divide(num_revisions, listed_edits) AS share_loaded")
    )
