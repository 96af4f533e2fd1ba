"""Reports on country and province coverage by edition and contributor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ANONYMOUS
from editatlas.functions.text import concat_sorted_distinct
from editatlas.operators import PAGE_KEYS
from editatlas.operators.edits import filter_article_revisions
from editatlas.operators.joins import skew_aware_join, build_edition_pairs
from editatlas.runtime import materialize


def count_articles_per_edition(article_region: DataFrame) -> DataFrame:
    """Count articles per wiki and ``gid``. Output size is bounded by editions times regions."""
    return article_region.groupBy("wiki", "gid").agg(F.expr("count(*) AS num_articles"))


def country_coverage(
    countries: DataFrame, article_country: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Count each country's articles, wikis, revisions, accounts and articles per million people."""
    article_stats = (
        count_articles_per_edition(article_country)
        .groupBy("gid")
        .agg(
            F.expr("sum(num_articles) AS num_articles"), F.expr("count(*) AS num_wikis")
        )
    )
    edit_stats = (
        filter_article_revisions(revisions)
        .groupBy(*PAGE_KEYS, "contributor")
        .count()
        .join(article_country, list(PAGE_KEYS))
        .groupBy("gid", "wiki", "contributor")
        .agg(F.expr("sum(count) AS edits"))
        .groupBy("gid")
        .agg(
            F.expr("sum(edits) AS num_revisions"),
            F.expr("count(contributor) AS num_contributors"),
        )
    )
    count_cols = [*article_stats.columns[1:], *edit_stats.columns[1:]]
    return (
        countries.join(article_stats, "gid", "left")
        .join(edit_stats, "gid", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "gid",
            "name",
            *count_cols,
            "CASE WHEN pop_est > 0 THEN num_articles * 1e6 / pop_est END AS articles_per_million",
        )
    )


def province_dominant_edition(
    provinces: DataFrame, article_province: DataFrame
) -> DataFrame:
    """Return the wiki with the most articles about each province, or null if there are none."""
    top_wikis = (
        count_articles_per_edition(article_province)
        .groupBy("gid")
        .agg(
            F.expr("sum(num_articles) AS num_articles"),
            F.expr("count(*) AS num_wikis"),
            F.expr("min_by(wiki, struct(-num_articles, wiki)) AS top_wiki"),
            F.expr("max(num_articles) / sum(num_articles) AS top_share"),
        )
    )
    province_names = provinces.select("gid", "name", "country_name")
    return province_names.join(top_wikis, "gid", "left").fillna(
        0, ["num_articles", "num_wikis"]
    )


def edition_country_focus(article_country: DataFrame) -> DataFrame:
    """Divide each country's share of a wiki's articles by its share across all wikis.

    A ``focus`` above 1 means the country is overrepresented in that wiki.
    """
    counts = materialize(count_articles_per_edition(article_country))
    total = F.sum("num_articles")
    return counts.withColumns(
        {
            "share": F.col("num_articles") / total.over(Window.partitionBy("wiki")),
            "overall_share": total.over(Window.partitionBy("gid"))
            / counts.select(total).scalar(),
        }
    ).selectExpr("*", "share / overall_share AS focus")


def edition_similarity(article_province: DataFrame) -> DataFrame:
    """Compute pairwise Jaccard and cosine similarity of wikis' article counts per province."""
    vectors = (
        count_articles_per_edition(article_province)
        .groupBy("wiki")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(gid, double(num_articles)))) AS counts"
            ),
            F.expr("sqrt(sum(pow(num_articles, 2))) AS norm"),
        )
    )
    products_expr = "array_compact(map_values(map_zip_with(a.counts, b.counts, (gid, m, n) -> m * n)))"
    return (
        build_edition_pairs(vectors)
        .selectExpr("*", f"{products_expr} AS products")
        .selectExpr(
            "wiki_a",
            "wiki_b",
            "bigint(size(products)) AS shared_provinces",
            "size(products) / (size(a.counts) + size(b.counts) - size(products)) AS jaccard",
            "aggregate(products, 0D, (total, p) -> total + p) / (a.norm * b.norm) AS cosine",
        )
    )


def contributor_country_focus(
    reg_edits: DataFrame, article_country: DataFrame
) -> DataFrame:
    """Return the number of countries each account writes about and its top country's edit share."""
    # An article in two countries counts for both, but only once in the account's totals.
    is_first = F.col("gid") == F.min("gid").over(Window.partitionBy(*PAGE_KEYS))
    return (
        skew_aware_join(
            reg_edits, article_country.withColumn("is_first", is_first), PAGE_KEYS
        )
        .groupBy("wiki", "contributor", "gid")
        .agg(
            F.expr("sum(num_revisions) AS edits"),
            F.expr("sum(if(is_first, num_revisions, 0)) AS own_edits"),
            F.expr("count_if(is_first) AS own_articles"),
        )
        .groupBy("wiki", "contributor")
        .agg(
            F.expr("sum(own_edits) AS num_revisions"),
            F.expr("sum(own_articles) AS num_articles"),
            F.expr("count(*) AS num_countries"),
            F.expr("min_by(gid, struct(-edits, gid)) AS top_gid"),
            F.expr("max(edits) / sum(own_edits) AS top_share"),
        )
    )


def contributor_concentration(
    reg_edits: DataFrame, article_country: DataFrame
) -> DataFrame:
    """Measure how concentrated the revisions about each country are among accounts.

    Accounts are grouped by revision count. S revisions yield at most about sqrt(2S) distinct
    counts, which avoids sorting all of a country's accounts in a single task.
    """
    country_window = Window.partitionBy("gid")
    preceding_window = country_window.orderBy(F.desc("edits")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = (
        reg_edits.join(article_country, list(PAGE_KEYS))
        .groupBy("gid", "wiki", "contributor")
        .agg(F.expr("sum(num_revisions) AS edits"))
        .groupBy("gid", "edits")
        .agg(F.expr("count(*) AS accounts"), F.expr("sum(edits) AS volume"))
        .withColumns(
            {
                "all_accounts": F.sum("accounts").over(country_window),
                "all_volume": F.sum("volume").over(country_window),
                "accounts_above": F.sum("accounts").over(preceding_window),
                "volume_above": F.sum("volume").over(preceding_window),
            }
        )
        .fillna(0, ["accounts_above", "volume_above"])
    )
    accounts_to_half_expr = (
        "(greatest(all_volume - 2 * volume_above, 0) + 2 * edits - 1) DIV (2 * edits)"
    )
    gini_term_expr = (
        "CAST(volume AS decimal(18)) * (all_accounts - accounts - 2 * accounts_above)"
    )
    return histogram.groupBy("gid").agg(
        F.expr("sum(accounts) AS num_contributors"),
        F.expr("sum(volume) AS num_revisions"),
        F.expr("max(edits) / sum(volume) AS top_share"),
        F.expr(
            f"sum(least(accounts, {accounts_to_half_expr})) AS contributors_for_half"
        ),
        F.expr(
            f"double(sum({gini_term_expr})) / (double(sum(accounts)) * sum(volume)) AS gini"
        ),
    )


def article_profile(
    revisions: DataFrame,
    listed_pages: DataFrame,
    primary_tags: DataFrame,
    article_country: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Return one row per article with its title, edit statistics, location and controversy."""
    join_keys = list(PAGE_KEYS)
    titles = listed_pages.selectExpr(
        *PAGE_KEYS, "title", "redirect IS NOT NULL AS is_redirect"
    )
    countries = article_country.groupBy(*PAGE_KEYS).agg(
        concat_sorted_distinct("gid").alias("country_gids")
    )
    return (
        filter_article_revisions(revisions)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("min(ts) AS created_at"),
            F.expr("max(ts) AS last_edited_at"),
            F.expr("count(*) AS num_revisions"),
            F.expr(f"count_if({IS_ANONYMOUS}) AS num_anon_revisions"),
            F.expr("count(DISTINCT contributor) AS num_contributors"),
            F.expr("count(DISTINCT iso2) AS num_editor_countries"),
        )
        .join(titles.distinct(), join_keys, "left")
        .join(primary_tags.select(*PAGE_KEYS, "lat", "lon"), join_keys, "left")
        .join(countries, join_keys, "left")
        .join(scores.select(*PAGE_KEYS, "controversy_score"), join_keys, "left")
        .fillna({"country_gids": "", "controversy_score": 0})
    )
