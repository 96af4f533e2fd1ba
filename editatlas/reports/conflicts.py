"""Reports on controversial articles and countries, and conflicts between editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ARTICLE
from editatlas.operators import PAGE_KEYS
from editatlas.operators.components import with_component
from editatlas.operators.controversy import CONTROVERSIAL_SCORE, with_scores
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.pagerank import pagerank
from editatlas.runtime import materialize


def top_controversial_articles(
    scores: DataFrame,
    listed_pages: DataFrame,
    revision_counts: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each wiki's top-scoring articles. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("wiki").orderBy(
        F.desc("controversy_score"), "page"
    )
    return (
        scores.filter(f"{IS_ARTICLE} AND controversy_score > 0")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {limit}")
        .join(revision_counts, list(PAGE_KEYS))
        .join(
            listed_pages.select(*PAGE_KEYS, "title").distinct(), list(PAGE_KEYS), "left"
        )
        .select("wiki", "rank", "page", "title", "controversy_score", "num_revisions")
    )


def controversy_by_country(
    article_country: DataFrame,
    scores: DataFrame,
    listed_pages: DataFrame,
    threshold: int = CONTROVERSIAL_SCORE,
) -> DataFrame:
    """Return the share of controversial articles and the top-scoring one per wiki and country."""
    titles = listed_pages.selectExpr(
        "wiki", "page AS top_page", "title AS top_title"
    ).distinct()
    controversial_count_expr = f"count_if(controversy_score >= {threshold})"
    country_stats = (
        with_scores(article_country, scores)
        .groupBy("wiki", "gid")
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr(f"{controversial_count_expr} AS num_controv_articles"),
            F.expr(f"{controversial_count_expr} / count(*) AS share_controv_articles"),
            F.expr("min_by(page, struct(-controversy_score, page)) AS top_page"),
            F.expr("max(controversy_score) AS top_score"),
        )
    )
    stats_with_titles = country_stats.join(titles, ["wiki", "top_page"], "left")
    return stats_with_titles.select(*country_stats.columns, "top_title")


def hexbin_controversy(
    article_hexagon: DataFrame, scores: DataFrame, threshold: int = CONTROVERSIAL_SCORE
) -> DataFrame:
    """Return article and wiki counts and the top article for hexagons with a contested article."""
    return (
        with_scores(article_hexagon, scores)
        .groupBy("layer", "gid")
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr("count_if(controversy_score > 0) AS num_contested"),
            F.expr(
                f"count_if(controversy_score >= {threshold}) AS num_controv_articles"
            ),
            F.expr(
                "count(DISTINCT if(controversy_score > 0, wiki, NULL)) AS contested_wikis"
            ),
            F.expr(
                "min_by(struct(wiki, page), struct(-controversy_score, wiki, page)) AS top"
            ),
            F.expr("max(controversy_score) AS top_score"),
        )
        .filter("num_contested > 0")
        .selectExpr("* EXCEPT (top)", "top.wiki AS top_wiki", "top.page AS top_page")
    )


def conflict_groups(mutual_reverts: DataFrame) -> DataFrame:
    """Group each wiki's editors into connected components by mutual reverts on any page."""
    known_editor_pairs = mutual_reverts.filter("editor_a != ''")
    edges = materialize(
        known_editor_pairs.selectExpr(
            "wiki", "editor_a AS a", "editor_b AS b"
        ).distinct()
    )
    editors = (
        edges.selectExpr("wiki", "explode(array(a, b)) AS editor")
        .groupBy("wiki", "editor")
        .agg(F.expr("count(*) AS num_opponents"))
    )
    members = with_component(editors, "editor", edges, ["wiki"])
    group_sizes = members.groupBy("wiki", "component").agg(
        F.expr("count(*) AS group_size")
    )
    return skew_aware_join(members, group_sizes, ["wiki", "component"]).selectExpr(
        "wiki", "editor", "component AS group_id", "group_size", "num_opponents"
    )


def revert_rank(revert_events: DataFrame) -> DataFrame:
    """Compute each editor's PageRank per wiki, with edges directed from reverted to reverter."""
    edges = materialize(
        revert_events.filter(
            "reverter != reverted AND reverter != '' AND reverted != ''"
        )
        .groupBy("wiki", F.expr("reverted AS source"), F.expr("reverter AS target"))
        .agg(F.expr("count(*) AS weight"))
    )
    unpivot_expr = (
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, made, received)"
    )
    nodes = materialize(
        edges.selectExpr("wiki", unpivot_expr)
        .groupBy("wiki", "node")
        .agg(
            F.expr("sum(made) AS reverts_made"),
            F.expr("sum(received) AS reverts_received"),
        )
    )
    return nodes.join(pagerank(nodes, edges), ["wiki", "node"]).withColumnRenamed(
        "node", "editor"
    )
