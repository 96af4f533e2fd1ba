"""Detect communities of accounts that edit the same articles.

Account pairs are never generated, as one popular article would make that quadratic. Instead, labels
propagate between accounts and articles, and small communities are then merged into larger ones.
Each step greedily maximizes bipartite modularity (Barber, "Modularity and community detection in
bipartite networks", 2007), which keeps high-degree articles from merging all communities into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join, prepare_lookup
from editatlas.runtime import run_concurrently, materialize

NUM_TOP_COUNTRIES = 3

_ACCOUNT_KEYS = ["wiki", "contributor"]
_COMMUNITY_KEYS = ["wiki", "community"]
_SUM_WEIGHT_SQL = "sum(weight) AS weight"


def find_communities(reg_edits: DataFrame) -> DataFrame:
    """Return ``(wiki, contributor, community)``, where a community's id is its seed article's."""
    # Log-scale the edge weights so that a single edit war does not form a community.
    weight_sql = "ceil(log2(num_revisions + 1)) AS weight"
    edges = materialize(reg_edits.selectExpr(*PAGE_KEYS, "contributor", weight_sql))
    strength = F.expr("sum(weight) AS strength")
    pages, accounts, wiki_totals = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            edges.groupBy(*PAGE_KEYS).agg(strength).selectExpr("*", "page AS community")
        ),
        lambda: materialize(edges.groupBy(*_ACCOUNT_KEYS).agg(strength)),
        lambda: prepare_lookup(
            edges.groupBy("wiki").agg(F.expr("sum(weight) AS total")), "64"
        ),
    )
    accounts = _relabel(accounts, _ACCOUNT_KEYS, pages, PAGE_KEYS, edges, wiki_totals)
    pages = _relabel(pages, PAGE_KEYS, accounts, _ACCOUNT_KEYS, edges, wiki_totals)
    community_edges = edges.join(accounts, _ACCOUNT_KEYS).join(
        pages.selectExpr(*PAGE_KEYS, "community AS other"), list(PAGE_KEYS)
    )
    # Each iteration reduces the number of communities, so the loop terminates.
    while True:
        community_edges = materialize(
            community_edges.groupBy(*_COMMUNITY_KEYS, "other").agg(
                F.expr(_SUM_WEIGHT_SQL)
            )
        )
        merges = _best_merges(community_edges, wiki_totals)
        if merges.isEmpty():
            break
        community_edges = _apply_merges(
            _apply_merges(community_edges, "community", merges), "other", merges
        )
        pages = materialize(_apply_merges(pages, "community", merges))
    return _relabel(accounts, _ACCOUNT_KEYS, pages, PAGE_KEYS, edges, wiki_totals).drop(
        "strength"
    )


def _relabel(
    nodes: DataFrame,
    node_keys: Sequence[str],
    neighbours: DataFrame,
    neighbour_keys: Sequence[str],
    edges: DataFrame,
    wiki_totals: DataFrame,
) -> DataFrame:
    """Assign each node to the neighbouring community with the highest modularity gain."""
    volumes = neighbours.groupBy(*_COMMUNITY_KEYS).agg(
        F.expr("sum(strength) AS volume")
    )
    candidates = (
        edges.join(neighbours, list(neighbour_keys))
        .groupBy(*node_keys, "community")
        .agg(F.expr(_SUM_WEIGHT_SQL))
    )
    gain_sql = "weight - strength * (volume / total)"
    return materialize(
        skew_aware_join(candidates, volumes.join(wiki_totals, "wiki"), _COMMUNITY_KEYS)
        .join(nodes.select(*node_keys, "strength"), list(node_keys))
        .groupBy(*node_keys, "strength")
        .agg(
            F.expr(f"min_by(community, struct(-({gain_sql}), community)) AS community")
        )
    )


def _best_merges(community_edges: DataFrame, wiki_totals: DataFrame) -> DataFrame:
    """Return each community's best merge ``target``, if it is larger and improves modularity.

    ``community_edges`` holds the edge weights from accounts in ``community`` to articles in
    ``other``.
    """
    bidirectional_edges = community_edges.selectExpr(
        "wiki",
        """stack(2, community, other, weight, 0L, other, community, 0L, weight)
        AS (community, other, given, taken)""",
    )
    volume = F.expr("struct(sum(given) AS given, sum(taken) AS taken) AS own")
    volumes = materialize(
        bidirectional_edges.groupBy(*_COMMUNITY_KEYS)
        .agg(volume)
        .join(wiki_totals, "wiki")
    )
    gain_sql = (
        "weight - own.given * (its.taken / total) - its.given * (own.taken / total)"
    )
    is_larger_sql = (
        "array(its.given + its.taken, other) > array(own.given + own.taken, community)"
    )
    return materialize(
        bidirectional_edges.filter("community != other")
        .groupBy(*_COMMUNITY_KEYS, "other")
        .agg(F.expr("sum(given + taken) AS weight"))
        .join(volumes, _COMMUNITY_KEYS)
        .join(
            volumes.selectExpr("wiki", "community AS other", "own AS its"),
            ["wiki", "other"],
        )
        .groupBy(*_COMMUNITY_KEYS)
        .agg(
            F.expr(
                f"max(struct({gain_sql} AS surplus, other, {is_larger_sql} AS is_larger)) AS best"
            )
        )
        .filter("best.surplus > 0 AND best.is_larger")
        .selectExpr(*_COMMUNITY_KEYS, "best.other AS target")
    )


def _apply_merges(df: DataFrame, label_col: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("community", label_col), ["wiki", label_col], "left"
    )
    return joined.withColumn(label_col, F.coalesce("target", label_col)).drop("target")


def describe_communities(
    members: DataFrame, reg_edits: DataFrame, article_country: DataFrame
) -> DataFrame:
    """Return each account with its community's size and most-edited countries.

    ``top_gids`` lists the top countries in descending order of revision count. ``top_share`` is the
    top country's share of the community's revisions that are attributed to a country.
    """
    member_edits = materialize(reg_edits.join(members, _ACCOUNT_KEYS))
    size_stats = member_edits.groupBy(*_COMMUNITY_KEYS).agg(
        F.expr("count(DISTINCT contributor) AS community_size"),
        F.expr("count(DISTINCT page) AS community_articles"),
        F.expr("sum(num_revisions) AS community_revisions"),
    )
    ranked_gids_sql = "sort_array(collect_list(struct(-edits, gid))).gid"
    country_stats = (
        member_edits.groupBy(*_COMMUNITY_KEYS, "page")
        .agg(F.expr("sum(num_revisions) AS edits"))
        .join(article_country, list(PAGE_KEYS))
        .groupBy(*_COMMUNITY_KEYS, "gid")
        .agg(F.expr("sum(edits) AS edits"))
        .groupBy(*_COMMUNITY_KEYS)
        .agg(
            F.expr("count(*) AS num_countries"),
            F.expr(
                f"CAST(slice({ranked_gids_sql}, 1, {NUM_TOP_COUNTRIES}) AS array<string>) AS top_gids"
            ),
            F.expr("max(edits) / sum(edits) AS top_share"),
        )
        .withColumn("top_gids", F.array_join("top_gids", ","))
    )
    stats = size_stats.join(country_stats, _COMMUNITY_KEYS, "left").fillna(
        {"num_countries": 0, "top_gids": ""}
    )
    return skew_aware_join(members, stats, _COMMUNITY_KEYS).select(
        *_ACCOUNT_KEYS, *stats.columns[1:]
    )
