"""Geospatial article reports: hexagon grid coverage, proximity and country matching."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ANONYMOUS, seconds_between
from editatlas.functions.text import concat_sorted_distinct
from editatlas.operators import PAGE_KEYS
from editatlas.operators.components import with_component
from editatlas.operators.containment import ShapeIndex
from editatlas.operators.edits import filter_article_revisions
from editatlas.operators.geotags import MAX_TAGS, select_top_tags, place_articles
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.nearest import find_nearest_features
from editatlas.operators.proximity import (
    IS_ON_GLOBE,
    cluster_within_radius,
    count_within_radius,
)
from editatlas.runtime import materialize
from editatlas.sources.boundaries import select_known_codes

NEARBY_KM = 1.0
SAME_PLACE_KM = 0.1

# Fixes for common coordinate entry errors, as corrected (latitude, longitude) expressions.
COORDINATE_FIXES = {
    "swap": ("lon", "lat"),
    "negate_lon": ("lat", "-lon"),
    "negate_lat": ("-lat", "lon"),
    "negate_both": ("-lat", "-lon"),
}

_COORDINATE_COLUMNS = ("lat", "lon")


def hexbin_density(article_hexagon: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the articles, wikis and revisions in each non-empty hexagon."""
    edit_counts = (
        filter_article_revisions(revisions)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("count(*) AS edits"),
            F.expr(f"count_if({IS_ANONYMOUS}) AS anon_edits"),
        )
    )
    return (
        article_hexagon.join(edit_counts, list(PAGE_KEYS))
        .groupBy("layer", "gid")
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr("count(DISTINCT wiki) AS num_wikis"),
            F.expr("sum(edits) AS num_revisions"),
            F.expr("sum(anon_edits) AS num_anon_revisions"),
        )
    )


def hexagon_neighbours(hexagons: DataFrame) -> DataFrame:
    """Return ``(layer, a, b)`` for each pair of adjacent hexagons.

    Adjacency requires two shared vertices, since three hexagons meet at a single vertex.
    """
    vertices = materialize(
        hexagons.selectExpr("layer", "gid", "explode_outer(shape) AS rings")
        .selectExpr("layer", "gid", "explode(rings[0]) AS corner")
        .selectExpr("layer", "gid", "corner[0] AS x", "corner[1] AS y")
        .distinct()
    )
    return (
        vertices.withColumnRenamed("gid", "a")
        .join(vertices.withColumnRenamed("gid", "b"), ["layer", "x", "y"])
        .filter("a < b")
        .groupBy("layer", "a", "b")
        .count()
        .filter("count >= 2")
        .drop("count")
    )


def hexbin_regions(article_hexagon: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Find the connected regions of hexagons each wiki covers, keyed by their lowest ``gid``."""
    group_keys = ["wiki", "layer"]
    covered_hexagons = materialize(
        article_hexagon.select(*group_keys, "gid").distinct()
    )
    edges = (
        covered_hexagons.withColumnRenamed("gid", "a")
        .join(neighbours, ["layer", "a"])
        .join(covered_hexagons.withColumnRenamed("gid", "b"), [*group_keys, "b"])
    )
    return (
        skew_aware_join(
            article_hexagon,
            with_component(covered_hexagons, "gid", edges, group_keys),
            [*group_keys, "gid"],
        )
        .groupBy(*group_keys, F.expr("component AS region_gid"))
        .agg(
            F.expr("count(DISTINCT gid) AS num_hexagons"),
            F.expr("count(DISTINCT page) AS num_articles"),
        )
    )


def nearest_country(
    primary_tags: DataFrame, article_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find the nearest country for each article whose coordinates fall outside every country."""
    unmatched = primary_tags.select(*PAGE_KEYS, *_COORDINATE_COLUMNS).join(
        article_country, list(PAGE_KEYS), "left_anti"
    )
    return find_nearest_features(unmatched, countries).drop(*_COORDINATE_COLUMNS)


def nearby_articles(primary_tags: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Count other articles and wikis within the radius of each article with valid coordinates."""
    points = primary_tags.filter(IS_ON_GLOBE).select(*PAGE_KEYS, *_COORDINATE_COLUMNS)
    counts_by_wiki = materialize(count_within_radius(points, "wiki", radius_km))
    totals = counts_by_wiki.groupBy(*_COORDINATE_COLUMNS).agg(
        F.expr("sum(num_points) - 1 AS num_nearby"),
        F.expr("count(*) - 1 AS num_other_wikis"),
    )
    return skew_aware_join(
        points,
        counts_by_wiki.join(totals, list(_COORDINATE_COLUMNS)),
        [*_COORDINATE_COLUMNS, "wiki"],
    ).selectExpr(
        *PAGE_KEYS, "num_nearby", "num_points - 1 AS num_same_wiki", "num_other_wikis"
    )


def cross_wiki_places(
    primary_tags: DataFrame, radius_km: float = SAME_PLACE_KM
) -> DataFrame:
    """Assign each article to a place using single-linkage clustering within ``radius_km``."""
    points = primary_tags.filter(IS_ON_GLOBE).select(*PAGE_KEYS, *_COORDINATE_COLUMNS)
    members = skew_aware_join(
        points, cluster_within_radius(points, radius_km), _COORDINATE_COLUMNS
    )
    places = (
        members.groupBy("component", "wiki")
        .agg(F.expr("min(page) AS page"), F.expr("count(*) AS articles"))
        .groupBy("component")
        .agg(
            F.expr("min(wiki) AS place_wiki"),
            F.expr("min_by(page, wiki) AS place_page"),
            F.expr("sum(articles) AS num_articles"),
            F.expr("count(*) AS num_wikis"),
        )
    )
    return skew_aware_join(members, places, ["component"]).select(
        *PAGE_KEYS, *places.columns[1:]
    )


def place_diffusion(members: DataFrame, page_stats: DataFrame) -> DataFrame:
    """For each wiki, count its shared places and those it covered first, and compute its mean lag.

    ``members`` is the output of ``cross_wiki_places``. The window runs after aggregating to one
    row per wiki and place.
    """
    place_keys = ["place_wiki", "place_page"]
    creation_times = page_stats.groupBy(*PAGE_KEYS).agg(
        F.expr("min(created_at) AS created_at")
    )
    return (
        members.filter("num_wikis > 1")
        .join(creation_times, list(PAGE_KEYS))
        .groupBy(*place_keys, "wiki")
        .agg(F.expr("min(created_at) AS covered_at"))
        .withColumn(
            "first_at", F.min("covered_at").over(Window.partitionBy(*place_keys))
        )
        .groupBy("wiki")
        .agg(
            F.expr("count(*) AS shared_places"),
            F.expr("count_if(covered_at = first_at) AS covered_first"),
            (F.avg(seconds_between("first_at", "covered_at")) / 86400).alias(
                "mean_lag_days"
            ),
        )
    )


def _with_declared_country(primary_tags: DataFrame) -> DataFrame:
    normalized_code = f"translate(trim(country), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    tags = primary_tags.selectExpr(
        *PAGE_KEYS, "id", *_COORDINATE_COLUMNS, f"{normalized_code} AS declared"
    )
    return tags.filter("declared != ''")


def geotag_repairs(
    primary_tags: DataFrame, shape_index: ShapeIndex, countries: DataFrame
) -> DataFrame:
    """Find the first of ``COORDINATE_FIXES`` that moves a misplaced tag into its declared country."""
    variants = ", ".join(
        f"struct({rank} AS rank, '{repair}' AS repair, {lat} AS lat, {lon} AS lon)"
        for rank, (repair, (lat, lon)) in enumerate(
            {"none": _COORDINATE_COLUMNS, **COORDINATE_FIXES}.items()
        )
    )
    tag_keys = [*PAGE_KEYS, "id", "declared"]
    candidates = _with_declared_country(primary_tags).selectExpr(
        *tag_keys, f"inline(array({variants}))"
    )
    return (
        shape_index.containing(candidates)
        .join(select_known_codes(countries), "gid")
        .filter("iso_a2 = declared")
        .groupBy(*tag_keys)
        .agg(F.expr("min(struct(rank, repair, lat, lon)) AS best"))
        .filter("best.rank > 0")
        .select(*tag_keys, "best.repair", "best.lat", "best.lon")
    )


def geotag_country_mismatch(
    primary_tags: DataFrame, article_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return articles whose primary tag declares a country other than those containing it."""
    return (
        _with_declared_country(primary_tags)
        .join(article_country, list(PAGE_KEYS))
        .join(select_known_codes(countries), "gid")
        .groupBy(*PAGE_KEYS, "id", "declared")
        .agg(
            concat_sorted_distinct("iso_a2").alias("located"),
            F.expr("bool_or(iso_a2 = declared) AS agrees"),
        )
        .filter("NOT agrees")
        .drop("agrees")
    )


def geotag_funnel(
    articles: DataFrame, earth_tags: DataFrame, country_index: ShapeIndex
) -> DataFrame:
    """For each wiki, count the articles matched to a country and those dropped at each step."""
    top_tags = materialize(
        select_top_tags(earth_tags).select(*PAGE_KEYS, "num_tags", "tag.lat", "tag.lon")
    )
    article_country = place_articles(
        top_tags.filter(f"num_tags <= {MAX_TAGS}"), country_index
    )
    steps = {
        "num_untagged": "num_tags IS NULL",
        "num_overtagged": f"num_tags > {MAX_TAGS}",
        "num_no_coordinates": "lat IS NULL OR lon IS NULL",
        "num_outside": "countries IS NULL",
        "num_one_country": "countries = 1",
        "num_many_countries": "countries > 1",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{step}'" for step, condition in steps.items()
    )
    return (
        articles.join(top_tags, list(PAGE_KEYS), "left")
        .join(
            article_country.groupBy(*PAGE_KEYS).agg(F.expr("count(*) AS countries")),
            list(PAGE_KEYS),
            "left",
        )
        .selectExpr("wiki", f"CASE {when_clauses} END AS step")
        .groupBy("wiki")
        .agg(
            F.expr("count(*) AS num_articles"),
            *[F.expr(f"count_if(step = '{step}') AS {step}") for step in steps],
        )
    )
