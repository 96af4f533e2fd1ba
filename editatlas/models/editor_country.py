"""Predict the country of an anonymous edit from the countries of earlier editors.

The model is a table of geolocated edit counts per article and country, smoothed over three levels.
A wiki's country distribution and the rate of edits from an article's home country form a prior for
each wiki and home country. It is updated with the counts for that pair, then those for the article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editatlas.models import training
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.wikis import union_all
from editatlas.runtime import run_concurrently, materialize
from editatlas.sources.boundaries import select_known_codes
from editatlas.storage import layout
from editatlas.storage.store import Store

NAME = "editor_country"
# Prior strength, in pseudo-counts of edits, at the (wiki, home country) and article levels.
PLACE_PRIOR_EDITS = 20
ARTICLE_PRIOR_EDITS = 20

_CONTEXT_KEYS = ["wiki", "home"]


def article_country_codes(
    article_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Map each article to ``home``, the ISO code of the country it is about."""
    article_codes = article_country.join(select_known_codes(countries), "gid")
    return article_codes.groupBy(*PAGE_KEYS).agg(F.expr("min(iso_a2) AS home"))


def train(
    store: Store, revisions: DataFrame, home_countries: DataFrame, is_test: Column
) -> DataFrame:
    """Train on geolocated anonymous ``revisions`` before the test period and predict the rest."""
    revisions = materialize(revisions)
    is_training = F.col("iso2").isNotNull() & ~is_test
    counts = (
        revisions.filter(is_training)
        .groupBy(*PAGE_KEYS, "iso2")
        .agg(F.expr("count(*) AS edits"))
    )
    baseline_country = _most_common_country(store.replace(layout.ORIGIN_COUNTS, counts))
    predictions = predict(
        store, revisions.filter(~is_training).drop("ts"), home_countries
    )
    metrics = (
        predictions.filter("iso2 IS NOT NULL")
        .withColumn("commonest", baseline_country)
        .agg(
            F.expr("count(*) AS examples"),
            F.expr("avg(int(iso2 <=> predicted_iso2)) AS accuracy"),
            F.expr("avg(int(iso2 <=> commonest)) AS baseline_accuracy"),
        )
    )
    training.report_metrics(store, NAME, metrics.first().asDict())
    return predictions


def predict(store: Store, df: DataFrame, home_countries: DataFrame) -> DataFrame:
    """Add the saved model's ``predicted_iso2`` to a DataFrame with ``wiki`` and ``page`` columns."""

    def with_home_country(page_df: DataFrame) -> DataFrame:
        return materialize(
            page_df.join(home_countries, list(PAGE_KEYS), "left").fillna({"home": ""})
        )

    counts, pages = run_concurrently(
        store.spark,
        lambda: with_home_country(store.read(layout.ORIGIN_COUNTS)),
        lambda: with_home_country(df.select(*PAGE_KEYS).distinct()),
    )
    priors = materialize(
        _estimate_country_shares(counts, pages.select(*_CONTEXT_KEYS).distinct())
    )
    observed_candidates = counts.join(priors, [*_CONTEXT_KEYS, "iso2"])
    prior_candidates = pages.join(priors.filter("is_favourite"), _CONTEXT_KEYS)
    smoothed_count = f"coalesce(edits, 0) + {ARTICLE_PRIOR_EDITS} * share"
    predictions = (
        union_all([observed_candidates, prior_candidates])
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr(f"min_by(iso2, struct(-({smoothed_count}), iso2)) AS predicted_iso2")
        )
    )
    return skew_aware_join(df, predictions, PAGE_KEYS, "left")


def _most_common_country(counts: DataFrame) -> Column:
    totals = counts.groupBy("iso2").agg(F.expr("sum(edits) AS edits"))
    return totals.select(F.expr("min_by(iso2, struct(-edits, iso2))")).scalar()


def _estimate_country_shares(counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Estimate each country's ``share`` of edits per wiki and home country.

    Intermediate tables have at most one row per combination of wiki and country codes.
    """
    observed = materialize(
        counts.groupBy(*_CONTEXT_KEYS, "iso2").agg(F.expr("sum(edits) AS edits"))
    )
    home_rate = "coalesce(sum(if(iso2 = home, edits, 0)) / sum(edits), 0)"
    contexts = contexts.withColumn(
        "pull", observed.filter("home != ''").selectExpr(home_rate).scalar()
    )
    wiki_distribution = (
        observed.groupBy("wiki", "iso2")
        .agg(F.expr("sum(edits) AS edits"))
        .withColumn(
            "mix", F.col("edits") / F.sum("edits").over(Window.partitionBy("wiki"))
        )
    )
    home_contexts = contexts.join(
        observed.selectExpr("iso2 AS home").distinct(), "home"
    )
    count_sources = [
        observed,
        home_contexts.selectExpr(
            *_CONTEXT_KEYS, "home AS iso2", f"{PLACE_PRIOR_EDITS} * pull AS edits"
        ),
        contexts.join(wiki_distribution, "wiki").selectExpr(
            *_CONTEXT_KEYS, "iso2", f"{PLACE_PRIOR_EDITS} * (1 - pull) * mix AS edits"
        ),
        # Fallback for a wiki and home country that are absent from the training data.
        contexts.select(
            *_CONTEXT_KEYS,
            _most_common_country(observed).alias("iso2"),
            F.lit(1e-6).alias("edits"),
        ),
    ]
    context_window = Window.partitionBy(*_CONTEXT_KEYS)
    return (
        union_all(count_sources)
        .filter("iso2 IS NOT NULL")
        .groupBy(*_CONTEXT_KEYS, "iso2")
        .agg(F.expr("sum(edits) AS edits"))
        .select(
            *_CONTEXT_KEYS,
            "iso2",
            (F.col("edits") / F.sum("edits").over(context_window)).alias("share"),
            (F.rank().over(context_window.orderBy(F.desc("edits"), "iso2")) == 1).alias(
                "is_favourite"
            ),
        )
    )
