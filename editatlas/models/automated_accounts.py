"""Classify accounts as bots or humans, so coverage metrics can separate mass-created articles.

Edit histories have no bot labels. Two heuristics label the obvious bots and humans, and a
classifier trained on their behavioural features scores the remaining accounts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import (
    IS_ARTICLE,
    IS_REGISTERED,
    content_hash,
    epoch_hour,
)
from editatlas.models import training
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import prepare_lookup
from editatlas.operators.sequences import document_order, with_neighbours
from editatlas.runtime import run_concurrently, materialize
from editatlas.storage.store import Store

NAME = "automated_accounts"
# Minimum revisions for an account to be used in training. All accounts are scored.
MIN_TRAINING_REVISIONS = 20
# Weight of the prior (the overall rate of obvious bots), as a pseudo-count of revisions.
PRIOR_REVISIONS = 20
# Minimum distinct pages edited in an hour for that hour to count as rapid editing.
RAPID_PAGES_PER_HOUR = 30
# Hold out one in this many labelled accounts to evaluate the classifier.
HOLD_OUT_EVERY = 4

# Obvious bots edit rapidly, or edit a large share of a wiki while almost never reverting.
IS_OBVIOUS_BOT = """num_revisions >= 50
    AND (rapid_share >= 0.5 OR num_pages >= 25 AND reach >= 0.2 AND undo_share < 0.01)"""
# Obvious humans never edit rapidly, and either revert edits or edit a small share of the wiki.
IS_OBVIOUS_PERSON = "rapid_share = 0 AND (undo_share >= 0.04 OR reach < 0.05)"

# Edit rate is excluded: the classifier would just relearn the heuristic and miss throttled bots.
FEATURES = (
    "ln(num_revisions)",
    "num_pages / num_revisions",
    "sqrt(reach)",
    "ln(undo_share + 1 / num_revisions)",
    "clock_spread",
    "articles_created / num_pages",
    "geotagged_created / (articles_created + 1)",
)

_ACCOUNT_KEYS = ["wiki", "contributor"]


def article_creators(history: DataFrame) -> DataFrame:
    """Return the ``contributor`` of each article's first revision, or null if it was anonymous."""
    return (
        history.groupBy(*PAGE_KEYS)
        .agg(
            F.expr("min_by(contributor, struct(pos, revision)) AS contributor"),
            F.expr(f"bool_or({IS_ARTICLE}) AS is_article"),
        )
        .filter("is_article")
        .drop("is_article")
    )


def account_behaviour(history: DataFrame, primary_geotags: DataFrame) -> DataFrame:
    """Compute each account's edit volume, wiki reach, edit rate, reverts and articles created."""
    hashed_history = history.withColumn("sha1", content_hash())
    edits = materialize(
        with_neighbours(hashed_history, document_order(), ["sha1"], look_back=2)
        .filter(IS_REGISTERED)
        .select(
            *_ACCOUNT_KEYS,
            "page",
            epoch_hour().alias("hour"),
            F.expr("sha1 = before_2.sha1 AND sha1 != before.sha1 AS undoes"),
        )
    )
    volume_stats = edits.groupBy(*_ACCOUNT_KEYS).agg(
        F.expr("count(*) AS num_revisions"),
        F.expr("count(DISTINCT page) AS num_pages"),
        F.expr("count_if(undoes) / count(*) AS undo_share"),
    )
    # Humans tend to edit at the same times of day, regardless of their total active hours.
    hours_of_day_sql = "bit_count(bit_or(shiftleft(1, int(pmod(hour, 24)))))"
    rapid_pages_sql = f"sum(if(pages >= {RAPID_PAGES_PER_HOUR}, pages, 0))"
    rate_stats = (
        edits.groupBy(*_ACCOUNT_KEYS, "hour")
        .agg(F.expr("count(DISTINCT page) AS pages"))
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            F.expr(f"{rapid_pages_sql} / sum(pages) AS rapid_share"),
            F.expr(f"{hours_of_day_sql} / least(count(*), 24) AS clock_spread"),
        )
    )
    creation_stats = (
        article_creators(history)
        .join(primary_geotags.select(*PAGE_KEYS, "id"), list(PAGE_KEYS), "left")
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            F.expr("count(*) AS articles_created"),
            F.expr("count(id) AS geotagged_created"),
        )
    )
    wiki_page_counts = edits.groupBy("wiki").agg(
        F.expr("count(DISTINCT page) AS wiki_pages")
    )
    return (
        volume_stats.join(rate_stats, _ACCOUNT_KEYS)
        .join(creation_stats, _ACCOUNT_KEYS, "left")
        .fillna(0, ["articles_created", "geotagged_created"])
        .join(prepare_lookup(wiki_page_counts, row_bytes="64"), "wiki")
        .selectExpr("* EXCEPT (wiki_pages)", "num_pages / wiki_pages AS reach")
    )


def detect_bots(store: Store, behaviour: DataFrame) -> DataFrame:
    """Add each account's bot ``probability`` and the ``is_automated`` prediction."""
    label_sql = (
        f"CASE WHEN {IS_OBVIOUS_BOT} THEN true WHEN {IS_OBVIOUS_PERSON} THEN false END"
    )
    accounts = materialize(
        behaviour.select(
            "*", training.feature_array(FEATURES), F.expr(label_sql).alias("is_bot")
        )
    )
    is_active = F.expr(f"num_revisions >= {MIN_TRAINING_REVISIONS}")
    examples = accounts.filter(is_active).filter("is_bot IS NOT NULL")
    is_held_out = F.expr(f"pmod(xxhash64(wiki, contributor), {HOLD_OUT_EVERY}) = 0")

    def evaluate_holdout() -> None:
        eval_model = training.fit_classifier(examples.filter(~is_held_out), "is_bot")
        predictions = training.with_probability(
            examples.filter(is_held_out), eval_model
        )
        training.report_metrics(
            store, NAME, training.compute_ranking_metrics(predictions, "is_bot")
        )

    model, _ = run_concurrently(
        store.spark,
        lambda: training.fit_classifier(examples, "is_bot"),
        evaluate_holdout,
    )
    training.save_classifier(store, NAME, model)
    base_rate = accounts.selectExpr(
        "(count_if(is_bot) + 0.5D) / (count(*) + 1)"
    ).scalar()
    model_weight = F.col("num_revisions") / (F.col("num_revisions") + PRIOR_REVISIONS)
    smoothed_prob = model_weight * F.col("probability") + (1 - model_weight) * base_rate
    # The weighted mean keeps low-activity accounts below 0.5, so let strong evidence raise it.
    # Skip this unless the classifier saw both classes, as its confidence is otherwise meaningless.
    if model is not None and math.isfinite(model.intercept):
        smoothed_prob = F.greatest(
            smoothed_prob, _mix_log_odds(F.col("probability"), base_rate, model_weight)
        )
    return (
        training.with_probability(accounts.drop("is_bot"), model, untrained=0.0)
        .withColumn("probability", smoothed_prob)
        .withColumn("is_automated", F.expr(f"probability >= 0.5 OR {IS_OBVIOUS_BOT}"))
    )


def _mix_log_odds(probability: Column, prior: Column, weight: Column) -> Column:
    """Return the probability given by the weighted mean of the predicted and prior log-odds.

    Log-odds are unbounded, so strong enough evidence outweighs the prior at any positive weight.
    """
    positive = probability**weight * prior ** (1 - weight)
    negative = (1 - probability) ** weight * (1 - prior) ** (1 - weight)
    return positive / (positive + negative)


def coverage_by_creator(
    article_country: DataFrame, creators: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count bot-created and human-created articles per wiki and country.

    ``share_of_people`` is the country's share of the wiki's human-created articles.
    """
    bots = materialize(
        accounts.filter("is_automated").select(*_ACCOUNT_KEYS, "is_automated")
    )
    bot_articles = creators.join(bots, _ACCOUNT_KEYS).select(*PAGE_KEYS, "is_automated")
    total_human_articles = F.sum("num_by_people").over(Window.partitionBy("wiki"))
    return (
        article_country.join(bot_articles, list(PAGE_KEYS), "left")
        .groupBy("wiki", "gid")
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr("count(is_automated) AS num_by_bots"),
            F.expr("count_if(is_automated IS NULL) AS num_by_people"),
        )
        .withColumn(
            "share_of_people", F.try_divide("num_by_people", total_human_articles)
        )
    )
