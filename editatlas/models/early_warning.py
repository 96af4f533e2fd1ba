"""Predict whether an article will become controversial from its first revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from editatlas.functions.revisions import content_hash, editor_identity, seconds_between
from editatlas.models import training
from editatlas.operators import PAGE_KEYS
from editatlas.operators.controversy import CONTROVERSIAL_SCORE, with_scores
from editatlas.operators.wikis import union_all
from editatlas.runtime import run_concurrently, materialize
from editatlas.storage.store import Store

NAME = "controversy_early_warning"
EARLY_REVISIONS = 20
NUM_FOLDS = 4

FEATURES = (
    "count_if(is_restoration)",
    "count_if(reverted != editor)",
    "size(collect_set(CASE WHEN is_restoration THEN editor END))",
    "size(collect_set(editor))",
    "count(contributor)",
    "count_if(editor = before.editor)",
    "count_if(abs(gap) < 3600)",
    "avg(log1p(abs(gap)))",
    "year(min(ts))",
)


def early_features(history: DataFrame) -> DataFrame:
    """Compute ``features`` from each page's first ``EARLY_REVISIONS`` revisions.

    Pages with fewer revisions are dropped. Each task applies the per-page limit before the shuffle,
    so a long history shuffles no more data than a short one.
    """
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("pos", "revision")

    def window_by(column: str) -> WindowSpec:
        return Window.partitionBy(*PAGE_KEYS, column).orderBy("number")

    is_restoration = F.lag("sha1").over(window_by("sha1")).isNotNull()
    same_parent_editor = F.lag("editor").over(window_by("before.sha1"))
    return (
        history.withColumn("number", F.row_number().over(page_window))
        .filter(f"number <= {EARLY_REVISIONS}")
        .withColumns({"sha1": content_hash(), "editor": editor_identity()})
        .withColumn("before", F.lag(F.struct("sha1", "editor", "ts")).over(page_window))
        .withColumns(
            {
                "gap": seconds_between("before.ts", "ts"),
                "is_restoration": is_restoration,
                "reverted": F.when(
                    F.col("before.sha1").isNotNull(), same_parent_editor
                ),
            }
        )
        .groupBy(*PAGE_KEYS)
        .agg(F.expr("count(*) AS seen"), training.feature_array(FEATURES))
        .filter(f"seen = {EARLY_REVISIONS}")
        .drop("seen")
    )


def train(
    store: Store, history: DataFrame, articles: DataFrame, scores: DataFrame
) -> DataFrame:
    """Train and save a model on all articles, and return their out-of-fold probabilities."""
    label_sql = f"controversy_score >= {CONTROVERSIAL_SCORE} AS controversial"
    examples = materialize(
        with_scores(
            early_features(history).join(articles, list(PAGE_KEYS), "left_semi"), scores
        )
        .selectExpr(*PAGE_KEYS, label_sql, "features")
        .selectExpr("*", f"pmod(xxhash64(wiki, page), {NUM_FOLDS}) AS fold")
    )

    def predict_fold(fold: int) -> DataFrame:
        model = training.fit_classifier(
            examples.filter(f"fold != {fold}"), "controversial"
        )
        return training.with_probability(examples.filter(f"fold = {fold}"), model)

    def fit_and_save() -> None:
        training.save_classifier(
            store, NAME, training.fit_classifier(examples, "controversial")
        )

    _, *fold_predictions = run_concurrently(
        store.spark, fit_and_save, *[partial(predict_fold, f) for f in range(NUM_FOLDS)]
    )
    predictions = union_all(fold_predictions).drop("fold")
    training.report_metrics(
        store, NAME, training.compute_ranking_metrics(predictions, "controversial")
    )
    return predictions


def predict(store: Store, history: DataFrame) -> DataFrame:
    """Return the saved model's ``probability`` for pages with at least ``EARLY_REVISIONS`` edits."""
    return training.with_probability(
        early_features(history), training.load_classifier(store, NAME)
    )
