"""Predict whether an article edit will be reverted by the next edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.functions.revisions import (
    IS_ANONYMOUS,
    IS_ARTICLE,
    content_hash,
    editor_identity,
    seconds_between,
)
from editatlas.models import training
from editatlas.operators import PAGE_KEYS
from editatlas.operators.reverts import IS_UNDONE
from editatlas.operators.sequences import document_order, with_neighbours
from editatlas.runtime import materialize
from editatlas.storage.store import Store

NAME = "undo_risk"

# Features depend only on the current revision and the three preceding it.
FEATURES = (
    IS_ANONYMOUS,
    "editor = ''",
    "sha1 IS NULL OR before.sha1 IS NULL OR sha1 = before.sha1",
    "sha1 = before_2.sha1",
    "before.sha1 = before_3.sha1",
    "sha1 = before_2.sha1 AND before.sha1 = before_3.sha1",
    f"sha1 = before_2.sha1 AND {IS_ANONYMOUS}",
    "editor = before.editor",
    "editor IN (before_2.editor, before_3.editor)",
    "log1p(abs(gap))",
    "log1p(abs(gap_before))",
    "before_2 IS NULL",
)


def edit_features(history: DataFrame) -> DataFrame:
    """Build ``features`` for every article revision except a page's first.

    The ``undone`` label is null for a page's last revision.
    """
    edits = history.withColumns({"sha1": content_hash(), "editor": editor_identity()})
    ordering = document_order()
    time_gaps = {
        "gap": seconds_between("before.ts", "ts"),
        "gap_before": seconds_between("before_2.ts", "before.ts"),
    }
    return (
        with_neighbours(
            edits, ordering, ["sha1", "editor", "ts"], ["sha1"], look_back=3
        )
        .filter(f"{IS_ARTICLE} AND before IS NOT NULL")
        .withColumns(time_gaps)
        .select(
            *PAGE_KEYS,
            "revision",
            "ts",
            F.expr(f"CASE WHEN after IS NOT NULL THEN {IS_UNDONE} END AS undone"),
            training.feature_array(FEATURES),
        )
    )


def train(store: Store, history: DataFrame, is_test: Column) -> DataFrame:
    """Train on edits before the test period, then score the test set with the saved model."""
    examples = materialize(edit_features(history).filter("undone IS NOT NULL"))
    model = training.fit_classifier(examples.filter(~is_test), "undone")
    training.save_classifier(store, NAME, model)
    saved_model = model and training.load_classifier(store, NAME)
    predictions = training.with_probability(
        examples.filter(is_test).drop("ts"), saved_model
    )
    training.report_metrics(
        store, NAME, training.compute_ranking_metrics(predictions, "undone")
    )
    return predictions


def predict(store: Store, history: DataFrame) -> DataFrame:
    """Predict the revert ``probability`` of each article's latest revision with the saved model."""
    latest_revisions = (
        edit_features(history).filter("undone IS NULL").drop("ts", "undone")
    )
    return training.with_probability(
        latest_revisions, training.load_classifier(store, NAME)
    )
