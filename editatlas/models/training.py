"""Shared model utilities: train/test split, classifier training, evaluation and persistence."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editatlas.literals import small_table
from editatlas.storage import layout
from editatlas.storage.journal import new_write_id
from editatlas.storage.store import Store

log = logging.getLogger(__name__)

# Models are tested on the calendar year of the latest edit and the two years before it.
TEST_YEARS = 3
# Number of probability bins used to approximate the area under the ROC curve.
AUC_BINS = 100_000

Classifier = LogisticRegressionModel | None


def in_test_period(revisions: DataFrame) -> Column:
    """Return a predicate for ``ts`` falling in the last ``TEST_YEARS`` years of ``revisions``."""
    latest_year = revisions.agg(F.expr("year(max(ts))")).first()[0] or 0
    return F.expr(f"year(ts) > {latest_year - TEST_YEARS}")


def feature_array(features: Sequence[str]) -> Column:
    """Build the ``features`` column from SQL expressions, mapping null to 0 and true to 1."""
    values = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    return F.expr(f"array({values}) AS features")


def fit_classifier(examples: DataFrame, label_column: str) -> Classifier:
    """Fit a logistic regression of a boolean label on ``features``; return None for empty input."""
    if examples.isEmpty():
        return None
    vector = array_to_vector("features").alias("vector")
    training_df = examples.select(vector, F.expr(f"double({label_column}) AS label"))
    estimator = LogisticRegression(
        featuresCol="vector", family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    return estimator.fit(training_df)


def with_probability(
    df: DataFrame, model: Classifier, untrained: float = 0.5
) -> DataFrame:
    """Replace ``features`` with the predicted ``probability``, using a native Spark expression."""
    probability = F.lit(untrained)
    if model is not None:
        terms = [
            f"{w!r}D * features[{i}]"
            for i, w in enumerate(map(float, model.coefficients))
        ]
        probability = 1 / (1 + F.exp(-F.expr(" + ".join(terms)) - model.intercept))
    return df.withColumn("probability", probability).drop("features")


def compute_ranking_metrics(
    predictions: DataFrame, label_column: str
) -> dict[str, float | None]:
    """Compute the example count, positive count and ROC AUC from a histogram of scores."""
    preceding_bins = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    u_statistic = "sum(yes * (coalesce(lower_no, 0) + no / 2))"
    return (
        predictions.groupBy(F.expr(f"int(probability * {AUC_BINS}) AS step"))
        .agg(
            F.expr(f"count_if({label_column}) AS yes"),
            F.expr(f"count_if(NOT {label_column}) AS no"),
        )
        .withColumn("lower_no", F.sum("no").over(preceding_bins))
        .agg(
            F.expr("sum(yes + no) AS examples"),
            F.expr("sum(yes) AS positives"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(yes)) * sum(no)) AS area_under_roc"
            ),
        )
        .first()
        .asDict()
    )


def report_metrics(
    store: Store, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's held-out metrics and write them to the ``model_quality`` table."""
    log.info("held-out quality of %s: %s", name, dict(metrics))
    rows = [(name, metric, value) for metric, value in metrics.items()]
    table = layout.MODEL_QUALITY
    store.replace(table, small_table(store.spark, rows, table.columns), [(name,)])


def save_classifier(store: Store, name: str, model: Classifier) -> None:
    """Save ``model`` as the latest version of the named classifier, unless it is None."""
    if model is not None:
        write_id = new_write_id()
        model.save(f"{store.root}/models/{name}/{write_id}")
        store.journal.add(write_id, tables=[], model=name)


def load_classifier(store: Store, name: str) -> Classifier:
    """Load the latest version of the named classifier, or return None if it was never saved."""
    write_ids = [
        entry["write_id"]
        for entry in store.journal.entries()
        if entry.get("model") == name
    ]
    if not write_ids:
        return None
    return LogisticRegressionModel.load(f"{store.root}/models/{name}/{write_ids[-1]}")
