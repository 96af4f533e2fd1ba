"""Model training queries. Models and their holdout metrics are saved under ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.models import (
    automated_accounts,
    communities,
    early_warning,
    edit_flows,
    editor_country,
    forecast,
    language_regions,
    undo_risk,
)
from editatlas.models.training import in_test_period
from editatlas.operators.edits import article_anon_revisions
from editatlas.plans.dataset import Dataset, open_dataset, output_store
from editatlas.runtime import run_concurrently, materialize


def controversy_early_warning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict an article's probability of becoming controversial from its first 20 revisions."""
    data = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    return early_warning.train(
        store, data.history("ts"), data.articles(), data.contested_pages()
    )


def undo_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability of an immediate undo for article edits in the last three years."""
    data = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    return undo_risk.train(
        store, data.history("ns", "ts"), in_test_period(data.records())
    )


def editor_country_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the editor's country for anonymous edits that are recent or cannot be geolocated."""
    data = open_dataset(spark, data_dir).prepare("ip_map", "article_country")
    return editor_country.train(
        output_store(spark, out_dir),
        article_anon_revisions(data.located_revisions("ts")),
        editor_country.article_country_codes(data.article_country, data.countries()),
        in_test_period(data.records()),
    )


def province_language_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster provinces into eight language regions by the mix of editions that cover them."""
    article_province = open_dataset(spark, data_dir).placed_in("provinces")
    return language_regions.cluster_provinces(
        output_store(spark, out_dir), article_province
    )


def edit_flow_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each edition's country-to-country edit flows on coverage, activity and home bias."""
    data = open_dataset(spark, data_dir)
    flows = data.country_anon_edits()
    observations = edit_flows.flow_observations(
        flows, data.article_country, data.countries()
    )
    return edit_flows.fit_flows(observations)


def edition_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-year forecast of each edition's monthly revisions against the last year."""
    return forecast.backtest_activity(open_dataset(spark, data_dir).revisions("ts"))


def coediting_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's co-editing community and the countries that community writes about."""
    data = open_dataset(spark, data_dir)
    reg_edits = materialize(data.reg_edits())
    members, article_country = run_concurrently(
        spark,
        lambda: communities.find_communities(reg_edits),
        lambda: data.article_country,
    )
    return communities.describe_communities(members, reg_edits, article_country)


def automated_account_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each account's behavioural features, creation activity and bot classification."""
    return _classify_accounts(open_dataset(spark, data_dir), out_dir)


def bot_made_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count bot-created and human-created articles per edition and country."""
    data = open_dataset(spark, data_dir)
    accounts, article_country = run_concurrently(
        spark, lambda: _classify_accounts(data, out_dir), lambda: data.article_country
    )
    creators = automated_accounts.article_creators(data.records())
    return automated_accounts.coverage_by_creator(article_country, creators, accounts)


def _classify_accounts(data: Dataset, out_dir: str | None) -> DataFrame:
    history = data.revisions("ns", "pos", "contributor", "ts", "sha1")
    features = automated_accounts.account_behaviour(history, data.primary_tags())
    return automated_accounts.detect_bots(output_store(data.spark, out_dir), features)
