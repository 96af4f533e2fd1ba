"""Evaluate models on held-out rows, on synthetic data with known structure, or against NumPy."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from editatlas.literals import small_table
from editatlas.models import (
    automated_accounts,
    communities,
    early_warning,
    edit_flows,
    forecast,
    language_regions,
    training,
    undo_risk,
)
from editatlas.plans.dataset import Dataset
from editatlas.plans.learning import queries
from editatlas.storage import layout
from editatlas.storage.store import Store
from tests.support import (
    START_TIME,
    SqlDefinitionEvaluator,
    assert_same_rows,
    connect_duckdb,
    make_revision_records,
    table,
)

TEST_PERIOD_FILTER = "year(ts) >= (SELECT year(max(ts)) - 2 FROM revision_history)"


@pytest.fixture(scope="module")
def definitions(medium_data):
    return SqlDefinitionEvaluator(connect_duckdb(medium_data))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def read_quality_metrics(store):
    return {row.metric: row.value for row in store.read(layout.MODEL_QUALITY).collect()}


def area_under_roc(rows):
    """Compute ROC AUC from rows whose last two fields are the label and the probability."""
    labels = np.array([row[-2] for row in rows])
    assert all(0 <= row[-1] <= 1 for row in rows)
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_controversy_early_warning(spark, medium_data, definitions, store):
    rows = queries.controversy_early_warning(spark, medium_data, store.root).collect()
    expected = definitions.rows(
        "page_scores",
        """SELECT wiki, page, controversy_score >= 1000 FROM {}
        SEMI JOIN (FROM revision_history WHERE ns = 0) USING (wiki, page)
        WHERE num_revisions >= 20""",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert area_under_roc(rows) >= 0.7
    assert read_quality_metrics(store)["area_under_roc"] == pytest.approx(
        area_under_roc(rows), abs=1e-3
    )
    new_records = make_revision_records(
        1, "ABCABDABCD" * 2, "xy" * 10
    ) + make_revision_records(2, "A" * 19, "x" * 19)
    assert (
        early_warning.predict(
            store, table(spark, "revision_history", new_records)
        ).count()
        == 1
    )


def test_features_do_not_leak_future_data(spark):
    prefix = ("ABcABDAB-D" * 2, "xyxzw" * 4)
    pages = [
        make_revision_records(0, prefix[0] + editor, prefix[1] + sha1)
        for editor, sha1 in ("Az", "cq")
    ]
    first_df, second_df = (
        table(spark, "revision_history", records) for records in pages
    )
    assert_same_rows(
        early_warning.early_features(first_df), early_warning.early_features(second_df)
    )
    first_df, second_df = (
        undo_risk.edit_features(df).where("revision < 20")
        for df in (first_df, second_df)
    )
    assert_same_rows(first_df.drop("undone"), second_df.drop("undone"))
    assert first_df.exceptAll(second_df).count() == 1


def test_undo_risk_model(spark, medium_data, definitions, store):
    rows = queries.undo_risk_model(spark, medium_data, store.root).collect()
    expected = definitions.rows(
        "ordered_revisions",
        f"""SELECT wiki, page, revision, undone FROM {{}}
        WHERE ns = 0 AND number > 1 AND next_ts IS NOT NULL AND {TEST_PERIOD_FILTER}""",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert area_under_roc(rows) >= 0.7
    new_records = make_revision_records(1, "AbAb", "xyxy") + make_revision_records(
        2, "ABCD", "wxyz"
    )
    risks_df = undo_risk.predict(
        store, table(spark, "revision_history", new_records)
    ).orderBy("page")
    edit_war_risk, no_revert_risk = (row.probability for row in risks_df.collect())
    assert edit_war_risk > no_revert_risk


@pytest.mark.parametrize("label", [False, True])
def test_classifier_handles_single_class_training_data(spark, store, label):
    rows = [([1.0], label), ([2.0], label)]
    train_df = small_table(spark, rows, "features array<double>, y boolean")
    training.save_classifier(store, "constant", training.fit_classifier(train_df, "y"))
    scored_df = training.with_probability(
        train_df, training.load_classifier(store, "constant")
    )
    assert all(abs(row.probability - label) < 0.5 for row in scored_df.collect())


def test_editor_country_model(spark, medium_data, definitions, store):
    rows = queries.editor_country_model(spark, medium_data, store.root).collect()
    revisions = definitions.rows(
        "article_anon_revisions",
        f"SELECT * EXCLUDE (ts), iso2 IS NULL OR {TEST_PERIOD_FILTER} FROM {{}}",
    )
    assert_same_rows(
        [row[:4] for row in rows], [row[:4] for row in revisions if row[4]]
    )
    train_counts = Counter(row[3] for row in revisions if not row[4])
    assert {row.predicted_iso2 for row in rows} <= set(train_counts)
    labelled = [row for row in rows if row.iso2]
    accuracy = np.mean([row.iso2 == row.predicted_iso2 for row in labelled])
    baseline = np.mean(
        [row.iso2 == train_counts.most_common(1)[0][0] for row in labelled]
    )
    assert accuracy >= baseline + 0.1
    expected = {
        "examples": len(labelled),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert read_quality_metrics(store) == pytest.approx(expected)


def test_clustering_handles_fewer_language_distributions_than_clusters(spark, store):
    placements = [("aawiki", 1), ("aawiki", 2), ("aawiki", 2), ("bbwiki", 3)]
    placements_df = small_table(spark, placements, "wiki string, gid bigint")
    result_df = language_regions.cluster_provinces(store, placements_df)
    assert_same_rows(result_df, [(1, 1, 1, 0.0), (2, 2, 1, 0.0), (3, 1, 0, 0.0)])


def test_edit_flow_regression(spark, medium_data, definitions):
    definitions.rows("country_code_fix")
    rows = definitions.rows(
        "country_anon_edits",
        """SELECT wiki, ln(num_revisions), 1,
            ln((SELECT count(*) FROM article_country a WHERE a.wiki = f.wiki AND a.gid = c.gid)),
            ln(sum(num_revisions) OVER (PARTITION BY wiki, editor_iso2)),
            (editor_iso2 IS NOT DISTINCT FROM iso_a2)::INT
        FROM {} f JOIN country_code_fix c ON gid = country_gid WHERE editor_iso2 IS NOT NULL""",
    )
    expected = []
    for wiki, group in pd.DataFrame(rows).groupby(0):
        y = group[1].to_numpy()
        x = group.iloc[:, 2:].to_numpy()
        coefficients, _, rank, _ = np.linalg.lstsq(x, y)
        if len(y) >= 30 and rank == 4:
            rmse = np.sqrt(np.mean((y - x @ coefficients) ** 2))
            expected.append((wiki, len(y), *coefficients, rmse))
    assert expected
    assert_same_rows(queries.edit_flow_regression(spark, medium_data), expected)


def test_regression_skips_collinear_wikis_and_zeroes_rounding_errors(spark):
    rows = []
    for n in range(40):
        a = np.log(n % 7 + 1)
        o = np.log(n % 5 + 2)
        local = float(n % 2)
        rows += [
            ("exact", 2 * a - local, a, o, local),
            ("collinear", o, a, 2 * a + 1, local),
        ]
        rows += [("constant", a, a, o, 0.0)]
    schema = "wiki string, edits double, articles double, origin double, local double"
    (fit,) = edit_flows.fit_flows(small_table(spark, rows, schema)).collect()
    assert tuple(fit) == (
        "exact",
        40,
        0.0,
        pytest.approx(2),
        0.0,
        pytest.approx(-1),
        0.0,
    )


def test_edition_activity_forecast(spark, medium_data, definitions):
    rows = queries.edition_activity_forecast(spark, medium_data).collect()
    months_sql = "SELECT wiki, date_trunc('month', ts)::DATE FROM {}"
    counts = Counter(definitions.rows("distinct_revisions", months_sql))
    latest = max(month for _, month in counts)
    test_months = [
        day.date() for day in pd.date_range(end=latest, periods=13, freq="MS")[:-1]
    ]
    expected = [
        (
            wiki,
            month,
            counts[wiki, month],
            counts[wiki, month.replace(year=month.year - 1)],
        )
        for wiki in {wiki for wiki, month in counts if month < test_months[0]}
        for month in test_months
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < np.inf for row in rows)
    error, baseline_error = (
        sum(abs(row.actual - row[i]) for row in rows) for i in (4, 3)
    )
    assert error < baseline_error

    revisions_df = Dataset(spark, medium_data).revisions("ts")
    doubled_df = revisions_df.union(
        revisions_df.where(f"ts >= TIMESTAMP_NTZ '{test_months[0]}'")
    )
    forecast_df = forecast.backtest_activity(doubled_df).select(
        "wiki", "month", "forecast"
    )
    assert_same_rows(forecast_df, [(row.wiki, row.month, row.forecast) for row in rows])


def test_forecast_tracks_steep_growth_and_uses_older_history(spark):
    def compute_forecast_total(year_expr):
        ts_expr = f"make_timestamp_ntz({year_expr}, id % 12 + 1, 1, 0, 0, 0) AS ts"
        revisions_df = spark.range(120_012).selectExpr("'aawiki' AS wiki", ts_expr)
        return sum(
            row.forecast for row in forecast.backtest_activity(revisions_df).collect()
        )

    fourfold_growth_template = (
        "if(id = 0, 2023, if(id < 12, {}, if(id < 24012, 2020, 2021)))"
    )
    total_with_older, total_with_newer = (
        compute_forecast_total(fourfold_growth_template.format(year))
        for year in (2015, 2019)
    )
    assert (
        total_with_older != total_with_newer
        and 3 * 96_000 < total_with_older < 5 * 96_000
    )


def test_recovers_planted_communities_despite_hub_article(spark):
    rng = random.Random(9)
    edits = [("aawiki", 999, account, 1) for account in range(60)]
    for account in range(60):
        sampled_pages = rng.sample(range(8), 6)
        edits += [
            ("aawiki", 10 * (account // 20) + page, account, 3)
            for page in sampled_pages
        ]
    schema = "wiki string, page bigint, contributor bigint, num_revisions bigint"
    reg_edits_df = small_table(spark, edits, schema)
    placements = [("aawiki", page, page // 10) for page in range(30)]
    result_df = communities.describe_communities(
        communities.find_communities(reg_edits_df),
        reg_edits_df,
        small_table(spark, placements, layout.ARTICLE_COUNTRY.columns),
    )
    assert_same_rows(
        result_df.select("contributor", "community_size", "top_gids", "top_share"),
        [(account, 20, str(account // 20), 1.0) for account in range(60)],
    )


def test_coediting_communities_cover_every_account(spark, small_data):
    rows = queries.coediting_communities(spark, small_data).collect()
    accounts_sql = "SELECT DISTINCT wiki, contributor FROM {}"
    expected = SqlDefinitionEvaluator(connect_duckdb(small_data)).rows(
        "article_reg_edits", accounts_sql
    )
    assert_same_rows([row[:2] for row in rows], expected)
    sizes = Counter((row.wiki, row.community) for row in rows)
    assert all(row.community_size == sizes[row.wiki, row.community] for row in rows)


def test_detects_slow_bot_missed_by_heuristics(spark, store):
    rng, edits = random.Random(10), defaultdict(list)
    edit_intervals = {1: 20, 2: 30, 3: 45, 4: 60, 5: 900}
    for bot, seconds in edit_intervals.items():
        for n in range(150 if seconds <= 60 else 120):
            edits[1000 * bot + n].append(
                (bot, START_TIME + dt.timedelta(seconds=n * seconds), "stub")
            )
    for human in range(100, 140):
        for page in rng.sample(sorted(edits), 6):
            for n in range(rng.randint(4, 9)):
                evening_ts = START_TIME + dt.timedelta(
                    days=human + n, hours=rng.randint(18, 22)
                )
                edits[page].append((human, evening_ts, rng.choice("abc")))
    records = [
        ("aawiki", 0, page, pos, pos, account, None, ts, sha1)
        for page, history in edits.items()
        for pos, (account, ts, sha1) in enumerate(history)
    ]
    history_df = table(spark, "revision_history", records)
    tagged_df = history_df.selectExpr(
        "wiki", "page", "page AS id", "7L AS gid"
    ).distinct()
    behaviour_df = automated_accounts.account_behaviour(history_df, tagged_df)
    accounts_df = automated_accounts.detect_bots(store, behaviour_df)
    assert {
        row.contributor for row in accounts_df.where("is_automated").collect()
    } == set(edit_intervals)
    assert (
        accounts_df.where("contributor = 5")
        .where(automated_accounts.IS_OBVIOUS_BOT)
        .isEmpty()
    )


def test_detects_low_volume_bot_given_strong_evidence(spark, store):
    rng, edits = random.Random(11), defaultdict(list)
    bots = range(1, 31)
    low_volume_bot = 50
    newcomer = 51
    for account, num_pages in (
        dict.fromkeys(bots, 50) | {low_volume_bot: 19, newcomer: 1}
    ).items():
        for n in range(num_pages):
            edits[1000 * account + n].append(
                (account, START_TIME + dt.timedelta(seconds=n), "stub")
            )
    stubs = sorted(edits)
    for bot in bots:
        for page in rng.sample(stubs, 10) * 2:
            edits[page].append(
                (bot, START_TIME + dt.timedelta(minutes=5), f"fix{len(edits[page])}")
            )
    for human in range(100, 120):
        for n, page in enumerate(rng.sample(stubs, rng.randint(30, 70)) * 3):
            evening_ts = START_TIME + dt.timedelta(days=n, hours=rng.randint(18, 22))
            edits[page].append((human, evening_ts, f"text{len(edits[page])}"))
    for one_time_editor in range(1000, 3000):
        edits[rng.choice(stubs)].append(
            (one_time_editor, START_TIME, f"note{one_time_editor}")
        )
    records = [
        ("aawiki", 0, page, pos, pos, account, None, ts, sha1)
        for page, history in edits.items()
        for pos, (account, ts, sha1) in enumerate(history)
    ]
    history_df = table(spark, "revision_history", records)
    tagged_df = history_df.selectExpr(
        "wiki", "page", "page AS id", "7L AS gid"
    ).distinct()
    behaviour_df = automated_accounts.account_behaviour(history_df, tagged_df)
    accounts_df = automated_accounts.detect_bots(store, behaviour_df)
    assert {row.contributor for row in accounts_df.collect() if row.is_automated} == {
        *bots,
        low_volume_bot,
    }
    creators_df = automated_accounts.article_creators(history_df)
    coverage = automated_accounts.coverage_by_creator(
        tagged_df, creators_df, accounts_df
    ).first()
    assert (coverage.num_by_bots, coverage.num_by_people) == (30 * 50 + 19, 1)

    no_active_humans_df = behaviour_df.where("contributor NOT BETWEEN 100 AND 119")
    single_class_df = automated_accounts.detect_bots(store, no_active_humans_df)
    assert {
        row.contributor for row in single_class_df.collect() if row.is_automated
    } == set(bots)


def test_bot_made_coverage_splits_articles_by_creator_type(spark, small_data):
    accounts = queries.automated_account_detection(spark, small_data).collect()
    bots = {(row.wiki, row.contributor) for row in accounts if row.is_automated}
    assert 0 < len(bots) < 0.02 * len(accounts)
    assert all(0 < row.probability < 1 for row in accounts)
    definitions = SqlDefinitionEvaluator(connect_duckdb(small_data))
    creators_sql = "SELECT wiki, page, contributor FROM {} WHERE number = 1"
    creators = {
        row[:2]: row[2] for row in definitions.rows("ordered_revisions", creators_sql)
    }
    total, by_bots = Counter(), Counter()
    for wiki, page, gid in definitions.rows("article_country"):
        total[wiki, gid] += 1
        by_bots[wiki, gid] += (wiki, creators[wiki, page]) in bots
    assert_same_rows(
        queries.bot_made_coverage(spark, small_data).drop("share_of_people"),
        [(*key, n, by_bots[key], n - by_bots[key]) for key, n in total.items()],
    )
