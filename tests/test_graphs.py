import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from editatlas.literals import small_table
from editatlas.operators import pagerank
from editatlas.operators.camps import conflict_camps
from editatlas.operators.components import connected_components
from editatlas.plans.conflict import queries
from editatlas.reports.conflicts import revert_rank
from tests import brute_force
from tests.support import SqlDefinitionEvaluator, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def definitions(small_data):
    return SqlDefinitionEvaluator(connect_duckdb(small_data))


@pytest.mark.parametrize("links_per_batch", [16, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_batch):
    rng = random.Random(7)
    nodes = [str(n) for n in rng.sample(range(200), 200)]
    graphs = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [("hub", node) for node in nodes] + [("lone", "lone")],
        "noise": [tuple(rng.sample(nodes, 2)) for _ in range(110)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = small_table(spark, rows, "graph string, a string, b string")
    expected = [
        (name, node, root)
        for name, edges in graphs.items()
        for node, root in brute_force.components(itertools.chain(*edges), edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(edges_df, ["graph"], links_per_batch), expected
    )


def expected_ranks(events):
    weights = defaultdict(Counter)
    for wiki, reverter, reverted in events:
        if reverter and reverted and reverter != reverted:
            weights[wiki][reverted, reverter] += 1
    rows = []
    for wiki, edges in weights.items():
        made, received = Counter(), Counter()
        for (reverted, reverter), count in edges.items():
            made[reverter] += count
            received[reverted] += count
        rows += [
            (wiki, e, made[e], received[e], s)
            for e, s in brute_force.pagerank(edges).items()
        ]
    return rows


def test_revert_rank_matches_reference_pagerank(spark, small_data, definitions):
    events = definitions.rows(
        "revert_events", "SELECT wiki, reverter, reverted FROM {}"
    )
    assert_same_rows(queries.revert_rank(spark, small_data), expected_ranks(events))


def test_revert_rank_with_hubs_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "HUB_EDGES", 2)
    events = [("aawiki", editor, "hub") for editor in ("a", "b", "b", "c", "", "hub")]
    events += [("aawiki", "hub", "a"), ("bbwiki", "a", "b")]
    events_df = small_table(
        spark, events, "wiki string, reverter string, reverted string"
    )
    assert_same_rows(revert_rank(events_df), expected_ranks(events))


def assert_stable_partition(camps_df, pairs):
    rows = camps_df.collect()
    camp = {row[:3]: row.camp for row in rows}
    total, cross_camp = Counter(), Counter()
    for wiki, page, a, b, reverts in pairs:
        for editor in (a, b):
            total[wiki, page, editor] += reverts
            cross_camp[wiki, page, editor] += reverts * (
                camp[wiki, page, a] != camp[wiki, page, b]
            )
    assert_same_rows(
        rows, [(*key, total[key], camp[key], cross_camp[key]) for key in total]
    )
    assert all(
        2 * cross_camp[key] >= total[key] and camp[key] in (0, 1) for key in total
    )
    for _, editors in itertools.groupby(sorted(camp), key=lambda key: key[:2]):
        assert camp[next(editors)] == 0


def test_conflict_camps_form_stable_partition(spark, small_data, definitions):
    pairs = [row[:5] for row in definitions.rows("mutual_revert_pairs")]
    assert_stable_partition(queries.conflict_camps(spark, small_data), pairs)


def test_conflict_camps_are_independent_per_page(spark):
    rng = random.Random(8)
    pairs = [
        ("aawiki", page, a, b, rng.randint(2, 9))
        for page, editors in enumerate([["", *"abcdefghijk"], "abcde", "abc"])
        for a, b in itertools.combinations(editors, 2)
    ]
    schema = (
        "wiki string, page bigint, editor_a string, editor_b string, num_reverts bigint"
    )
    pairs_df = small_table(spark, pairs, schema)
    camps_df = conflict_camps(pairs_df)
    assert_stable_partition(camps_df, pairs)
    assert_same_rows(
        conflict_camps(pairs_df.filter("page = 2")), camps_df.filter("page = 2")
    )


def test_conflict_camps_iterations_do_not_broadcast(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        # Adaptive query execution only finalizes join strategies at runtime.
        writer._df.collect()
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    pairs = [("aawiki", 1, "hub", editor, 2) for editor in "abcdefgh"]
    schema = (
        "wiki string, page bigint, editor_a string, editor_b string, num_reverts bigint"
    )
    assert_stable_partition(conflict_camps(small_table(spark, pairs, schema)), pairs)
    assert any("their_claim" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
