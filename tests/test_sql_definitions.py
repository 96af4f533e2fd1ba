"""Test that queries match their SQL definitions run in DuckDB and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from editatlas.plans import catalog
from tests.support import SqlDefinitionEvaluator, assert_same_rows, connect_duckdb

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(catalog.discover_sql_files()))


@cache
def definitions(data_dir):
    return SqlDefinitionEvaluator(connect_duckdb(data_dir))


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a (columns, rows, plan) future per selected case; small queries run concurrently."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return result_df.columns, result_df.collect(), plan

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in selected_tests if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_no_rows_for_empty_tables(outcomes, name, data):
    _, rows, _ = outcomes[name, data].result()
    assert rows == []


def test_definition_runs_as_one_statement(small_data):
    statement = catalog.build_sql_statement("country_anon_edits")
    rows = connect_duckdb(small_data).execute(statement).fetchall()
    assert_same_rows(rows, definitions(small_data).rows("country_anon_edits"))
