import numpy as np
import pytest

from editatlas.literals import small_table
from editatlas.llm.neighbours import LSHForestConfig, measure_recall, nearest_neighbours
from editatlas.llm.queries import nearest_embeddings
from tests.llm.corpus import read_parquet_rows, add_conflicting_columns


def embeddings(spark, rows):
    return add_conflicting_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def find_nearest_pairs(scores, query_ids):
    return {
        (q, n)
        for q in query_ids
        for n in np.argsort(-scores[q].round(12), kind="stable")[:5]
    }


def test_query_reaches_90_percent_recall_with_exact_scores(spark, medium_data):
    scores = compute_cosine_similarities(
        np.array(
            [row["embedding"] for row in read_parquet_rows(medium_data, "embeddings")]
        )
    )
    expected = find_nearest_pairs(scores, range(0, len(scores), 50))
    actual = sorted(nearest_embeddings(spark, medium_data).collect())
    assert [row["rank"] for row in actual] == [1, 2, 3, 4, 5] * (len(expected) // 5)
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert [r.score for r in actual] == pytest.approx(
        [scores[r.query_id, r.vec_id] for r in actual], 1e-12
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_sharded_search_handles_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 16))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 10 = 0")
    options = {"trees": 16, "shard_rows": 200, "block_queries": 25}
    exact_df = nearest_neighbours(
        df, queries_df, settings=LSHForestConfig(miss_probability=0, **options)
    )
    expected = find_nearest_pairs(
        compute_cosine_similarities(vectors), range(0, 600, 10)
    )
    assert {(row.query_id, row.vec_id) for row in exact_df.collect()} == expected
    assert measure_recall(df, queries_df, settings=LSHForestConfig(**options)) >= 0.95


def test_deduplicates_heavily_repeated_vector_id(spark):
    df = spark.range(30_000).selectExpr(
        "least(id, 3) AS vec_id", "array(1D, id) AS embedding"
    )
    actual = nearest_neighbours(df, df.filter("vec_id = 3")).collect()
    assert sorted(row[:3] for row in actual) == [(3, 1, 2), (3, 2, 1), (3, 3, 0)]
    assert min(row.score for row in actual) == pytest.approx(0.1**0.5)


def test_multiple_query_blocks_do_not_replicate_vectors_or_change_results(spark):
    embedding_expr = (
        "transform(sequence(1, 8), axis -> double(hash(id, axis))) AS embedding"
    )
    df = spark.range(300).selectExpr("id AS vec_id", embedding_expr)
    single_block_df, multi_block_df = (
        nearest_neighbours(
            df, df, settings=LSHForestConfig(8, shard_rows=100, block_queries=n)
        )
        for n in (300, 7)
    )
    assert (
        "Generate" not in multi_block_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(multi_block_df.collect()) == sorted(single_block_df.collect())


def test_handles_invalid_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    rows = [
        (0, [1, 0]),
        (1, [1e300, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [-1, 0]),
        (3, [5, 0]),
    ]
    rows += [(None, [1, 0]), (4, [1, 0, 0]), *enumerate(invalid_vectors, 10)]
    df = embeddings(spark, rows)
    actual = nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2, 3)")).collect()
    assert sorted(actual) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]
    assert nearest_neighbours(embeddings(spark, []), df).collect() == []
    assert nearest_neighbours(df, embeddings(spark, [])).collect() == []
