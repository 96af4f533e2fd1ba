import random
from itertools import combinations

import pytest

from editatlas.literals import small_table
from editatlas.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from editatlas.llm.queries import near_duplicates
from editatlas.llm.stars import star_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_parquet_rows,
    generate_sentence,
)


def find_component_roots(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def cluster_by_brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        }
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (common := len(left & right))
        and 100 * common >= 75 * (len(left) + len(right) - common)
    )
    return sorted(
        (i, len(shingles[i]), root, i == root)
        for i, root in find_component_roots(shingles, edges).items()
    )


def make_edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    Includes exact duplicates, near duplicates around the similarity threshold, a transitive
    chain of matches, and templated texts just below the threshold.
    """
    rng = random.Random(0)

    def replace_words(words, edits):
        positions = set(rng.sample(range(len(words)), edits))
        return " ".join(
            f"new{rng.random()}" if n in positions else w for n, w in enumerate(words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b\nc  d",
        "a b c",
        "a " * 9,
        "a " * 5,
    ]
    texts += [generate_sentence(1, 40)] * 60
    texts += [replace_words(generate_words(2, 100), n % 5) for n in range(150)]
    texts += [replace_words(generate_words(3, 100), 2) for _ in range(60)]
    texts += [
        " ".join(generate_words(4, 400)[pos : pos + 60]) for pos in range(0, 320, 8)
    ]
    texts += [
        f"{generate_sentence(5, 54)} {generate_sentence(100 + n, 9 + n % 2)}"
        for n in range(40)
    ]
    texts += [
        generate_sentence(200 + n // 2, 44 - n % 2 * (10 + n // 2 % 2))
        for n in range(40)
    ]
    texts += [
        generate_sentence(6, 70_000),
        generate_sentence(6, 69_000),
        f"{generate_sentence(6, 40_000)} {generate_sentence(7, 30_000)}",
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), MinHashConfig(slice_docs=12, slice_shingles=5000)]
)
def test_groups_match_brute_force(spark, minhash):
    texts = make_edge_case_corpus()
    groups_df = near_duplicate_groups(documents(spark, texts.items()), minhash)
    assert sorted(groups_df.collect()) == cluster_by_brute_force(texts)


def test_query_matches_brute_force(spark, small_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_data, "documents")
    }
    assert sorted(
        near_duplicates(spark, small_data).collect()
    ) == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "SAME"),
        (3, None),
        (3, "own"),
        (4, None),
        (None, "same"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted((row[:2] for row in deduplicated_df.collect()), key=str)
    assert actual == [(1, "same"), (3, "own"), (4, None), (None, "same")]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_star_components_handles_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)] * 2 + [(5, 5)]
    actual = star_components(small_table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == [
        (n, root)
        for n, root in find_component_roots(range(60), edges).items()
        if n != root
    ]
