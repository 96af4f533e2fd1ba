import random
import re

import numpy as np
import pytest

from editatlas.literals import small_table
from editatlas.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from editatlas.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    compute_edit_distances,
    read_parquet_rows,
    generate_sentence,
    add_conflicting_columns,
)


def benchmark(spark, rows):
    return add_conflicting_columns(
        small_table(spark, rows, "item_id long, text string")
    )


def normal(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def corrupt_text(text, edits, rng):
    """Apply random character edits to produce deliberately corrupted test data."""
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return text


def find_contaminated_spans(item, text, rule):
    """Yield ``(edits, start, stop)`` for each leaked item span, using a full Levenshtein matrix."""
    min_length = min(len(item), rule.passage_length)
    item_chars, text_chars = (np.array([*map(ord, s)]) for s in (item, text))
    columns = np.arange(len(text) + 1, dtype=np.int16)
    rows = np.zeros((len(item) + 1 - min_length, len(columns)), np.int16)
    for length in range(1, len(item) + 1):
        rows = rows[: len(item) + 1 - length]
        next_rows = rows + 1
        mismatches = item_chars[length - 1 :][: len(rows), None] != text_chars
        next_rows[:, 1:] = np.minimum(next_rows[:, 1:], rows[:, :-1] + mismatches)
        rows = np.minimum.accumulate(next_rows - columns, axis=1) + columns
        if length >= min_length:
            edits = rows.min(axis=1)
            for start in np.flatnonzero(edits <= rule.edit_budget(length)).tolist():
                yield int(edits[start]), start, start + length


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(q=3, error_percent=20, passage_length=40)]
)
def test_leaks_match_brute_force_alignment(spark, rule):
    rng = random.Random(rule.q)
    items = [
        generate_sentence(seed, words) for seed, words in enumerate([5, 9, 16, 36])
    ]
    texts = []
    for seed in range(100, 220):
        item = rng.choice(items)
        corrupted = corrupt_text(
            item, rng.randint(0, len(item) * rule.error_percent // 60), rng
        )
        texts.append(
            generate_sentence(seed, seed % 5)
            + corrupted
            + generate_sentence(-seed, seed % 3)
        )
    for seed in range(220, 280):
        length = rule.passage_length + rng.randint(-12, 40)
        pos = rng.randrange(len(items[-1]) - length)
        edits = rng.randint(0, length * rule.error_percent // 70)
        corrupted = corrupt_text(items[-1][pos : pos + length], edits, rng)
        texts.append(
            generate_sentence(seed, seed % 5)
            + corrupted
            + generate_sentence(-seed, seed % 3)
        )
    expected_pairs, passages = set(), {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for edits, start, stop in find_contaminated_spans(item, normal(text), rule):
                expected_pairs.add((doc_id, item_id))
                if stop - start < 2 * rule.passage_length:
                    key = (doc_id, item_id, start // rule.passage_length)
                    passages.setdefault(key, []).append(
                        (edits, start - stop, item[start:stop])
                    )
    expected = {(*key, min(candidates)[0]) for key, candidates in passages.items()}
    docs_df = documents(spark, enumerate(texts))
    actual = find_leaks(
        docs_df, benchmark(spark, enumerate(items)), rule, block_characters=200
    ).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert {row[:2] for row in actual} == expected_pairs
    assert 30 < len({row.doc_id for row in actual}) < len(texts)
    for row in actual:
        span = re.sub(" +", " ", texts[row.doc_id][row.start : row.end])
        best_rank = min(passages[row[:3]])[:2]
        best = [passage[2] for passage in passages[row[:3]] if passage[:2] == best_rank]
        assert any(
            compute_edit_distances(passage, span)[-1] == row.edits for passage in best
        )


def test_detects_excerpt_at_every_offset(spark):
    items = [generate_sentence(1, 24), generate_sentence(2, 70)]
    length = MatchRule().passage_length
    excerpts = [
        (n, pos)
        for n, item in enumerate(items)
        for pos in range(len(item) + 1 - length)
    ]
    texts = [
        f"{'x' * 20}{items[n][pos : pos + length]}{'y' * 20}" for n, pos in excerpts
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    assert sorted(find_leaks(docs_df, benchmark_df).filter("edits = 0").collect()) == [
        (doc_id, n, pos // length, 0, 20, 20 + length)
        for doc_id, (n, pos) in enumerate(excerpts)
    ]
    assert drop_contaminated(docs_df, benchmark_df).collect() == []


def test_edit_budget_scales_with_excerpt_length(spark):
    # Synthetic, deliberately corrupted excerpts. Every 80-character window contains all the edits.
    item = generate_sentence(3, 90).replace(" ", "")
    texts = []
    for edits in (10, 11):
        chars = list(item[35:135])
        chars[24 : 24 + 5 * edits : 5] = "x" * edits
        texts.append("".join(chars))
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, item)])
    )
    assert leaks_df.collect() == [(0, 7, 0, 10, 0, 100)]


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    item = "Which river flows through the invented town of Ösmark, and why?"
    prefix = "😀 " + generate_sentence(1, 500) * 1000
    uppercased = item.upper().replace(" ", " |\n")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{prefix} {item}"),
        (11, uppercased),
        (11, uppercased),
        (None, item),
    ]
    split_item_rows = [(12, item[:30]), (13, item[30:])]
    benchmark_df = benchmark(
        spark,
        [(None, item), (None, item), (2, None), (3, ""), (4, "one"), (5, "!" * 50)],
    )
    docs_df = documents(spark, rows + split_item_rows)
    actual = find_leaks(docs_df, benchmark_df).collect()
    assert [row.doc_id for row in actual] == [10, 11, 11, None]
    assert actual[0] == (10, None, 0, 0, len(prefix) + 1, len(prefix) + len(item))
    clean_df = drop_contaminated(docs_df, benchmark_df, block_characters=100)
    assert clean_df.columns == docs_df.columns
    assert [row.doc_id for row in clean_df.collect()] == [
        *range(len(EDGE_CASE_TEXTS)),
        12,
        13,
    ]


def test_searches_repetitive_text_in_chunks(spark):
    item = "a" * 60 + generate_sentence(1, 8)
    docs_df = documents(spark, [(1, "a" * 100_000 + item), (2, "a" * 1000)])
    assert [
        row[:4] for row in find_leaks(docs_df, benchmark(spark, [(7, item)])).collect()
    ] == [(1, 7, 0, 0)]


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, generate_sentence(1, 20))]
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).collect() == []
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, small_data):
    docs = read_parquet_rows(small_data, "documents")
    items = read_parquet_rows(small_data, "benchmark")
    expected = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    assert (
        expected
        and {row[:2] for row in benchmark_leaks(spark, small_data).collect()}
        == expected
    )
