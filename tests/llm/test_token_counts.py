import math

from editatlas.llm.queries import token_length_histogram
from editatlas.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode,
    read_parquet_rows,
    generate_sentence,
)
from tests.support import assert_same_rows


def expected_histogram(texts):
    lengths = [len(encode(text)) for text in texts]
    return [
        (
            length,
            lengths.count(length),
            sum(n > length for n in lengths),
            sum(n for n in lengths if n > length),
            len(lengths),
            sum(lengths),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length in set(lengths)
    ]


def test_histogram_truncated_totals_and_quantiles_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(n % 70, n % 35) for n in range(2500)),
        generate_sentence(0, 50_000),
    ]
    docs = documents(spark, [(n % 10 or None, text) for n, text in enumerate(texts)])
    histogram = length_histogram(docs, lengths_per_block=8)
    assert_same_rows(histogram, expected_histogram(texts))

    lengths = sorted(len(encode(text)) for text in texts)
    limits = [*range(120), lengths[-1], 10**12]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    expected = [
        (
            k,
            sum(n > k for n in lengths),
            retained_tokens[k],
            sum(lengths) - retained_tokens[k],
        )
        for k in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), expected)

    probabilities = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    expected_quantiles = [
        (p, lengths[max(math.ceil(p * len(lengths)) - 1, 0)]) for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), expected_quantiles)


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(documents(spark, [])).collect() == []


def test_query_counts_all_documents(spark, tiny_data):
    texts = [doc["text"] for doc in read_parquet_rows(tiny_data, "documents")]
    assert_same_rows(
        token_length_histogram(spark, tiny_data), expected_histogram(texts)
    )
