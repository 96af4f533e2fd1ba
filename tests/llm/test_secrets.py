import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editatlas.llm.queries import secret_spans
from editatlas.llm.secrets import (
    SecretRules,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_parquet_rows

# All credentials in this module are fake test values.
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9bTn4KdW8sYc3HfJ"
HEX_TOKEN = "3f9a1c7e5b2d8046af13c9e7"
AWS_ACCESS_KEY = "AKIA" + "Q7ZP2LXV9BTN4KDW"
FRAGMENTS = [
    HIGH_ENTROPY_TOKEN,
    HEX_TOKEN,
    HEX_TOKEN[:-1],
    AWS_ACCESS_KEY,
    AWS_ACCESS_KEY[:-1],
    "Token",
    "api_key",
    "PASSWD",
    "ſecret",
]
FRAGMENTS += [
    "=",
    ":",
    " = ",
    '"',
    " ",
    " ",
    "😀",
    "\n",
    "﻿",
    "abc",
    "hunter22",
    "example",
]

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def entropy(token, window):
    histograms = (
        Counter(token[i : i + window]).values() for i in range(len(token) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in histograms
    )


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans(text):
    entropy_spans = {
        ("entropy", *match.span())
        for rule in SecretRules().classes
        for match in re.finditer(f"[{rule.alphabet}]{{{rule.window},}}", text)
        if "example" not in match[0] and entropy(match[0], rule.window) >= rule.min_bits
        if not re.search(rule.unless, match[0])
    }
    return sorted(
        find_pattern_spans(text) + sorted(entropy_spans), key=lambda span: span[1]
    )


def reference_redact(text):
    secret_offsets = {
        i for _, start, end in find_secret_spans(text) for i in range(start, end)
    }
    return re.sub(
        "\1+",
        "[SECRET]",
        "".join("\1" if i in secret_offsets else c for i, c in enumerate(text)),
    )


def test_spans_and_redactions_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "token=token: hunter22"]
    docs_df = documents(
        spark, [(n % 300 or None, text) for n, text in enumerate(texts)]
    )
    rules = SecretRules(allowed=("example",))
    actual = [row.spans for row in scan_secrets(docs_df, rules).collect()]
    assert actual == [find_secret_spans(text or "") for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
        "entropy",
    }
    redacted_df = redact_secrets(docs_df, rules)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        text and reference_redact(text) for text in texts
    ]


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    rule = SecretRules().classes[-1]
    tokens = [
        "".join(rng.choices(rule.alphabet[:n], k=rule.window + n - 1))
        for n in range(1, 68)
    ]
    actual = (
        documents(spark, enumerate(tokens))
        .select(peak_entropy(F.col("text"), rule))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [entropy(token, rule.window) for token in tokens], abs=1e-8
    )


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "QUICKBROWNFXJMPSVTHELAZYDG",
        "90817263545362718090",
    ]
    texts = [*non_secrets, "token=example", HIGH_ENTROPY_TOKEN]
    actual = scan_secrets(documents(spark, enumerate(texts))).collect()
    assert [row.spans for row in actual] == [
        [],
        [],
        [],
        [("assign", 0, 13)],
        [("entropy", 0, 24)],
    ]


def test_redacts_random_keys_without_keywords_with_high_recall(spark):
    rng, num_samples = random.Random(2), 400
    letters = [
        "abcdef",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
    ]
    alphabets = [
        chars + string.digits for chars in (*letters, f"{string.ascii_letters}+/")
    ]
    key_formats = [
        (alphabet, length) for alphabet in alphabets for length in (20, 23, 24, 32, 40)
    ]
    rows = [
        (format_id, f"use {''.join(rng.choices(alphabet, k=length))} here")
        for format_id, (alphabet, length) in enumerate(key_formats)
        for _ in range(num_samples)
    ]
    redacted_rows = redact_secrets(documents(spark, rows).repartition(8)).collect()
    hits = Counter(
        row.doc_id for row in redacted_rows if row.text == "use [SECRET] here"
    )
    for format_id, (alphabet, length) in enumerate(key_formats):
        assert hits[format_id] / num_samples >= (0.98 if length < 32 else 0.995), (
            alphabet,
            length,
        )


def test_does_not_flag_paths_or_identifiers_with_digits(spark):
    texts = [
        "org/questions/31415/how-to-read-a-date",
        "reports/2023/Annual_Report_v2",
        "parseResponseHeaderLines2",
        "MAX_RETRY_COUNT_FOR_HTTP2_STREAMS",
        "weltmeisterschaftsfinale2014",
        "ab1/" * 2000,
    ]
    assert not any(
        row.spans for row in scan_secrets(documents(spark, enumerate(texts))).collect()
    )


def test_handles_long_text_with_many_secrets_and_empty_input(spark):
    docs_df = documents(spark, [(1, "é token=hunter22 " * 30_000)])
    assert redact_secrets(docs_df).first().text == "é [SECRET] " * 30_000
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_pattern_matches_without_python_udf_or_shuffle(
    spark, small_data, capsys
):
    result_df = secret_spans(spark, small_data)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    actual = {row.doc_id: row for row in result_df.collect()}
    for doc in read_parquet_rows(small_data, "documents"):
        spans = find_pattern_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert actual[doc["doc_id"]][1:5] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
