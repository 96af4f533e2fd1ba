import random

import pytest
from pyspark.errors import PySparkException

from editatlas.literals import small_table
from editatlas.operators import controversy, reverts
from editatlas.operators.sequences import SEGMENT_SETTING
from editatlas.sources.tables import distinct_revisions
from tests import brute_force
from tests.support import assert_same_rows, make_revision_records, table

# Each case is (editors, hashes, hand-computed score).
CONTROVERSY_CASES = [
    ("ABABA", "pqpqp", 0),  # strictly alternating edits produce only self-reverts
    ("AABABcB", "xxxxxxx", 6),  # the pair with three reverts is excluded
    ("BABAcA", "yyyyyy", 6),  # when two pairs tie, the more active one is excluded
    ("AA-A-B-", "zzzzzzz", 6),  # hidden editors count as a single editor
    ("ABAcA", "zzzzz", 0),  # the previous page's last hash is not carried over
    ("ABAB", "w-ww", 0),  # a null hash leaves the next revision without a key
    ("AABABcB", "_______", 0),  # empty hashes do not match each other
]


def history(spark, records):
    columns = ("ns", "pos", "contributor", "ip", "ts", "sha1")
    return distinct_revisions(table(spark, "revision_history", records), *columns)


def scores(revisions):
    pages = revisions.select("wiki", "page").distinct()
    return controversy.with_scores(pages, controversy.contested_pages(revisions))


def test_scores_match_hand_computed_values(spark):
    records = [
        r
        for page, case in enumerate(CONTROVERSY_CASES)
        for r in make_revision_records(page, *case[:2])
    ]
    expected = [
        ("aawiki", page, case[2]) for page, case in enumerate(CONTROVERSY_CASES)
    ]
    assert_same_rows(scores(history(spark, records)), expected)


@pytest.mark.parametrize("segment", [2, 16, 10**6])
def test_scores_match_brute_force(spark, setting, segment):
    setting(SEGMENT_SETTING, segment)
    rng, records, expected = random.Random(5), [], []
    for wiki in ("aawiki", "bbwiki"):
        for page in range(30):
            num_revisions = rng.randint(1, 80)
            editors = "".join(rng.choices("AABBCDef-", k=num_revisions))
            hashes = "".join(rng.choices("xxxyyzw-_", k=num_revisions))
            rows = make_revision_records(
                page, editors, hashes, wiki, step=rng.choice([0, 1, 1, 5])
            )
            records += rows + rng.sample(rows, num_revisions // 4)
            expected.append(
                (wiki, page, brute_force.controversy(editors, [r[8] for r in rows]))
            )
    rng.shuffle(records)
    assert sum(score > 0 for *_, score in expected) > 20
    assert_same_rows(scores(history(spark, records)), expected)


def test_page_table_namespace_overrides_latest_revision_namespace(spark):
    moved_page_records = (
        make_revision_records(1, "A", "x", ns=0)
        + make_revision_records(1, "AB", "xy", ns=4)[1:]
    )
    wiki_pages = table(
        spark, "wiki_pages", [("aawiki", 2, 6, "T"), ("aawiki", 3, 0, "U")] * 2
    )
    pages = controversy.resolve_page_namespaces(
        history(spark, moved_page_records + make_revision_records(2, "A", "x")),
        wiki_pages,
    )
    assert_same_rows(pages.select("page", "ns"), [(1, 4), (2, 6), (3, 0)])


def test_score_overflow_raises_error_identifying_page(spark):
    schema = "page int, editor_a string, editor_b string, num_reverts bigint, min_edits bigint"
    pairs = small_table(
        spark, [(1, "a", "b", 2**31, 2**30), (1, "c", "d", 2**31, 2**30)], schema
    )
    weighted = pairs.selectExpr("*", "num_reverts * min_edits AS weight")
    scored = controversy.score_pairs(weighted, ["page"])
    with pytest.raises(PySparkException, match='exceeds 64 bits for {"page":1}'):
        scored.collect()


@pytest.mark.parametrize("segment", [7, 10**6])
def test_restorations_and_undone_edits(spark, setting, segment):
    setting(SEGMENT_SETTING, segment)
    revisions = history(
        spark, make_revision_records(0, "ABCDEFGHIJ", "xyxx-_yx_x", step=3)
    )
    assert_same_rows(
        reverts.find_content_restorations(revisions).drop("wiki", "page"),
        [(2, 0, 1, 60), (6, 1, 4, 240), (7, 3, 3, 180), (9, 7, 1, 60)],
    )
    assert_same_rows(
        reverts.with_undone_flag(revisions).filter("undone").select("revision"), [(1,)]
    )
