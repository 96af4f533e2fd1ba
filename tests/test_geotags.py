from editatlas.operators import edits, geotags
from tests.support import assert_same_rows, make_revision_records, table

# Maps each page to its tags as (tag_id, is_primary, globe) and the expected primary tag ID.
CASES = {
    1: ([(1, False, "earth"), (3, True, "earth"), (2, True, "earth")], 2),
    2: ([(5, False, "earth"), (4, False, "earth")], 4),
    3: ([(tag_id, tag_id == 9, "earth") for tag_id in (6, 7, 8, 9)] * 2, 9),
    4: ([(tag_id, tag_id == 10, "earth") for tag_id in range(10, 15)], None),
    5: (
        [(15, True, "moon"), *[(tag_id, False, "earth") for tag_id in range(16, 20)]],
        16,
    ),
    6: ([(20, True, "Earth"), (21, True, "earth "), (22, True, "")], None),
}


def test_selects_primary_tag_per_article(spark):
    tags = [
        ("aawiki", tag_id, page, globe, is_primary)
        for page, (page_tags, _) in CASES.items()
        for tag_id, is_primary, globe in page_tags
    ]
    tags += [("aawiki", 23, 7, "earth", True), ("bbwiki", 24, 1, "earth", True)]
    records = [
        record for page in CASES for record in make_revision_records(page, "AB", "xy")
    ]
    history = table(
        spark, "revision_history", records + make_revision_records(7, "A", "x", ns=1)
    )
    article_tags = geotags.article_geotags(
        table(spark, "geo_tags", tags), edits.articles(history)
    )
    assert_same_rows(
        geotags.primary_tags(article_tags).select("wiki", "page", "id", "lat"),
        [
            ("aawiki", page, expected_id, None)
            for page, (_, expected_id) in CASES.items()
            if expected_id
        ],
    )
