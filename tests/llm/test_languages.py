import pytest

from editatlas.literals import small_table
from editatlas.llm.languages import identify_languages, train_language_model
from editatlas.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    read_parquet_rows,
    generate_sentence,
    add_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "st ör un ch ei ra",
    "cc": "ду ма ко ли не ра",
}


def generate_language_sample(lang, seed, num_words):
    return generate_sentence(seed, num_words, syllables=SYLLABLES[lang])


def train(spark, rows):
    return train_language_model(
        add_conflicting_columns(small_table(spark, rows, "lang string, text string"))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_sample(lang, seed, 200))
        for lang in SYLLABLES
        for seed in range(3)
    ]
    return train(
        spark, [*rows, rows[0], (None, "no language"), ("dd", None), ("dd", "123")]
    )


def test_detects_languages_and_shares_in_mixed_text(spark, model):
    mixes = [
        {"bb": 100},
        {"aa": 300, "cc": 1},
        {"aa": 150, "bb": 350},
        {"aa": 100, "bb": 150, "cc": 250},
    ]
    mixes.append({"aa": 20_000, "cc": 60_000})
    texts = [
        " ".join(
            generate_language_sample(lang, 50, count) for lang, count in mix.items()
        )
        for mix in mixes
    ]
    for mix, row in zip(
        mixes, identify_languages(documents(spark, enumerate(texts)), model).collect()
    ):
        shares = {
            lang: count / sum(mix.values()) for lang, count in mix.items() if count > 1
        }
        assert dict(row.mixture) == pytest.approx(shares, abs=0.04)
        assert row.lang_pred == row.mixture[0].lang == max(mix, key=mix.get)
        assert row.score == pytest.approx(row.mixture[0].share)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = [
        (1, None),
        (1, ""),
        (None, " 12 ½ !😀"),
        (2, "漢"),
        (3, "KALO!"),
        (3, "KALO!"),
    ]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "aa", "aa", "aa"]
    assert [row[2:] for row in actual[:3]] == [(0.0, [])] * 3
    assert actual[3].score < 0.5 < actual[4].score <= 1
    assert identify_languages(documents(spark, rows[:2]), model).collect() == actual[:2]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "kalo")]), train(spark, [])
    )
    assert predictions_df.collect() == [(1, "und", 0.0, [])]


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(small_data, "documents")
    }
    actual = document_languages(spark, small_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 0
