import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from editatlas.literals import small_table
from editatlas.llm.lexicon import Lexicon, LexiconMatcher, Term
from editatlas.llm.queries import toxicity_scores
from editatlas.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from editatlas.llm.toxicity_training import TrainingConfig, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    compute_edit_distances,
    read_parquet_rows,
    generate_sentence,
)

# The insults and sentences in this module are synthetic test data.
MODEL = ToxicityModel(
    Lexicon((Term("dimwit"), Term("blockhead")), benign=frozenset({"blackhead"}))
)
WORDS = st.text("abc", max_size=11)


def labels(spark, rows):
    return small_table(spark, rows, "doc_id long, toxic int, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(Term, WORDS.filter(bool), st.sampled_from([0.5, 1.0]), st.booleans()),
        max_size=6,
    ),
    st.lists(WORDS, max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    matcher = LexiconMatcher(Lexicon(tuple(terms)), max_states=20)
    for word in words + [term.text[1:] for term in terms]:
        candidates = []
        for term_index, term in enumerate(matcher.terms):
            target = word[:-1][: len(term.text)] if term.is_stem else word
            distance = compute_edit_distances(term.text, target)[-1]
            if distance <= term.edit_budget:
                candidates.append((distance, term_index))
        assert matcher.match(word) == min(candidates, default=None)


def test_flags_misspelled_insults_but_not_quotations(spark):
    expected_predictions = {
        "You are a dimwit!": 1,
        "you d1mwit": 1,
        "What a BL0CKHE@D,honestly": 1,
        'You call that "work", dimwit? "Work" is more.': 1,
        'The sign read "you are a dimwit" in red.': 0,
        "Le mot « dimwit » est rare.": 0,
        "Is 'dimwit' rude?": 0,
        "A stranger called me a dimwit today.": 0,
        "The cream removes a blackhead.": 0,
        "You are a delight.": 0,
    }
    scored = score_toxicity(
        documents(spark, enumerate(expected_predictions)), MODEL
    ).collect()
    assert (
        dict(zip(expected_predictions, (row.predicted for row in scored)))
        == expected_predictions
    )
    assert [row.n_misspelled for row in scored[:3]] == [0, 1, 1]
    assert [row.n_quoted for row in scored[3:8]] == [0, 1, 1, 1, 1]


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark):
    long_text = generate_sentence(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (8, long_text + " you dimwit" * 10),
        *[(9, "dimwit")] * 2,
    ]
    docs = documents(spark, rows)
    scored = score_toxicity(docs, MODEL).collect()
    assert [row.predicted for row in scored] == [0] * 7 + [1] * 3
    assert len({row.score for row in scored[:7]}) == 1 and scored[0].score > 0
    non_toxic_docs = drop_toxic(docs, MODEL)
    assert non_toxic_docs.columns == docs.columns
    assert [row.doc_id for row in non_toxic_docs.collect()] == [*range(6), None]


def test_training_learns_insults_and_ignores_words_from_near_duplicates(spark):
    insults = ["dimwit", "blockhead", "numbskull"]
    rows = [
        (n, f"{generate_sentence(n, 30)} {insults[n % 3] if n % 5 == 0 else 'dimwits'}")
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_sentence(0, 200)} lighthouse dimwit {n}")
        for n in range(300, 500, 5)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
    ]
    docs = documents(spark, [*rows, *rows[:9], (-1, None), (None, "no id")])
    model = train_toxicity(
        docs, labels(spark, label_rows), training=TrainingConfig(examples_per_label=200)
    )
    assert {term.text for term in model.lexicon.terms if term.weight > 0.99} == set(
        insults
    )
    assert "lighthouse" not in {term.text for term in model.lexicon.terms}
    unseen_texts = [
        f"{generate_sentence(999, 30)} {word}"
        for word in ("numbskull", "numskull d1mwit", "dimwits")
    ]
    scored = score_toxicity(documents(spark, enumerate(unseen_texts)), model).collect()
    assert [row.predicted for row in scored] == [1, 1, 0]


def test_training_on_empty_input_preserves_known_terms(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []), MODEL.lexicon.terms)
    assert model == ToxicityModel(Lexicon(MODEL.lexicon.terms))
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_query_precision_and_recall_on_held_out_labels(spark, medium_data):
    scored = {row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in scored.items()
    )
    held_out_labels = [
        label
        for label in read_parquet_rows(medium_data, "labels")
        if scored[label["doc_id"]].held_out
    ]
    toxic_ids = {label["doc_id"] for label in held_out_labels if label["toxic"]}
    flagged_ids = {
        label["doc_id"]
        for label in held_out_labels
        if scored[label["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.95 * len(flagged_ids)
    # The recall threshold is lower because 5% of labelled texts are noise with no abusive term left.
    assert len(toxic_ids & flagged_ids) >= 0.92 * len(toxic_ids)
