"""Identify the languages of a document and estimate their proportions.

A document is modelled as a mixture in which each word comes from one language, with a likelihood
given by that language's character n-grams. Expectation-maximisation fits the proportions for a set
of languages. Languages are added greedily while the log-likelihood gain exceeds a penalty
(cf. Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.llm import batches
from editatlas.llm.documents import (
    select_id_and_text,
    repartition_small_input,
    sanitize_text,
)

UNDETERMINED = "und"
ORDER = 4

# Model size limits: the number of rows (one per n-gram hash slot) and the total number of cells.
MAX_SLOTS = 2**18
MAX_MODEL_CELLS = 2**23

# Smoothing weight that interpolates each language's distribution with the mean of all languages.
_BACKOFF = 0.02

# Any word may be a loanword or a name, so cap its likelihood ratio between languages at 1000.
_MIN_RELATIVE_LIKELIHOOD = 1e-3

# Words are weighted by letter count so that scripts without spaces are not underweighted.
_LETTERS_PER_WORD = 5
_EM_STEPS = 15
_PREDICTION_SCHEMA = """struct<lang_pred string, score double,
    mixture array<struct<lang string, share double>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities indexed by hash slot and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a character n-gram model (orders 1 to ``ORDER``) on untruncated ``(text, lang)`` rows.

    Rows with a null language or no letters are skipped, and duplicate rows count each time. Other
    columns are ignored. Empty input produces a model with no languages.
    """
    examples = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    examples = examples.filter("lang IS NOT NULL")
    languages = (
        examples.select("lang").distinct().toArrow()["lang"].combine_chunks().sort()
    )
    num_slots = min(MAX_SLOTS, MAX_MODEL_CELLS // max(len(languages), 1))

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), num_slots))
        for chunk in batches.iter_chunks(record_batches):
            lang_indices = pc.index_in(chunk["lang"], languages).to_numpy()
            for lang_index in batches.distinct(lang_indices):
                words = batches.split_words(
                    chunk["text"].filter(lang_indices == lang_index)
                )
                ngram_slots, offsets = _hash_ngrams(words.vocabulary, num_slots)
                freqs = np.bincount(words.codes, minlength=len(words.vocabulary))
                freqs = np.repeat(freqs, np.diff(offsets))
                totals[lang_index] += sum(
                    np.bincount(slots, freqs, num_slots) for slots in ngram_slots
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "uses": totals.ravel()[cells]})

    partial_counts = repartition_small_input(examples).mapInArrow(
        count_ngrams, "cell long, uses double"
    )
    cells, cell_counts = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    counts = np.zeros((len(languages), num_slots), np.float32)
    counts.ravel()[cells.to_numpy()] = cell_counts.to_numpy()
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    mean_probs = probs.sum(axis=0) / max(len(probs), 1)
    smoothed = (1 - _BACKOFF) * probs + _BACKOFF * np.where(
        mean_probs > 0, mean_probs, 1
    )
    return LanguageModel(
        tuple(languages.filter(has_ngrams).to_pylist()), np.log(smoothed).T.copy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict the languages of each row, returning ``(doc_id, lang_pred, score, mixture)``.

    ``mixture`` lists the selected languages and their shares, ordered by descending share, then
    name. Each additional language must raise the log-likelihood by ``penalty * log(2 + words)``.
    ``lang_pred`` is the top language, and ``score`` is its share times its probability relative to
    the unselected languages.

    Each row is classified independently on its full text, even if its id is null or duplicated.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Other columns are ignored, and empty input returns no rows.
    """
    get_model = batches.cache_per_worker(docs.sparkSession, lambda: model)
    chunk_bytes = 4 * batches.CHUNK_BYTES // max(len(model.languages), 4)
    identify_udf = batches.make_chunked_text_udf(
        lambda t: _identify_batch(t, get_model(), penalty),
        _PREDICTION_SCHEMA,
        chunk_bytes,
    )
    predictions = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", identify_udf("text").alias("found")
    )
    return predictions.select("doc_id", "found.*")


def _hash_ngrams(
    words: pa.Array, num_slots: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash n-grams ending at or just after a letter; return slots per order and word offsets."""
    code_points, offsets = batches.to_code_points(words, ORDER - 1)
    letters = batches.mask_code_points(code_points, np.char.isalpha)
    ends = np.flatnonzero(letters | np.roll(letters, 1))
    ngram_slots = []
    hashes = np.zeros(len(ends), np.uint64)
    for lag in range(ORDER):
        hashes = (hashes + letters[ends - lag] + 1) * np.uint64(0x9E3779B97F4A7C15)
        ngram_slots.append(((hashes >> 32) * np.uint64(num_slots) >> 32).view(np.int64))
    return ngram_slots, np.searchsorted(ends, offsets)


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    shares = np.zeros((len(texts), len(model.languages) + 1))
    scores = np.zeros(len(texts))
    if model.languages:
        rows, words = _compute_word_likelihoods(texts, model)
        shares[rows, 1:], scores[rows] = _select_mixtures(words, penalty)
    languages = pa.array([UNDETERMINED, *model.languages])
    rows, columns = np.nonzero(shares)
    order = np.lexsort((-shares[rows, columns], rows))
    components = batches.to_struct_array(
        lang=languages.take(columns[order]), share=shares[rows, columns][order]
    )
    return batches.to_struct_array(
        lang_pred=languages.take(shares.argmax(axis=1)),
        score=np.minimum(scores, 1),
        mixture=batches.to_list_array(
            components, np.searchsorted(rows, range(len(texts) + 1))
        ),
    )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Log-likelihoods and weights for the distinct words of each document in a batch.

    ``logs`` has a row per language, with each word's log-likelihood relative to its best language.
    ``sizes`` holds the number of distinct words per document.
    """

    logs: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self, per_word: np.ndarray | float) -> np.ndarray:
        """Compute weighted sums per document along the last axis."""
        starts = batches.lengths_to_offsets(self.sizes)[:-1]
        return np.add.reduceat(per_word * self.weights, starts, axis=-1)

    def for_words(self, per_document: np.ndarray) -> np.ndarray:
        return np.repeat(per_document, self.sizes, axis=-1)

    def of(self, doc_mask: np.ndarray) -> _WordLikelihoods:
        word_indices = np.flatnonzero(self.for_words(doc_mask))
        return _WordLikelihoods(
            self.logs.take(word_indices, axis=1),
            self.weights[word_indices],
            self.sizes[doc_mask],
        )


def _compute_word_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, _WordLikelihoods]:
    """Return the indices of the texts that contain a letter, and their word likelihoods."""
    words = batches.split_words(texts)
    ngram_slots, offsets = _hash_ngrams(words.vocabulary, len(model.log_probabilities))
    has_letters = np.diff(offsets) > 0
    # All n-gram orders cover the same letters, so average their log-probabilities instead of summing.
    per_letter = (
        sum(model.log_probabilities.take(slots, axis=0) for slots in ngram_slots)
        / ORDER
    )
    logliks = np.zeros((len(model.languages), len(has_letters)))
    logliks[:, has_letters] = np.add.reduceat(
        per_letter, offsets[:-1][has_letters], dtype=float
    ).T
    logliks = np.maximum(
        logliks - logliks.max(axis=0), np.log(_MIN_RELATIVE_LIKELIHOOD)
    )

    doc_word_keys = (batches.parent_indices(words.offsets) << 32 | words.codes)[
        has_letters[words.codes]
    ]
    doc_word_keys, freqs = np.unique(doc_word_keys, return_counts=True)
    rows, sizes = np.unique(doc_word_keys >> 32, return_counts=True)
    codes = doc_word_keys & 0xFFFFFFFF
    weights = freqs * (np.diff(offsets)[codes] - 1) / _LETTERS_PER_WORD
    return rows, _WordLikelihoods(logliks.take(codes, axis=1), weights, sizes)


def _select_mixtures(
    words: _WordLikelihoods, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages, vectorized across documents; return language shares and scores."""
    monolingual_logliks = words.totals(words.logs)
    shares = np.zeros(monolingual_logliks.shape)
    active_docs = np.arange(len(words.sizes))
    selected_langs = monolingual_logliks.argmax(axis=0)[None]
    shares[selected_langs, active_docs] = 1
    penalties = penalty * np.log(2 + words.totals(1.0))
    best_logliks = monolingual_logliks.max(axis=0)
    while len(active_docs) and len(selected_langs) < len(shares):
        mixture_logliks = np.log(
            (words.for_words(shares[:, active_docs]) * np.exp(words.logs)).sum(axis=0)
        )
        # Approximate upper bound on a new language's gain: assume it explains every word it fits better.
        max_gains = words.totals(np.maximum(words.logs - mixture_logliks, 0))
        np.put_along_axis(max_gains, selected_langs, 0, axis=0)
        can_improve = max_gains.max(axis=0) > penalties[active_docs]
        selected_langs = np.vstack([selected_langs, max_gains.argmax(axis=0)])[
            :, can_improve
        ]
        words = words.of(can_improve)
        active_docs = active_docs[can_improve]

        proportions, logliks = _expectation_maximisation(words, selected_langs)
        improved = logliks - best_logliks[active_docs] > penalties[active_docs]
        words = words.of(improved)
        active_docs = active_docs[improved]
        selected_langs = selected_langs[:, improved]
        shares[selected_langs, active_docs], best_logliks[active_docs] = (
            proportions[:, improved],
            logliks[improved],
        )

    top_lang_logliks = np.take_along_axis(
        monolingual_logliks, shares.argmax(axis=0)[None], axis=0
    )
    unselected_odds = np.exp(np.minimum(monolingual_logliks - top_lang_logliks, 0)) * (
        shares == 0
    )
    return shares.T, shares.max(axis=0) / (1 + unselected_odds.sum(axis=0))


def _expectation_maximisation(
    words: _WordLikelihoods, selected_langs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the proportions of each document's selected languages; return them and the log-likelihood."""
    likelihoods = np.exp(
        np.take_along_axis(words.logs, words.for_words(selected_langs), axis=0)
    )
    proportions = np.full(selected_langs.shape, 1 / len(selected_langs))
    for _ in range(_EM_STEPS):
        joint = words.for_words(proportions) * likelihoods
        expected_counts = words.totals(joint / joint.sum(axis=0))
        proportions = expected_counts / expected_counts.sum(axis=0)
    mixture_likelihoods = (words.for_words(proportions) * likelihoods).sum(axis=0)
    return proportions, words.totals(np.log(mixture_likelihoods))
