"""Train a toxicity lexicon and its calibration coefficients from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.llm import batches, shingles
from editatlas.llm.documents import select_id_and_text, repartition_small_input
from editatlas.llm.lexicon import Lexicon, LexiconMatcher, Term
from editatlas.llm.toxicity import ToxicityModel, features, split_tokens
from editatlas.runtime import materialize, materialize_with_metrics, scratch_scope

_FAMILY_WORDS = 5
_STEM_LENGTHS = range(3, 9)
_MIN_STEM_BRANCHES = 3
_MIN_WEIGHT = 0.2
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and priors for toxicity training.

    The model is fitted on at most ``examples_per_label`` documents per label, sampled by id hash.
    To bound its size, it keeps at most ``max_terms`` terms and ``max_benign`` benign words, none
    longer than ``max_letters``. The prior assumes that about ``expected_terms`` words are abusive
    and that they are ``lift`` times as frequent in toxic documents.
    """

    examples_per_label: int = 20_000
    max_terms: int = 5000
    max_benign: int = 100_000
    max_letters: int = 40
    expected_terms: int = 100
    lift: float = 100.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``.

    A label of 0 means clean. Null ids and labels are dropped, and a document with conflicting
    labels is treated as toxic. Repeated rows, exact duplicates and most near-duplicates count once,
    so ordinary words in a widely copied toxic text are not learned as abusive. Other columns are
    ignored. Without examples, the model has only the ``known_terms`` and the default calibration.
    """
    batches.limit_batch_bytes(docs.sparkSession)
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch_scope(docs.sparkSession):
        doc_labels, label_counts = materialize_with_metrics(
            doc_labels, clean="count_if(NOT toxic)", toxic="count_if(toxic)"
        )
        examples = materialize(
            _sample_examples(docs, doc_labels, training.examples_per_label)
        )
        model = ToxicityModel(_learn_lexicon(examples, known_terms, training))
        class_weights = [
            max(label_counts[label] / training.examples_per_label, 1)
            for label in ("clean", "toxic")
        ]
        return replace(
            model, coefficients=_calibrate(examples, model, np.array(class_weights))
        )


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample ``(toxic, text)`` rows for each label, deduplicated by minimum shingle hash."""

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles.shingle_sets(texts, _FAMILY_WORDS)
        return pa.array(
            np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
        )

    toxic, clean = (
        doc_labels.filter(predicate)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for predicate in ("toxic", "NOT toxic")
    )
    sampled = select_id_and_text(docs).join(
        F.broadcast(toxic.unionByName(clean)), "doc_id"
    )
    dedup_key = batches.make_chunked_text_udf(min_shingle_hash, "long")("text")
    grouped = sampled.withColumn("family", dedup_key).groupBy("toxic", "family")
    return grouped.agg(F.min("text").alias("text")).drop("family")


def _learn_lexicon(
    examples: DataFrame, known_terms: Sequence[Term], training: TrainingConfig
) -> Lexicon:
    counts, totals = materialize_with_metrics(
        repartition_small_input(examples)
        .mapInArrow(
            _count_document_frequencies,
            "term string, is_stem boolean, toxic long, clean long",
        )
        .filter(F.length("term").between(1, training.max_letters))
        .groupBy("term", "is_stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        words="count_if(NOT is_stem)",
        toxic="sum(if(is_stem, 0, toxic))",
        clean="sum(if(is_stem, 0, clean))",
    )
    terms = tuple(known_terms)
    if totals["toxic"] and totals["clean"]:
        terms += _select_abusive_terms(
            counts, totals["toxic"] / totals["clean"], totals["words"], training
        )

    get_matcher = batches.cache_per_worker(
        examples.sparkSession, lambda: LexiconMatcher(Lexicon(terms))
    )

    def matches_lexicon(words: pa.Array) -> pa.Array:
        return pa.array(
            [bool(hit) for hit in map(get_matcher().match, batches.as_list(words))]
        )

    benign = (
        counts.filter("NOT is_stem AND clean > greatest(toxic, 1)")
        .filter(batches.make_chunked_text_udf(matches_lexicon, "boolean")("term"))
        .orderBy(F.desc("clean"), "term")
        .limit(training.max_benign)
    )
    whole_word_terms = {term.text for term in terms if not term.is_stem}
    return Lexicon(
        terms, frozenset(row.term for row in benign.collect()) - whole_word_terms
    )


def _count_document_frequencies(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each word and stem, per chunk."""
    for chunk in batches.iter_chunks(rows):
        tokens, words = split_tokens(chunk["text"])
        doc_word_pairs = batches.distinct(
            batches.parent_indices(tokens.offsets) << 32 | tokens.codes
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for stem_length in (None, *_STEM_LENGTHS):
            terms = words
            if stem_length:
                has_suffix = pc.greater(pc.utf8_length(words), stem_length)
                terms = pc.if_else(
                    has_suffix, pc.utf8_slice_codeunits(words, 0, stem_length), ""
                )
            encoded = terms.dictionary_encode()
            doc_term_pairs = batches.distinct(
                doc_word_pairs >> 32 << 32
                | encoded.indices.to_numpy()[doc_word_pairs & 0xFFFFFFFF]
            )
            bins = 2 * (doc_term_pairs & 0xFFFFFFFF) + is_toxic[doc_term_pairs >> 32]
            clean, toxic = (
                np.bincount(bins, minlength=2 * len(encoded.dictionary))
                .reshape(-1, 2)
                .T
            )
            is_stem = np.full(len(clean), bool(stem_length))
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "is_stem": is_stem,
                    "toxic": toxic,
                    "clean": clean,
                }
            )


def _select_abusive_terms(
    counts: DataFrame, base_odds: float, vocab_size: int, training: TrainingConfig
) -> tuple[Term, ...]:
    """Select words and stems, weighted by the posterior probability that they are abusive.

    ``base_odds`` is the odds that an occurrence of an ordinary word is in a toxic document; for an
    abusive word, the odds are multiplied by ``lift``. A stem must have several distinct next
    characters in toxic documents, otherwise it is just a fragment of one word.
    """
    clean_log_ratio = math.log((1 + base_odds) / (1 + training.lift * base_odds))
    toxic_log_ratio = math.log(training.lift) + clean_log_ratio
    log_prior = math.log(min(training.expected_terms / vocab_size, 0.01))
    logit = (
        log_prior + toxic_log_ratio * F.col("toxic") + clean_log_ratio * F.col("clean")
    )
    branching_stems = (
        counts.filter("NOT is_stem AND toxic > clean")
        .withColumn("letters", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter("length(term) > letters")
        .groupBy(F.expr("left(term, letters) AS stem"))
        .agg(F.expr("count(DISTINCT substring(term, letters + 1, 1)) AS branches"))
        .filter(F.col("branches") >= _MIN_STEM_BRANCHES)
        .selectExpr("stem AS term", "branches")
    )
    top_terms = (
        counts.withColumns({"logit": logit, "weight": 1 / (1 + F.exp(-logit))})
        .filter(F.col("weight") >= _MIN_WEIGHT)
        .join(branching_stems, "term", "left")
        .filter("NOT is_stem OR branches IS NOT NULL")
        .orderBy(F.desc("logit"), "term", "is_stem")
        .limit(training.max_terms)
    )
    return tuple(Term(row.term, row.weight, row.is_stem) for row in top_terms.collect())


def _calibrate(
    examples: DataFrame, model: ToxicityModel, class_weights: np.ndarray
) -> tuple:
    """Fit a logistic regression, L2-regularized towards the model's current coefficients.

    ``class_weights`` holds the number of labelled documents that one clean and one toxic example
    represent, in that order.
    """
    gather = model.gatherer(examples.sparkSession)
    gathered = repartition_small_input(examples).select(
        "toxic", gather("text").alias("found")
    )
    table = gathered.select(
        F.col("toxic").cast("double"), *features(F.col("found"))
    ).toArrow()
    rows, row_counts = np.unique(
        np.column_stack(table.columns), axis=0, return_counts=True
    )
    labels, inputs = rows[:, 0], rows[:, 1:]
    weights = row_counts * class_weights[labels.astype(int)]
    coefficients = prior = np.array(model.coefficients)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefficients / 2)
        gradient = inputs.T @ (weights * (labels - probs)) + prior - coefficients
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
