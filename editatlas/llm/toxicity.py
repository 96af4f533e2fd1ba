"""Score text toxicity from abusive terms and their surrounding context.

Each lexicon hit adds evidence. A hit is downweighted if it is misspelled, quoted or in reported
speech, and upweighted if it targets the reader. A logistic model converts total evidence and its
density into a probability. ``toxicity_training`` learns the lexicon and coefficients from labels.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.llm import batches
from editatlas.llm.documents import (
    select_id_and_text,
    repartition_small_input,
    sanitize_text,
)
from editatlas.llm.expressions import let
from editatlas.llm.lexicon import Lexicon, LexiconMatcher

THRESHOLD = 0.5

# Cue words for second-person address, and for reported speech or mentions of a term, in English,
# German, French and Spanish.
SECOND_PERSON_WORDS = """you your yours yourself you're
    du dich dir dein deine
    tu toi vous
    tú eres usted""".split()
REPORTED_SPEECH_WORDS = (
    """said says wrote writes called calls calling quote quoted word term
    sagte schrieb nannte zitat wort
    dit écrit traité citation mot
    dijo escribió llamó palabra""".split()
)

# Quotation marks. Apostrophes only count as quotes when they enclose a single word.
_QUOTES = '"“”„«»‹›'
_OBFUSCATION_CHARS = "!@$*"
_SEPARATORS = bytes(
    set(string.punctuation.encode()) - set(f"\"'{_OBFUSCATION_CHARS}".encode())
)
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_EVIDENCE_SCHEMA = "struct<evidence double, n_words long, n_hits long, n_misspelled long, n_quoted long>"

# Smoothing term added to the word count, so one hit in a very short text does not inflate density.
_PRIOR_WORDS = 20


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a hit's weight, using ``window`` words of context on each side."""

    window: int = 6
    per_edit: float = 0.7
    quoted: float = 0.3
    reported: float = 0.4
    aimed: float = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over ``features``. The default coefficients suit a hand-written lexicon."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 3.0)
    context: ContextWeights = ContextWeights()

    def gatherer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a UDF that computes evidence, word count and hit counts for non-null text."""
        batches.limit_batch_bytes(spark)
        lexicon, context = self.lexicon, self.context
        get_matcher = batches.cache_per_worker(spark, lambda: LexiconMatcher(lexicon))
        return batches.make_chunked_text_udf(
            lambda texts: _compute_evidence(texts, get_matcher(), context),
            _EVIDENCE_SCHEMA,
        )

    def score(self, stats: Column) -> Column:
        """Return the toxicity probability for an evidence struct."""
        logit = sum(weight * x for weight, x in zip(self.coefficients, features(stats)))
        return 1 / (1 + F.exp(-logit))


def features(stats: Column) -> list[Column]:
    """Return the intercept term, log1p of the evidence, and log1p of the evidence per 100 words."""
    density = 100 * stats["evidence"] / (stats["n_words"] + _PRIOR_WORDS)
    return [F.lit(1.0), F.log1p(stats["evidence"]), F.log1p(density)]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted, evidence, n_words, n_hits, n_misspelled, n_quoted)``.

    Each row is scored independently on its full text, even if its id is null or duplicated. Null
    and empty texts score the same as text with no hits. Scores at or above ``THRESHOLD`` are
    predicted toxic. Other columns are ignored, and empty input returns no rows.
    """
    evidence_udf = model.gatherer(docs.sparkSession)
    evidence_df = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", evidence_udf("text").alias("found")
    )
    score = model.score(F.col("found"))
    predicted = (score >= THRESHOLD).cast("int")
    return evidence_df.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "found.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    return docs.filter(
        let(model.gatherer(docs.sparkSession)(sanitize_text()), model.score) < THRESHOLD
    )


def split_tokens(texts: pa.Array) -> tuple[batches.DictionaryEncodedWords, pa.Array]:
    """Return lowercase tokens with quotes intact, and their vocabulary with punctuation trimmed."""
    lowercased = batches.as_list(pc.utf8_lower(texts).cast(pa.binary()))
    normalized = pa.array(
        [raw.translate(_SEPARATORS_TO_SPACES) for raw in lowercased], pa.string()
    )
    tokens = batches.split_words(normalized)
    return tokens, pc.utf8_trim(
        tokens.vocabulary, f"{_QUOTES}{_OBFUSCATION_CHARS}'‘’¡¿…–—"
    )


def _compute_evidence(
    texts: pa.Array, matcher: LexiconMatcher, context: ContextWeights
) -> pa.Array:
    tokens, words = split_tokens(texts)
    edit_distances = np.zeros(len(words), int)
    weights = np.zeros(len(words))
    for code, match in enumerate(map(matcher.match, batches.as_list(words))):
        if match:
            edit_distances[code], weights[code] = (
                match[0],
                matcher.terms[match[1]].weight,
            )
    hit_positions = np.flatnonzero((weights > 0)[tokens.codes])
    codes = tokens.codes[hit_positions]
    row_indices = np.searchsorted(tokens.offsets, hit_positions, side="right") - 1
    is_quoted, is_reported, is_targeted = _detect_context_cues(
        tokens, words, hit_positions, row_indices, context.window
    )
    evidence = (
        weights[codes]
        * context.per_edit ** edit_distances[codes]
        * context.quoted**is_quoted
        * context.reported**is_reported
        * context.aimed ** (is_targeted & ~is_quoted & ~is_reported)
    )
    return batches.to_struct_array(
        evidence=np.bincount(row_indices, evidence, len(texts)).astype(float),
        n_words=np.diff(tokens.offsets),
        n_hits=np.bincount(row_indices, minlength=len(texts)),
        n_misspelled=np.bincount(
            row_indices[edit_distances[codes] > 0], minlength=len(texts)
        ),
        n_quoted=np.bincount(
            row_indices[is_quoted | is_reported], minlength=len(texts)
        ),
    )


def _detect_context_cues(
    tokens: batches.DictionaryEncodedWords,
    words: pa.Array,
    hit_positions: np.ndarray,
    row_indices: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks for hits in quotes, after a reported-speech cue, and near a second-person word."""
    positions = hit_positions[:, None] + np.arange(-window, window + 1)
    in_bounds = (positions >= tokens.offsets[row_indices, None]) & (
        positions < tokens.offsets[row_indices + 1, None]
    )
    context_codes = tokens.codes.take(positions, mode="clip")

    def get_cue_mask(is_cue: pa.Array) -> np.ndarray:
        return is_cue.to_numpy(zero_copy_only=False)[context_codes] & in_bounds

    def get_regex_mask(pattern: str) -> np.ndarray:
        return get_cue_mask(pc.match_substring_regex(tokens.vocabulary, pattern))

    def find_last_position(mask: np.ndarray) -> np.ndarray:
        return (mask * np.arange(1, mask.shape[1] + 1)).max(axis=1, initial=0)

    opens_quote = get_regex_mask(f"^[{_QUOTES}].|^«$|^['‘].+['’]$")
    closes_quote = get_regex_mask(f"[{_QUOTES}]$|^['‘].+['’]$")
    closes_quote &= ~get_regex_mask("^«$")
    # A hit is quoted if the previous quotation mark is an opening one or the next is a closing one.
    has_opening_quote = find_last_position(
        opens_quote[:, : window + 1]
    ) > find_last_position(closes_quote[:, :window])
    has_closing_quote = find_last_position(
        closes_quote[:, ::-1][:, : window + 1]
    ) > find_last_position(opens_quote[:, ::-1][:, :window])
    is_reported = get_cue_mask(pc.is_in(words, pa.array(REPORTED_SPEECH_WORDS)))[
        :, :window
    ].any(axis=1)
    is_targeted = get_cue_mask(pc.is_in(words, pa.array(SECOND_PERSON_WORDS))).any(
        axis=1
    )
    return has_opening_quote | has_closing_quote, is_reported, is_targeted
