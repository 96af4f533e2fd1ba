"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from editatlas.llm.batches import (
    as_list,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODING_CHUNK_BYTES = 8 * 1024**2
CACHE_BYTES = 64 * 1024**2

_WORDS_PER_CALL = 2000

# Tokenizer steps whose output for a word does not depend on the surrounding words.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "Lowercase", "StripAccents"}
_LOCAL_PRE_TOKENIZERS = {"ByteLevel", "Digits", "Punctuation"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Pre-tokenizers that split on all whitespace and drop it. The first also splits off punctuation.
_LETTER_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_PRE_TOKENIZERS = [
    _LETTER_PRE_TOKENIZER,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]

# A plain word is Latin-1 letters with optional trailing punctuation, so it is already in NFC.
# The apostrophe and "<" are excluded because they can start a contraction or a special token.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(_PUNCTUATION)}]*$"

# Byte-level tokenizers map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], Encoder]:
    """Return a getter that tasks call to obtain an ``Encoder``. Only the driver needs the file.

    The path defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(tokenizer_json))


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the token ids of each text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. If the config guarantees that no token spans whitespace,
    each distinct word is tokenized once and repeats are served from a bounded cache. Otherwise,
    texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _supports_per_word_encoding(config)
        self._knows_plain_words = _is_lowercase_byte_level(config)
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            ids_per_text = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
                )
                for text in as_list(texts)
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts.cast(pa.string()))
        cache_indices = self._cache_entries(words.vocabulary)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _cache_entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes and len(
            self._words
        ):
            # Evict the newer half, since the words seen first tend to be the most frequent.
            keep_count = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:keep_count],
                self._offsets[: keep_count + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._knows_plain_words
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for indices, encode in (
            (plain_misses, self._by_model),
            (other_misses, self._in_full),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                new_ids, counts = encode(
                    as_list(vocabulary.take(indices[start:][:_WORDS_PER_CALL]))
                )
                ids.append(np.array(new_ids, "<u4"))
                lengths.append(counts)
        added = np.append(plain_misses, other_misses)
        cache_indices[added] = len(self._words) + np.arange(len(added))
        self._words = pa.concat_arrays([self._words, vocabulary.take(added)])
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices

    def _in_full(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Run the full tokenizer pipeline and return concatenated ids and per-word token counts."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _by_model(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words like ``_in_full``, skipping the expensive preprocessing steps."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        punctuation_ids: dict[str, list[int]] = {"": []}
        for word in map(str.lower, words):
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            letters = word.rstrip(_PUNCTUATION)
            punctuation = word[len(letters) :]
            if punctuation not in punctuation_ids:
                punctuation_ids[punctuation] = [
                    token.id for token in tokenize(punctuation)
                ]
            ids += [token.id for token in tokenize(letters)]
            ids += punctuation_ids[punctuation]
            offsets.append(len(ids))
        return ids, np.diff(offsets)


def _get_preprocessing_steps(
    config: dict,
) -> tuple[list[dict], dict | None, list[dict]]:
    """Return the normalizers, the first pre-tokenizer and the remaining pre-tokenizers."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    splitter, *remaining = get_steps(config["pre_tokenizer"], "pretokenizers") or [None]
    return get_steps(config["normalizer"], "normalizers"), splitter, remaining


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether encoding each whitespace-separated word matches encoding the whole text."""
    normalizers, splitter, remaining = _get_preprocessing_steps(config)
    return (
        splitter in _WORD_PRE_TOKENIZERS
        and all(
            s["type"] in _LOCAL_NORMALIZERS or s == _COLLAPSE_WHITESPACE_NORMALIZER
            for s in normalizers
        )
        and all(s["type"] in _LOCAL_PRE_TOKENIZERS for s in remaining)
        and all(
            [token["content"]] == token["content"].split()
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _is_lowercase_byte_level(config: dict) -> bool:
    """Check whether plain words are only lowercased, split from punctuation and byte-encoded."""
    normalizers, splitter, remaining = _get_preprocessing_steps(config)
    return (
        splitter == _LETTER_PRE_TOKENIZER
        and {s["type"] for s in normalizers if s != _COLLAPSE_WHITESPACE_NORMALIZER}
        - {"NFC"}
        == {"Lowercase"}
        and [(s["type"], s.get("add_prefix_space")) for s in remaining]
        == [("ByteLevel", False)]
        and all(token["content"].startswith("<") for token in config["added_tokens"])
    )
