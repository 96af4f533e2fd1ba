"""Word shingling, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from editatlas.llm import batches

_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)

# Small enough for a batch to stay in the CPU cache while all hash functions are applied.
_SHINGLES_PER_BATCH = 65_536
_COLUMNS_PER_BATCH = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, plus offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    vocabulary = batches.as_list(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.offsets)
    starts = batches.lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[batches.concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
    rolling_hashes = padded.copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER_64
        rolling_hashes[:-shift] += padded[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = batches.mix64(
        rolling_hashes[batches.concat_ranges(starts[:-1], shingle_counts)]
    )
    offsets = batches.lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = batches.run_start_mask(shingles, batches.parent_indices(offsets))
    return shingles[is_first], batches.lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Compute 16-bit MinHash values for each set with ``num_hashes`` multiply-add hashes."""
    multipliers, addends = np.random.default_rng(seed).integers(
        2**32, size=(2, num_hashes), dtype=np.uint32
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((num_hashes, len(non_empty)), np.uint32)
    for batch_slice in batches.slices_by_weight(
        np.diff(offsets)[non_empty], _SHINGLES_PER_BATCH
    ):
        starts = offsets[non_empty[batch_slice]]
        values = shingles[starts[0] : offsets[non_empty[batch_slice][-1] + 1]].astype(
            np.uint32
        )
        hashes = np.empty_like(values)
        starts = starts - starts[0]
        for multiplier, addend, row in zip(multipliers | 1, addends, min_hashes):
            np.multiply(values, multiplier, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, starts, out=row[batch_slice])
    signatures = np.zeros((len(offsets) - 1, num_hashes), "<u2")
    signatures[non_empty] = (min_hashes.T * _HASH_MULTIPLIER_32) >> 16
    return signatures


def pairwise_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute all pairwise intersection sizes. Only shared shingles enter the matrix product."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_first = batches.run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = batches.parent_indices(offsets)[order[is_shared]]
    cols = np.cumsum(is_first[is_shared])
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for batch_slice in batches.equal_key_slices(cols // _COLUMNS_PER_BATCH):
        local_cols = cols[batch_slice] - cols[batch_slice.start]
        incidence = np.zeros((num_sets, local_cols[-1] + 1), np.float32)
        incidence[rows[batch_slice], local_cols] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, np.diff(offsets))
    return intersection_sizes
