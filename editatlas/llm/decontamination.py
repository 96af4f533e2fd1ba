"""Detect benchmark contamination in a corpus, including edited and partial copies.

By the q-gram lemma, a copy of ``m`` characters with at most ``k`` edits preserves at least
``m + 1 - q * (k + 1)`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals. Shared
q-grams are therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006), and only
bands that reach the threshold are aligned. The filter has no false negatives, and the corpus is
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.llm import batches
from editatlas.llm.documents import (
    select_id_and_text,
    repartition_small_input,
    sanitize_text,
)
from editatlas.runtime import materialize

BLOCK_CHARACTERS = 2_000_000

_MATCHES_SCHEMA = (
    "array<struct<item_id bigint, passage int, edits int, start int, end int>>"
)
_CHUNK_BYTES = 2 * 1024**2
_HITS_PER_BATCH = 2_000_000
_BANDS_PER_BATCH = 256

# Outside the Unicode range, so it matches no character. A run of sentinels stops alignments from
# crossing text boundaries.
_BOUNDARY_SENTINEL = 0x110000


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds that define a benchmark leak.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    A passage starts at any offset in an item and has at least ``passage_length`` characters but
    fewer than twice that; a shorter item is a single passage. A passage is leaked if it occurs with
    at most ``error_percent`` edits per 100 characters. Any longer copy at that error rate contains
    such a passage, so it is also detected. Below about 40 characters, the edit budget is reduced so
    that at least one q-gram is preserved. Items shorter than ``min_length`` characters never match,
    because they can occur by chance.
    """

    q: int = 8
    error_percent: int = 10
    passage_length: int = 80
    min_length: int = 20

    def __post_init__(self):
        if not 1 <= self.q <= min(8, self.min_length, self.passage_length):
            raise ValueError(
                "q must be from 1 to 8, and no longer than the shortest passage"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.error_percent // 100, length // self.q - 1)

    def surviving_grams(self, length: np.ndarray | int, q: int) -> np.ndarray:
        return length + 1 - q * (self.edit_budget(length) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return ``(doc_id, item_id, passage, edits, start, end)`` for passages found in ``docs``.

    ``passage`` is the offset in the item divided by ``passage_length``, rounded down. Passages with
    the same number overlap, so only the one with the fewest edits is reported; ties go to the
    longest, then the first. Its span is in code points of the original text, with ``end`` exclusive.

    Each row of ``docs`` is searched in full and independently, even if its id is null or duplicated.
    Null and empty texts never match, on either side. Benchmark rows are deduplicated, and an item
    without an id is reported with a null ``item_id``. Other columns are ignored, and the result is
    empty if either input is empty.

    The benchmark is broadcast in blocks of about ``block_characters``, with one corpus scan each.
    """
    texts = repartition_small_input(select_id_and_text(docs))
    block_results = []
    for match_udf, is_last in _iter_block_matchers(benchmark, rule, block_characters):
        leaks = texts.select("doc_id", match_udf("text").alias("matches"))
        leaks = leaks.select("doc_id", F.inline("matches"))
        block_results.append(leaks if is_last else materialize(leaks))
    return reduce(DataFrame.unionByName, block_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would match, preserving all columns."""
    for match_udf, is_last in _iter_block_matchers(benchmark, rule, block_characters):
        clean_docs = docs.filter(F.size(match_udf(sanitize_text())) == 0)
        docs = clean_docs if is_last else materialize(clean_docs)
    return docs


def _iter_block_matchers(
    benchmark: DataFrame, rule: MatchRule, block_characters: int
) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """Yield ``(match_udf, is_last)`` for each block of the benchmark."""
    batches.limit_batch_bytes(benchmark.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    )
    items = items.filter(F.length("text") >= rule.min_length)
    total_characters = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_characters / block_characters)
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        build_index = partial(_PassageIndex, block_items.toArrow(), rule)
        yield _make_matcher_udf(
            batches.cache_per_worker(benchmark.sparkSession, build_index)
        ), block == num_blocks - 1


def _make_matcher_udf(
    get_index: Callable[[], _PassageIndex],
) -> Callable[[Column], Column]:
    return batches.make_chunked_text_udf(
        lambda texts: get_index().search(texts), _MATCHES_SCHEMA, _CHUNK_BYTES
    )


def _normalize(texts: pa.Array, wall: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized symbols (0 is a space), their source positions, and the text offsets.

    ``wall`` is the number of boundary sentinels appended to each text.
    """
    code_points, offsets = batches.to_code_points(texts, wall)
    symbols = batches.mask_code_points(code_points, np.char.isalnum)
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    sentinel_positions = batches.concat_ranges(
        offsets[1:] - wall, np.full(len(texts), wall)
    )
    symbols[sentinel_positions], keep_mask[sentinel_positions] = (
        _BOUNDARY_SENTINEL,
        True,
    )
    source_positions = np.flatnonzero(keep_mask)
    return symbols.take(source_positions), source_positions, offsets


def _read(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the symbols at ``positions``, or the boundary sentinel where out of bounds."""
    return np.where(
        positions < 0, _BOUNDARY_SENTINEL, symbols.take(positions, mode="clip")
    )


def _best_match_indices(matches: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return the index of each group's best match: fewest edits, then longest, then first."""
    _, edits, offsets, lengths, ends = matches
    order = np.lexsort((offsets, ends, -lengths, edits, *reversed(group_keys)))
    return order[batches.run_start_mask(*(key[order] for key in group_keys))]


class _PassageIndex:
    """Hash index of the q-grams in one benchmark block.

    Items are indexed in full. Passages with the same number are aligned together as a section,
    which covers ``passage_length`` start offsets and extends to the furthest end of its passages.
    """

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._rule, self._q = rule, rule.q
        self._longest = 2 * rule.passage_length - 1
        lengths = np.arange(rule.passage_length, self._longest + 1)
        # A match remains valid when truncated to the shortest length with the same edit budget.
        self._least_lengths = lengths[batches.run_start_mask(rule.edit_budget(lengths))]
        self._bin = int(rule.edit_budget(self._longest)) + 1
        self._reach = self._longest + 2 * self._bin

        self._symbols, _, _ = _normalize(items["text"].combine_chunks(), wall=1)
        item_ends = np.flatnonzero(self._symbols == _BOUNDARY_SENTINEL)
        self._item_starts = np.concatenate([[0], item_ends + 1])[:-1]
        item_lengths = (
            item_ends - self._item_starts - (self._symbols[item_ends - 1] == 0)
        )
        section_counts = np.maximum(item_lengths // rule.passage_length, 1) * (
            item_lengths >= rule.min_length
        )
        min_hits = rule.surviving_grams(lengths, rule.q).min()
        is_short = item_lengths < rule.passage_length
        self._bounds = np.where(
            is_short, rule.surviving_grams(item_lengths, rule.q), min_hits
        )
        self._lowest_bound = int(self._bounds[section_counts > 0].min(initial=min_hits))

        self._item_sections = batches.lengths_to_offsets(section_counts)
        item_indices = batches.parent_indices(self._item_sections)
        self._item_ids = items["item_id"].combine_chunks().take(item_indices)
        self._numbers = batches.concat_ranges(
            np.zeros_like(section_counts), section_counts
        )
        self._starts = (
            self._item_starts[item_indices] + self._numbers * rule.passage_length
        )
        self._remaining = (
            item_lengths[item_indices] - self._numbers * rule.passage_length
        )

        positions = batches.concat_ranges(
            self._item_starts, (item_lengths + 1 - rule.q) * (section_counts > 0)
        )
        self._bits = min(max(32 * len(positions), 2).bit_length(), 23)
        slots = self._slots(self._symbols)[positions]
        self._gram_places = positions[np.argsort(slots)]
        slot_counts = np.bincount(slots, minlength=1 << self._bits)
        self._slot_offsets = batches.lengths_to_offsets(slot_counts).astype(np.int32)
        self._is_filled = slot_counts > 0

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best matching passage per section for each text."""
        symbols, source_positions, offsets = _normalize(texts, wall=self._bin)
        alignments = [np.empty((5, 0), np.int64)]
        for sections, diagonals in self._crowded_bands(symbols):
            for batch_start in range(0, len(sections), _BANDS_PER_BATCH):
                batch = slice(batch_start, batch_start + _BANDS_PER_BATCH)
                alignments.extend(
                    self._align(symbols, sections[batch], diagonals[batch])
                )
        matches = np.hstack(alignments)

        text_bounds = np.searchsorted(source_positions, offsets)
        rows = np.searchsorted(text_bounds, matches[-1]) - 1
        best_indices = _best_match_indices(matches, rows, matches[0])
        matches = matches[:, best_indices]
        rows = rows[best_indices]
        sections, edits, _, lengths, ends = matches
        starts = ends - lengths
        inexact_indices = np.flatnonzero(edits)
        for batch_start in range(0, len(inexact_indices), _BANDS_PER_BATCH):
            batch = inexact_indices[batch_start : batch_start + _BANDS_PER_BATCH]
            starts[batch] = self._trace_back(symbols, matches[:, batch])
        ends = np.minimum(ends, text_bounds[rows + 1] - self._bin)
        match_structs = batches.to_struct_array(
            item_id=self._item_ids.take(sections),
            passage=self._numbers[sections].astype(np.int32),
            edits=edits.astype(np.int32),
            start=(source_positions[starts] - offsets[rows]).astype(np.int32),
            end=(source_positions[ends - 1] + 1 - offsets[rows]).astype(np.int32),
        )
        return batches.to_list_array(
            match_structs, np.searchsorted(rows, range(len(offsets)))
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only inflate counts."""
        low_bytes = np.concatenate([symbols.astype(np.uint8), np.zeros(8, np.uint8)])
        windows = np.ndarray(len(symbols), "<u8", low_bytes, strides=1)
        slots = windows & np.uint64(256**self._q - 1)
        slots *= np.uint64(0x9E3779B97F4A7C15)
        slots >>= 64 - self._bits
        return slots.view(np.int64)

    def _crowded_bands(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sections and first diagonals of bands that meet the q-gram hit threshold.

        A band is two adjacent bins of diagonals, and a bin is wider than any edit budget, so every
        match lies within some band. Hits in repetitive text are counted in batches.
        """
        band_width = 2 * self._bin
        slots = self._slots(symbols)
        positions = np.flatnonzero(self._is_filled.take(slots))
        slot_starts = self._slot_offsets[slots[positions]]
        hit_counts = self._slot_offsets[slots[positions] + 1] - slot_starts
        for batch in batches.slices_by_weight(hit_counts, _HITS_PER_BATCH):
            overlap_end = np.searchsorted(
                positions, positions[batch.stop - 1] + self._reach
            )
            window = slice(batch.start, overlap_end)
            gram_positions = self._gram_places[
                batches.concat_ranges(slot_starts[window], hit_counts[window])
            ]
            diagonals = (
                np.repeat(positions[window], hit_counts[window]) - gram_positions
            )
            for shift in (0, self._bin):
                cells = self._crowded_cells(
                    np.sort((diagonals + shift) // band_width << 32 | gram_positions)
                )
                sections = cells & 0xFFFFFFFF
                yield sections, (cells >> 32) * band_width - shift + self._starts[
                    sections
                ]

    def _crowded_cells(self, hits: np.ndarray) -> np.ndarray:
        """Return ``band << 32 | section`` wherever enough hits fall within one passage's length.

        ``hits`` must be sorted and encoded as ``band << 32 | q-gram position in the benchmark``.
        """
        max_span = self._longest - self._q
        window_ends = hits[self._lowest_bound - 1 :]
        first_indices = np.flatnonzero(
            window_ends - hits[: len(window_ends)] <= max_span
        )
        positions = hits[first_indices] & 0xFFFFFFFF
        item_indices = np.searchsorted(self._item_starts, positions, side="right") - 1
        last_indices = first_indices + self._bounds[item_indices] - 1
        # A passage containing all these hits starts at most this far before the first hit.
        slack = max_span - (hits.take(last_indices, mode="clip") - hits[first_indices])
        offsets = positions - self._item_starts[item_indices]
        first_sections, last_sections = (
            self._item_sections[item_indices] + offset // self._rule.passage_length
            for offset in (np.maximum(offsets - slack, 0), offsets)
        )
        section_counts = (
            np.minimum(last_sections + 1, self._item_sections[item_indices + 1])
            - first_sections
        )
        section_counts *= (
            (section_counts > 0) & (slack >= 0) & (last_indices < len(hits))
        )
        bands = np.repeat(hits[first_indices] >> 32, section_counts)
        return batches.distinct(
            bands << 32 | batches.concat_ranges(first_sections, section_counts)
        )

    def _align(
        self, symbols: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays with rows (section, edits, offset, length, end) for bands with a match.

        All offsets of all bands advance together, one edit at a time. Each tracks the furthest
        position reached on every diagonal (Landau and Vishkin, 1989), which covers all passage
        lengths at once. A band stops at the lowest edit count that produces a match.
        """
        rule, band_width = self._rule, 2 * self._bin
        num_rows = 3 * rule.passage_length
        band_diagonals = np.arange(band_width)[:, None]
        rows = np.arange(num_rows, dtype=np.int32)[:, None]
        text = _read(symbols, diagonals + np.arange(num_rows + band_width)[:, None])
        pattern = self._symbols.take(self._starts[sections] + rows, mode="clip")
        is_equal = np.array(
            [
                text[diagonal : diagonal + num_rows] == pattern
                for diagonal in range(band_width)
            ]
        )
        remaining = self._remaining[sections]
        min_lengths = np.minimum(remaining, rule.passage_length)

        is_candidate = self._possible_offsets(is_equal, remaining)
        candidate_bands = np.flatnonzero(is_candidate.any(axis=0))
        offsets, columns = np.nonzero(is_candidate[:, candidate_bands])
        mismatches = np.where(is_equal[:, :, candidate_bands], num_rows, rows)
        next_mismatch = np.minimum.accumulate(mismatches[:, ::-1], axis=1)[:, ::-1]
        furthest = np.tile(offsets, (band_width, 1))
        edits = 0
        while len(offsets):
            bands = candidate_bands[columns]
            limits = np.minimum(offsets + self._longest, remaining[bands])
            furthest = np.minimum(
                next_mismatch[band_diagonals, furthest, columns], limits
            )
            lengths = furthest.max(axis=0) - offsets
            is_match = (lengths >= min_lengths[bands]) & (
                rule.edit_budget(lengths) >= edits
            )
            ends = diagonals[bands] + furthest.argmax(axis=0) + offsets + lengths
            matches = np.array(
                [sections[bands], np.full_like(ends, edits), offsets, lengths, ends]
            )
            matches = matches[:, is_match]
            matched_bands = bands[is_match]
            yield matches[:, _best_match_indices(matches, matched_bands)]

            edits += 1
            is_active = ~np.isin(bands, matched_bands) & (
                rule.edit_budget(limits - offsets) >= edits
            )
            offsets = offsets[is_active]
            columns = columns[is_active]
            previous = furthest[:, is_active]
            furthest = previous + 1
            np.maximum(furthest[:-1], previous[1:] + 1, out=furthest[:-1])
            np.maximum(furthest[1:], previous[:-1], out=furthest[1:])

    def _possible_offsets(
        self, is_equal: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return an (offset, band) mask of passages meeting the lemma's bound for shorter q-grams.

        One common phrase can make a band a candidate, but these q-grams must cover most of a passage.
        """
        rule, q = self._rule, (self._q + 1) // 2
        num_offsets = rule.passage_length
        num_positions = is_equal.shape[1] + 1 - q
        is_shared = reduce(
            np.logical_and, (is_equal[:, i : i + num_positions] for i in range(q))
        )
        prefix_sums = np.zeros((num_positions + 1, len(remaining)), np.int32)
        np.cumsum(is_shared.any(axis=0), axis=0, out=prefix_sums[1:])
        is_candidate = np.zeros((num_offsets, len(remaining)), bool)
        for length in self._least_lengths:
            shared_counts = (
                prefix_sums[length + 1 - q :][:num_offsets] - prefix_sums[:num_offsets]
            )
            is_candidate |= shared_counts >= rule.surviving_grams(
                np.minimum(length, remaining), q
            )
        return is_candidate & (
            np.arange(num_offsets)[:, None] <= np.maximum(remaining - num_offsets, 0)
        )

    def _trace_back(self, symbols: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Find each match's start by aligning backwards from its end; ties go to the latest start."""
        sections, _, offsets, lengths, ends = matches
        pattern_ends = self._starts[sections] + offsets + lengths
        suffix_lengths = np.arange(lengths.max() + self._bin, dtype=np.int32)[:, None]
        text = _read(symbols, ends - suffix_lengths[1:])
        costs = np.repeat(suffix_lengths, len(ends), axis=1)
        for row in range(lengths.max()):
            pattern_symbols = self._symbols.take(pattern_ends - 1 - row, mode="clip")
            next_costs = costs + 1
            np.minimum(
                next_costs[1:],
                costs[:-1] + (text != pattern_symbols),
                out=next_costs[1:],
            )
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - suffix_lengths) + suffix_lengths,
                where=row < lengths,
            )
        return ends - costs.argmin(axis=0)
