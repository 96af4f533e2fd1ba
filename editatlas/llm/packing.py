"""Pack examples into training sequences subject to multiple capacity limits.

Implements vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011): the current sequence takes the piece whose demand vector best aligns
with its remaining capacity. Each task packs its partition in bounded chunks, avoiding a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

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
from editatlas.llm.encoding import (
    ENCODING_CHUNK_BYTES,
    Encoder,
    broadcast_encoder,
    append_end_id,
)

_SEQUENCE_SCHEMA = """ids binary, pieces array<struct<doc_id bigint, start bigint, length bigint,
    offset bigint, doc_tokens bigint, loss_tokens bigint>>"""

# Each placement scans the whole pool, so cap the pool size by giving examples a minimum weight.
_MIN_EXAMPLE_BYTES = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a packed sequence.

    An example is split only if it exceeds a limit on its own, unless ``max_padding`` is set. In
    that case, a sequence with more unused tokens is filled with a prefix of one more example.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.capacity) < 1:
            raise ValueError("every limit must be positive")

    @property
    def capacity(self) -> tuple[int, int, int]:
        return self.tokens, self.segments, self.loss_tokens


class Piece(NamedTuple):
    """A contiguous token span of an example. The last ``loss_tokens`` contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Return the longest prefix within both limits and the remainder. Either may be empty."""
        masked_tokens = self.length - self.loss_tokens
        length = min(self.length, max_tokens, masked_tokens + max_loss_tokens)
        loss_tokens = max(length - masked_tokens, 0)
        remainder = Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - loss_tokens,
        )
        return Piece(self.example, self.start, length, loss_tokens), remainder


def pack_examples(
    examples: DataFrame,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` examples and pack them as ``(sequence_id, ids, pieces)``.

    Each example consists of its prompt tokens (if ``prompt_column`` is set), its text tokens and
    ``end_id``. Only the prompt is masked from the loss. ``ids`` holds unpadded little-endian uint32
    values. Each entry in ``pieces`` records its ``offset`` and ``length`` in ``ids``, its ``start``
    within the example's ``doc_tokens``, and its number of trailing ``loss_tokens``.
    Sequence ids are unique but not consecutive.

    Every row is an example, including rows with null or duplicate ids, and every token belongs to
    exactly one piece. Null texts and prompts are treated as empty, leaving only the end id. Ties go
    to the earlier piece. Other columns are ignored, and empty input returns no rows.
    """
    batches.limit_batch_bytes(examples.sparkSession)
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer_path)

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.release_memory_after(record_batches):
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy() for name in ("prompt", "text")
            )
            weights = np.maximum(sizes, _MIN_EXAMPLE_BYTES)
            for pool_slice in batches.slices_by_weight(weights, ENCODING_CHUNK_BYTES):
                yield _pack_pool(batch[pool_slice], get_encoder(), end_id, limits)

    prompt = sanitize_text(prompt_column) if prompt_column else F.lit("")
    texts = repartition_small_input(
        select_id_and_text(examples, prompt.alias("prompt"))
    )
    packed = texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return packed.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_token_ids = F.expr("substring(ids, 4 * offset + 1, 4 * length)")
    return pieces.withColumn("ids", piece_token_ids).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def place(examples: list[Piece], limits: SequenceLimits) -> list[list[Piece]]:
    """Bin-pack examples into sequences using the dot-product heuristic."""
    sequences, pool = [], []
    for remainder in examples:
        while remainder.length:
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if prefix.length == limits.tokens:
                sequences.append([prefix])
            else:
                pool.append(prefix)

    capacity = np.array(limits.capacity, float)
    demands = np.array([piece.demand for piece in pool], float).reshape(-1, 3).T.copy()
    # Normalize demand and remaining space by capacity, and weight scarcer dimensions more heavily.
    weights = demands.sum(axis=1) / capacity**3
    is_pending = np.ones(len(pool), bool)
    while is_pending.any():
        sequence, remaining = [], capacity.copy()
        while (fits := is_pending & (demands <= remaining[:, None]).all(axis=0)).any():
            best_idx = ((weights * remaining) @ demands * fits).argmax()
            sequence.append(pool[best_idx])
            remaining -= demands[:, best_idx]
            is_pending[best_idx] = False
        free_tokens, free_segments, free_loss_tokens = map(int, remaining)
        exceeds_padding = (
            limits.max_padding is not None and free_tokens > limits.max_padding
        )
        if exceeds_padding and free_segments and is_pending.any():
            longest_idx = (demands[0] * is_pending).argmax()
            prefix, pool[longest_idx] = pool[longest_idx].cut(
                free_tokens, free_loss_tokens
            )
            demands[:, longest_idx] = pool[longest_idx].demand
            if prefix.length:
                sequence.append(prefix)
        sequences.append(sequence)
    return sequences


def _pack_pool(
    pool: pa.RecordBatch, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    # Interleave prompts and texts so that each example's token ids are contiguous.
    interleaved = np.arange(2 * len(pool)).reshape(2, -1).T.ravel()
    ids, bounds = encoder.encode(
        pa.concat_arrays([pool["prompt"], pool["text"]]).take(interleaved)
    )
    ids, offsets = append_end_id(ids, bounds[::2], end_id)
    sizes = np.diff(offsets)
    loss_tokens = sizes - np.diff(bounds)[::2]
    examples = [
        Piece(row, 0, *size)
        for row, size in enumerate(zip(sizes.tolist(), loss_tokens.tolist()))
    ]
    sequences = place(examples, limits)

    rows, starts, lengths, loss_tokens = np.array(
        [p for sequence in sequences for p in sequence]
    ).T
    piece_offsets = batches.lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )
    id_offsets = batches.lengths_to_offsets(lengths)
    pieces = batches.to_struct_array(
        doc_id=pool["doc_id"].take(rows),
        start=starts,
        length=lengths,
        offset=id_offsets[:-1]
        - id_offsets[piece_offsets][batches.parent_indices(piece_offsets)],
        doc_tokens=sizes[rows],
        loss_tokens=loss_tokens,
    )
    packed_ids = ids[batches.concat_ranges(offsets[rows] + starts, lengths)]
    return pa.record_batch(
        {
            "ids": batches.to_binary_array(packed_ids, id_offsets[piece_offsets]),
            "pieces": batches.to_list_array(pieces, piece_offsets),
        }
    )
