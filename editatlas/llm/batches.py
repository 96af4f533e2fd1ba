"""Array helpers for processing Arrow batches of text in Spark tasks.

A list of lists is represented as flat values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 * 1024**2
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, so that a chunk of empty texts is also bounded in size.
_ROW_BYTES = 256

T = TypeVar("T")


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as sequences of indices into a vocabulary of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already configures a size.

    A running task holds several copies of its batch, all outside the executor's heap. The setting
    is not restored, because a query plan only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES))


def release_memory_after(batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, then release unused memory to the operating system.

    Python workers are reused across tasks, and their allocators would otherwise retain peak memory.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast along with everything it references, so its size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = pickle.loads(broadcast.value["build"])()
        return broadcast.value["built"]

    return get_or_create


def make_chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of whole, non-null texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
            )

    # Only the nondeterministic flag stops the optimizer from re-evaluating the UDF per reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``chunk_bytes``, excluding each one's first text."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield each batch in chunks, split by ``chunk_slices`` on its ``text`` column."""
    for batch in release_memory_after(batches):
        for chunk in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices weighing at most ``limit``, excluding each one's first element."""
    return equal_key_slices(np.cumsum(weights, dtype=np.int64) // limit)


def equal_key_slices(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    bounds = [*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first position and wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers; ``np.unique`` uses hashing and is many times slower."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, ten times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets
    )


def to_code_points(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of lowercased texts, each followed by ``padding`` spaces."""
    lowercased = pc.utf8_lower(texts)
    joined = (" " * padding).join([*as_list(lowercased), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        pc.utf8_length(lowercased).to_numpy() + padding
    )


def mask_code_points(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Replace code points that fail a ``np.char`` predicate with 0."""
    lookup_table = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    return (lookup_table * predicate(lookup_table.view("U1"))).take(code_points)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
