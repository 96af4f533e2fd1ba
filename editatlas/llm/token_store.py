"""Token ids in raw binary shards, with constant-time access by document id.

A store is a directory containing:

- ``payload/<shard>.bin``: raw little-endian token ids. Sorted by file name, the shards contain all
  documents in ascending id order.
- ``index/<part>.mph``: the key count (8 bytes), the pilots of a minimal perfect hash, and one
  ``INDEX_RECORD_DTYPE`` record per slot. A key's index partition is its XXH64 (seed 42, signed)
  modulo the partition count.
- ``catalog/`` and ``shards/``: Parquet tables of document locations and shard start offsets.
- ``store.json``: the token id dtype and the partition count. Written last as the commit marker.

Executors write the data. Files are published atomically and task retries write identical bytes, so
losing an executor only loses its unfinished files.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editatlas.llm import batches, perfect_hash
from editatlas.llm.documents import select_id_and_text, deduplicate_by_id
from editatlas.llm.encoding import (
    ENCODING_CHUNK_BYTES,
    Encoder,
    broadcast_encoder,
    append_end_id,
)
from editatlas.llm.shared_files import locate, published
from editatlas.storage import files

SHARD_TEXT_BYTES = 512 * 1024**2
KEYS_PER_PART = 2**18

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_KEY_COUNT_DTYPE = np.dtype("<i8")
_TOKENS_PER_READ = 2**21


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each ``(doc_id, text)`` in full, append ``end_id``, and write a new store.

    ``folder`` must be accessible to all executors and must not already contain a store. Token ids
    use two bytes if the vocabulary fits, otherwise four.

    Null or empty text is stored as just the end id. Rows with a null id cannot be looked up and are
    dropped; duplicate ids keep the text that sorts last. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    id_type = "<u2" if max(get_encoder().largest_id, end_id) < 2**16 else "<u4"
    store = TokenStore(files.qualify_path(spark, folder), id_type, parts=0)

    def write_payload(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return store.write_shards(
            record_batches, get_encoder(), end_id, shard_text_bytes
        )

    unique_docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sorted_docs = unique_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id"
    )
    locations = select_id_and_text(sorted_docs).mapInArrow(
        write_payload, _LOCATION_SCHEMA
    )
    locations.write.parquet(f"{store.folder}/catalog")

    catalog = store.catalog(spark)
    shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
        f"{store.folder}/shards"
    )

    indexed_store = replace(
        store, parts=max(1, math.ceil(catalog.count() / keys_per_part))
    )
    partitions = catalog.withColumn("part", indexed_store.part_column()).groupBy("part")
    partitions.applyInArrow(
        lambda table: indexed_store.write_index(table), "part bigint"
    ).count()
    metadata = json.dumps({"id_type": id_type, "parts": indexed_store.parts})
    files.publish_text(spark, f"{store.folder}/store.json", metadata)
    return indexed_store


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for a token store located at an absolute path or URI."""

    folder: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        fs, path = locate(f"{folder}/store.json")
        with fs.open_input_stream(path) as metadata_file:
            return cls(folder, **json.loads(metadata_file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses four small reads and no Spark."""
        keys = np.array([doc_id], "<i8")
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(keys.tobytes(), seed=42), signed=True
        )
        _, records = self._look_up(key_hash % self.parts, keys)
        if not len(records):
            return None
        return self._read_ids(*records[["shard", "offset", "n_tokens"]][0].tolist())

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return ``(doc_id, shard, offset, n_tokens)`` for every document."""
        return spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.folder}/catalog")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for each distinct indexed ``doc_id`` in ``keys``.

        ``start`` is the document's global token offset in the store, and ``ids`` are little-endian
        unsigned 32-bit integers.
        """
        doc_ids = (
            keys.select(F.col("doc_id").cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        locations = (
            doc_ids.withColumn("part", self.part_column())
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda record_batches: self._locations(record_batches), _LOCATION_SCHEMA
            )
        )
        shard_reader = keys.sparkSession.read.schema("shard bigint, shard_start bigint")
        # Rows are tiny but each represents a read, so AQE must not coalesce the partitions.
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            locations.repartition(num_partitions, "shard")
            .join(shard_reader.parquet(f"{self.folder}/shards"), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda record_batches: self._payloads(record_batches),
                "doc_id bigint, start bigint, ids binary",
            )
        )

    def part_column(self) -> Column:
        """Return an expression for the index partition of ``doc_id``."""
        return F.pmod(F.xxhash64("doc_id"), self.parts)

    def write_shards(
        self,
        record_batches: Iterator[pa.RecordBatch],
        encoder: Encoder,
        end_id: int,
        shard_text_bytes: int,
    ) -> Iterator[pa.RecordBatch]:
        """Write one task's sorted documents to shards and yield their locations."""
        chunk_bytes = min(shard_text_bytes, ENCODING_CHUNK_BYTES)
        indexed_chunks = enumerate(batches.iter_chunks(record_batches, chunk_bytes))
        for shard_index, chunks in groupby(
            indexed_chunks, lambda c: c[0] * chunk_bytes // shard_text_bytes
        ):
            shard = TaskContext.get().partitionId() << 32 | shard_index
            tokens_written = 0
            with published(self._shard_path(shard)) as file:
                for _, chunk in chunks:
                    ids, offsets = append_end_id(*encoder.encode(chunk["text"]), end_id)
                    file.write(ids.astype(self.id_type))
                    shards, starts = (
                        np.full(len(chunk), shard),
                        tokens_written + offsets[:-1],
                    )
                    yield _location_batch(
                        chunk["doc_id"], shards, starts, np.diff(offsets)
                    )
                    tokens_written += len(ids)

    def write_index(self, locations: pa.Table) -> pa.Table:
        """Write the index file for the documents in one index partition."""
        keys = locations["doc_id"].to_numpy()
        num_keys = len(locations)
        pilots = perfect_hash.find_pilots(np.sort(keys))
        slots = perfect_hash.slot_indices(
            keys, pilots[perfect_hash.bucket_indices(keys, num_keys)], num_keys
        )
        records = np.empty(num_keys, INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = perfect_hash.compute_fingerprints(keys)
        for field in INDEX_RECORD_DTYPE.names[1:]:
            records[field][slots] = locations[field].to_numpy()
        with published(self._index_path(locations["part"][0].as_py())) as file:
            for section in (np.array([num_keys], _KEY_COUNT_DTYPE), pilots, records):
                file.write(section.tobytes())
        return locations.select(["part"])[:1]

    def _look_up(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition and their index records."""
        fs, path = locate(self._index_path(partition_id))
        if fs.get_file_info(path).type == FileType.NotFound:
            return keys[:0], np.empty(0, INDEX_RECORD_DTYPE)
        with fs.open_input_file(path) as file:
            num_keys = int(_read_items(file, 0, _KEY_COUNT_DTYPE, np.zeros(1, int))[0])
            buckets = perfect_hash.bucket_indices(keys, num_keys)
            pilots = _read_items(
                file, _KEY_COUNT_DTYPE.itemsize, perfect_hash.PILOT_DTYPE, buckets
            )
            records_offset = (
                _KEY_COUNT_DTYPE.itemsize
                + perfect_hash.bucket_count(num_keys) * pilots.itemsize
            )
            records = _read_items(
                file,
                records_offset,
                INDEX_RECORD_DTYPE,
                perfect_hash.slot_indices(keys, pilots, num_keys),
            )
        is_match = records["fingerprint"] == perfect_hash.compute_fingerprints(keys)
        return keys[is_match], records[is_match]

    def _locations(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            partition_ids = batch["part"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            for run in batches.equal_key_slices(partition_ids):
                keys, records = self._look_up(partition_ids[run.start], doc_ids[run])
                yield _location_batch(
                    keys, records["shard"], records["offset"], records["n_tokens"]
                )

    def _payloads(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read token payloads, coalescing contiguous documents into reads of bounded size."""
        for batch in record_batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in INDEX_RECORD_DTYPE.names[1:]
            )
            starts = batch["shard_start"].to_numpy() + offsets
            batch_offsets = batches.lengths_to_offsets(lengths)[:-1]
            for run in batches.equal_key_slices(
                shards, offsets - batch_offsets, batch_offsets // _TOKENS_PER_READ
            ):
                ids = self._read_ids(
                    shards[run.start], offsets[run.start], lengths[run].sum()
                )
                payloads = batches.to_binary_array(
                    ids, batches.lengths_to_offsets(lengths[run])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][run],
                        "start": starts[run],
                        "ids": payloads,
                    }
                )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        fs, path = locate(self._shard_path(shard))
        itemsize = np.dtype(self.id_type).itemsize
        with fs.open_input_file(path) as file:
            raw = file.read_at(count * itemsize, offset * itemsize)
        return np.frombuffer(raw, self.id_type, count).astype("<u4")

    def _shard_path(self, shard: int) -> str:
        return f"{self.folder}/payload/{shard:016x}.bin"

    def _index_path(self, partition_id: int) -> str:
        return f"{self.folder}/index/{partition_id:08d}.mph"


def _location_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["doc_id", *INDEX_RECORD_DTYPE.names[1:]]
    )


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Return the items at ``indices`` of the array at ``base_offset``, using one range read."""
    first, count = indices.min(), np.ptp(indices) + 1
    raw = file.read_at(count * dtype.itemsize, base_offset + first * dtype.itemsize)
    return np.frombuffer(raw, dtype, count)[indices - first]
