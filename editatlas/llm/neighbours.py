"""Approximate nearest-neighbour search by cosine similarity, using an LSH forest.

Each tree is a sorted array of long random-hyperplane hashes (Bawa, Condie and Ganesan,
"LSH Forest", 2005). A search descends to the longest prefix that the query shares with any row and
then ascends all trees in lockstep. It stops once a better neighbour is unlikely to have been missed
(Aumüller et al., "PUFFINN", 2019), so recall does not depend on data size or distribution.

Rows are hash-partitioned by id into bounded shards, so duplicate vectors do not cause skew. Each
shard is shuffled and indexed once, regardless of the number of queries: its task streams them in
batches from a table in the shared directory. Only each shard's top-k results are shuffled downstream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.llm.batches import distinct, concat_ranges
from editatlas.llm.shared_files import iter_parquet_batches
from editatlas.runtime import materialize

HASH_BITS = 48

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HASH_BATCH_ROWS = 1024


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    ``miss_probability`` bounds the probability of missing a true neighbour; 0 gives an exact search.
    More ``trees`` meet that bound with fewer candidates. A task holds about ``shard_rows`` vectors
    and ``block_queries`` queries.
    """

    trees: int = 128
    miss_probability: float = 0.03
    shard_rows: int = 32_768
    block_queries: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs have columns ``(vec_id, embedding)``. A query's candidates are all vectors of the
    same dimension except the one with its own id; if there are fewer than ``k``, all are returned.
    ``score`` is the cosine similarity in double precision, and ties are broken by smallest id.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Among vectors with the same id and dimension, the one that sorts first is
    used. Other columns are ignored, and no rows are returned if either input is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    id_counts = vectors.groupBy("vec_id").count()
    num_ids, max_rows_per_id = id_counts.agg(F.count("*"), F.max("count")).first()
    if num_ids and max_rows_per_id > 1:
        vectors = _deduplicate_vector_ids(vectors)
    num_shards = max(1, math.ceil(num_ids / settings.shard_rows))
    query_files = sorted(
        materialize(
            _deduplicate_vector_ids(_filter_valid_vectors(queries))
        ).inputFiles()
    )

    def search_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = _limit_duplicate_vectors(
            *_as_matrix(pa.concat_batches(list(shard))), copies=k + 1
        )
        forest = _LSHForest(ids, matrix, settings)
        for batch in iter_parquet_batches(query_files, settings.block_queries):
            same_dim_queries = batch.filter(
                batch["embedding"].value_lengths().to_numpy() == matrix.shape[1]
            )
            if len(same_dim_queries):
                yield forest.search(*_as_matrix(same_dim_queries), k)

    shard_results = (
        vectors.withColumn("dimensions", F.size("embedding"))
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), num_shards))
        .groupBy("dimensions", "shard")
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return shard_results.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: LSHForestConfig = LSHForestConfig(),
) -> float:
    """Compute recall@k against an exhaustive search. Return 1 if there are no true neighbours."""
    approximate = nearest_neighbours(vectors, queries, k, settings).select(
        "query_id", "vec_id", "rank"
    )
    exact = nearest_neighbours(
        vectors, queries, k, replace(settings, trees=1, miss_probability=0)
    )
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(try_divide(count(rank), count(*)), 1D)").first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vector_ids(df: DataFrame) -> DataFrame:
    """Keep the vector that sorts first for each id and dimension.

    Partial aggregation combines duplicate ids before the shuffle.
    """
    grouped = df.groupBy("vec_id", F.size("embedding"))
    return grouped.agg(F.min("embedding").alias("embedding")).select(
        "vec_id", "embedding"
    )


def _as_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of same-dimension vectors to their ids and a rescaled float64 matrix."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return batch["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``copies`` smallest ids per distinct vector, since ties are broken by smallest id."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    order = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < copies
    ]
    return ids[order], vectors[order]


class _LSHForest:
    """LSH index for one shard. Keys are prefixed with the tree index, so all trees share one array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: LSHForestConfig):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._norms = np.linalg.norm(vectors, axis=1)
        shape = (vectors.shape[1], settings.trees * HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        keys = self._hash(vectors).T.copy()
        order = keys.argsort(axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` neighbours in this shard for each query."""
        results = [
            self._nearest(*query, k)
            for query in zip(query_ids, queries, self._hash(queries))
        ]
        ids, scores = zip(*results)
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.record_batch(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(vectors), self._settings.trees, 8), np.uint8)
        for start in range(0, len(vectors), _HASH_BATCH_ROWS):
            batch_rows = slice(start, start + _HASH_BATCH_ROWS)
            sign_bits = np.packbits(
                vectors[batch_rows].astype(np.float32) @ self._planes > 0, axis=1
            )
            keys[batch_rows, :, : HASH_BITS // 8] = sign_bits.reshape(
                len(sign_bits), -1, HASH_BITS // 8
            )
        return keys.view("<i8")[:, :, 0] | np.arange(self._settings.trees) << HASH_BITS

    def _nearest(
        self, query_id: int, query: np.ndarray, keys: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        seen = self._ids == query_id
        norm = np.linalg.norm(query)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for rows, depth in self._ascend(keys):
            rows = distinct(rows[~seen[rows]])
            seen[rows] = True
            cosines = np.einsum("ij,j->i", self._vectors[rows], query) / (
                self._norms[rows] * norm
            )
            meets_cutoff = cosines >= (scores[-1] if len(scores) == k else -np.inf)
            ids = np.append(ids, self._ids[rows[meets_cutoff]])
            scores = np.append(scores, cosines[meets_cutoff])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if (
                len(ids) == k
                and self._miss(scores[-1], depth) < self._settings.miss_probability
            ):
                break
        return ids, scores

    def _miss(self, cosine: float, depth: int) -> float:
        """Return the probability of no ``depth``-bit prefix collision in any tree at this similarity."""
        bit_match_prob = 1 - math.acos(max(-1.0, min(cosine, 1.0))) / math.pi
        return (1 - bit_match_prob**depth) ** self._settings.trees

    def _ascend(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(row indices, depth)`` in order of decreasing shared prefix length.

        After each step, all rows sharing a prefix of at least ``depth`` bits have been yielded.
        """
        low = high = self._keys.searchsorted(keys)
        suffix_bits = self._fewest_unshared_bits(keys, low, high)
        while suffix_bits <= HASH_BITS:
            start_keys = keys >> suffix_bits << suffix_bits
            new_low, new_high = self._keys.searchsorted(
                [start_keys, start_keys + (1 << suffix_bits)]
            )
            new_positions = concat_ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            low, high = new_low, new_high
            suffix_bits = self._fewest_unshared_bits(keys, low, high)
            yield self._rows[new_positions], max(HASH_BITS - suffix_bits + 1, 0)

    def _fewest_unshared_bits(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Count the bits after the longest prefix shared with any key adjacent to the ranges."""
        adjacent = np.array([low - 1, high])
        differences = self._keys.take(adjacent, mode="clip") ^ keys
        in_bounds = (adjacent >= 0) & (adjacent < len(self._keys))
        return int(
            differences.min(where=in_bounds, initial=1 << HASH_BITS)
        ).bit_length()
