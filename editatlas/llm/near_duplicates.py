"""Near-duplicate detection using MinHash LSH banding with exact verification.

Documents with identical shingle sets are deduplicated first. The rest are hashed to one bucket per
signature band. A bucket may hold a third of the corpus, so its pairs are never materialized:

1. Each document is compared with one leader, the most central document that it shares a bucket
   with. This clusters nearly all copies of a text under a common *anchor* in linear time.
2. In buckets that still hold multiple anchors, signatures are compared in bounded tiles. No
   bucket is capped; only pairs already known to be connected are skipped.

Candidates with similar signatures are verified on their full shingle sets in bounded groups, each
emitting at most one edge per document. Star contraction then computes the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.llm import batches, shingles
from editatlas.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    repartition_small_input,
)
from editatlas.llm.stars import star_components
from editatlas.operators.joins import skew_aware_join, prepare_lookup
from editatlas.runtime import materialize

_BUCKET_KEYS = ["band", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "first", "second"]
_ID_ROW_BYTES = "32"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters.

    Two documents are near-duplicates if their shingle sets (``words`` words per shingle) have a
    Jaccard similarity of at least ``percent`` percent.

    A pair with similarity s shares no band with probability ``(1 - s ** rows) ** bands``. By default
    that is 2 in a million at exactly 75%, and falls steeply above. A task compares slices of about
    ``slice_docs`` documents, or fewer if their total shingle count reaches ``slice_shingles``.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 0
    slice_docs: int = 256
    slice_shingles: int = 1_000_000

    @property
    def length(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values for a candidate pair.

        Set five standard deviations below the expected count at the similarity threshold.
        """
        threshold = self.percent / 100
        return math.floor(
            self.length * threshold
            - 5 * math.sqrt(self.length * threshold * (1 - threshold))
        )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` document.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates.
    ``kept`` is true for the document with that id.

    Null, empty and blank texts have no shingles and never match. Texts are not truncated. Rows
    with a null id are dropped; for duplicate ids, the text that sorts last is used. Other columns
    are ignored, and empty input returns no rows.
    """
    batches.limit_batch_bytes(docs.sparkSession)
    texts = deduplicate_by_id(select_id_and_text(docs))
    sketches = materialize(_compute_sketches(repartition_small_input(texts), minhash))
    unique_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    components = star_components(
        _find_duplicate_edges(unique_sketches.drop("digest"), texts, minhash)
    )
    roots_by_digest = unique_sketches.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component_id, doc_id) AS root"
    )
    return sketches.join(roots_by_digest, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id are all kept."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_id(docs).join(
        prepare_lookup(duplicate_ids, _ID_ROW_BYTES), "doc_id", "left_anti"
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(record_batches):
            shingle_hashes, offsets = shingles.shingle_sets(
                chunk["text"], minhash.words
            )
            signatures = shingles.minhash_signatures(
                shingle_hashes, offsets, minhash.length, minhash.seed
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_hashes[a:b])
                        for a, b in pairwise(offsets)
                    ],
                    "signature": batches.to_binary_array(
                        signatures, np.arange(len(offsets)) * minhash.length
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _find_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to preserve the duplicate graph's connectivity."""
    band_bytes = 2 * minhash.rows
    banded = sketches.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    bucket_entries = banded.selectExpr(
        "band",
        f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes})) AS key",
        "doc_id",
    )
    shared_buckets = bucket_entries.groupBy(_BUCKET_KEYS).count().filter("count > 1")
    members = materialize(skew_aware_join(bucket_entries, shared_buckets, _BUCKET_KEYS))
    centrality = members.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    load = F.greatest(
        F.lit(1 / minhash.slice_docs), F.col("n_shingles") / minhash.slice_shingles
    )
    candidate_docs = materialize(
        texts.join(prepare_lookup(centrality, _ID_ROW_BYTES), "doc_id")
        .join(sketches, "doc_id")
        .withColumn("load", F.least(load, F.lit(1.0)))
    )
    members = members.drop("count")
    anchor_edges = materialize(
        _verify_candidates(
            _build_leader_groups(members, candidate_docs, minhash),
            candidate_docs,
            minhash,
        )
    )
    candidate_groups = _find_candidate_groups(
        members, anchor_edges, candidate_docs, minhash
    )
    return anchor_edges.unionByName(
        _verify_candidates(candidate_groups, candidate_docs, minhash)
    )


def _hash_slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_slices)


def _build_leader_groups(
    members: DataFrame, candidate_docs: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Group each leader with each slice of its similar followers, as ``(group, doc_id, leads)``."""
    leaders = (
        members.join(candidate_docs.select("doc_id", "centrality"), "doc_id")
        .groupBy(_BUCKET_KEYS)
        .agg(F.max(F.struct("centrality", "doc_id")).alias("best"))
    )
    leader_signatures = candidate_docs.selectExpr(
        "doc_id AS leader", "signature AS model"
    )
    agreement_sql = f"""size(filter(sequence(1, {2 * minhash.length}, 2),
        at -> substring(signature, at, 2) = substring(model, at, 2)))"""
    followers = materialize(
        skew_aware_join(members, leaders, _BUCKET_KEYS)
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("leader"))
        .filter("leader != doc_id")
        .join(candidate_docs, "doc_id")
        .join(leader_signatures, "leader")
        .filter(f"{agreement_sql} >= {minhash.min_agreement}")
        .select("doc_id", "leader", "load")
    )
    slice_counts = followers.groupBy("leader").agg(
        F.ceil(F.sum("load")).alias("slices")
    )
    group_key = F.struct(
        "leader", _hash_slice_id(F.col("slices")).alias("slice")
    ).alias("group")
    follower_rows = skew_aware_join(followers, slice_counts, ["leader"]).select(
        group_key, "doc_id", F.lit(False).alias("leads")
    )
    leader_rows = follower_rows.selectExpr(
        "group", "group.leader AS doc_id", "true AS leads"
    ).distinct()
    return follower_rows.unionByName(leader_rows)


def _find_candidate_groups(
    members: DataFrame,
    anchor_edges: DataFrame,
    candidate_docs: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Return ``(group, doc_id, leads)`` for each tile's documents with a cross-anchor candidate match."""
    anchor_labels = candidate_docs.join(
        anchor_edges.selectExpr("a AS doc_id", "b"), "doc_id", "left"
    ).selectExpr("doc_id", "coalesce(b, doc_id) AS anchor", "load")
    tiles = _assign_tiles(materialize(members.join(anchor_labels, "doc_id")))

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select([*_TILE_KEYS, "doc_id"]).filter(
            _has_candidate_match(tile, minhash)
        )

    return (
        tiles.join(candidate_docs.select("doc_id", "signature"), "doc_id")
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            filter_candidates,
            "band int, key long, first long, second long, doc_id long",
        )
        .select(
            F.struct(_TILE_KEYS).alias("group"), "doc_id", F.lit(False).alias("leads")
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition multi-anchor buckets into slices and pair them into tiles ``(first, second)``.

    If the largest anchor fills a slice, it gets dedicated slices that are not compared with each other.
    """
    slice_plans = (
        members.groupBy(*_BUCKET_KEYS, "anchor")
        .agg(F.sum("load").alias("load"))
        .groupBy(_BUCKET_KEYS)
        .agg(
            F.expr("count(*) AS anchors"),
            F.expr("sum(load) AS total"),
            F.expr("max(struct(load, anchor)) FILTER (WHERE load >= 1) AS giant"),
        )
        .filter("anchors > 1")
        .selectExpr(
            *_BUCKET_KEYS,
            "giant.anchor AS giant_anchor",
            "greatest(ceil(total - coalesce(giant.load, 0)), 1) AS mixed",
            "ceil(coalesce(giant.load, 0)) AS pure",
        )
    )
    in_largest_cluster = F.col("anchor") == F.col("giant_anchor")
    num_mixed = F.col("mixed")
    num_dedicated = F.col("pure")
    slice_id = F.when(
        in_largest_cluster, num_mixed + _hash_slice_id(num_dedicated)
    ).otherwise(_hash_slice_id(num_mixed))
    num_tiles = F.when(in_largest_cluster, num_mixed).otherwise(
        num_mixed + num_dedicated
    )
    return (
        skew_aware_join(members, slice_plans, _BUCKET_KEYS)
        .select(
            "*",
            slice_id.alias("slice"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .selectExpr(
            *_BUCKET_KEYS,
            "least(slice, other) AS first",
            "greatest(slice, other) AS second",
            "slice",
            "doc_id",
            "anchor",
        )
    )


def _has_candidate_match(tile: pa.Table, minhash: MinHashConfig) -> np.ndarray:
    """Return a mask of documents with a cross-anchor signature match in the tile's other slice.

    A pair collides in every band that it shares, so it is counted only in the first.
    """
    slice_ids = tile["slice"].to_numpy()
    anchors = tile["anchor"].to_numpy()
    band, first, second = (
        tile[name][0].as_py() for name in ("band", "first", "second")
    )
    signature_bytes = b"".join(batches.as_list(tile["signature"]))
    signatures = np.frombuffer(signature_bytes, "<u2").reshape(len(tile), -1)
    left = np.flatnonzero(slice_ids == first)
    right = np.flatnonzero(slice_ids == second)
    matches = signatures[left, None] == signatures[right]
    agreement = np.bitwise_count(np.packbits(matches, axis=2)).sum(axis=2)
    a, b = np.nonzero(
        (agreement >= minhash.min_agreement) & (anchors[left, None] != anchors[right])
    )
    earlier_matches = matches[a, b, : band * minhash.rows].reshape(
        len(a), band, minhash.rows
    )
    is_first_band = ~earlier_matches.all(axis=2).any(axis=1)
    has_match = np.zeros(len(tile), bool)
    has_match[left[a[is_first_band]]] = has_match[right[b[is_first_band]]] = True
    return has_match


def _verify_candidates(
    groups: DataFrame, candidate_docs: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Verify each candidate group by exact Jaccard similarity and return edges ``(a, b)``.

    ``b`` is the root of ``a``'s connected component within the group: the leader if the component
    contains it, otherwise the smallest id.
    """

    def verify_group(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        order = np.lexsort((ids, ~group["leads"].to_numpy()))
        texts = group["text"].combine_chunks().take(order)
        intersection = shingles.pairwise_intersection_sizes(
            *shingles.shingle_sets(texts, minhash.words)
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        root_ids = ids[order][
            _min_reachable_nodes(100 * intersection >= minhash.percent * union)
        ]
        return pa.table({"a": ids[order], "b": root_ids})

    with_texts = groups.join(candidate_docs.select("doc_id", "text"), "doc_id")
    return (
        with_texts.groupBy("group")
        .applyInArrow(verify_group, "a long, b long")
        .filter("a != b")
    )


def _min_reachable_nodes(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index reachable from each node. The matrix diagonal must be true."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels
