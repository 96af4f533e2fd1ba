"""Compute exact token statistics for any context limit in a single pass over the corpus.

Documents are counted by token length. d distinct lengths require at least d * (d - 1) / 2 tokens,
so the histogram stays small. All statistics are derived from its suffix sums without another scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.llm.batches import iter_chunks
from editatlas.llm.documents import repartition_small_input, sanitize_text
from editatlas.llm.encoding import ENCODING_CHUNK_BYTES, broadcast_encoder
from editatlas.runtime import materialize

LENGTHS_PER_BLOCK = 4096


def length_histogram(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    lengths_per_block: int = LENGTHS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, excluding special tokens.

    - ``n_docs``: number of documents with that length.
    - ``longer_docs``, ``longer_tokens``: number of longer documents and their total tokens.
    - ``total_docs``, ``total_tokens``: corpus totals.
    - ``quantile``: fraction of documents at or below that length.
    - ``truncated_tokens``: tokens remaining if every document is truncated to that length.

    Every row is counted, including duplicates. Null and empty texts have length 0. Only the
    ``text`` column is read, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(record_batches, ENCODING_CHUNK_BYTES):
            _, offsets = get_encoder().encode(chunk["text"])
            lengths, n_docs = np.unique(np.diff(offsets), return_counts=True)
            yield pa.record_batch({"length": lengths, "n_docs": n_docs})

    counts = materialize(
        repartition_small_input(docs.select(sanitize_text().alias("text")))
        .mapInArrow(count_lengths, "length bigint, n_docs bigint")
        .groupBy("length")
        .agg(F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            "*",
            "length * n_docs AS n_tokens",
            f"length div {lengths_per_block} AS block",
        )
    )
    return _with_suffix_sums(counts).selectExpr(
        "length",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        "total_docs",
        "total_tokens",
        "(total_docs - longer_docs) / total_docs AS quantile",
        "total_tokens - longer_tokens + length * longer_docs AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, cut_docs, kept_tokens, lost_tokens)`` for each limit >= 0."""
    # Suffix sums never increase with length, so the max above a limit is that limit's suffix sum.
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                "max(if(length > context_limit, longer_docs + n_docs, 0)) AS cut_docs"
            ),
            F.expr(
                "max(if(length > context_limit, longer_tokens + length * n_docs, 0)) AS tokens"
            ),
        )
        .withColumn("lost_tokens", F.expr("tokens - context_limit * cut_docs"))
        .selectExpr(
            "context_limit",
            "cut_docs",
            "total_tokens - lost_tokens AS kept_tokens",
            "lost_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Return ``(share, length)``: the minimum length covering each given fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probs)).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums within and across length blocks, so global windows see one row per block."""
    higher_blocks = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_blocks = higher_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_block = higher_blocks.partitionBy("block").orderBy(F.desc("length"))
    units = ("docs", "tokens")
    block_totals = counts.groupBy("block").agg(
        *(F.sum(f"n_{unit}").alias(unit) for unit in units)
    )
    block_totals = block_totals.select(
        "block",
        *(
            F.zeroifnull(F.sum(unit).over(higher_blocks)).alias(f"{unit}_above")
            for unit in units
        ),
        *(F.sum(unit).over(all_blocks).alias(f"total_{unit}") for unit in units),
    )
    return counts.join(block_totals, "block").withColumns(
        {
            f"longer_{unit}": F.col(f"{unit}_above")
            + F.zeroifnull(F.sum(f"n_{unit}").over(within_block))
            for unit in units
        }
    )
