"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.runtime import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.editatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024**2


def can_broadcast(spark: SparkSession, num_bytes: int | None) -> bool:
    """Return whether a lookup table of ``num_bytes`` is within the broadcast limit."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return (num_bytes or 0) <= limit


def prepare_lookup(lookup: DataFrame, row_bytes: str) -> DataFrame:
    """Materialize a lookup table and add a join hint based on the sum of ``row_bytes``.

    Tables within the limit are broadcast to avoid shuffling the large side. Larger tables use a
    sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized, metrics = materialize_with_metrics(
        lookup, num_bytes=f"sum({row_bytes})"
    )
    use_broadcast = can_broadcast(lookup.sparkSession, metrics["num_bytes"])
    return materialized.hint("broadcast" if use_broadcast else "merge")


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the aggregates in ``agg_df`` back to ``df``, whose join keys may be skewed.

    AQE splits a skewed join only if both sides read directly from a shuffle, which aggregate output
    does not. Materializing ``agg_df`` enables this, and lets Spark broadcast it if it is small.
    """
    return df.join(materialize(agg_df), list(keys), how)


def build_edition_pairs(summaries: DataFrame) -> DataFrame:
    """Pair one-row-per-wiki summaries as structs ``a`` and ``b``, with ``wiki_a < wiki_b``.

    Editions are hashed into blocks, and each pair of blocks has its own join key.
    """
    summaries = materialize(summaries)
    num_blocks = summaries.sparkSession.sparkContext.defaultParallelism

    def build_side(side: str, other: str) -> DataFrame:
        return summaries.selectExpr(
            f"wiki AS wiki_{side}",
            f"struct(*) AS {side}",
            f"pmod(hash(wiki), {num_blocks}) AS block_{side}",
        ).withColumn(
            f"block_{other}", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )

    pairs = (
        build_side("a", "b")
        .join(build_side("b", "a"), ["block_a", "block_b"])
        .filter("wiki_a < wiki_b")
    )
    return pairs.select("wiki_a", "wiki_b", "a", "b")
