"""Shared helpers for corpus operators: table loading, the holdout split and document id handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5
MIN_TEXTS_PER_TASK = 1000


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``directory`` without enforcing a schema."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``(doc_id, text, *extra_cols)`` to avoid name collisions with operator columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% held out from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Ids are almost always unique, so checking that column first usually avoids shuffling the text.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    max_text_row = F.max_by(F.struct("*"), sanitize_text())
    return docs_with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition for expensive text processing if the input has fewer partitions than cores.

    Rows are partitioned and sorted by content, so a retried task sees the same rows in the same order.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= parallelism:
        return df
    target_partitions = min(parallelism, df.count() // MIN_TEXTS_PER_TASK)
    if target_partitions < 2:
        return df
    return df.repartition(target_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )
