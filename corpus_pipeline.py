"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic, near-duplicate and benchmark-contaminated documents, redacts secrets, and packs
the remaining documents. Each stage's output is materialized to shared storage, so losing an
executor never triggers recomputation of an earlier stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. See the operator docstrings for how nulls, duplicates and empty texts are
handled. Extra columns pass through all stages but the last, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.llm.decontamination import drop_contaminated
from editatlas.llm.documents import read_corpus_table
from editatlas.llm.near_duplicates import drop_near_duplicates
from editatlas.llm.packing import explode_pieces, pack_examples
from editatlas.llm.queries import DOCUMENT_LIMITS, PACKING_END_ID, toxicity_model
from editatlas.llm.secrets import redact_secrets
from editatlas.llm.toxicity import drop_toxic
from editatlas.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its ids and position."""
    return explode_pieces(pack_examples(docs, PACKING_END_ID, DOCUMENT_LIMITS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
