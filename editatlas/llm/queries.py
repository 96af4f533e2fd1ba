"""Queries that run the corpus operators on a directory of tables with production settings.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. When an operator returns
token ids or spans, its query reports their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.llm.decontamination import find_leaks
from editatlas.llm.documents import is_held_out, read_corpus_table
from editatlas.llm.languages import identify_languages, train_language_model
from editatlas.llm.near_duplicates import near_duplicate_groups
from editatlas.llm.neighbours import nearest_neighbours
from editatlas.llm.packing import SequenceLimits, explode_pieces, pack_examples
from editatlas.llm.secrets import ENTROPY_KIND, SecretRules, scan_secrets
from editatlas.llm.token_counts import length_histogram
from editatlas.llm.token_store import write_token_store
from editatlas.llm.toxicity import ToxicityModel, score_toxicity
from editatlas.llm.toxicity_training import train_toxicity
from editatlas.runtime import resolve_output_folder
from editatlas.storage import files

PACKING_END_ID = 1
STORE_END_ID = 2
QUERY_ID_DIVISOR = 50

# Plain documents can be split at any token, so padding can be limited to 1/64 of a sequence.
DOCUMENT_LIMITS = SequenceLimits(
    tokens=2048, segments=64, loss_tokens=2048, max_padding=32
)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all benchmark passages that appear in documents, with their positions and edits."""
    return find_leaks(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    sequences = pack_examples(
        _read_documents(spark, sf_dir), PACKING_END_ID, DOCUMENT_LIMITS
    )
    return explode_pieces(sequences).drop("ids")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in SecretRules().forms),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for every 50th vector."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and read them back through its index."""
    folder = resolve_output_folder(spark, None, "tokens")
    store = write_token_store(_read_documents(spark, sf_dir), folder, STORE_END_ID)
    files.remove_at_exit(spark, folder)
    return store.fetch(store.catalog(spark)).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicate_groups(_read_documents(spark, sf_dir))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_toxicity(_read_documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability with supporting evidence."""
    return _with_held_out_flag(
        score_toxicity(_read_documents(spark, sf_dir), toxicity_model(spark, sf_dir))
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document count, quantile and post-truncation token total for each token length."""
    return length_histogram(_read_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on all but the held-out documents."""
    docs = _read_documents(spark, sf_dir)
    return _with_held_out_flag(
        identify_languages(docs, train_language_model(docs.filter(~is_held_out())))
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _with_held_out_flag(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )
