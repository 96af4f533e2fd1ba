"""Read and parse the published list of language editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.functions.text import parse_formatted_count, wiki_name

COUNT_COLUMNS = ("articles", "total_pages", "edits", "accounts")

# Maps headers in the published TSV file to our column names.
HEADER_TO_COLUMN = {
    "Language": "lang_name",
    "Language (local)": "local_name",
    "Wiki": "code",
    "Articles": "articles",
    "Total": "total_pages",
    "Edits": "edits",
    "Users": "accounts",
}


def read_edition_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the editions TSV file with all columns as strings."""
    raw_editions = spark.read.csv(path, sep="\t", header=True, mode="FAILFAST")
    return raw_editions.select(
        [F.col(f"`{header}`").alias(name) for header, name in HEADER_TO_COLUMN.items()]
    )


def parse_editions(editions: DataFrame) -> DataFrame:
    """Add each edition's wiki name and convert its counts to numbers where they can be parsed."""
    return editions.select(
        "code",
        wiki_name("code").alias("wiki"),
        "lang_name",
        "local_name",
        *[parse_formatted_count(name).alias(name) for name in COUNT_COLUMNS],
    )
