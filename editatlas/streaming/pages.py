"""Streaming job that ingests XML pages from history dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editatlas.jobs.exports import located_revisions
from editatlas.operators import PAGE_KEYS
from editatlas.operators.geoip import IpCountryMap
from editatlas.sources.history_xml import parse_pages
from editatlas.storage.changes import AppendTable, KeyedTable
from editatlas.streaming.base import TableStream

# The latest version of a revision is the one that sorts highest by these columns.
_VERSION_COLUMNS = ("dump_date", "seq", "pos")


class DumpIngestStream(TableStream):
    """Upserts the latest version of each revision in valid pages, replacing IPs with countries."""

    input_table = "history_xml"

    def __init__(self, spark: SparkSession, root: str, ip_map: IpCountryMap):
        schema_ddl = """wiki string, page bigint, revision bigint, dump_date date, ns int,
            contributor bigint, iso2 string, ts timestamp_ntz, seq bigint, pos int"""
        table = KeyedTable(
            spark,
            f"{root}/revisions",
            schema_ddl,
            [*PAGE_KEYS, "revision"],
            _VERSION_COLUMNS,
        )
        super().__init__(spark, root, table)
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            "wiki string, dump_date date, seq bigint, problem string, record string",
        )
        self._ip_map = ip_map

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        pages, _ = parse_pages(batch_df)
        self.quarantine.append(pages.filter("problem IS NOT NULL"), label)
        window = Window.partitionBy(*self.table.keys).orderBy(
            *map(F.desc, _VERSION_COLUMNS)
        )
        revisions = located_revisions(pages, self._ip_map)
        latest_df = revisions.withColumn("age", F.row_number().over(window)).filter(
            "age = 1"
        )
        self.table.upsert(latest_df, label)
