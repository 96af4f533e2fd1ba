"""A table store that can atomically overwrite multiple tables, for all or selected wikis.

Files are stored in ``<root>/<table>/write_id=<id>/wiki=<wiki>/``. For each wiki, readers see the
files of the latest committed write that covered it, even if that write had no rows for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.functions.text import TIME_FORMAT, is_one_of
from editatlas.literals import empty_table, schema_of
from editatlas.storage import files
from editatlas.storage.journal import Journal, new_write_id
from editatlas.storage.layout import Table

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "compression": "gzip",
        "escape": '"',
        "timestampNTZFormat": TIME_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Entry = dict[str, Any]
EntriesByUnit = dict[tuple[str, ...], Entry]
Units = Iterable[Sequence[Any]] | None


class Store:
    """Reads the committed state of the tables under ``root`` and starts transactions on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(spark, self.root)
        self._listed: dict[Table, tuple[tuple, DataFrame]] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table has any committed write."""
        return any(table.name in entry["tables"] for entry in self.journal.entries())

    def read(self, table: Table) -> DataFrame:
        """Read the table for all wikis in one scan. The result is empty if it was never written."""
        return self._live_rows(table).selectExpr(*schema_of(table.columns).names)

    def data_files(self, table: Table) -> DataFrame:
        """Return each live file's partition values, ``path``, ``size_bytes`` and ``num_rows``."""
        per_file = self._live_rows(table).groupBy(*table.unit, "path", "size_bytes")
        return per_file.agg(F.expr("count(*) AS num_rows"))

    def wiki_bytes(self, table: Table) -> dict[str, int]:
        """Return the byte size of each live partition of a per-wiki table, without scanning it."""
        base_entry, by_unit = self._state(table.name)
        sizes = {}
        for write_id in _collect_write_ids(base_entry, by_unit):
            folder_sizes = files.get_subfolder_sizes(
                self.spark, self.folder(table, write_id)
            )
            for name, size in folder_sizes.items():
                column, _, escaped_value = name.partition("=")
                wiki = (
                    "" if escaped_value == _NULL_PARTITION else unquote(escaped_value)
                )
                latest_entry = by_unit.get((wiki,), base_entry)
                if (
                    column == "wiki"
                    and latest_entry
                    and latest_entry["write_id"] == write_id
                ):
                    sizes[wiki] = size
        return sizes

    def origins(self, table: Table) -> EntriesByUnit:
        """Return the latest journal entry for each individually overwritten partition."""
        return self._state(table.name)[1]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes. The store never deletes them."""
        unused = []
        for name in sorted(
            {name for entry in self.journal.entries() for name in entry["tables"]}
        ):
            live = {
                f"write_id={write_id}"
                for write_id in _collect_write_ids(*self._state(name))
            }
            folders = files.list_names(self.spark, f"{self.root}/{name}")
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in folders
                if folder not in live
            ]
        return unused

    def update(self) -> Transaction:
        """Start a transaction whose writes become visible atomically."""
        return Transaction(self)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Units = None
    ) -> DataFrame:
        """Overwrite a table, or only the given partitions, and read the written rows back."""
        transaction = self.update()
        written_df = transaction.write(table, rows)
        transaction.commit(partitions)
        return written_df

    def folder(self, table: Table, write_id: str) -> str:
        """Return the table's output folder for the given write."""
        return f"{self.root}/{table.name}/write_id={write_id}"

    def scan(self, table: Table, write_ids: Iterable[str]) -> DataFrame:
        """Read all rows of the given writes, adding ``write_id``, ``path`` and ``size_bytes``."""
        schema_ddl = f"{table.columns}, write_id string"
        folders = [self.folder(table, write_id) for write_id in sorted(write_ids)]
        if not folders:
            return empty_table(
                self.spark, f"{schema_ddl}, path string, size_bytes bigint"
            )
        options = _FORMAT_OPTIONS[table.file_format] | {
            "basePath": f"{self.root}/{table.name}"
        }
        df = self.spark.read.load(folders, table.file_format, schema_ddl, **options)
        metadata_exprs = (
            "_metadata.file_path AS path",
            "_metadata.file_size AS size_bytes",
        )
        df = df.selectExpr("*", *metadata_exprs)
        # Spark reads an empty partition value back as null.
        return df.fillna("", list(table.unit)) if table.unit else df

    def _state(self, table_name: str) -> tuple[Entry | None, EntriesByUnit]:
        base_entry, by_unit = None, {}
        for entry in self.journal.entries():
            if table_name not in entry["tables"]:
                continue
            if entry["units"] is None:
                base_entry, by_unit = entry, {}
            else:
                by_unit.update({tuple(unit): entry for unit in entry["units"]})
        return base_entry, by_unit

    def _live_rows(self, table: Table) -> DataFrame:
        """Return the current rows, reusing the cached file listing until the table changes."""
        state = self._state(table.name)
        if table not in self._listed or self._listed[table][0] != state:
            self._listed[table] = state, self._rows_in(table, *state)
        return self._listed[table][1]

    def _rows_in(
        self, table: Table, base_entry: Entry | None, by_unit: EntriesByUnit
    ) -> DataFrame:
        df = self.scan(table, _collect_write_ids(base_entry, by_unit))
        if not by_unit:
            return df
        live_partitions = [
            (entry["write_id"], *unit) for unit, entry in by_unit.items()
        ]
        is_live = is_one_of(("write_id", *table.unit), live_partitions)
        if base_entry:
            is_live |= (F.col("write_id") == base_entry["write_id"]) & ~is_one_of(
                table.unit, by_unit
            )
        return df.filter(is_live)


class Transaction:
    """A group of table writes that stay invisible to other readers until ``commit``."""

    def __init__(self, store: Store):
        self._store = store
        self._write_id = new_write_id()
        self._tables: list[str] = []

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write one table and read it back. Threads may write different tables concurrently."""
        rows = rows.to(schema_of(table.columns))
        partition_cols = () if table.compact else table.unit
        if partition_cols:
            # Rebalancing writes a small wiki to one file and splits a large one across many tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if partition_cols or table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        writer = rows.write.format(table.file_format).options(
            **_FORMAT_OPTIONS[table.file_format]
        )
        writer.partitionBy(*partition_cols).save(
            self._store.folder(table, self._write_id)
        )
        self._tables.append(table.name)
        return self._store.scan(table, [self._write_id]).selectExpr(
            *schema_of(table.columns).names
        )

    def commit(self, partitions: Units = None, **metadata: Any) -> None:
        """Commit the writes, overwriting the given partitions or, if ``None``, the full tables."""
        units = (
            None
            if partitions is None
            else [[str(v) for v in unit] for unit in partitions]
        )
        self._store.journal.add(
            self._write_id, tables=self._tables, units=units, **metadata
        )


def _collect_write_ids(base_entry: Entry | None, by_unit: EntriesByUnit) -> set[str]:
    return {entry["write_id"] for entry in (base_entry, *by_unit.values()) if entry}
