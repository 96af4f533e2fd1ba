"""Incremental tables that apply each batch exactly once.

A batch writes only its own rows, so its cost does not depend on the size of the table. Each batch
has labels, such as a delivery date, and is skipped if all of them are already committed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editatlas.literals import empty_table, schema_of
from editatlas.storage.journal import Journal, new_write_id

# Write a snapshot after this many batches so that readers can skip the earlier ones.
BATCHES_PER_SNAPSHOT = 24

BUCKETS_SETTING = "spark.editatlas.stateBuckets"
DEFAULT_BUCKETS = 16

# Buckets are split into slices: enough to balance the tasks, few enough to limit the file count.
_SLICES_PER_PARTITION = 16


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, spark: SparkSession, folder: str, schema_ddl: str):
        self.spark = spark
        self._folder = folder
        self._columns = schema_ddl
        self._journal = Journal(spark, folder)

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {label for entry in self._journal.entries() for label in entry["labels"]}

    def append(self, df: DataFrame, *labels: str, is_snapshot: bool = False) -> None:
        """Append a batch. A snapshot supersedes all earlier batches."""
        if labels and self.labels().issuperset(labels):
            return
        typed_df = df.to(schema_of(self._columns))
        self._write(typed_df, new_write_id(), labels=labels, is_snapshot=is_snapshot)

    def num_batches(self) -> int:
        """Return the total number of committed batches, including snapshots."""
        return len(self._journal.entries())

    def live_folders(self) -> list[str]:
        """Return the folders of the latest snapshot and all subsequent batches."""
        folders: list[str] = []
        for entry in self._journal.entries():
            if entry["is_snapshot"]:
                folders.clear()
            folders.append(self._folder_of(entry["write_id"]))
        return folders

    def read(self) -> DataFrame:
        """Read the current rows. Later batches do not affect the returned DataFrame."""
        folders = self.live_folders()
        if not folders:
            return empty_table(self.spark, self._columns)
        return self.spark.read.schema(self._columns).parquet(*folders)

    def _folder_of(self, write_id: str) -> str:
        return f"{self._folder}/{write_id}"

    def _write(self, df: DataFrame, write_id: str, **metadata: object) -> None:
        df.write.parquet(self._folder_of(write_id))
        self._journal.add(write_id, **metadata)


class BucketedTable(AppendTable):
    """An append-only table that supports lookups by key.

    The table is partitioned by a hash of ``keys``, so a lookup scans only the matching buckets.
    The number of buckets is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema_ddl: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        super().__init__(spark, folder, schema_ddl)
        self._keys = list(keys)
        self._batches_per_snapshot = batches_per_snapshot
        entries = self._journal.entries()
        configured_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._num_buckets = entries[0]["num_buckets"] if entries else configured_buckets

    def append(self, df: DataFrame, *labels: str, is_snapshot: bool = False) -> None:
        """Append a batch, then write a snapshot if one is due."""
        super().append(df, *labels, is_snapshot=is_snapshot)
        self._snapshot_if_due()

    def append_unseen(
        self,
        df: DataFrame,
        label: str,
        existing_df: DataFrame,
        id_column: str,
        salt: Column,
    ) -> DataFrame:
        """Deduplicate ``df``, append the rows not yet in the table, and return the appended rows.

        Rows are duplicates if they match on the keys and ``id_column``. ``existing_df`` must
        contain the stored rows for every key in ``df``. ``salt`` spreads a hot key across several
        tasks and must be equal for duplicates. A single shuffle both deduplicates the rows and
        partitions them for writing.
        """
        if label in self.labels():
            return empty_table(self.spark, self._columns)
        schema = schema_of(self._columns)
        existing_keys_df = existing_df.select(
            *self._keys, id_column, salt.alias("_block")
        )
        incoming_df = df.to(schema).withColumns(
            {"_block": salt, "_is_new": F.lit(True)}
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_slices = math.ceil(
            _SLICES_PER_PARTITION * num_partitions / self._num_buckets
        )
        shuffle_cols = {
            "bucket": self._bucket(),
            "_slice": F.pmod(F.hash(*self._keys), num_slices),
        }
        dedup_window = Window.partitionBy(
            *self._keys[::-1], *shuffle_cols, "_block"
        ).orderBy(id_column, F.asc_nulls_first("_is_new"))
        row_id = F.struct(id_column)
        new_df = (
            existing_keys_df.unionByName(incoming_df, allowMissingColumns=True)
            .withColumns(shuffle_cols)
            .repartition(*shuffle_cols, "_block")
            .withColumn("_is_copy", F.lag(row_id).over(dedup_window).eqNullSafe(row_id))
            .filter("_is_new AND NOT _is_copy")
            .select(*schema.names, "bucket")
        )
        write_id = new_write_id()
        self._write_buckets(new_df, write_id, labels=[label], is_snapshot=False)
        self._snapshot_if_due()
        return self._read_where(F.lit(True), [self._folder_of(write_id)])

    def read(self) -> DataFrame:
        """Read the rows of all buckets."""
        return self._read_where(F.lit(True), self.live_folders())

    def added_by(self, label: str) -> DataFrame:
        """Return the rows appended by the batch with the given label."""
        write_ids = [
            e["write_id"] for e in self._journal.entries() if label in e["labels"]
        ]
        return self._read_where(
            F.lit(True), [self._folder_of(write_id) for write_id in write_ids]
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        buckets = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        return self._read_where(F.col("bucket").isin(buckets), self.live_folders())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows matching the non-null keys in ``keys_df``."""
        return self.buckets_of(keys_df).join(
            keys_df.select(*self._keys), self._keys, "left_semi"
        )

    def _snapshot_if_due(self) -> None:
        if len(self.live_folders()) > self._batches_per_snapshot:
            super().append(self.read(), is_snapshot=True)

    def _bucket(self) -> Column:
        schema = schema_of(self._columns)
        typed_keys = [F.col(key).cast(schema[key].dataType) for key in self._keys]
        return F.pmod(F.xxhash64(*typed_keys), self._num_buckets)

    def _folder_of(self, write_id: str) -> str:
        # Spark reads partitioned folders as one table only if they also have key=value names.
        return f"{self._folder}/write={write_id}"

    def _write(self, df: DataFrame, write_id: str, **metadata: object) -> None:
        bucketed = df.withColumn("bucket", self._bucket())
        # Unlike repartitioning, rebalancing can split a skewed bucket across several tasks.
        balanced = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self._keys
        )
        self._write_buckets(balanced, write_id, **metadata)

    def _write_buckets(
        self, bucketed_df: DataFrame, write_id: str, **metadata: object
    ) -> None:
        bucketed_df.write.partitionBy("bucket").parquet(self._folder_of(write_id))
        self._journal.add(write_id, num_buckets=self._num_buckets, **metadata)

    def _read_where(self, condition: Column, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._columns)
        reader = self.spark.read.schema(f"{self._columns}, write string, bucket int")
        df = reader.option("basePath", self._folder).parquet(*folders)
        return df.filter(condition).drop("write", "bucket")


class KeyedTable:
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    The latest batch takes priority. If ``precedence`` columns are given, their highest values take
    priority and batch order breaks ties. Keys may be null, and each key should have few rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema_ddl: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.keys = list(keys)
        self._changes = AppendTable(
            spark, folder, f"{schema_ddl}, _batch int, _is_marker boolean"
        )
        self._newest_first = [F.desc(name) for name in (*precedence, "_batch")]
        self._batches_per_snapshot = batches_per_snapshot

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return self._changes.labels()

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._current(self._changes.read())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, filtering before any sort."""
        aliased_df = keys_df.selectExpr(*[f"{key} AS _{key}" for key in self.keys])
        join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in self.keys))
        return self._current(
            self._changes.read().join(aliased_df, join_condition, "left_semi")
        )

    def upsert(self, df: DataFrame, *labels: str) -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same keys."""
        self._apply(df.withColumn("_is_marker", F.lit(False)), labels)

    def replace(self, keys_df: DataFrame, df: DataFrame, *labels: str) -> None:
        """Upsert ``df`` and delete the keys in ``keys_df`` that have no new rows."""
        tombstones_df = keys_df.select(*self.keys, F.lit(True).alias("_is_marker"))
        df = df.withColumn("_is_marker", F.lit(False))
        self._apply(df.unionByName(tombstones_df, allowMissingColumns=True), labels)

    def _apply(self, changes_df: DataFrame, labels: Sequence[str]) -> None:
        batch_id = self._changes.num_batches()
        self._changes.append(changes_df.withColumn("_batch", F.lit(batch_id)), *labels)
        if len(self._changes.live_folders()) > self._batches_per_snapshot:
            snapshot = self.read().selectExpr(
                "*", f"{batch_id} AS _batch", "false AS _is_marker"
            )
            self._changes.append(snapshot, is_snapshot=True)

    def _current(self, changes_df: DataFrame) -> DataFrame:
        if len(self._changes.live_folders()) > 1:
            rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(*self._newest_first)
            )
            changes_df = changes_df.withColumn("_age", rank).filter("_age = 1")
        return changes_df.filter("NOT _is_marker").drop("_age", "_batch", "_is_marker")
