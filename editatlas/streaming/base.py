"""Shared support for streaming jobs: checkpointing, exactly-once batches and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editatlas.runtime import materialize, scratch_scope
from editatlas.sources.tables import SCHEMAS
from editatlas.storage import files
from editatlas.storage.changes import KeyedTable
from editatlas.storage.journal import new_write_id

# Duplicates can arrive years late, so state cannot be evicted with a watermark. Unless the session
# overrides these settings, state is kept on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TableStream(ABC):
    """Base class for jobs that incrementally update ``table`` from one streaming input table.

    Checkpoints, state and results are stored under ``root``, so a job restarted on the same root
    resumes where it stopped. Committed batches that Spark replays after a failure are skipped
    using the table's journal.
    """

    input_table: str
    output_mode = "append"
    # Whether to materialize each batch. If False, ``apply`` must read the full batch exactly once,
    # unless ``prepare`` is stateless.
    stores_batches = True

    def __init__(self, spark: SparkSession, root: str, table: KeyedTable):
        self.spark = spark
        self.root = root
        self.table = table

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one prepared micro-batch under ``label``. ``table`` must be written last."""

    def follow(
        self,
        folder: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in ``folder`` and its subfolders.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
        Otherwise it terminates after processing all available files.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(reader.parquet(folder, recursiveFileLookup=True))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with _default_state_settings(self.spark):
            return writer.start()

    def backfill(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay a static DataFrame through the job and return the resulting table.

        Rows are randomly split into deliveries. The query stops after each delivery and restarts
        from its checkpoint, as in a scheduled run. The delivery files contain IP addresses, so
        they are deleted at the end.
        """
        write_id = new_write_id()
        staging_dir = f"{self.root}/drafts/{write_id}"
        input_dir = f"{self.root}/arrivals"
        split_df = df.selectExpr("*", f"int(rand(0) * {deliveries}) AS delivery")
        split_df.write.partitionBy("delivery").parquet(staging_dir)
        folders = [
            n
            for n in files.list_names(self.spark, staging_dir)
            if n.startswith("delivery=")
        ]
        with ExitStack() as cleanup:
            cleanup.callback(files.remove_now, self.spark, staging_dir)
            for index, folder in enumerate(folders):
                delivery_dir = f"{input_dir}/{write_id}-{index}"
                files.publish(self.spark, f"{staging_dir}/{folder}", delivery_dir)
                self.follow(input_dir).awaitTermination()
                # Keep the delivery if its batch failed, because a restart reads it again.
                cleanup.callback(files.remove_now, self.spark, delivery_dir)
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in self.table.labels():
            # A replayed batch must still be fully evaluated, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            df = (
                materialize(batch_df, read_in=self.spark)
                if self.stores_batches
                else batch_df
            )
            self.apply(df, label)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query copies them."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
