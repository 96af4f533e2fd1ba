"""Helpers for materializing intermediate results and running independent jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from editatlas.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_SCOPED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="editatlas-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the planner accurate size statistics. Pass ``read_in`` to read it in
    another session, so streaming micro-batches can use the adaptive query execution that their
    own session lacks.

    The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    spark = read_in or df.sparkSession
    folder = resolve_output_folder(spark, None, "intermediate")
    df.write.parquet(folder)
    scoped_folders = _SCOPED_FOLDERS.get()
    if scoped_folders is None:
        files.remove_at_exit(spark, folder)
    else:
        scoped_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    columns = [F.expr(metric).alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *columns)), observation.get


def materialize_with_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, list[tuple]]:
    """Materialize ``df`` and collect the sorted distinct values of ``key_columns``.

    Intended for low-cardinality keys such as wikis or dumps.
    """
    df, metrics = materialize_with_metrics(
        df, units=f"collect_set(struct({', '.join(key_columns)}))"
    )
    return df, sorted(map(tuple, metrics["units"]))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block."""
    scoped_folders: list[str] = []
    token = _SCOPED_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in scoped_folders:
            files.remove_now(spark, folder)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition so expensive parsing uses all cores, unless partitions already outnumber them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )


def run_in_background(spark: SparkSession, step: Callable[[], T]) -> Future[T]:
    """Run ``step`` in a background thread so other Spark jobs can use the cores it leaves idle."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each step in its own thread, wait for all to finish, and return the results in order."""
    futures = [run_in_background(spark, step) for step in steps]
    wait(futures)
    return [future.result() for future in futures]
