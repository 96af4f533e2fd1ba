"""Task-side file I/O helpers for a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        location.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``location`` once the write succeeds."""
    fs, path = locate(location)
    parent, _, name = path.rpartition("/")
    fs.create_dir(parent)
    temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def iter_parquet_batches(uris: list[str], batch_size: int) -> Iterator[pa.RecordBatch]:
    """Yield bounded record batches from the Parquet files listed by ``DataFrame.inputFiles``."""
    for uri in uris:
        fs, path = locate(unquote(uri))
        with fs.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size, use_threads=False)
