"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_subfolder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each subfolder, keyed by name, without opening any files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    paths = [
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return {path.getName(): fs.getContentSummary(path).getLength() for path in paths}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see partial content."""
    fs, staging_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, f"{path}.draft", path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a file or folder staged by this application to ``path``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not publish {path}")


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
