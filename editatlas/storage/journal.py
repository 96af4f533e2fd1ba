"""Commit log of completed writes.

Each write goes to its own folder and becomes visible only once it is recorded in the journal. A job
that fails midway therefore has no visible effect, and no job has to delete or overwrite a file.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from editatlas.storage import files


def new_write_id() -> str:
    """Generate a write ID that is unique even across retries of the same write."""
    return f"w{uuid.uuid4().hex[:16]}"


class Journal:
    """An append-only commit log stored as a folder of small, sequentially numbered JSON files."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_journal"
        self._known: dict[str, dict[str, Any]] = {}

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        file_names = self._names()
        for file_name in file_names:
            if file_name not in self._known:
                entry_json = files.read_text(self._spark, f"{self._folder}/{file_name}")
                self._known[file_name] = json.loads(entry_json)
        return [self._known[file_name] for file_name in file_names]

    def add(self, write_id: str, **metadata: Any) -> None:
        """Record a completed write and its metadata."""
        file_name = f"{len(self._names()):010d}-{write_id}.json"
        entry_json = json.dumps({"write_id": write_id, **metadata})
        files.publish_text(self._spark, f"{self._folder}/{file_name}", entry_json)
        self._known[file_name] = json.loads(entry_json)

    def _names(self) -> list[str]:
        return [
            n
            for n in files.list_names(self._spark, self._folder)
            if n.endswith(".json")
        ]
