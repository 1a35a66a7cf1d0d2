"""A durable journal for tracking job progress."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from areajoin.sources import files


class Journal:
    """An append-only log of numbered JSON files in a folder. The latest entry holds the current state.

    Entries are written atomically and are immutable. The journal assumes a single writer at a time;
    a stale writer fails instead of overwriting another writer's entry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._length = self._count_entries()
        self.latest: dict[str, Any] = {}
        if self._length:
            self.latest = json.loads(files.read_text(spark, self._path(self._length)))

    def record(self, entry: dict[str, Any]) -> None:
        temp_file = f"{self._folder}/_{uuid.uuid4().hex}.draft"
        files.write_text_atomically(
            self._spark, self._path(self._length + 1), json.dumps(entry), temp_file
        )
        self._length, self.latest = self._length + 1, entry

    def _path(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:010d}.json"

    def _count_entries(self) -> int:
        """Count entries by exponential search, since a streaming job writes too many files to list."""
        stride = 1
        while files.exists(self._spark, self._path(stride)):
            stride *= 2
        length = 0
        while stride := stride // 2:
            if files.exists(self._spark, self._path(length + stride)):
                length += stride
        return length
