"""Small job state stored as versioned JSON files. The latest version is the current state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from flowlens.sources import files


class Journal:
    """Tracks the latest ``state`` in a directory and its ``version`` (0 before the first save)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.version, self.state = 0, {}
        if names := files.list_names(spark, folder):
            self.version = int(names[-1].removesuffix(".json"))
            self.state = json.loads(
                files.read_small_text(spark, f"{folder}/{names[-1]}")
            )

    def save(self, state: dict[str, Any]) -> None:
        """Atomically save the next state version. Fails if another writer has already saved it."""
        path = f"{self._folder}/{self.version + 1:012d}.json"
        files.create_small_text(self._spark, path, json.dumps(state, sort_keys=True))
        self.version, self.state = self.version + 1, state
