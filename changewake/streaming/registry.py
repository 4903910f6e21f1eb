"""Query definitions that any process can add or replace while a stream is running."""

import json
from typing import Any

from pyspark.sql import SparkSession

from changewake.changelog.continuous import MAX_LIVE_QUERIES
from changewake.storage.folders import Folder, safe_name

_QUERY_FILE_PREFIX = "query-"


class QueryRegistry:
    """A file-based registry with one small JSON file per query version."""

    def __init__(self, spark: SparkSession, path: str):
        self._queries = Folder(spark, f"{path}/queries")
        self._batches = Folder(spark, f"{path}/batches")
        self._read: dict[str, dict[str, Any]] = {}

    def add(self, query_id: str, version: int = 1, **settings: Any) -> None:
        """Store a query definition. Each version of a query can be registered only once."""
        if len(self._queries.names(_QUERY_FILE_PREFIX)) >= MAX_LIVE_QUERIES:
            raise ValueError(
                f"a live service holds {MAX_LIVE_QUERIES} definitions at most"
            )
        definition = json.dumps(
            {"query_id": query_id, "version": version, **settings}, default=str
        )
        filename = f"{_QUERY_FILE_PREFIX}{safe_name(query_id)}.{version:04d}.json"
        try:
            self._queries.create_text(filename, definition)
        except FileExistsError:
            raise ValueError(f"query {query_id!r} is registered already") from None

    def definitions(self) -> list[dict[str, Any]]:
        """Return all definitions, with each query's versions in ascending order."""
        return [
            self._definition(filename)
            for filename in self._queries.names(_QUERY_FILE_PREFIX)
        ]

    def for_batch(self, tag: str) -> list[dict[str, Any]]:
        """Return the definitions for a batch. Retries get the same ones as the first attempt."""
        if not (self._batches / tag).exists():
            self._batches.create_text(
                tag, json.dumps(self._queries.names(_QUERY_FILE_PREFIX))
            )
        return [
            self._definition(filename)
            for filename in json.loads(self._batches.read_text(tag))
        ]

    def _definition(self, filename: str) -> dict[str, Any]:
        if filename not in self._read:
            self._read[filename] = json.loads(self._queries.read_text(filename))
        return dict(self._read[filename])
