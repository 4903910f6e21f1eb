"""Input sources for streaming jobs, and the logic that splits them into batches."""

from __future__ import annotations

import json
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import zip_longest
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.operators.skew import chunk_index_sql
from changewake.settings import BATCH_ROWS_PER_TASK, get_shuffle_task_count
from changewake.sources.schemas import SCHEMAS
from changewake.sources.tables import table_path
from changewake.storage.folders import Folder
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import create_scratch_folder

ARRIVAL_ORDER = "unix_micros(received_at)"

# By default Spark ignores files a week older than the newest. This effectively disables that limit.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "3650000d"}
# Rescan the source files for up to this many ranges; beyond that, a partitioned copy is cheaper.
_MAX_RESCANS = 4
_VERSIONS_PER_BATCH = 256


@dataclass(frozen=True, kw_only=True)
class Feed(ABC):
    """A streaming source with transformation `steps` and an optional `before_batch` hook."""

    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    before_batch: Callable[[DataFrame], None] | None = None

    @staticmethod
    def of(source: Source) -> Feed:
        return source if isinstance(source, Feed) else StreamFeed(source)

    @property
    def origin(self) -> str:
        """An identifier that distinguishes feeds of the same type; empty if there is none."""
        return ""

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Add a row-level transformation, like `DataFrame.transform`."""
        return replace(self, steps=(*self.steps, step))

    def in_order(self, order_by: str) -> Self:
        """Order batches by the bigint expression `order_by`. Only stored rows can be reordered."""
        return self

    @abstractmethod
    def open(self) -> DataFrame:
        """Return the streaming DataFrame that drives the query."""

    def batches(self, micro_batch: DataFrame, metadata_dir: Folder) -> list[DataFrame]:
        """Expand a micro-batch into batches, reproducibly for the same `metadata_dir`."""
        return [micro_batch]

    def _prepared(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: step(acc), self.steps, df)


Source = Feed | DataFrame


@dataclass(frozen=True)
class StreamFeed(Feed):
    """Wraps any streaming DataFrame, preserving its micro-batch boundaries."""

    stream: DataFrame

    def open(self) -> DataFrame:
        return self._prepared(self.stream)


@dataclass(frozen=True)
class FileFeed(Feed):
    """Streams Parquet files from `path` with the schema of `table`, regardless of file age.

    Without `order`, each batch reads the oldest `batch_files` pending files, or all if unset. With
    it, all pending rows are split into consecutive ranges of that expression, so processing order
    is independent of file timestamps and batch sizes. There are at least `least_batches` ranges,
    each capped at roughly `batch_files` files and at the cluster's per-batch row limit.
    """

    spark: SparkSession
    path: str
    table: str
    batch_files: int | None = None
    order: str | None = None
    least_batches: int = 1

    @property
    def origin(self) -> str:
        return Folder(self.spark, self.path).qualified_path()

    def in_order(self, order_by: str) -> Self:
        return replace(self, order=order_by)

    def open(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).options(
            **_NO_FILE_AGE_LIMIT
        )
        # The file source requires a directory unless the path is a glob pattern.
        pattern = re.sub(r"\.parquet\Z", "{.parquet}", self.path)
        if self.order:
            return reader.parquet(pattern).select("_metadata.file_path")
        if self.batch_files:
            reader = reader.option("maxFilesPerTrigger", self.batch_files)
        return self._prepared(reader.parquet(pattern))

    def batches(self, micro_batch: DataFrame, metadata_dir: Folder) -> list[DataFrame]:
        if not self.order:
            return [micro_batch]
        row_counts = dict(micro_batch.groupBy("file_path").count().collect())
        if not row_counts:
            return []
        df = self._scan(micro_batch.sparkSession, list(row_counts))
        if not (metadata_dir / "cuts").exists():
            metadata_dir.create_text(
                "cuts", json.dumps(self._cuts(df, list(row_counts.values())))
            )
        ranges = self._ranges(df, json.loads(metadata_dir.read_text("cuts")))
        return [self._prepared(batch) for batch in ranges]

    def _scan(self, spark: SparkSession, uris: Sequence[str]) -> DataFrame:
        """Batch-read a micro-batch's files to allow predicate pushdown and column pruning."""
        paths = [unquote(uri).replace(":///", ":/", 1) for uri in uris]
        prefix = f"{self.origin}/"
        reader = spark.read.schema(SCHEMAS[self.table])
        if all(path.startswith(prefix) for path in paths):
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        )

    def _cuts(self, df: DataFrame, row_counts: Sequence[int]) -> list[int]:
        max_rows = BATCH_ROWS_PER_TASK.get(self.spark) * get_shuffle_task_count(
            self.spark
        )
        num_batches = max(
            self.least_batches,
            math.ceil(len(row_counts) / (self.batch_files or len(row_counts))),
            math.ceil(sum(row_counts) / max_rows),
        )
        if num_batches == 1:
            return []
        fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
        quantiles = (
            f"approx_percentile({self.order}, array({fractions}), {100 * num_batches})"
        )
        return sorted(set(df.selectExpr(quantiles).first()[0] or []))

    def _ranges(self, df: DataFrame, boundaries: Sequence[int]) -> list[DataFrame]:
        def meets_lower_bound(index: int) -> Column:
            if index in (0, len(boundaries) + 1):
                return F.lit(index == 0)
            return F.expr(
                f"{self.order} IS NOT NULL AND {self.order} >= {boundaries[index - 1]}"
            )

        indices = range(len(boundaries) + 1)
        if len(indices) <= _MAX_RESCANS:
            return [
                df.filter(meets_lower_bound(i) & ~meets_lower_bound(i + 1))
                for i in indices
            ]
        path = f"{create_scratch_folder(self.spark, 'backlog')}/rows"
        indexed = df.withColumn(
            "batch", F.expr(chunk_index_sql(self.order, boundaries))
        )
        indexed.write.partitionBy("batch").parquet(path)
        partitioned = df.sparkSession.read.schema(indexed.schema).parquet(path)
        return [partitioned.filter(f"batch = {i}").drop("batch") for i in indices]


@dataclass(frozen=True)
class MergedFeed(Feed):
    """Unions several feeds with the same columns, advancing their batches in lockstep."""

    feeds: tuple[Feed, ...]

    def open(self) -> DataFrame:
        streams = [
            feed.open().withColumn("_feed", F.lit(i))
            for i, feed in enumerate(self.feeds)
        ]
        return _union_by_name(streams)

    def batches(self, micro_batch: DataFrame, metadata_dir: Folder) -> list[DataFrame]:
        batches_by_feed = [
            feed.batches(
                micro_batch.filter(f"_feed = {i}").drop("_feed"), metadata_dir / str(i)
            )
            for i, feed in enumerate(self.feeds)
        ]
        return [
            self._prepared(_union_by_name(group))
            for group in zip_longest(*batches_by_feed)
        ]


@dataclass(frozen=True)
class ObservationFeed(Feed):
    """Streams each observation that consumers append to `table` once, as soon as it is published.

    Table resets and rewrites are not propagated; restart the job in a new directory after either.
    """

    table: ObservationTable

    def open(self) -> DataFrame:
        reader = self.table.spark.readStream.schema("added string")
        options = _NO_FILE_AGE_LIMIT | {"maxFilesPerTrigger": _VERSIONS_PER_BATCH}
        return reader.options(**options).json(self.table.versions.pattern)

    def batches(self, micro_batch: DataFrame, metadata_dir: Folder) -> list[DataFrame]:
        parts = [row.added for row in micro_batch.collect() if row.added]
        return [self._prepared(self.table.read_parts(parts))] if parts else []


def replay_table(
    spark: SparkSession, data_dir: str, table: str, order_by: str, **options
) -> FileFeed:
    """Replay a stored table ordered by `order_by`, in two batches or more if its size requires."""
    path = table_path(data_dir, table)
    return FileFeed(spark, path, table, order=order_by, least_batches=2, **options)


def _union_by_name(dfs: Sequence[DataFrame | None]) -> DataFrame:
    inputs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )
