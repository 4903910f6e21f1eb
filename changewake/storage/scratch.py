"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changewake.storage.folders import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse path if executors share it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_mode = re.fullmatch(r"local(\[.*\])?", sc.master)
    if warehouse_dir.startswith(("file:", "/")) and not is_local_mode:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/_work"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is shared by all executors and survives executor loss.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = Folder(
        spark, f"{_get_shared_root(spark)}/changewake-{purpose}-{uuid.uuid4().hex}"
    ).make()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.file_system.delete(folder.hadoop_path, True)


@dataclass(frozen=True)
class Materialized:
    """An intermediate table, with its row count and any metrics collected during the write."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]


def materialize(df: DataFrame, **metrics: Column) -> Materialized:
    """Write `df` to a scratch directory to truncate lineage, collecting metrics in the same pass."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    observation = Observation()
    aggregates = [column.alias(name) for name, column in metrics.items()]
    df.observe(observation, F.expr("count(*) AS size"), *aggregates).write.parquet(path)
    metric_values = observation.get
    return Materialized(
        spark.read.schema(df.schema).parquet(path), metric_values["size"], metric_values
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[int]:
    """Cache `df` within the context and yield its row count. Lost cache blocks are recomputed."""
    try:
        yield df.persist().count()
    finally:
        df.unpersist()
