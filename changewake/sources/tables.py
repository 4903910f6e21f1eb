"""Read input tables, each stored as a Parquet file or a directory of Parquet files."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.sources.schemas import SCHEMAS

_table_overrides: ContextVar[dict[str, DataFrame]] = ContextVar("stand_ins")


@contextmanager
def reading(**overrides: DataFrame) -> Iterator[None]:
    """Inside the block, jobs read these rows instead of the data folder's tables of those names."""
    token = _table_overrides.set(_table_overrides.get({}) | overrides)
    try:
        yield
    finally:
        _table_overrides.reset(token)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema, unless it is overridden."""
    if name in _table_overrides.get({}):
        return _table_overrides.get()[name]
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def parameter_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of job parameters without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
