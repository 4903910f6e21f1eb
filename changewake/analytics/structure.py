"""Profile stored tables: schema, null counts and size on disk."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.changelog.quality import ORDER_CHECKS, list_rules
from changewake.functions.numbers import readable_size
from changewake.sources.tables import parameter_rows, read_table, table_path
from changewake.storage.folders import Folder

STORED_TABLES = (
    "order_snapshot",
    "customer_snapshot",
    "benchmark_runs",
    "benchmark_events",
)


class StoreDescription(NamedTuple):
    sizes: DataFrame
    columns: DataFrame
    order_checks: DataFrame


def describe_store(spark: SparkSession, data_dir: str) -> StoreDescription:
    """Return table sizes and column profiles for `data_dir`, plus the order check constraints."""
    return StoreDescription(
        get_table_sizes(
            spark, {name: table_path(data_dir, name) for name in STORED_TABLES}
        ),
        profile_columns(
            {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
        ),
        list_rules(spark, ORDER_CHECKS),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ordinal, type, and exact row and null counts, in one scan per table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"""named_struct(
                'column_name', '{column}', 'ordinal', {ordinal}, 'data_type', '{data_type}',
                'row_count', count(*), 'null_count', count(*) - count(`{column}`))"""
            for ordinal, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        stats = table.selectExpr(f"array({column_structs}) AS described")
        return stats.select(F.lit(name).alias("table_name"), F.inline("described"))

    return reduce(
        DataFrame.union, (profile_table(name, table) for name, table in tables.items())
    )


def get_table_sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return each table's size on disk, in bytes and in human-readable units."""
    sizes = [
        {"table_name": name, "size_bytes": Folder(spark, path).size_bytes()}
        for name, path in paths.items()
    ]
    sizes_df = parameter_rows(spark, sizes, "table_name string, size_bytes bigint")
    return sizes_df.withColumn("size", readable_size(F.col("size_bytes")))
