"""Deduplicate to one row per key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`. The first sort column must be non-null."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. The first sort column must be non-null."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    value_cols = ", ".join(name for name in columns if name not in keys)
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    deduped = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({value_cols}), {sort_key}) AS _picked")
    )
    return deduped.selectExpr(
        *[name if name in keys else f"_picked.{name}" for name in columns]
    )
