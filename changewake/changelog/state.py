"""Reconstruct a captured table's state from its snapshot and change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.changelog.continuous import HIGH_VALUE_ORDERS, ContinuousQuery
from changewake.changelog.log import (
    NON_SNAPSHOT_SEQ,
    customer_changes,
    order_changes,
    snapshot_to_changes,
)
from changewake.model import CUSTOMER_FIELDS, ORDER_FIELDS
from changewake.operators.latest import last_per_key


def get_current_rows(latest_changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert each id's latest change to a table row, excluding deletes.

    `last_seq` is null for rows unchanged since the snapshot.
    """
    active_rows = latest_changes.filter("op != 'delete'")
    return active_rows.selectExpr("id", *fields, f"{NON_SNAPSHOT_SEQ} AS last_seq")


def _replay(
    snapshot: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    versions = (
        snapshot_to_changes(snapshot)
        .unionByName(changes)
        .select("id", "seq", "op", *fields)
    )
    return get_current_rows(last_per_key(versions, ["id"], ["seq"]), fields)


def current_orders(
    snapshot: DataFrame, log: DataFrame, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Return the orders after replaying the full log. Fewer `fields` mean less scan and shuffle."""
    return _replay(snapshot, order_changes(log), fields)


def current_customers(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Return the customers after replaying the full log."""
    return _replay(snapshot, customer_changes(log), CUSTOMER_FIELDS)


def orders_as_of(
    snapshot: DataFrame, log: DataFrame, as_of: int | datetime | Column
) -> DataFrame:
    """Return the orders as of a `seq` or commit timestamp, inclusive."""
    position = F.col("seq" if isinstance(as_of, int) else "commit_ts")
    return current_orders(snapshot, log.filter(position <= as_of))


def summarize_by_status(orders: DataFrame) -> DataFrame:
    """Compute the order count and the mean, minimum and maximum amount per status."""
    return orders.groupBy("status").agg(
        F.expr("count(*) AS total"),
        # Avoid double rounding: `avg` rounds to six decimals first, which can change the result.
        F.expr(
            "cast(try_divide(sum(amount), count(amount)) AS decimal(12,2)) AS avg_amount"
        ),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
    )


def compute_selectivity(
    orders: DataFrame, query: ContinuousQuery = HIGH_VALUE_ORDERS
) -> DataFrame:
    """Compute the count and percentage of orders that match `query`."""
    counts = orders.agg(
        F.count_if(query.matches()).alias("high_value_count"),
        F.expr("count(*) AS total_orders"),
    )
    percent = F.expr("100.0BD * high_value_count / greatest(total_orders, 1)")
    return counts.withColumn("pct", percent.cast("decimal(4,1)"))


def latest_orders(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` orders with the highest ids."""
    return orders.orderBy(F.desc("id")).limit(limit)


def sample_orders(orders: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Return a uniform sample determined only by ids and seed, not by file layout or row order."""
    return orders.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(size)
