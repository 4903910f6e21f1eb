"""Continuous queries over orders: match changes to queries and track result set changes.

A query has an optional minimum amount and an optional list of statuses. The batch jobs join to a
registry table of these queries on status, so the log is scanned and shuffled once regardless of
the number of queries, and rows fan out only to the queries they match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.changelog.log import order_changes, snapshot_to_changes
from changewake.functions.times import EPOCH
from changewake.model import (
    EVENTS_ENDPOINT,
    FILTERED_ENDPOINT,
    HIGH_VALUE_AMOUNT,
    HIGH_VALUE_QUERY,
    HIGH_VALUE_STATUSES,
    SNAPSHOT_SEQ,
)
from changewake.operators.folds import max_before, previous_non_null
from changewake.operators.skew import HotKeySplit, lookup_join

# Order columns that a continuous query returns by default, in addition to `id`.
RESULT_FIELDS = ("customer_id", "amount", "status", "updated_at")
# A live service holds its query definitions in memory and embeds them in each batch's plan.
MAX_LIVE_QUERIES = 1000


def sql_text(text: str | None) -> str:
    """Render `text` as a SQL string constant, hex-encoded to avoid escaping."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"


def _build_match_predicate(
    amount: str, status: str, min_amount: str, statuses: str
) -> str:
    """Build the shared match predicate from SQL expressions. A null value fails its condition."""
    return f"""coalesce(({min_amount} IS NULL OR {amount} >= {min_amount})
        AND ({statuses} IS NULL OR array_contains({statuses}, {status})), false)"""


@dataclass(frozen=True)
class ContinuousQuery:
    """A continuously evaluated filter on orders. Criteria set to None are not applied.

    A live query sees only changes committed at or after `registered_at`, and its matches are sent
    to `endpoint`. It may also set `condition`, an extra Spark SQL predicate on the order, and
    `returns`, SQL expressions selected with `id` and `updated_at` instead of the default fields.
    """

    query_id: str
    min_amount: Decimal | None = None
    statuses: tuple[str, ...] | None = None
    endpoint: str | None = None
    registered_at: datetime | None = None
    condition: str | None = None
    returns: tuple[str, ...] = ()

    @property
    def matches_sql(self) -> str:
        """SQL predicate for whether an order matches the filter; never evaluates to null."""
        min_amount = (
            "NULL" if self.min_amount is None else f"{Decimal(self.min_amount):f}BD"
        )
        status_literals = ", ".join(map(sql_text, self.statuses or ()))
        statuses = "NULL" if self.statuses is None else f"array({status_literals})"
        predicate = _build_match_predicate(
            "amount", "status", min_amount, f"cast({statuses} AS array<string>)"
        )
        return (
            predicate
            if self.condition is None
            else f"{predicate} AND ({self.condition}\n) IS TRUE"
        )

    @property
    def row_sql(self) -> str:
        """SQL struct expression for the query's result columns."""
        columns = (
            ("id", "updated_at", *self.returns)
            if self.returns
            else ("id", *RESULT_FIELDS)
        )
        return "struct({}\n)".format("\n, ".join(dict.fromkeys(columns)))

    def matches(self) -> Column:
        return F.expr(self.matches_sql)


ALL_ORDERS = ContinuousQuery("all-orders", endpoint=EVENTS_ENDPOINT)
HIGH_VALUE_ORDERS = ContinuousQuery(
    HIGH_VALUE_QUERY, HIGH_VALUE_AMOUNT, HIGH_VALUE_STATUSES, FILTERED_ENDPOINT
)


def read_queries(registry: DataFrame) -> Iterator[ContinuousQuery]:
    """Yield the registry's queries for a live service; raise if there are too many to hold."""
    rows = registry.withColumn("micros", F.unix_micros("registered_at")).take(
        MAX_LIVE_QUERIES + 1
    )
    if len(rows) > MAX_LIVE_QUERIES:
        raise ValueError(f"a live service holds {MAX_LIVE_QUERIES} definitions at most")
    for row in rows:
        statuses = None if row.statuses is None else tuple(row.statuses)
        registered_at = EPOCH + timedelta(microseconds=row.micros)
        yield ContinuousQuery(
            row.query_id, row.min_amount, statuses, row.endpoint, registered_at
        )


def with_matching_queries(
    orders: DataFrame, registry: DataFrame, split_expr: str
) -> DataFrame:
    """Join each order row to every query it matches, adding the query's columns.

    Queries are exploded to one join key per status, or a wildcard if they have no status filter.
    Each row probes both its own status and the wildcard. `split_expr` is a bigint expression used
    to split skewed keys.
    """
    join_keys = "coalesce(transform(array_distinct(statuses), status -> '=' || status), array('*'))"
    queries_by_status = registry.selectExpr("*", f"explode({join_keys}) AS status_key")
    probes = orders.selectExpr("*", "stack(2, '=' || status, '*') AS status_key")
    meets_min_amount = F.expr("min_amount IS NULL OR amount >= min_amount")
    return lookup_join(
        probes, queries_by_status, ["status_key"], split_expr, where=meets_min_amount
    ).drop("status_key")


def match_writes_to_queries(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per query and matching order write, evaluating each write independently."""
    columns = ["seq", "op", "id", *RESULT_FIELDS]
    writes = order_changes(log).filter("op != 'delete'").selectExpr(*columns).distinct()
    return with_matching_queries(writes, registry, "seq").selectExpr(
        "query_id", *columns
    )


def compute_result_changes(
    snapshot: DataFrame, log: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute when each order was added to, updated in or deleted from each query's result set.

    Result sets are initialized from the snapshot, and every query applies to the whole log. The
    after image identifies the result sets containing the order; the before image, those it left.
    """
    columns = [
        "id",
        "seq",
        "commit_ts",
        "if(op = 'delete', NULL, struct(amount, status)) AS after",
    ]
    changes = order_changes(log).selectExpr(*columns)
    timeline = changes.distinct().union(
        snapshot_to_changes(snapshot).selectExpr(*columns)
    )
    images = (
        HotKeySplit.measure(changes, ["id"], "seq")
        .scan(timeline, earlier=previous_non_null("struct(after)"))
        .filter(f"seq != {SNAPSHOT_SEQ}L")
        .selectExpr(
            *("id", "seq", "commit_ts"),
            """stack(2, true, after, earlier.after, false, earlier.after, after)
                AS (is_after, image, other)""",
        )
        .filter("image IS NOT NULL")
        .selectExpr("*", "image.*")
    )
    other_matches = _build_match_predicate(
        "other.amount", "other.status", "min_amount", "statuses"
    )
    change_expr = f"""CASE WHEN other IS NOT NULL AND {other_matches} THEN if(is_after, 'updated', NULL)
        ELSE if(is_after, 'added', 'deleted') END AS change"""
    matches = with_matching_queries(images, registry, "seq")
    return matches.selectExpr("query_id", "seq", "id", change_expr, "commit_ts").dropna(
        subset="change"
    )


def get_current_results(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each query's current result set, which starts empty at registration.

    A change is the latest one visible to a query for its order if it was committed at or after
    registration and all of that order's later log entries were committed before registration.
    """
    changes = order_changes(log).selectExpr(
        "id", "seq", "op", "commit_ts", *RESULT_FIELDS
    )
    latest_candidates = (
        HotKeySplit.measure(changes, ["id"], "-seq")
        .scan(changes.distinct(), later_commit=max_before("commit_ts"))
        .filter("op != 'delete' AND (later_commit IS NULL OR later_commit < commit_ts)")
    )
    return (
        with_matching_queries(latest_candidates, registry, "seq")
        .filter(
            "commit_ts >= registered_at AND (later_commit >= registered_at) IS NOT TRUE"
        )
        .selectExpr("query_id", "id", *RESULT_FIELDS)
    )
