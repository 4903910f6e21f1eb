"""Continuous queries over the stored change log, registered and replaced on a running stream."""

from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.changelog.continuous import (
    ALL_ORDERS,
    HIGH_VALUE_ORDERS,
    RESULT_FIELDS,
    ContinuousQuery,
    read_queries,
)
from changewake.functions.times import epoch_micros
from changewake.model import FILTERED_ENDPOINT
from changewake.sources.tables import read_table, read_tables
from changewake.storage.scratch import create_scratch_folder
from changewake.streaming.feeds import ARRIVAL_ORDER, replay_table
from changewake.streaming.reactions import QueryService
from changewake.streaming.runner import await_streams
from changewake.streaming.sinks import to_reactions
from changewake.streaming.sql_queries import SqlQueryService, Statement

# Commit time in the change log at which the example queries are registered or replaced.
CUTOVER_TIME = datetime(2026, 3, 3, 12, tzinfo=UTC)

CANCELLED_ORDERS = ContinuousQuery(
    "cancelled-orders", None, ("CANCELLED",), FILTERED_ENDPOINT
)
PAID_HIGH_VALUE_ORDERS = replace(
    HIGH_VALUE_ORDERS, min_amount=Decimal(200), statuses=("PAID",)
)
FOREIGN_ORDERS = ContinuousQuery(
    "foreign-orders",
    endpoint=FILTERED_ENDPOINT,
    condition="currency != 'USD' AND status != 'CANCELLED'",
    returns=("currency", "bigint(amount * 100) AS cents"),
)
_ORDER_AGE_MICROS = "unix_micros(updated_at) - unix_micros(created_at)"
REVIEW_ORDERS = ContinuousQuery(
    "review-orders",
    endpoint=FILTERED_ENDPOINT,
    registered_at=CUTOVER_TIME,
    condition=f"amount < 50 OR {_ORDER_AGE_MICROS} > 3600 * 1000000L",
    returns=("status", f"{_ORDER_AGE_MICROS} AS age_micros"),
)

# Continuous queries that cannot be expressed as a single-table filter.
EXAMPLE_STATEMENTS = {
    "vip-open-orders": Statement(
        """SELECT o.id, c.external_customer_id, o.status
        FROM orders o JOIN customers c ON c.external_customer_id = o.customer_id
        WHERE c.tier = 'VIP' AND o.status IN ('NEW', 'PAID')""",
        per_order="id",
    ),
    "repeat-cancellers": Statement(
        """SELECT customer_id, count(*) AS cancelled
        FROM orders WHERE status = 'CANCELLED'
        GROUP BY customer_id HAVING count(*) > 1""",
        per_customer="customer_id",
    ),
}


def _run_query_service(
    spark: SparkSession, data_dir: str, queries: list[ContinuousQuery]
) -> QueryService:
    """Stream the change log, adding each query once commit times reach its `registered_at`."""
    service = QueryService(spark, create_scratch_folder(spark, "queries"))
    service.configure(query for query in queries if not query.registered_at)
    scheduled = {
        query: epoch_micros(query.registered_at)
        for query in queries
        if query.registered_at
    }

    def register_due_queries(batch_df: DataFrame) -> None:
        (max_commit_micros,) = batch_df.agg(F.unix_micros(F.max("commit_ts"))).first()
        if max_commit_micros is not None:
            service.configure(
                query
                for query, due_micros in scheduled.items()
                if due_micros <= max_commit_micros
            )

    change_feed = replay_table(
        spark, data_dir, "row_changes", "seq", before_batch=register_due_queries
    )
    await_streams(service.start(change_feed))
    service.configure(scheduled)
    return service


def _get_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = list(read_queries(read_table(spark, data_dir, "query_registry")))
    return _run_query_service(spark, data_dir, queries).moves.read()


def continuous_query_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reactions that the two continuous order queries send to their endpoints."""
    service = QueryService(
        spark, create_scratch_folder(spark, "queries"), [HIGH_VALUE_ORDERS.query_id]
    )
    service.configure([ALL_ORDERS, HIGH_VALUE_ORDERS])
    await_streams(service.start(replay_table(spark, data_dir, "row_changes", "seq")))
    return to_reactions(service.moves.read())


def live_query_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or updated in each query's result set since its registration."""
    changes_df = _get_result_changes(spark, data_dir).filter(
        "change IN ('added', 'updated')"
    )
    return changes_df.select(
        "query_id", "seq", "change", "endpoint", "id", *RESULT_FIELDS
    )


def live_query_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed from each query's result set, with the commit time and reason."""
    changes_df = _get_result_changes(spark, data_dir).filter("change = 'deleted'")
    return changes_df.select(
        "query_id", "seq", "id", "commit_ts", "reason", *RESULT_FIELDS
    )


def live_query_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two queries' added and updated rows, replacing the high-value query mid-stream."""
    service = QueryService(spark, create_scratch_folder(spark, "queries"))
    service.configure([CANCELLED_ORDERS, HIGH_VALUE_ORDERS])

    def replace_at_cutover(batch_df: DataFrame) -> None:
        if PAID_HIGH_VALUE_ORDERS not in service.queries():
            (cutover_seq,) = (
                batch_df.filter(F.col("commit_ts") >= CUTOVER_TIME)
                .agg(F.min("seq"))
                .first()
            )
            if cutover_seq is not None:
                service.replace(PAID_HIGH_VALUE_ORDERS, from_seq=cutover_seq)

    change_feed = replay_table(
        spark, data_dir, "row_changes", "seq", before_batch=replace_at_cutover
    )
    await_streams(service.start(change_feed))
    changes_df = service.moves.read().filter("change != 'deleted'")
    return changes_df.select(
        "query_id", "version", "seq", "change", "id", *RESULT_FIELDS
    )


def routed_expression_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows emitted by two custom-expression queries, flagging those still in the result."""
    service = _run_query_service(spark, data_dir, [FOREIGN_ORDERS, REVIEW_ORDERS])

    def get_emitted_rows(query: ContinuousQuery) -> DataFrame:
        changes_df = service.history(query.query_id).filter("change != 'deleted'")
        operation = F.expr("if(change = 'added', 'INSERT', 'UPDATE') AS operation")
        return changes_df.select(
            F.lit(query.query_id).alias("query_id"), "seq", operation, "row.*"
        )

    emitted_df = get_emitted_rows(FOREIGN_ORDERS).unionByName(
        get_emitted_rows(REVIEW_ORDERS), allowMissingColumns=True
    )
    current_df = service.results().selectExpr("query_id", "seq", "true AS held")
    return emitted_df.join(current_df, ["query_id", "seq"], "left").selectExpr(
        *emitted_df.columns[:3],
        "held IS NOT NULL AS in_result",
        *emitted_df.columns[3:],
    )


def free_form_continuous_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run continuous SQL queries over orders and customers and return the final rows as JSON."""
    service = SqlQueryService(spark, create_scratch_folder(spark, "sql-queries"))
    service.load_snapshots(
        *read_tables(spark, data_dir, "order_snapshot", "customer_snapshot")
    )
    for query_id, statement in EXAMPLE_STATEMENTS.items():
        service.register(query_id, statement)
    await_streams(
        service.start(replay_table(spark, data_dir, "row_changes", ARRIVAL_ORDER))
    )
    return service.results()
