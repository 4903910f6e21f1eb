"""Commands to start streaming jobs and to modify or inspect running continuous queries."""

import json
from argparse import Namespace
from dataclasses import asdict
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changewake.changelog.continuous import ContinuousQuery
from changewake.changelog.log import order_changes
from changewake.cli.options import (
    BATCH_FILES_OPTION,
    DATA_OPTION,
    EVENTS_OPTIONS,
    FOLDER_OPTION,
    INTERVAL_OPTION,
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    command,
    get_data_dir,
    feed,
    instant,
    option,
)
from changewake.model import FILTERED_ENDPOINT
from changewake.sources.tables import read_table, read_tables
from changewake.streaming import alerts, joins, loaders, replicas, windows
from changewake.streaming.feeds import FileFeed
from changewake.streaming.reactions import QueryService, query_from_settings
from changewake.streaming.runner import await_streams
from changewake.streaming.sql_queries import SqlQueryService, Statement

# Streaming jobs that need no initial snapshot: job name -> (job class, *source tables).
_STREAMING_JOBS = {
    "throughput": (windows.LiveThroughput, "benchmark_events"),
    "medians": (windows.LiveMedians, "benchmark_events"),
    "timeline": (windows.LiveTimeline, "benchmark_events"),
    "topic-replica": (replicas.TopicReplica, "topic_records"),
    "first-deliveries": (loaders.DeduplicatedTransactions, "wal_transactions"),
    "metric-samples": (loaders.SampleLoader, "metric_samples"),
    "slot-alerts": (alerts.SlotAlerts, "slot_snapshots"),
    "delivery-alerts": (alerts.DeliveryAlerts, "row_changes", "benchmark_events"),
}
QUERY_DEFINITION_OPTIONS = (
    option("--where", "any Spark SQL condition on an order's columns"),
    option(
        "--returns", "Spark SQL columns to return beside id and updated_at", nargs="+"
    ),
    option("--min-amount", "least amount of a matching order", type=Decimal),
    option("--statuses", "statuses of a matching order", nargs="+"),
    option(
        "--endpoint",
        "where matches are sent; '' for nowhere",
        default=FILTERED_ENDPOINT,
    ),
)


def _build_query_from_args(args: Namespace, since: datetime | None) -> ContinuousQuery:
    return ContinuousQuery(
        args.query_id,
        args.min_amount,
        tuple(args.statuses) if args.statuses else None,
        args.endpoint or None,
        since,
        args.where,
        tuple(args.returns or ()),
    )


@command(
    "follow",
    option(
        "job",
        "the job",
        choices=[*_STREAMING_JOBS, "orders", "orders-with-customers", "totals"],
    ),
    *EVENTS_OPTIONS,
    FOLDER_OPTION,
    BATCH_FILES_OPTION,
    INTERVAL_OPTION,
    *OUTPUT_OPTIONS,
)
def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the input tables or an observation table."""

    def read_input_table(name: str) -> DataFrame:
        return read_table(spark, get_data_dir(args), name)

    job_class, *source_tables = _STREAMING_JOBS.get(args.job, (None, "row_changes"))
    feeds = [feed(spark, args, name) for name in source_tables]
    if job_class:
        job = job_class(spark, args.folder)
    elif args.job == "orders":
        job = replicas.Replica(spark, args.folder)
        feeds = [feeds[0].transform(order_changes)]
        job.load_snapshot(read_input_table("order_snapshot"))
    elif args.job == "orders-with-customers":
        job = joins.OrdersWithCustomers(spark, args.folder)
        job.load_snapshots(
            read_input_table("order_snapshot"), read_input_table("customer_snapshot")
        )
    else:
        job = replicas.QueryTotals(
            spark, args.folder, read_input_table("query_registry")
        )
        job.load_snapshot(read_input_table("order_snapshot"))
    await_streams(job.start(*feeds, args.interval))
    return job.read()


@command(
    "run-queries",
    SOURCE_OPTION,
    FOLDER_OPTION,
    option(
        "--config", 'JSON file: {"queries": [...], "logged": [query ids]}', type=Path
    ),
    BATCH_FILES_OPTION,
    INTERVAL_OPTION,
)
def run_queries(spark: SparkSession, args: Namespace) -> None:
    """Update the continuous queries from the change log and route their results."""
    config = json.loads(args.config.read_text()) if args.config else {}
    service = QueryService(spark, args.folder, config.get("logged", ()))
    service.configure(map(query_from_settings, config.get("queries", ())))
    changelog_feed = FileFeed(spark, args.source, "row_changes", args.batch_files)
    await_streams(service.start(changelog_feed, args.interval))


@command(
    "add-query",
    option("query_id", "a name that is not registered yet"),
    FOLDER_OPTION,
    *QUERY_DEFINITION_OPTIONS,
    option(
        "--since",
        "see changes committed from this time on (default: now)",
        type=instant,
    ),
)
def add_query(spark: SparkSession, args: Namespace) -> None:
    """Register a continuous query, even while `run-queries` is running."""
    QueryService(spark, args.folder).register(
        _build_query_from_args(args, args.since or datetime.now(UTC))
    )


@command(
    "replace-query",
    option("query_id", "a registered query"),
    FOLDER_OPTION,
    *QUERY_DEFINITION_OPTIONS,
    option(
        "--from-seq",
        "log position at which to switch (default: the next batch)",
        type=int,
    ),
)
def replace_query(spark: SparkSession, args: Namespace) -> None:
    """Replace a continuous query's definition, even while `run-queries` is running."""
    QueryService(spark, args.folder).replace(
        _build_query_from_args(args, None), args.from_seq
    )


@command("list-queries", FOLDER_OPTION)
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """Print the running continuous queries, one JSON object per line."""
    for version in QueryService(spark, args.folder).running():
        print(
            json.dumps(asdict(version.query) | {"version": version.number}, default=str)
        )


@command(
    "query-rows",
    option("query_id", "a registered query"),
    FOLDER_OPTION,
    *OUTPUT_OPTIONS,
)
def query_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a continuous query's current result set."""
    return QueryService(spark, args.folder).current_rows(args.query_id)


@command(
    "run-sql",
    DATA_OPTION,
    FOLDER_OPTION,
    BATCH_FILES_OPTION,
    INTERVAL_OPTION,
    *OUTPUT_OPTIONS,
)
def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the results of the registered SQL statements from the snapshots and the change log."""
    service = SqlQueryService(spark, args.folder)
    service.load_snapshots(
        *read_tables(spark, args.data, "order_snapshot", "customer_snapshot")
    )
    await_streams(service.start(feed(spark, args, "row_changes"), args.interval))
    return service.results()


@command(
    "add-sql",
    option("query_id", "a name that is not registered yet"),
    option("statement", "a SELECT over the tables orders and customers"),
    FOLDER_OPTION,
    option("--per-order", "result column with the order that each row depends on"),
    option(
        "--per-customer", "result column with the customer that each row depends on"
    ),
)
def add_sql(spark: SparkSession, args: Namespace) -> None:
    """Register a SQL statement, even while `run-sql` is running."""
    statement = Statement(args.statement, args.per_order, args.per_customer)
    SqlQueryService(spark, args.folder).register(args.query_id, statement)
