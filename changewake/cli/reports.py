"""Commands to query and report on stored tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from changewake.analytics import dashboard, latency, structure
from changewake.changelog import state
from changewake.changelog.log import build_bootstrap_feed
from changewake.cli.options import (
    DATA_OPTION,
    EVENTS_OPTIONS,
    FOLDER_OPTION,
    OBSERVATIONS_OPTION,
    OUTPUT_OPTIONS,
    get_observation_table,
    command,
    events,
    instant,
    option,
)
from changewake.model import RETENTION_CAP_BYTES
from changewake.monitoring import slots
from changewake.plans import get_named_queries
from changewake.sources.tables import read_table, read_tables, reading


@command(
    "query",
    option(
        "name",
        "one of those that `list` shows",
        choices=get_named_queries(),
        metavar="name",
    ),
    *EVENTS_OPTIONS,
    *OUTPUT_OPTIONS,
)
def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder, on captured observations, or on both."""
    observation_table = get_observation_table(spark, args)
    with reading(
        **{"benchmark_events": observation_table.read()} if observation_table else {}
    ):
        return get_named_queries()[args.name](spark, args.data or ".")


@command("report", *EVENTS_OPTIONS, *OUTPUT_OPTIONS)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the approaches side by side."""
    return latency.compare_approaches(events(spark, args))


@command("results", DATA_OPTION, OBSERVATIONS_OPTION, *OUTPUT_OPTIONS)
def results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show latency, the latest throughput and replication slot status."""
    slot_snapshots_df = read_table(spark, args.data, "slot_snapshots")
    return dashboard.build_overall_results(events(spark, args), slot_snapshots_df)


@command(
    "dashboard",
    *EVENTS_OPTIONS,
    FOLDER_OPTION,
    option(
        "--now", "end of the day shown (default: the newest observation)", type=instant
    ),
    option("--labels", "display labels to show (default: all)", nargs="+"),
    *OUTPUT_OPTIONS,
)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the dashboard tables and show the summary metrics."""
    observation_table = get_observation_table(spark, args)
    events_df = (
        observation_table.read_last_day(args.now)
        if observation_table
        else events(spark, args)
    )
    return dashboard.refresh_dashboard(events_df, args.folder, args.now, args.labels)


@command(
    "count-lines",
    option("groups", "pairs of the form name=folder", nargs="+"),
    *OUTPUT_OPTIONS,
)
def count_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the lines in the .py, .sql and .md files under each folder."""
    folders = dict(group.split("=", 1) for group in args.groups)
    return dashboard.count_lines_per_group(
        dashboard.read_source_files(spark, folders), list(folders)
    )


@command(
    "slots",
    DATA_OPTION,
    option(
        "--cap-bytes",
        "most log a slot may retain",
        type=int,
        default=RETENTION_CAP_BYTES,
    ),
    option(
        "--droppable", "only list the inactive slots among these comma-separated names"
    ),
    *OUTPUT_OPTIONS,
)
def check_slots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check how much WAL the replication slots retain."""
    slot_snapshots_df = read_table(spark, args.data, "slot_snapshots")
    if args.droppable:
        return slots.find_droppable_slots(slot_snapshots_df, args.droppable).orderBy(
            *slots.SLOT_KEYS
        )
    return slots.check_slot_safety(slot_snapshots_df, args.cap_bytes).orderBy(
        *slots.SLOT_KEYS
    )


@command("structure", DATA_OPTION, *OUTPUT_OPTIONS)
def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show table sizes, the check constraints on orders, and all columns."""
    description = structure.describe_store(spark, args.data)
    description.sizes.show(truncate=False)
    description.order_checks.show(truncate=False)
    return description.columns


@command(
    "orders-as-of",
    option("point", "a log position, or an ISO commit time"),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def orders_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the orders table as of a log position or commit time."""
    as_of = int(args.point) if args.point.isdigit() else instant(args.point)
    snapshot_df, changelog_df = read_tables(
        spark, args.data, "order_snapshot", "row_changes"
    )
    return state.orders_as_of(snapshot_df, changelog_df, as_of)


@command(
    "bootstrap",
    DATA_OPTION,
    option("--changes-only", "skip the snapshot", action="store_true"),
    *OUTPUT_OPTIONS,
)
def bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the bootstrap feed for a new consumer."""
    snapshot_df = (
        None if args.changes_only else read_table(spark, args.data, "order_snapshot")
    )
    return build_bootstrap_feed(
        read_table(spark, args.data, "row_changes"), snapshot_df
    )


@command(
    "sample",
    DATA_OPTION,
    option("--size", "orders to draw", type=int, default=100),
    option("--seed", "the same seed draws the same orders", type=int, default=42),
    *OUTPUT_OPTIONS,
)
def sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Draw a reproducible random sample of orders."""
    return state.sample_orders(
        read_table(spark, args.data, "order_snapshot"), args.size, args.seed
    )
