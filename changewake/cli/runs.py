"""Commands to manage the benchmark store and record benchmark runs."""

from argparse import Namespace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.cli.options import (
    BATCH_FILES_OPTION,
    DATA_OPTION,
    EVENTS_OPTIONS,
    FOLDER_OPTION,
    INTERVAL_OPTION,
    OPTIONAL_DATA_OPTION,
    OUTPUT_OPTIONS,
    command,
    feed,
    instant,
    option,
)
from changewake.model import APPROACHES, STAGES
from changewake.sources.tables import read_table, read_tables
from changewake.store import Store
from changewake.streaming.recorder import RunRecorder
from changewake.streaming.runner import await_streams

AT_OPTION = option("--at", "when it happened (default: now)", type=instant)
NOTES_OPTION = option("--notes", "remarks to store with the run")


def _create_recorder(spark: SparkSession, args: Namespace) -> RunRecorder:
    read_slot_snapshots = (
        partial(read_table, spark, args.data, "slot_snapshots") if args.data else None
    )
    return RunRecorder(spark, args.folder, read_slot_snapshots)


@command(
    "init-store",
    FOLDER_OPTION,
    option("--data", "folder with snapshots, runs and new customers"),
)
def init_store(spark: SparkSession, args: Namespace) -> None:
    """Create any missing store tables and insert new customers."""
    store = Store(spark, args.folder)
    if args.data:
        seed_tables = ("customer_snapshot", "order_snapshot", "benchmark_runs")
        store.create(*read_tables(spark, args.data, *seed_tables))
        store.load_customers(read_table(spark, args.data, "row_changes"))
    else:
        store.create()


@command("apply-writes", FOLDER_OPTION, DATA_OPTION)
def apply_writes(spark: SparkSession, args: Namespace) -> None:
    """Apply order inserts and status updates from the change log to a store."""
    Store(spark, args.folder).apply_order_writes(
        read_table(spark, args.data, "row_changes")
    )


@command("assign-runs", FOLDER_OPTION)
def assign_runs(spark: SparkSession, args: Namespace) -> None:
    """Link each unassigned observation in a store to the run active at its timestamp."""
    Store(spark, args.folder).assign_runs()


@command(
    "delete-runs",
    option("stage", "the stage whose runs go, such as warm-up"),
    FOLDER_OPTION,
)
def delete_runs(spark: SparkSession, args: Namespace) -> None:
    """Delete runs from a store, keeping their observations."""
    Store(spark, args.folder).delete_runs(F.col("stage") == args.stage)


@command(
    "sql",
    option("statement", "a query over the store's tables and views"),
    FOLDER_OPTION,
    *OUTPUT_OPTIONS
)
def ask_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a store's observations, orders, customers, runs, latency_summary or throughput_5s."""
    return Store(spark, args.folder).sql(args.statement)


@command(
    "open-run",
    option("approach", "the route under test", choices=APPROACHES),
    option("stage", "the load stage", choices=STAGES),
    FOLDER_OPTION,
    OPTIONAL_DATA_OPTION,
    option("--run-id", "an id that is not in use (default: a new one)"),
    option("--target-events", "how many events the run aims at", type=int),
    option("--users", "simulated users of the load", type=int),
    option("--spawn-rate", "users started per second", type=Decimal),
    AT_OPTION,
    NOTES_OPTION,
)
def open_run(spark: SparkSession, args: Namespace) -> None:
    """Open a benchmark run and print its id."""
    settings = {
        "target_events": args.target_events,
        "locust_users": args.users,
        "locust_spawn_rate": args.spawn_rate,
        "notes": args.notes,
    }
    recorder = _create_recorder(spark, args)
    print(
        recorder.open_run(args.approach, args.stage, args.run_id, args.at, **settings)
    )


@command(
    "close-run",
    option("run_id", "an open run"),
    FOLDER_OPTION,
    OPTIONAL_DATA_OPTION,
    AT_OPTION,
    NOTES_OPTION,
    *OUTPUT_OPTIONS
)
def close_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close a run, then save and show its results."""
    recorder = _create_recorder(spark, args)
    recorder.close_run(args.run_id, args.at, args.notes)
    return recorder.read().filter(F.col("run_id") == args.run_id)


@command("record", *EVENTS_OPTIONS, FOLDER_OPTION, BATCH_FILES_OPTION, INTERVAL_OPTION)
def record(spark: SparkSession, args: Namespace) -> None:
    """Assign incoming observations to runs and update closed runs' results with late-arriving data."""
    await_streams(
        _create_recorder(spark, args).start(
            feed(spark, args, "benchmark_events"), args.interval
        )
    )


@command("runs", FOLDER_OPTION, OPTIONAL_DATA_OPTION, *OUTPUT_OPTIONS)
def show_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the recorded runs and their results, including partial results for open runs."""
    recorder = _create_recorder(spark, args)
    recorder.measure_open_runs()
    return recorder.read().orderBy("started_at", "run_id")
