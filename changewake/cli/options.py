"""Command registration and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changewake.sources.tables import read_table, table_path
from changewake.storage.folders import Folder
from changewake.storage.observations import ObservationTable
from changewake.streaming.feeds import ObservationFeed, Feed, FileFeed

Option = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Handler, tuple[Option, ...]]] = {}


def option(name: str, description: str, **kwargs: Any) -> Option:
    return name, {"help": description, **kwargs}


def command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a command, using its docstring as help text and any returned DataFrame as output."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


DATA_OPTION = option(
    "--data", "folder with the input tables, each as <name>.parquet", required=True
)
SOURCE_OPTION = option("--source", "Parquet file or folder to read", required=True)
TARGET_OPTION = option("--target", "folder of the observation table", required=True)
POSITION_OPTION = option(
    "--position", "folder in which consumers save their progress", required=True
)
FOLDER_OPTION = option(
    "--folder", "folder in which the job keeps its tables and progress", required=True
)
BATCH_FILES_OPTION = option(
    "--batch-files", "files per batch (default: all waiting)", type=int
)
INTERVAL_OPTION = option(
    "--interval", "keep running, one micro-batch every e.g. '5 seconds'"
)
OBSERVATIONS_OPTION = option(
    "--observations", "observation table to use instead of benchmark_events"
)
OPTIONAL_DATA_OPTION = option(
    "--data", "folder with the input tables, each as <name>.parquet"
)
EVENTS_OPTIONS = OPTIONAL_DATA_OPTION, OBSERVATIONS_OPTION
OUTPUT_OPTIONS = (
    option("--output", "store the whole result in this folder instead of printing it"),
    option("--show", "rows to print", type=int, default=100),
)


def get_observation_table(
    spark: SparkSession, args: Namespace
) -> ObservationTable | None:
    """Return the table given by --observations, or None to fall back to the data folder."""
    if not args.observations:
        get_data_dir(args)
        return None
    if not Folder(spark, args.observations).exists():
        raise ValueError(f"there is no observation table at {args.observations}")
    return ObservationTable(spark, args.observations)


def get_data_dir(args: Namespace) -> str:
    if not args.data:
        raise ValueError("give --data")
    return args.data


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    observation_table = get_observation_table(spark, args)
    return (
        observation_table.read()
        if observation_table
        else read_table(spark, args.data, "benchmark_events")
    )


def feed(spark: SparkSession, args: Namespace, table_name: str) -> Feed:
    """Return the streaming feed for an input table. --observations overrides benchmark_events."""
    if table_name == "benchmark_events" and (
        observation_table := get_observation_table(spark, args)
    ):
        return ObservationFeed(observation_table)
    return FileFeed(
        spark, table_path(get_data_dir(args), table_name), table_name, args.batch_files
    )
