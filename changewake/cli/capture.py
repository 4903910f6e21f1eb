"""Commands to ingest feeds, rerun capture scenarios and reset the observation table."""

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changewake.cli.options import (
    BATCH_FILES_OPTION,
    DATA_OPTION,
    INTERVAL_OPTION,
    OUTPUT_OPTIONS,
    POSITION_OPTION,
    SOURCE_OPTION,
    TARGET_OPTION,
    command,
    option,
)
from changewake.model import ORDERS_TOPIC
from changewake.sources.tables import read_table
from changewake.sources.topic import read_kafka_stream
from changewake.storage.observations import ObservationTable
from changewake.streaming import consumers, scenarios
from changewake.streaming.runner import await_streams

TOPIC_OPTION = option("--topic", "broker topic to consume", default=ORDERS_TOPIC)
FEED_OPTIONS = (
    option("feed", "the kind of feed", choices=["wal", "topic", "webhook", "frames"]),
    option(
        "--tolerant", "wal: keep changes without a commit time", action="store_true"
    ),
    TOPIC_OPTION,
)


def _create_consumer(args: Namespace) -> consumers.Consumer:
    return {
        "wal": consumers.WalConsumer(args.tolerant),
        "topic": consumers.TopicConsumer(args.topic),
        "webhook": consumers.WebhookConsumer(),
        "frames": consumers.FrameConsumer(),
    }[args.feed]


@command(
    "ingest",
    *FEED_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    POSITION_OPTION,
    BATCH_FILES_OPTION,
    INTERVAL_OPTION
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Consume a raw feed into the observation table."""
    paths = args.source, args.target, args.position
    await_streams(
        consumers.ingest(
            spark, _create_consumer(args), *paths, args.batch_files, args.interval
        )
    )


@command(
    "ingest-broker",
    option("--servers", "Kafka bootstrap servers", required=True),
    option("--target", "folder of the observation table"),
    option(
        "--jdbc",
        "instead of --target: JSON file of JDBC options (url, dbtable)",
        type=Path,
    ),
    option("--batch-records", "records per micro-batch", type=int),
    option("--run-label", "label to note on every observation"),
    TOPIC_OPTION,
    POSITION_OPTION,
    INTERVAL_OPTION,
)
def ingest_broker(spark: SparkSession, args: Namespace) -> None:
    """Consume a live Kafka topic into the observation table or a relational database."""
    if bool(args.target) == bool(args.jdbc):
        raise ValueError("give either --target or --jdbc")
    records_df = read_kafka_stream(
        spark, args.servers, args.topic, args.batch_records, args.run_label
    )
    consumer = consumers.TopicConsumer(args.topic)
    stream_args = (args.position, args.interval)
    if args.target:
        await_streams(
            consumer.start(
                records_df, ObservationTable(spark, args.target), *stream_args
            )
        )
    else:
        jdbc_options = json.loads(args.jdbc.read_text())
        await_streams(
            consumers.ingest_to_database(
                records_df, consumer, jdbc_options, *stream_args
            )
        )


@command(
    "scenario",
    *FEED_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    POSITION_OPTION,
    BATCH_FILES_OPTION,
    *OUTPUT_OPTIONS
)
def scenario(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset one approach, replay its feed from the start and summarise its latency."""
    table = ObservationTable(spark, args.target)
    consumer = _create_consumer(args)
    return scenarios.rerun_scenario(
        table, consumer, args.source, args.position, args.batch_files
    )


@command(
    "compare",
    DATA_OPTION,
    TARGET_OPTION,
    POSITION_OPTION,
    BATCH_FILES_OPTION,
    *OUTPUT_OPTIONS
)
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Truncate the observation table, run the three CDC approaches concurrently and compare them."""
    table = ObservationTable(spark, args.target)
    feeds = scenarios.get_consumer_feeds(args.data)
    return scenarios.ParallelCapture(
        table, feeds, args.position, args.batch_files
    ).run()


@command("import-observations", DATA_OPTION, TARGET_OPTION)
def import_observations(spark: SparkSession, args: Namespace) -> None:
    """Overwrite an observation table with benchmark_events from the data folder."""
    ObservationTable(spark, args.target).replace(
        read_table(spark, args.data, "benchmark_events")
    )


@command(
    "reset",
    TARGET_OPTION,
    option("--approach", "the approach to delete (default: all rows)"),
)
def reset(spark: SparkSession, args: Namespace) -> None:
    """Delete observations, reset their consumers' progress and list the superseded folders."""
    table = ObservationTable(spark, args.target)
    table.reset(args.approach)
    print(*table.superseded(), sep="\n")
