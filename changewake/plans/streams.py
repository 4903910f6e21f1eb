"""Streaming jobs, each run to completion over the stored tables in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from changewake.changelog.log import order_changes
from changewake.monitoring.slots import POLL_ORDER
from changewake.settings import get_files_per_batch
from changewake.sources.tables import read_table, read_tables, table_path
from changewake.storage.scratch import create_scratch_folder
from changewake.streaming.alerts import DeliveryAlerts, SlotAlerts
from changewake.streaming.feeds import ARRIVAL_ORDER, FileFeed, replay_table
from changewake.streaming.joins import OrdersWithCustomers
from changewake.streaming.loaders import DeduplicatedTransactions, SampleLoader
from changewake.streaming.replicas import QueryTotals, Replica, TopicReplica
from changewake.streaming.runner import await_streams
from changewake.streaming.windows import LiveMedians, LiveThroughput


def _replay_change_log(spark: SparkSession, data_dir: str) -> FileFeed:
    return replay_table(spark, data_dir, "row_changes", ARRIVAL_ORDER)


def _replay_events(spark: SparkSession, data_dir: str) -> FileFeed:
    return replay_table(spark, data_dir, "benchmark_events", "id")


def stream_throughput_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count observations per approach and display label in five-second windows."""
    job = LiveThroughput(spark, create_scratch_folder(spark, "throughput"))
    await_streams(job.start(_replay_events(spark, data_dir)))
    return job.read()


def stream_median_latency_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute median latency per display label in five-second windows."""
    job = LiveMedians(spark, create_scratch_folder(spark, "medians"))
    await_streams(job.start(_replay_events(spark, data_dir)))
    return job.read()


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders table by applying changes to its snapshot in arrival order."""
    replica = Replica(spark, create_scratch_folder(spark, "replica"))
    replica.load_snapshot(read_table(spark, data_dir, "order_snapshot"))
    await_streams(
        replica.start(_replay_change_log(spark, data_dir).transform(order_changes))
    )
    return replica.read()


def stream_orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current orders to the latest customer details as both tables change."""
    job = OrdersWithCustomers(spark, create_scratch_folder(spark, "joined"))
    job.load_snapshots(
        *read_tables(spark, data_dir, "order_snapshot", "customer_snapshot")
    )
    await_streams(job.start(_replay_change_log(spark, data_dir)))
    return job.read()


def stream_topic_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed replica of the orders table from the topic's raw change envelopes."""
    replica = TopicReplica(spark, create_scratch_folder(spark, "replica"))
    await_streams(
        replica.start(replay_table(spark, data_dir, "topic_records", ARRIVAL_ORDER))
    )
    return replica.read()


def stream_query_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and total amount of matching orders per registered query and currency."""
    registry, snapshot = read_tables(
        spark, data_dir, "query_registry", "order_snapshot"
    )
    totals = QueryTotals(spark, create_scratch_folder(spark, "totals"), registry)
    totals.load_snapshot(snapshot)
    await_streams(totals.start(_replay_change_log(spark, data_dir)))
    return totals.read()


def stream_dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first delivery of each."""
    job = DeduplicatedTransactions(spark, create_scratch_folder(spark, "transactions"))
    await_streams(
        job.start(replay_table(spark, data_dir, "wal_transactions", ARRIVAL_ORDER))
    )
    return job.read()


def load_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, finite samples with parsed labels, partitioned by metric and date."""
    job = SampleLoader(spark, create_scratch_folder(spark, "samples"))
    source_path = table_path(data_dir, "metric_samples")
    await_streams(
        job.start(
            FileFeed(spark, source_path, "metric_samples", get_files_per_batch(spark))
        )
    )
    return job.read()


def stream_unconfirmed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for order writes that an approach delivered late or never delivered."""
    alerts = DeliveryAlerts(spark, create_scratch_folder(spark, "alerts"))
    await_streams(
        alerts.start(
            _replay_change_log(spark, data_dir), _replay_events(spark, data_dir)
        )
    )
    return alerts.read()


def stream_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a replication slot's health status changes."""
    alerts = SlotAlerts(spark, create_scratch_folder(spark, "alerts"))
    await_streams(
        alerts.start(replay_table(spark, data_dir, "slot_snapshots", POLL_ORDER))
    )
    return alerts.read()
