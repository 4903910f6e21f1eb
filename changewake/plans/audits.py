"""Data quality checks for captured changes, stored tables and raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from changewake.analytics import drift, feeds, structure
from changewake.changelog import quality
from changewake.concurrency import run_concurrently
from changewake.sources.messages import repartition_for_decoding
from changewake.sources.tables import read_table, read_tables
from changewake.storage.scratch import create_scratch_folder
from changewake.storage.tables import save


def _read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [repartition_for_decoding(df) for df in read_tables(spark, data_dir, *names)]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL and CHECK constraint violations in captured orders and customers."""
    return quality.constraint_violations(read_table(spark, data_dir, "row_changes"))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated by appending all captured inserts to the snapshots."""
    tables = read_tables(
        spark, data_dir, "order_snapshot", "customer_snapshot", "row_changes"
    )
    return quality.find_duplicate_keys(*tables)


def status_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status transitions outside new -> paid -> shipped; cancellation is always valid."""
    return quality.find_invalid_status_transitions(
        *read_tables(spark, data_dir, "order_snapshot", "row_changes")
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of order statuses, to characterise a workload."""
    transitions_df = quality.get_status_transitions(
        *read_tables(spark, data_dir, "order_snapshot", "row_changes")
    )
    return (
        transitions_df.groupBy("from_status", "to_status")
        .count()
        .withColumnRenamed("count", "moves")
    )


def table_structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tables' columns and null counts, and save their sizes and check results."""
    scratch_dir = create_scratch_folder(spark, "structure")
    report = structure.describe_store(spark, data_dir)
    run_concurrently(
        spark,
        lambda: save(report.sizes, f"{scratch_dir}/sizes"),
        lambda: save(report.order_checks, f"{scratch_dir}/order_checks"),
    )
    return report.columns


def normalize_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both JSON feeds to one typed change table, deduplicating redeliveries."""
    tables = _read_feeds(spark, data_dir, "wal_transactions", "topic_records")
    return feeds.load_change_feeds(*tables, create_scratch_folder(spark, "changes"))


def replica_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the WAL feed and the broker topic."""
    return feeds.replica_divergence(
        *_read_feeds(spark, data_dir, "wal_transactions", "topic_records")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries and tombstones per topic partition."""
    return feeds.audit_offsets(read_table(spark, data_dir, "topic_records"))


def topic_latency_by_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the topic approach's latency by hop: connector, broker and consumer."""
    return feeds.compute_latency_by_hop(*_read_feeds(spark, data_dir, "topic_records"))


def wire_bytes_per_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes transferred per row change for each raw feed."""
    json_feeds = _read_feeds(
        spark, data_dir, "wal_transactions", "topic_records", "webhook_requests"
    )
    return feeds.compute_bytes_per_change(
        *json_feeds, read_table(spark, data_dir, "replication_frames")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each column of the captured tables was first and last seen in each raw feed."""
    raw_feeds = read_tables(
        spark, data_dir, "wal_transactions", "topic_records", "replication_frames"
    )
    return drift.detect_schema_drift(drift.extract_column_lists(*raw_feeds))
