"""Health monitoring queries for the source database."""

from pyspark.sql import DataFrame, SparkSession

from changewake.monitoring import metrics, overhead, slots
from changewake.sources.tables import read_table, read_tables


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_slot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slot_snapshots")


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commits, inserts, updates and network bytes per second over the trailing minute."""
    return metrics.counter_rates(_read_metric_samples(spark, data_dir))


def cpu_busy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU busy percentage over the trailing minute."""
    return metrics.cpu_busy(_read_metric_samples(spark, data_dir))


def memory_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used and available memory per host and scrape."""
    return metrics.memory_used(_read_metric_samples(spark, data_dir))


def wal_safety_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the WAL each replication slot currently retains and whether it could fill the disk."""
    return slots.check_slot_safety(_read_slot_snapshots(spark, data_dir))


def slot_lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity, retained WAL and WAL growth per replication slot and poll."""
    return slots.build_lag_timeline(_read_slot_snapshots(spark, data_dir))


def sender_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down replication lag by stage for each connected WAL sender."""
    return slots.sender_lag(_read_slot_snapshots(spark, data_dir))


def slots_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive replication slots owned by the benchmark that a reset may drop."""
    return slots.find_droppable_slots(_read_slot_snapshots(spark, data_dir))


def slot_inactive_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a slot had no consumer, with the WAL accumulated in each."""
    return slots.find_inactive_periods(_read_slot_snapshots(spark, data_dir))


def slot_cap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each slot will reach the retention cap at the last day's growth rate."""
    return slots.forecast_time_to_cap(_read_slot_snapshots(spark, data_dir))


def run_overhead_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CPU usage, network traffic and retained WAL for each benchmark run."""
    tables = read_tables(
        spark, data_dir, "benchmark_runs", "metric_samples", "slot_snapshots"
    )
    return overhead.compute_run_overhead(*tables)
