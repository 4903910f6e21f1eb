"""Benchmark run jobs: results, completeness checks and referential integrity of run ids."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.analytics import delivery, runs, scorecard
from changewake.concurrency import run_concurrently
from changewake.monitoring.overhead import compute_slot_retention
from changewake.plans.monitoring import run_overhead_report
from changewake.sources.tables import read_table, read_tables
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import create_scratch_folder
from changewake.store import Store
from changewake.streaming.feeds import replay_table
from changewake.streaming.recorder import RunRecorder
from changewake.streaming.runner import await_streams


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, latency, throughput and share of the target reached for each run."""
    return runs.run_report(
        *read_tables(spark, data_dir, "benchmark_runs", "benchmark_events")
    )


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each run and its results, opening and closing runs as event time advances."""
    schedule, slot_snapshots = read_tables(
        spark, data_dir, "benchmark_runs", "slot_snapshots"
    )
    recorder = RunRecorder(
        spark, create_scratch_folder(spark, "runs"), lambda: slot_snapshots
    )

    def advance_to(event_time_micros: int | None) -> None:
        started_runs = schedule.filter(F.unix_micros("started_at") <= event_time_micros)
        recorder.open_runs(
            started_runs.join(recorder.runs.read(), "run_id", "left_anti")
        )
        ended_runs = schedule.filter(F.unix_micros("ended_at") <= event_time_micros)
        active_runs = recorder.runs.read().filter("ended_at IS NULL")
        recorder.close_runs(ended_runs.join(active_runs, "run_id", "left_semi"))

    def advance_to_latest_event(batch_df: DataFrame) -> None:
        advance_to(batch_df.agg(F.unix_micros(F.max("observed_at"))).first()[0])

    events = replay_table(
        spark, data_dir, "benchmark_events", "id", before_batch=advance_to_latest_event
    )
    await_streams(recorder.start(events))
    advance_to(sys.maxsize)
    recorder.measure_open_runs()
    return recorder.read()


def run_aligned_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput in five-second buckets from each run's start, so runs can be overlaid."""
    tables = read_tables(spark, data_dir, "benchmark_runs", "benchmark_events")
    return runs.compute_aligned_throughput(*tables)


def assign_runs_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing run ids, store the observations and return the origin of each run id."""
    assigned = runs.assign_runs(
        *read_tables(spark, data_dir, "benchmark_events", "benchmark_runs")
    )
    ObservationTable(spark, create_scratch_folder(spark, "observations")).replace(
        assigned
    )
    return assigned.select("id", "run_id", "origin", "stage")


def delete_runs_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete warm-up runs, set orphaned run ids in observations to null, and store both tables."""
    tables = read_tables(spark, data_dir, "benchmark_events", "benchmark_runs")
    remaining_runs, events = runs.delete_runs(
        *tables, doomed=F.col("stage") == "warm-up"
    )
    store = Store(spark, create_scratch_folder(spark, "store"))
    run_concurrently(
        spark,
        lambda: store.runs.replace(remaining_runs),
        lambda: store.observations.replace(events),
    )
    return events.select("id", "run_id", "cleared", "approach", "observed_at")


def run_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose run id is unknown or inconsistent with their approach or time."""
    tables = read_tables(spark, data_dir, "benchmark_events", "benchmark_runs")
    return runs.find_invalid_run_references(*tables)


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched, missed and over-delivered order writes for each run's approach."""
    tables = read_tables(
        spark, data_dir, "row_changes", "benchmark_events", "benchmark_runs"
    )
    return delivery.compute_completeness(*tables)


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs pass the completeness, measurement and safety checks for comparison."""
    reports = run_concurrently(
        spark,
        lambda: capture_completeness(spark, data_dir),
        lambda: run_overhead_report(spark, data_dir),
        lambda: compute_slot_retention(
            *read_tables(spark, data_dir, "benchmark_runs", "slot_snapshots")
        ),
    )
    return scorecard.run_scorecard(*reports)


def capture_gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change log ranges that each approach missed and should replay."""
    return delivery.find_delivery_gaps(
        *read_tables(spark, data_dir, "row_changes", "benchmark_events")
    )


def change_latency_across_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each write's latency across the three approaches and identify the fastest."""
    return delivery.compare_write_latency(
        read_table(spark, data_dir, "benchmark_events")
    )


def filtered_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the high-value filter's deliveries against those expected from the change log."""
    tables = read_tables(spark, data_dir, "row_changes", "benchmark_events")
    return delivery.filtered_delivery_audit(*tables)
