"""Reports on the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from changewake.analytics import (
    dashboard,
    latency,
    listings,
    sketches,
    throughput,
    trends,
)
from changewake.analytics.slow_captures import train_and_score
from changewake.sources.tables import read_table
from changewake.storage.scratch import create_scratch_folder
from changewake.storage.tables import save


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark_events")


def side_by_side_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: capture counts and latency per approach, ordered by approach."""
    return latency.compare_approaches(_read_events(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact percentiles of latency per approach."""
    return latency.latency_summary(_read_events(spark, data_dir))


def filtered_vs_all_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latency of the query approach's filtered and unfiltered captures."""
    return latency.compare_filtered_to_unfiltered(_read_events(spark, data_dir))


def label_timeline_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and median latency per display label and five-second window."""
    return latency.build_label_timeline(_read_events(spark, data_dir))


def throughput_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per approach and five-second window."""
    return throughput.throughput(_read_events(spark, data_dir))


def capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, filtered and unfiltered observations per approach, without computing latency."""
    return throughput.capture_counts(_read_events(spark, data_dir))


def payload_size_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean stored payload size per display label over the full history."""
    return throughput.compute_mean_payload_by_label(_read_events(spark, data_dir))


def operation_mix_by_run_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of inserts, updates and deletes per approach, run label and query."""
    return throughput.compute_operation_distribution(_read_events(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-flight changes per approach for each five-second window with observations."""
    return throughput.backlog(_read_events(spark, data_dir))


def late_observation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving observations for several watermark delays."""
    return throughput.audit_lateness(_read_events(spark, data_dir))


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200,000 observations from the last day, with display labels."""
    return listings.recent_observations(_read_events(spark, data_dir))


def latest_per_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest observations for each approach."""
    return listings.latest_per_approach(_read_events(spark, data_dir))


def latest_filtered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filtered observations for each of the loose and strict predicates."""
    return listings.get_latest_filtered_events(_read_events(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables for the last day and return the summary metrics."""
    return dashboard.refresh_dashboard(
        _read_events(spark, data_dir), create_scratch_folder(spark, "dashboard")
    )


def overall_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine latency per approach, the latest throughput and lag per slot in one table."""
    slots_df = read_table(spark, data_dir, "slot_snapshots")
    return dashboard.build_overall_results(_read_events(spark, data_dir), slots_df)


def source_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and lines per document group, always including the three approaches."""
    return dashboard.count_lines_per_group(read_table(spark, data_dir, "documents"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per approach in a single pass."""
    return sketches.approx_percentiles(_read_events(spark, data_dir))


def latency_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly latency sketches and roll them up into daily and overall percentiles."""
    hourly_df = sketches.build_hourly_summaries(_read_events(spark, data_dir))
    return sketches.roll_up_summaries(
        save(hourly_df, create_scratch_folder(spark, "hourly-latency"))
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per approach, by hour and overall."""
    return sketches.approx_distinct_orders(_read_events(spark, data_dir))


def latency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on throughput for each approach."""
    return trends.fit_load_regression(_read_events(spark, data_dir))


def latency_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each five-second window with its approach's baseline latency."""
    return trends.detect_latency_anomalies(_read_events(spark, data_dir))


def slow_capture_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict slow-capture probabilities for the last day with a model trained on earlier days."""
    scores_df = train_and_score(
        _read_events(spark, data_dir), create_scratch_folder(spark, "slow-captures")
    )
    return scores_df.drop("baseline")
