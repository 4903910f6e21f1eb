"""Resource overhead of benchmark runs on the database hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.times import seconds_between
from changewake.monitoring.metrics import (
    CPU_SECONDS,
    is_idle_cpu,
    is_non_loopback_traffic,
    with_previous_sample,
)
from changewake.monitoring.slots import with_retained_bytes
from changewake.operators.intervals import range_join


def compute_run_overhead(
    runs: DataFrame, samples: DataFrame, slots: DataFrame
) -> DataFrame:
    """Compute CPU busy percentage, network bytes and peak slot WAL retention for each run.

    A counter delta is included only if both of its scrapes fall within the run. Deltas that span a
    counter reset are excluded because the duration they cover is unknown.
    """
    run_intervals = runs.select("run_id", "started_at", "ended_at")
    deltas = (
        with_previous_sample(samples.filter(is_idle_cpu() | is_non_loopback_traffic()))
        .filter("sample_value >= previous_value")
        .select(
            "previous_at",
            "scraped_at",
            F.expr(f"metric = '{CPU_SECONDS}' AS is_cpu"),
            F.expr("sample_value - previous_value AS rise"),
            seconds_between("previous_at", "scraped_at").alias("seconds"),
        )
    )
    idle_ratio_sql = (
        "sum(rise) FILTER (WHERE is_cpu) / sum(seconds) FILTER (WHERE is_cpu)"
    )
    resource_usage = (
        range_join(deltas, "scraped_at", run_intervals)
        .filter("previous_at >= started_at")
        .groupBy("run_id")
        .agg(
            F.expr(f"100 * (1 - {idle_ratio_sql}) AS cpu_busy_pct"),
            F.expr("sum(rise) FILTER (WHERE NOT is_cpu) AS network_bytes"),
        )
    )
    retention = compute_slot_retention(runs, slots).drop("lost_polls")
    all_runs = runs.select("run_id", "approach", "stage")
    return all_runs.join(resource_usage, "run_id", "left").join(
        retention, "run_id", "left"
    )


def compute_slot_retention(runs: DataFrame, slots: DataFrame) -> DataFrame:
    """For each polled run, compute peak retained WAL and count polls with an invalidated slot."""
    run_intervals = runs.selectExpr(
        "run_id", "approach || '_slot' AS slot_name", "started_at", "ended_at"
    )
    return (
        range_join(with_retained_bytes(slots), "taken_at", run_intervals, ["slot_name"])
        .groupBy("run_id")
        .agg(
            F.expr("max(retained_bytes) AS max_retained_bytes"),
            F.expr("count_if(restart_lsn IS NULL) AS lost_polls"),
        )
    )
