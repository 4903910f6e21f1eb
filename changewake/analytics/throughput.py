"""Throughput, event breakdown, backlog and lateness metrics for observed events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.text import (
    display_label,
    is_filtered,
    normalized_operation,
    extract_query_tag,
    extract_run_label,
)
from changewake.functions.times import MICROS_PER_SECOND, bucket_start
from changewake.model import WINDOW_SECONDS
from changewake.operators.folds import max_before, sum_before
from changewake.operators.skew import HotKeySplit
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import materialize

ALLOWED_LATENESS_SECONDS = (1, 10, 60, 600, 3600)


def throughput(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    group_by: Sequence[str] = ("approach",),
) -> DataFrame:
    """Count events per group and time window, omitting empty windows.

    Supports both batch and streaming DataFrames.
    """
    window_start = bucket_start("observed_at", window_seconds).alias("window_start")
    return events.groupBy(*group_by, window_start).agg(
        F.expr("count(*) AS events_in_window")
    )


def get_latest_throughput(
    events: DataFrame, window_seconds: int = 30, limit: int = 30
) -> DataFrame:
    """Return the latest `limit` throughput rows, newest window first."""
    return (
        throughput(events, window_seconds)
        .orderBy(F.desc("window_start"), "approach")
        .limit(limit)
    )


def capture_counts(events: DataFrame) -> DataFrame:
    """Count total, filtered and unfiltered events per approach.

    Events with null notes count only towards the total.
    """
    return events.groupBy("approach").agg(
        F.expr("count(*) AS total_events"),
        F.count_if(is_filtered()).alias("filtered_events"),
        F.count_if(~is_filtered()).alias("unfiltered_events"),
    )


def compute_mean_payload_by_label(events: DataFrame) -> DataFrame:
    """Compute the mean payload size per display label, ignoring null sizes."""
    sized_events = events.filter("payload_bytes IS NOT NULL")
    return sized_events.groupBy(display_label().alias("label")).agg(
        F.expr("count(*) AS sized_events"),
        F.expr("avg(payload_bytes) AS avg_payload_bytes"),
    )


def compute_operation_distribution(events: DataFrame) -> DataFrame:
    """Compute the count and share of each operation per approach, run label and query."""
    # Notes have low cardinality, so pre-aggregating leaves few rows for pattern matching.
    raw_counts = events.groupBy("approach", "notes", "operation").count()
    operation_counts = raw_counts.groupBy(
        "approach",
        extract_run_label("notes").alias("run_label"),
        extract_query_tag("notes").alias("query_id"),
        normalized_operation(F.col("operation")).alias("op_norm"),
    ).agg(F.sum("count").alias("events"))
    group_window = Window.partitionBy("approach", "run_label", "query_id")
    return operation_counts.withColumn(
        "share", F.col("events") / F.sum("events").over(group_window)
    )


def backlog(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count committed but unobserved changes per approach at the start of each non-empty window.

    Each event contributes +1 at the first window boundary at or after its commit, and -1 at the
    first boundary at or after its arrival. The backlog is the running sum of these deltas, so the
    cost per event does not depend on how long it was in flight.
    """
    window_micros = window_seconds * MICROS_PER_SECOND

    def ceil_to_window(ts_expr: str) -> str:
        return (
            f"unix_micros({ts_expr}) + pmod(-unix_micros({ts_expr}), {window_micros})"
        )

    interval_counts = events.groupBy(
        "approach",
        F.unix_micros(bucket_start("observed_at", window_seconds)).alias("seen_in"),
        F.expr(f"{ceil_to_window('least(source_commit_ts, observed_at)')} AS enters"),
        F.expr(f"{ceil_to_window('observed_at')} AS leaves"),
    ).count()
    deltas = materialize(
        interval_counts.selectExpr(
            "approach",
            """stack(3, enters, count, false, leaves, -count, false, seen_in, 0L, true)
                AS (tick, delta, reported)""",
        )
        .groupBy("approach", "tick")
        .agg(F.expr("sum(delta) AS delta"), F.expr("bool_or(reported) AS reported"))
    )

    # Idle approaches are reported too, so every window is paired with every approach. Salting the
    # windows and replicating the approaches per salt builds this cross join in balanced tasks.
    num_salts = get_shuffle_task_count(events.sparkSession)
    window_starts = deltas.rows.filter("reported").select("tick").distinct()
    approaches = deltas.rows.select("approach").distinct()
    replicated_approaches = approaches.selectExpr(
        "approach", f"explode(sequence(0, {num_salts - 1})) AS stripe"
    )
    salted_windows = window_starts.selectExpr(
        "tick", f"pmod(hash(tick), {num_salts}) AS stripe"
    )
    report_grid = salted_windows.join(replicated_approaches, "stripe")
    timeline = deltas.rows.selectExpr(
        "approach", "tick", "delta", "false AS reported"
    ).union(report_grid.selectExpr("approach", "tick", "0L", "true"))
    # Within a tick, order the delta before the report row so that the running sum includes it.
    split = HotKeySplit.measure(timeline, ["approach"], "tick + bigint(reported)")
    return (
        split.scan(timeline, in_flight=sum_before("delta"))
        .filter("reported")
        .selectExpr("approach", "timestamp_micros(tick) AS at_ts", "in_flight")
    )


def audit_lateness(
    events: DataFrame, allowed_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the rows that each watermark delay would drop, per approach.

    A row's lateness is how far its `observed_at` lags the maximum among previously stored rows.
    """
    event_times = events.selectExpr(
        "id", "approach", "unix_micros(observed_at) AS observed"
    )
    lateness = (
        HotKeySplit.measure(event_times, [], "id")
        .scan(event_times, newest=max_before("observed"))
        .selectExpr("approach", "greatest(newest - observed, 0) AS late_by")
    )
    threshold_structs = ", ".join(
        f"""named_struct('allowed_seconds', {seconds},
            'late_events', count_if(late_by > {seconds * MICROS_PER_SECOND}))"""
        for seconds in allowed_seconds
    )
    return (
        lateness.groupBy("approach")
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"array({threshold_structs}) AS limits"),
            F.expr("max(late_by) / 1000 AS max_lateness_ms"),
        )
        .selectExpr("approach", "events", "inline(limits)", "max_lateness_ms")
        .select(
            "approach", "allowed_seconds", "events", "late_events", "max_lateness_ms"
        )
    )
