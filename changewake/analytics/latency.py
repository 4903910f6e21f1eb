"""Latency reports on observations. All percentiles are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.numbers import round_latency
from changewake.functions.text import display_label, is_filtered, extract_run_label
from changewake.functions.times import bucket_start
from changewake.model import QUERY_APPROACH, WINDOW_SECONDS
from changewake.operators.percentiles import (
    Total,
    exact_percentiles,
    skew_aware_percentiles,
)
from changewake.sources.tables import parameter_rows

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_latency_stats(
    events: DataFrame, key: str = "approach", lazy: bool = False, **extra_aggs: Total
) -> DataFrame:
    """Compute `total_events`, `timed_events` and rounded latency mean and percentiles per `key`."""
    return exact_percentiles(
        events, [key], "latency_ms", PERCENTILES, lazy=lazy, **extra_aggs
    ).select(
        key,
        F.expr("row_count AS total_events"),
        F.expr("value_count AS timed_events"),
        round_latency("mean").alias("avg_latency_ms"),
        *[round_latency(name).alias(name) for name in PERCENTILES],
        *extra_aggs,
    )


def latency_summary(events: DataFrame, lazy: bool = False) -> DataFrame:
    """Return the count, mean and percentiles of non-null latencies per approach.

    Set `lazy` when the result is used as a view.
    """
    return compute_latency_stats(
        events.filter("latency_ms IS NOT NULL"), lazy=lazy
    ).selectExpr(
        "approach",
        "total_events",
        "avg_latency_ms",
        "p50_ms AS p50_latency_ms",
        "p95_ms AS p95_latency_ms",
        "p99_ms AS p99_latency_ms",
    )


def compare_approaches(events: DataFrame) -> DataFrame:
    """Return raw, filtered and total capture counts and latency statistics per approach.

    The mean covers raw captures only, which all approaches have in common, while the percentiles
    cover every row. Rows with null notes count as neither raw nor filtered.
    """
    filtered = is_filtered()
    raw_latency = F.when(~filtered, F.col("latency_ms"))
    stats = compute_latency_stats(
        events,
        raw_events=Total("sum", F.when(~filtered, 1).otherwise(0)),
        filtered_events=Total("sum", F.when(filtered, 1).otherwise(0)),
        raw_timed=Total("sum", raw_latency.isNotNull().cast("int")),
        raw_latency=Total("sum", raw_latency),
    )
    return stats.select(
        "approach",
        "raw_events",
        "filtered_events",
        F.expr("total_events AS total_captured"),
        round_latency(F.try_divide("raw_latency", "raw_timed")).alias("avg_ms"),
        *PERCENTILES,
    ).orderBy("approach")


def compare_filtered_to_unfiltered(
    events: DataFrame, approach: str = QUERY_APPROACH
) -> DataFrame:
    """Compare counts and latency of one approach's filtered matches and unfiltered captures."""
    labelled_events = events.filter(F.col("approach") == approach).withColumn(
        "label", display_label()
    )
    return compute_latency_stats(labelled_events, "label").selectExpr(
        "label", "total_events AS events", "avg_latency_ms", "p50_ms", "p95_ms"
    )


def summarize_scenario(
    events: DataFrame,
    approach: str,
    split_filtered: bool = False,
    run_label: str | None = None,
) -> DataFrame:
    """Summarize one approach's scenario, returning a row even if no events were captured.

    With `split_filtered`, filtered matches are reported in a second row, `<approach>-filtered`.
    """
    scenario_events = events.filter(F.col("approach") == approach)
    if run_label is not None:
        scenario_events = scenario_events.filter(
            extract_run_label("notes") == run_label
        )
    labels = [approach]
    if split_filtered:
        scenario_events = scenario_events.withColumn("approach", display_label())
        labels.append(f"{approach}-filtered")
    rows = [{"approach": label} for label in labels]
    expected_labels = parameter_rows(events.sparkSession, rows, "approach string")
    return expected_labels.join(
        compute_latency_stats(scenario_events), "approach", "left"
    ).selectExpr(
        "approach",
        "coalesce(total_events, 0) AS total_events",
        "avg_latency_ms",
        *PERCENTILES,
    )


def compute_window_medians(
    events: DataFrame,
    key: str,
    window_seconds: int = WINDOW_SECONDS,
    largest_window: int | None = None,
) -> DataFrame:
    """Compute `events`, `timed_events` and `median_latency_ms` per `key` and tumbling window."""
    keys = [key, "window_start"]
    windowed = events.withColumn(
        "window_start", bucket_start("observed_at", window_seconds)
    )
    medians = skew_aware_percentiles(
        windowed, keys, "latency_ms", {"median": 0.5}, "id", largest_window
    )
    return medians.selectExpr(
        *keys,
        "row_count AS events",
        "value_count AS timed_events",
        "median AS median_latency_ms",
    )


def build_label_timeline(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute event count and median latency per display label and tumbling window."""
    labelled_events = events.withColumn("label", display_label())
    return compute_window_medians(labelled_events, "label", window_seconds).drop(
        "timed_events"
    )
