"""Datasets for the benchmark dashboard and the final results report."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.analytics.latency import (
    PERCENTILES,
    compute_latency_stats,
    compute_window_medians,
)
from changewake.analytics.listings import filter_last_day, newest_first, resolve_now
from changewake.analytics.throughput import get_latest_throughput
from changewake.concurrency import run_concurrently
from changewake.functions.text import line_count
from changewake.model import APPROACHES
from changewake.monitoring.slots import get_latest_poll
from changewake.operators.percentiles import Total, exact_percentiles
from changewake.sources.tables import parameter_rows
from changewake.storage.folders import Folder
from changewake.storage.scratch import Materialized, materialize, scratch_scope
from changewake.storage.tables import save

SAMPLE_ROWS = 200


def refresh_dashboard(
    events: DataFrame,
    output_path: str,
    now: datetime | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the dashboard tables under `output_path` with the last 24 hours of data.

    The `labels` table lists all available labels. The `latency`, `throughput`, `samples` and
    `headline` tables cover the selected labels (all by default). `now` defaults to the latest
    observation timestamp. Returns the `headline` table.
    """
    spark = events.sparkSession
    recent = filter_last_day(events, resolve_now(events, now))
    selected = recent if labels is None else recent.filter(F.col("label").isin(*labels))

    def write_chart_tables(last_day: Materialized) -> None:
        windows = materialize(
            compute_window_medians(last_day.rows, "label", largest_window=last_day.size)
        ).rows
        available_labels = (
            (windows if labels is None else recent).select("label").distinct()
        )
        charts = {
            "labels": available_labels.coalesce(1).sortWithinPartitions("label"),
            "latency": windows.filter("timed_events > 0").drop("events"),
            "throughput": windows.selectExpr(
                "label", "window_start", "events AS events_in_window"
            ),
        }
        run_concurrently(
            spark,
            *[
                partial(save, df, f"{output_path}/{name}")
                for name, df in charts.items()
            ],
        )

    def write_metrics() -> DataFrame:
        # Materialize one projection for all panels. Its size determines the percentile strategy.
        last_day = materialize(
            selected.select("id", "label", "observed_at", "latency_ms", "payload_bytes")
        )
        return run_concurrently(
            spark,
            lambda: save(
                compute_summary_metrics(last_day.rows, last_day.size),
                f"{output_path}/headline",
            ),
            lambda: write_chart_tables(last_day),
        )[0]

    samples = selected.orderBy(*newest_first()).limit(SAMPLE_ROWS)
    with scratch_scope():
        return run_concurrently(
            spark, write_metrics, partial(save, samples, f"{output_path}/samples")
        )[0]


def compute_summary_metrics(
    labelled_events: DataFrame, size: int | None = None
) -> DataFrame:
    """Compute event count, median and p95 latency, and mean payload size per `label`.

    An additional row with a null label covers all events.
    """
    stacked = labelled_events.selectExpr(
        "stack(2, false, label, true, '') AS (overall, label)",
        "latency_ms",
        "payload_bytes",
    )
    metrics = exact_percentiles(
        stacked,
        ["overall", "label"],
        "latency_ms",
        {"median_ms": 0.5, "p95_ms": 0.95},
        size,
        payload_total=Total("sum", F.expr("bigint(payload_bytes)")),
        sized=Total("sum", F.expr("int(payload_bytes IS NOT NULL)")),
    )
    if not size:
        overall_rows = [{"overall": True, "label": ""}]
        placeholder = parameter_rows(
            labelled_events.sparkSession, overall_rows, "overall boolean, label string"
        )
        metrics = metrics.join(placeholder, ["overall", "label"], "full")
    return metrics.selectExpr(
        "if(overall, NULL, label) AS label",
        "coalesce(row_count, 0) AS events",
        "median_ms",
        "p95_ms",
        "try_divide(payload_total, sized) AS avg_payload_bytes",
    )


def build_overall_results(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Combine latency, latest throughput and slot lag into one long-format metrics table."""
    measures = {"total_events": "total_events", "avg_ms": "avg_latency_ms"}
    measures |= {name: name for name in PERCENTILES}
    latency = compute_latency_stats(events.filter("latency_ms IS NOT NULL")).unpivot(
        [F.lit("latency").alias("section"), F.expr("approach AS subject")],
        [
            F.expr(f"double({column}) AS {measure}")
            for measure, column in measures.items()
        ],
        "measure",
        "figure",
    )
    throughput = get_latest_throughput(events).selectExpr(
        "'throughput' AS section",
        "approach AS subject",
        "window_start AS bucket",
        "'events' AS measure",
        "double(events_in_window) AS figure",
    )
    slot_lag = get_latest_poll(slots).selectExpr(
        "'slots' AS section",
        "concat(host, '/', slot_name) AS subject",
        "'bytes_behind' AS measure",
        "double(retained_bytes) AS figure",
    )
    return throughput.unionByName(
        latency.unionByName(slot_lag), allowMissingColumns=True
    )


def count_lines_per_group(
    files: DataFrame, expected_groups: Sequence[str] = APPROACHES
) -> DataFrame:
    """Count files and lines of `text` per `source`, with zeros for empty `expected_groups`."""
    file_counts = files.filter("source IS NOT NULL").select(
        F.expr("source AS group_name"),
        F.expr("1 AS files"),
        line_count(F.col("text")).alias("lines"),
    )
    zero_counts = parameter_rows(
        files.sparkSession,
        [{"group_name": name, "files": 0, "lines": 0} for name in expected_groups],
        "group_name string, files int, lines int",
    )
    groups = file_counts.union(zero_counts).groupBy("group_name")
    return groups.agg(F.expr("sum(files) AS files"), F.expr("sum(lines) AS line_count"))


def read_source_files(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = "*.{py,sql,md}"
) -> DataFrame:
    """Recursively read each group's matching files as `text`, skipping missing folders."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    group_dfs = [
        reader.load(path).select(
            F.lit(name).alias("source"), F.expr("string(content) AS text")
        )
        for name, path in folders.items()
        if Folder(spark, path).exists()
    ]
    return reduce(
        DataFrame.union,
        group_dfs,
        parameter_rows(spark, [], "source string, text string"),
    )
