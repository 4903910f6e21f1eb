"""Latency trends per approach: baselines, regression on load and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.analytics.latency import compute_window_medians
from changewake.model import WINDOW_SECONDS
from changewake.operators.percentiles import exact_percentiles
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import materialize

# Prevents floating-point error from flagging anomalies when all windows have the same median.
_EPSILON_MS = 0.000001


def fit_load_regression(
    events: DataFrame, stall_threshold_ms: float = 1000.0
) -> DataFrame:
    """Fit a linear regression of window median latency on events per second, for each approach.

    Excludes windows whose median is not positive (clock errors) or exceeds `stall_threshold_ms`.
    """
    windows = compute_window_medians(events, "approach").selectExpr(
        "approach", f"events / {WINDOW_SECONDS} AS rate", "median_latency_ms AS latency"
    )
    rates_vary = "min(rate) < max(rate)"
    latencies_vary = "min(latency) < max(latency)"
    agg_exprs = [
        "count(*) AS window_count",
        f"if({rates_vary}, regr_intercept(latency, rate), NULL) AS intercept_ms",
        f"if({rates_vary}, regr_slope(latency, rate), NULL) AS slope",
        f"if({rates_vary} AND {latencies_vary}, regr_r2(latency, rate), NULL) AS r_squared",
    ]
    valid_windows = windows.filter(
        (F.col("latency") > 0) & (F.col("latency") <= stall_threshold_ms)
    )
    return valid_windows.groupBy("approach").agg(*map(F.expr, agg_exprs))


def detect_latency_anomalies(
    events: DataFrame, mad_threshold: float = 5.0
) -> DataFrame:
    """Flag windows whose median latency deviates from the approach's baseline.

    A window is `high` or `low` when it is more than `mad_threshold` median absolute deviations from
    the median of all windows. Using medians keeps the baseline robust to the stalls themselves.
    """
    window_medians = compute_window_medians(
        events.filter("latency_ms IS NOT NULL"), "approach"
    )
    materialized = materialize(
        window_medians.drop("events").withColumnRenamed(
            "median_latency_ms", "median_ms"
        )
    )
    windows = _with_median(
        materialized.rows, materialized.size, "median_ms", "usual_ms"
    )
    windows = _with_median(
        windows, materialized.size, "abs(median_ms - usual_ms)", "spread_ms"
    )
    threshold = F.col("spread_ms") * mad_threshold + _EPSILON_MS
    deviation = F.expr("median_ms - usual_ms")
    label = (
        F.when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return windows.withColumn("verdict", label)


def _with_median(
    windows: DataFrame, window_count: int, value_expr: str, output_column: str
) -> DataFrame:
    medians = exact_percentiles(
        windows, ["approach"], value_expr, {output_column: 0.5}, window_count
    )
    medians = materialize(medians.select("approach", output_column))
    split_expr = "unix_micros(window_start)"
    return lookup_join(
        windows, medians.rows, ["approach"], split_expr, table_size=medians.size
    )
