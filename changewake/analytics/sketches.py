"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.analytics.latency import PERCENTILES
from changewake.changelog.log import order_changes
from changewake.functions.text import is_delete
from changewake.functions.times import HOUR_SECONDS, bucket_start, utc_date

# KLL sketch sizes. Rank error is below 0.00015 and 0.0015, respectively, with 99% confidence.
_HIGH_PRECISION_SKETCH_SIZE = 20_000
_STORED_SKETCH_SIZE = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14
_MERGE_SALT_BUCKETS = 512


def _merge_salt() -> Column:
    """Return a salt column for merging a group's per-task sketches in two stages."""
    return F.expr(f"spark_partition_id() % {_MERGE_SALT_BUCKETS}")


def _build_summaries(
    events: DataFrame, keys: Sequence[str], sketch_size: int
) -> DataFrame:
    timed_events = events.filter("latency_ms IS NOT NULL").select(*keys, "latency_ms")
    partial_summaries = timed_events.groupBy(*keys, _merge_salt()).agg(
        F.expr("count(*) AS timed_events"),
        F.expr("sum(latency_ms) AS total_ms"),
        F.expr("min(latency_ms) AS min_ms"),
        F.expr("max(latency_ms) AS max_ms"),
        F.kll_sketch_agg_double("latency_ms", sketch_size).alias("sketch"),
    )
    return _merge_summaries(partial_summaries, keys, sketch_size)


def _merge_summaries(
    summaries: DataFrame, keys: Sequence[str], sketch_size: int
) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.expr("sum(timed_events) AS timed_events"),
        F.expr("sum(total_ms) AS total_ms"),
        F.expr("min(min_ms) AS min_ms"),
        F.expr("max(max_ms) AS max_ms"),
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )


def _estimate_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    return [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]


def approx_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles and the exact count, min and max per approach."""
    estimates = _estimate_quantiles(PERCENTILES | {"p999_ms": 0.999})
    summaries = _build_summaries(events, ["approach"], _HIGH_PRECISION_SKETCH_SIZE)
    return summaries.select("approach", "timed_events", "min_ms", "max_ms", *estimates)


def build_hourly_summaries(events: DataFrame) -> DataFrame:
    """Build one bounded-size row per approach and hour with latency aggregates and a KLL sketch."""
    hourly_events = events.withColumn(
        "hour_start", bucket_start("observed_at", HOUR_SECONDS)
    )
    return _build_summaries(
        hourly_events, ["approach", "hour_start"], _STORED_SKETCH_SIZE
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up `build_hourly_summaries` output into daily and overall latency stats per approach."""
    keys = ["approach", "period"]
    periods = F.array(utc_date("hour_start").cast("string"), F.lit("all"))
    merged = _merge_summaries(
        summaries.withColumn("period", F.explode(periods)), keys, _STORED_SKETCH_SIZE
    )
    mean = F.expr("total_ms / timed_events AS avg_ms")
    return merged.select(*keys, "timed_events", mean, *_estimate_quantiles(PERCENTILES))


def approx_distinct_orders(events: DataFrame) -> DataFrame:
    """Estimate distinct orders per approach and hour; a null `hour_start` marks the overall row."""
    hourly_sketches = (
        events.filter(~is_delete() & (F.col("source_event_id") != "unknown"))
        .groupBy(
            "approach",
            bucket_start("observed_at", HOUR_SECONDS).alias("hour"),
            _merge_salt(),
        )
        .agg(
            F.expr("count(*) AS events"),
            # Hash the id first because the HLL sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("source_event_id"), _HLL_BITS).alias("sketch"),
        )
    )
    return (
        hourly_sketches.selectExpr("*", "explode(array(hour, NULL)) AS hour_start")
        .groupBy("approach", "hour_start")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_orders"),
        )
    )


def find_hot_keys(change_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find orders and customers that account for at least `min_share` of all order changes.

    The frequent-items sketch has an error below `0.2 * min_share` and the reporting threshold is
    `0.75 * min_share`, so there are no false negatives and no key below `0.5 * min_share` is
    reported.
    """
    changes = order_changes(change_log).select("seq", "id", "customer_id").distinct()
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(16 / min_share)
    frequent_items = changes.selectExpr(
        "count(*) AS total_changes",
        f"approx_top_k(string(id), {top_k}, {max_items_tracked}) AS orders",
        f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS customers",
    )
    return (
        frequent_items.selectExpr(
            "total_changes",
            "stack(2, 'order', orders, 'customer', customers) AS (key_kind, top)",
        )
        .selectExpr(
            "key_kind", "inline(top) AS (key_value, estimated_changes)", "total_changes"
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_changes >= {0.75 * min_share}D * total_changes"
        )
    )
