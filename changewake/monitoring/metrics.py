"""Dashboard queries over scraped metrics. A series is identified by metric, host and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.text import extract_metric_label
from changewake.functions.times import add_seconds, bucket_start
from changewake.model import WINDOW_SECONDS
from changewake.operators.folds import previous_non_null
from changewake.operators.skew import HotKeySplit

SERIES_KEYS = ("metric", "host", "labels")
LABELS = ("datname", "cpu", "mode", "device")
RATE_WINDOW_SECONDS = 60

# Metric names of the PostgreSQL and node exporters, and the panels that show them.
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
DATABASE_PANELS = {
    "pg_stat_database_xact_commit": "commits",
    "pg_stat_database_tup_inserted": "inserts",
    "pg_stat_database_tup_updated": "updates",
}
NETWORK_PANELS = {
    "node_network_receive_bytes_total": "receive",
    "node_network_transmit_bytes_total": "transmit",
}


def is_idle_cpu() -> Column:
    return (F.col("metric") == CPU_SECONDS) & (extract_metric_label("mode") == "idle")


def is_non_loopback_traffic() -> Column:
    """Match network counters for all devices except loopback."""
    return F.col("metric").isin(*NETWORK_PANELS) & ~extract_metric_label(
        "device"
    ).eqNullSafe("lo")


def finite(samples: DataFrame) -> DataFrame:
    return samples.filter("abs(sample_value) < double('inf')")


def with_label_columns(samples: DataFrame) -> DataFrame:
    """Add a column for each common label."""
    return samples.withColumns({name: extract_metric_label(name) for name in LABELS})


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Return deduplicated finite samples with `previous_at` and `previous_value` per series."""
    samples = finite(samples)
    return HotKeySplit.measure(samples, SERIES_KEYS, "unix_micros(scraped_at)").scan(
        samples.distinct(),
        previous_at=previous_non_null("scraped_at"),
        previous_value=previous_non_null("sample_value"),
    )


def _with_counter_increases(counters: DataFrame) -> DataFrame:
    """Add each sample's time `bucket` and `increase`. A decrease means the counter reset to 0."""
    increase_sql = """CASE WHEN sample_value >= previous_value THEN sample_value - previous_value
        WHEN sample_value < previous_value THEN sample_value ELSE 0 END"""
    return with_previous_sample(counters).withColumns(
        {
            "bucket": bucket_start("scraped_at", WINDOW_SECONDS),
            "increase": F.expr(increase_sql),
        }
    )


def _explode_trailing_windows(buckets: DataFrame) -> DataFrame:
    """Explode each bucket into one row per sliding window that contains it.

    `window_end` is `age` seconds after the bucket's start. Pre-aggregating by bucket avoids
    exploding the much larger set of raw samples.
    """
    ages_sql = f"sequence({WINDOW_SECONDS}, {RATE_WINDOW_SECONDS}, {WINDOW_SECONDS})"
    exploded = buckets.selectExpr("*", f"explode({ages_sql}) AS age")
    return exploded.withColumn("window_end", add_seconds("bucket", F.col("age")))


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute per-second database and network rates over the trailing minute, every 5 seconds."""
    counters = samples.filter(
        F.col("metric").isin(*DATABASE_PANELS) | is_non_loopback_traffic()
    )
    buckets = (
        _with_counter_increases(counters)
        .groupBy("metric", "bucket")
        .agg(F.expr("sum(increase) AS increase"))
    )
    return (
        _explode_trailing_windows(
            buckets.replace(DATABASE_PANELS | NETWORK_PANELS, subset="metric")
        )
        .groupBy(F.expr("metric AS panel"), "window_end")
        .agg(F.expr(f"sum(increase) / {RATE_WINDOW_SECONDS} AS per_second"))
    )


def cpu_busy(samples: DataFrame) -> DataFrame:
    """Compute the busy percentage across all CPUs over the trailing minute, every 5 seconds."""
    # Avoid a distinct count by counting only the first sample of each series in a window, i.e.
    # the one whose previous sample falls before the window's start.
    gap = F.unix_seconds("bucket") - F.unix_seconds(
        bucket_start("previous_at", WINDOW_SECONDS)
    )
    buckets = (
        _with_counter_increases(samples.filter(is_idle_cpu()))
        .groupBy("bucket", F.least(gap, F.lit(RATE_WINDOW_SECONDS)).alias("pause"))
        .agg(F.expr("sum(increase) AS idle_seconds"), F.expr("count(*) AS samples"))
    )
    num_cpus = f"sum(if(age + pause > {RATE_WINDOW_SECONDS}, samples, 0))"
    return (
        _explode_trailing_windows(buckets)
        .groupBy("window_end")
        .agg(
            F.expr(f"{num_cpus} AS cpus"),
            F.expr(
                f"100 - 100 * (sum(idle_seconds) / {RATE_WINDOW_SECONDS} / {num_cpus}) AS busy_pct"
            ),
        )
    )


def memory_used(samples: DataFrame) -> DataFrame:
    """Return total, available and used memory in bytes per host and scrape."""
    gauges = finite(samples).filter(
        F.col("metric").isin(MEMORY_TOTAL, MEMORY_AVAILABLE)
    )
    scrapes = gauges.groupBy("host", "labels", "scraped_at").agg(
        F.expr(
            f"max(if(metric = '{MEMORY_TOTAL}', sample_value, NULL)) AS total_bytes"
        ),
        F.expr(
            f"max(if(metric = '{MEMORY_AVAILABLE}', sample_value, NULL)) AS available_bytes"
        ),
    )
    valid_scrapes = scrapes.filter("available_bytes IS NOT NULL")
    return valid_scrapes.selectExpr("*", "total_bytes - available_bytes AS used_bytes")
