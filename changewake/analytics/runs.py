"""Link observations to benchmark runs and compute per-run metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.times import MICROS_PER_SECOND, add_seconds, seconds_between
from changewake.model import WINDOW_SECONDS
from changewake.operators.intervals import range_join
from changewake.operators.percentiles import Total, exact_percentiles
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import materialize

_BUCKETS_PER_BLOCK = 4096


def run_report(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Report event count, latency, throughput and percentage of target reached per `run_id`."""
    stats = exact_percentiles(
        events.filter("run_id IS NOT NULL"),
        ["run_id"],
        "latency_ms",
        {"median_ms": 0.5, "p95_ms": 0.95},
        first_observed_at=Total("min", F.col("observed_at")),
        last_observed_at=Total("max", F.col("observed_at")),
    )
    return (
        runs.join(stats, "run_id", "left")
        .withColumn("events", F.expr("coalesce(row_count, 0)"))
        .withColumn("seconds", seconds_between("started_at", "ended_at"))
        .selectExpr(
            *(
                "run_id",
                "approach",
                "stage",
                "started_at",
                "ended_at",
                "target_events",
                "events",
            ),
            *("first_observed_at", "last_observed_at", "median_ms", "p95_ms"),
            "if(seconds > 0, events / seconds, NULL) AS events_per_second",
            "if(target_events > 0, 100 * events / target_events, NULL) AS target_pct",
        )
    )


def compute_aligned_throughput(
    runs: DataFrame, events: DataFrame, bucket_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each finished run's throughput in buckets aligned to its start time.

    Empty buckets are included with a count of zero.
    """
    finished_runs = runs.filter("ended_at > started_at").select(
        "run_id", "approach", "started_at", "ended_at"
    )

    def build_bucket_expr(micros_expr: str) -> str:
        return f"({micros_expr} - unix_micros(started_at)) div {bucket_seconds * MICROS_PER_SECOND}"

    event_times = events.select("approach", "observed_at")
    counts = (
        range_join(event_times, "observed_at", finished_runs, ["approach"])
        .groupBy(
            "run_id",
            F.expr(f"{build_bucket_expr('unix_micros(observed_at)')} AS bucket_no"),
        )
        .count()
    )
    # Generate buckets in blocks to keep the arrays small, even for runs that last for months.
    buckets = (
        finished_runs.selectExpr(
            "*", f"{build_bucket_expr('unix_micros(ended_at) - 1')} AS last_no"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, last_no, {_BUCKETS_PER_BLOCK}L)) AS block"
        )
        .selectExpr(
            "run_id",
            "started_at",
            f"explode(sequence(block, least(block + {_BUCKETS_PER_BLOCK - 1}, last_no))) bucket_no",
        )
    )
    event_count = F.expr("coalesce(count, 0)")
    # With one row per bucket, window partition size depends on run duration, not event volume.
    cumulative_window = Window.partitionBy("run_id").orderBy("bucket_no")
    return buckets.join(counts, ["run_id", "bucket_no"], "left").select(
        "run_id",
        "bucket_no",
        add_seconds("started_at", F.col("bucket_no") * bucket_seconds).alias(
            "bucket_start"
        ),
        event_count.alias("events"),
        F.sum(event_count).over(cumulative_window).alias("cumulative_events"),
    )


def _build_active_run_intervals(runs: DataFrame) -> DataFrame:
    """Build non-overlapping intervals per approach, each with its latest-started active run."""
    run_intervals = runs.select("run_id", "approach", "started_at", "ended_at")
    boundaries = (
        run_intervals.selectExpr(
            "approach", "explode(array_compact(array(started_at, ended_at))) AS edge"
        )
        .distinct()
        .withColumn(
            "next_edge", F.expr("lead(edge) OVER (PARTITION BY approach ORDER BY edge)")
        )
    )
    return (
        range_join(boundaries, "edge", run_intervals, ["approach"])
        .groupBy("approach", "edge", "next_edge")
        .agg(
            F.expr(
                "min_by(run_id, struct(-unix_micros(started_at), run_id)) AS ruling_run"
            )
        )
        .selectExpr(
            "approach", "edge AS started_at", "next_edge AS ended_at", "ruling_run"
        )
    )


def with_active_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `ruling_run`, the approach's most recently started run that was active at `observed_at`.

    Overlapping runs are resolved before the join, so each observation matches at most one interval
    and the result needs no deduplication.
    """
    active_intervals = materialize(_build_active_run_intervals(runs)).rows
    joined = range_join(events, "observed_at", active_intervals, ["approach"], "left")
    return joined.select(*events.columns, "ruling_run")


def assign_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Fill missing run ids by approach and time, and add their `origin` and the run's `stage`."""
    assigned = with_active_run(events, runs).withColumns(
        {
            "run_id": F.coalesce("run_id", "ruling_run"),
            "origin": F.expr("""CASE WHEN run_id IS NOT NULL THEN 'stored'
                WHEN ruling_run IS NOT NULL THEN 'assigned' ELSE 'none' END"""),
        }
    )
    with_stage = lookup_join(
        assigned, runs.select("run_id", "stage"), ["run_id"], "id", "left"
    )
    return with_stage.select(*events.columns, "origin", "stage")


def delete_runs(
    events: DataFrame, runs: DataFrame, doomed: Column
) -> tuple[DataFrame, DataFrame]:
    """Delete runs matching the `doomed` predicate; return the remaining runs and all observations.

    Orphaned observations have their `run_id` set to null and are flagged as `cleared`.
    """
    remaining_runs = runs.filter(~F.coalesce(doomed, F.lit(False)))
    remaining_run_ids = remaining_runs.selectExpr("run_id", "true AS kept")
    joined = lookup_join(events, remaining_run_ids, ["run_id"], "id", "left")
    updated_events = joined.withColumns(
        {
            "run_id": F.expr("if(kept, run_id, NULL)"),
            "cleared": F.expr("run_id IS NOT NULL AND kept IS NULL"),
        }
    )
    return remaining_runs, updated_events.select(*events.columns, "cleared")


def find_invalid_run_references(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Find observations whose run is unknown, uses another approach or was inactive at the time."""
    run_lookup = runs.selectExpr(
        "run_id", "approach AS run_approach", "started_at", "ended_at"
    )
    problem_expr = """CASE WHEN run_approach IS NULL THEN 'unknown_run'
        WHEN run_approach != approach THEN 'other_approach'
        WHEN observed_at < started_at OR observed_at >= ended_at THEN 'outside_run' END"""
    return (
        lookup_join(
            events.filter("run_id IS NOT NULL"), run_lookup, ["run_id"], "id", "left"
        )
        .selectExpr(
            "id", "run_id", "approach", "observed_at", f"{problem_expr} AS problem"
        )
        .filter("problem IS NOT NULL")
    )
