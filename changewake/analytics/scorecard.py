"""Check that a run is valid for comparison: completeness, metrics coverage and slot health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.model import RETENTION_CAP_BYTES


def run_scorecard(
    completeness: DataFrame,
    overhead: DataFrame,
    retention: DataFrame,
    min_captured_pct: float = 99.0,
    retention_cap_bytes: int = RETENTION_CAP_BYTES,
) -> DataFrame:
    """Evaluate three pass/fail checks for each run.

    The inputs come from `compute_completeness`, `compute_run_overhead` and
    `compute_slot_retention`. A run has `passed` if its approach captured at least
    `min_captured_pct` of the workload, host metrics were scraped during the run, and its
    replication slot stayed within the retention cap and was never lost. A check fails if its
    input data is missing.
    """
    captured_pct = F.expr("try_divide(100 * matched, expected)")
    checks = {
        "workload_captured": captured_pct >= min_captured_pct,
        "metrics_captured": F.expr(
            "cpu_busy_pct IS NOT NULL AND network_bytes IS NOT NULL"
        ),
        "slot_healthy": F.expr(
            f"max_retained_bytes <= {retention_cap_bytes:d} AND lost_polls = 0"
        ),
    }
    run_metrics = overhead.join(completeness.drop("approach"), "run_id")
    results = run_metrics.join(
        retention.select("run_id", "lost_polls"), "run_id", "left"
    ).select(
        "run_id",
        "approach",
        "stage",
        captured_pct.alias("captured_pct"),
        *[
            F.coalesce(check, F.lit(False)).alias(name)
            for name, check in checks.items()
        ],
    )
    return results.withColumn("passed", F.expr(" AND ".join(checks)))
