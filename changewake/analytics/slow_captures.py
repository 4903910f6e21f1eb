"""Predict which captures will be slow.

The model is a hierarchy of smoothed rates. It starts from the overall slow-capture rate and
refines it by approach, then by load, then by message type; the fewer examples a cell has, the more
it is shrunk towards its parent's rate. Training is a single aggregation of integer counts, so it
takes one pass at any scale and is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewake.analytics.listings import resolve_now
from changewake.analytics.throughput import throughput
from changewake.functions.text import is_query_match
from changewake.functions.times import DAY_SECONDS, add_seconds, bucket_start
from changewake.model import WINDOW_SECONDS
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import materialize
from changewake.storage.tables import load, save

SLOW_THRESHOLD_MS = 50.0

# Each level's feature columns and smoothing weight (the pseudo-count given to the parent rate).
# Captures within a stall are correlated, so the finer levels need stronger smoothing.
_LEVELS = {
    "approach_rate": (("approach",), 1),
    "load_rate": (("approach", "load_band"), 50),
    "message_rate": (("approach", "load_band", "is_match", "is_sized"), 500),
}
_PRIOR_RATE = 0.5


def with_features(
    events: DataFrame, slow_threshold_ms: float = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return events that have a latency, with the `slow` label and features known on arrival."""
    window_counts = materialize(throughput(events))
    timed_events = events.filter("latency_ms IS NOT NULL").withColumn(
        "window_start", bucket_start("observed_at", WINDOW_SECONDS)
    )
    enriched = lookup_join(
        timed_events,
        window_counts.rows,
        ["approach", "window_start"],
        "id",
        table_size=window_counts.size,
    )
    return enriched.select(
        "id",
        "observed_at",
        (F.col("latency_ms") > slow_threshold_ms).alias("slow"),
        "approach",
        F.expr("floor(2 * log2(events_in_window)) AS load_band"),
        is_query_match().alias("is_match"),
        F.expr("payload_bytes IS NOT NULL AS is_sized"),
    )


@dataclass(frozen=True)
class SlowCaptureModel:
    """Smoothed rates at every level, with one row per feature combination seen in training."""

    cells: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> SlowCaptureModel:
        feature_columns, _ = _LEVELS["message_rate"]
        counts = examples.groupBy(*feature_columns).agg(
            F.expr("count(*) AS examples"), F.expr("count_if(slow) AS slow_examples")
        )
        cells = materialize(counts).rows
        (overall_rate,) = cells.selectExpr("sum(slow_examples) / sum(examples)").first()
        cells = cells.withColumn("overall_rate", F.lit(overall_rate).cast("double"))

        parent_rate = F.col("overall_rate")
        for name, (keys, weight) in _LEVELS.items():
            # Window partitions stay small: an approach has at most a few hundred cells.
            window = Window.partitionBy(*keys)
            slow_count = F.sum("slow_examples").over(window)
            total_count = F.sum("examples").over(window)
            cells = cells.withColumn(
                name, (slow_count + weight * parent_rate) / (total_count + weight)
            )
            if name == "approach_rate":
                cells = cells.withColumn("baseline_rate", slow_count / total_count)
            parent_rate = F.col(name)
        return cls(cells)

    def save(self, path: str) -> None:
        save(self.cells, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SlowCaptureModel:
        return cls(load(spark, path))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add `slow_probability` from the most specific matching level, and `baseline`.

        The baseline is the approach's unsmoothed slow-capture rate in the training data.
        """
        cell_count, overall_rate = self.cells.selectExpr(
            "count(*)", "max(overall_rate)"
        ).first()
        fallback = F.lit(_PRIOR_RATE if overall_rate is None else overall_rate)
        scored = examples
        for name, (keys, _) in _LEVELS.items():
            rate_columns = (
                [name, "baseline_rate"] if name == "approach_rate" else [name]
            )
            level_rates = self.cells.select(*keys, *rate_columns).distinct()
            scored = lookup_join(
                scored, level_rates, keys, "id", "left", table_size=cell_count
            )
        return scored.select(
            *examples.columns,
            F.coalesce(*reversed(_LEVELS), fallback).alias("slow_probability"),
            F.coalesce("baseline_rate", fallback).alias("baseline"),
        )


def compute_brier_scores(scored: DataFrame) -> DataFrame:
    """Compute the Brier score (mean squared error) of the model and of the baseline."""
    return scored.selectExpr(
        "count(*) AS scored_rows",
        "avg(pow(slow_probability - int(slow), 2)) AS model_error",
        "avg(pow(baseline - int(slow), 2)) AS baseline_error",
    )


def train_and_score(
    events: DataFrame, output_dir: str, slow_threshold_ms: float = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Train on all but the last day, then reload the saved model and score the held-out day.

    Writes `model`, `scores` and `errors` under `output_dir`, and returns the scores.
    """
    latest_ts = resolve_now(events.filter("latency_ms IS NOT NULL"), None)
    is_holdout = F.col("observed_at") > add_seconds(latest_ts, -DAY_SECONDS)
    examples = with_features(events, slow_threshold_ms)
    SlowCaptureModel.train(examples.filter(~is_holdout)).save(f"{output_dir}/model")

    model = SlowCaptureModel.load(events.sparkSession, f"{output_dir}/model")
    scored = model.score(examples.filter(is_holdout))
    scores = save(
        scored.select("id", "slow", "slow_probability", "baseline"),
        f"{output_dir}/scores",
    )
    save(compute_brier_scores(scores), f"{output_dir}/errors")
    return scores
