"""Tests that sketches, samples and models stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from changewake.analytics import sketches
from changewake.analytics.slow_captures import train_and_score
from changewake.changelog.state import sample_orders
from changewake.sources.tables import read_table
from changewake.storage.tables import load
from tests.builders import at, change, order, read_rows, table
from tests.compare import as_rows, assert_same_rows


@pytest.fixture(scope="module")
def many_events() -> list[dict]:
    """Generate enough events to force compression in every sketch, plus a few edge cases."""
    rng = random.Random(11)
    rows = [
        {
            "approach": rng.choice(["drasi", "drasi", "wal2json"]),
            "source_event_id": str(
                rng.choice([7, rng.randrange(10**6), rng.randrange(10**6)])
            ),
            "observed_at": at(rng.choice([0, 3_600, 86_400]) + rng.random()),
            "latency_ms": rng.choice([None, -1.0, *[rng.lognormvariate(3, 1)] * 8]),
            "operation": rng.choice(["c", "u", None, "d"]),
        }
        for _ in range(120_000)
    ]
    edge_case = {
        "approach": "",
        "source_event_id": "",
        "latency_ms": 3.0,
        "operation": None,
    }
    return [
        *rows,
        rows[0] | edge_case,
        rows[0] | edge_case | {"source_event_id": "unknown"},
    ]


def assert_within_rank_error(estimates, quantiles, values, rank_error):
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - rank_error) * count))
        max_rank = min(count, math.ceil((quantile + rank_error) * count) + 1)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def latencies_by_period(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        for period in ("all", str(row["observed_at"].date())):
            if row["latency_ms"] is not None:
                groups[row["approach"], period].append(row["latency_ms"])
    return groups


def test_approximate_percentiles(spark, many_events):
    groups = latencies_by_period(many_events)
    result = as_rows(
        sketches.approx_percentiles(table(spark, "benchmark_events", many_events))
    )
    assert len(result) == 3
    for approach, count, min_latency, max_latency, *estimates in result:
        values = groups[approach, "all"]
        assert (count, min_latency, max_latency) == (
            len(values),
            min(values),
            max(values),
        )
        assert_within_rank_error(estimates, [0.5, 0.95, 0.99, 0.999], values, 0.0005)


def test_percentiles_from_hourly_summaries(strained, many_events):
    groups = latencies_by_period(many_events)
    summaries = sketches.build_hourly_summaries(
        table(strained, "benchmark_events", many_events)
    )
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 64 * 1024
    result = as_rows(sketches.roll_up_summaries(summaries))
    assert sorted(row[:2] for row in result) == sorted(groups)
    for approach, period, count, mean, *estimates in result:
        values = groups[approach, period]
        assert (count, mean) == (len(values), pytest.approx(fmean(values)))
        assert_within_rank_error(estimates, [0.5, 0.95, 0.99], values, 0.01)


def test_approximate_distinct_order_counts(strained, many_events):
    groups = defaultdict(list)
    for row in many_events:
        for hour in (None, row["observed_at"].replace(second=0, microsecond=0)):
            if row["operation"] != "d" and row["source_event_id"] != "unknown":
                groups[row["approach"], hour].append(row["source_event_id"])
    events = table(strained, "benchmark_events", many_events)
    result = as_rows(sketches.approx_distinct_orders(events))
    assert len(result) == len(groups)
    for approach, hour, event_count, estimate in result:
        ids = groups[approach, hour]
        assert event_count == len(ids) and estimate == pytest.approx(
            len(set(ids)), rel=0.05
        )


def test_hot_keys_ignore_duplicates_and_null_customers(spark):
    ids = [1] * 10_000 + [2] * 300 + [3] * 149
    ids += range(100, 100 + 30_000 - len(ids))
    customers = {1: None, 2: "busy", 3: "quiet"}
    row_changes = [
        change(seq, row_id, image=order(customer_id=customers.get(row_id, str(row_id))))
        for seq, row_id in enumerate(ids)
    ]
    result = as_rows(
        sketches.find_hot_keys(
            table(spark, "row_changes", row_changes + row_changes[-1:] * 5_000)
        )
    )
    exact_counts = {
        ("order", "1"): 10_000,
        ("order", "2"): 300,
        ("customer", "busy"): 300,
    }
    assert {row[:2]: row[2] for row in result} == pytest.approx(exact_counts, abs=150)
    assert {row[3] for row in result} == {30_000}


def test_sample_is_uniform_and_independent_of_partitioning(spark, medium_dir):
    orders = read_table(spark, medium_dir, "order_snapshot")
    sample = as_rows(sample_orders(orders))
    median_id = median(row["id"] for row in read_rows(medium_dir, "order_snapshot"))
    assert len(set(sample)) == 100 and set(sample) <= set(as_rows(orders))
    assert 25 <= sum(row[0] <= median_id for row in sample) <= 75
    assert_same_rows(sample_orders(orders.repartition(7, "status")), sample)
    assert set(as_rows(sample_orders(orders, seed=1))) != set(sample)
    assert sample_orders(orders, size=10**6).count() == orders.count()


def test_classifier_beats_baseline_on_holdout_day(spark, medium_dir, tmp_path):
    all_rows = read_rows(medium_dir, "benchmark_events")
    rows = [row for row in all_rows if row["latency_ms"] is not None]
    latest_ts = max(row["observed_at"] for row in rows)
    holdout = {
        row["id"]: row for row in rows if (latest_ts - row["observed_at"]).days < 1
    }
    training = [row for row in rows if row["id"] not in holdout]
    counts = Counter(row["approach"] for row in training)
    slow_counts = Counter(row["approach"] for row in training if row["latency_ms"] > 50)

    def predict_baseline(approach: str) -> float:
        return (
            slow_counts[approach] / counts[approach]
            if counts[approach]
            else slow_counts.total() / counts.total()
        )

    events = read_table(spark, medium_dir, "benchmark_events")
    scores = as_rows(train_and_score(events, str(tmp_path)))
    labels = [(event_id, row["latency_ms"] > 50) for event_id, row in holdout.items()]
    assert_same_rows([row[:2] for row in scores], labels)
    model_error = fmean(
        (probability - is_slow) ** 2 for _, is_slow, probability, _ in scores
    )
    baseline_error = fmean(
        (predict_baseline(row["approach"]) - (row["latency_ms"] > 50)) ** 2
        for row in holdout.values()
    )
    assert model_error < baseline_error
    reported_errors = load(spark, f"{tmp_path}/errors")
    assert_same_rows(reported_errors, [(len(scores), model_error, baseline_error)])


def test_holdout_latencies_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    rows = read_rows(odd_dir, "benchmark_events")
    latest_ts = max(row["observed_at"] for row in rows)
    rows.append(
        {
            "id": 10**17,
            "approach": "unseen",
            "observed_at": latest_ts,
            "latency_ms": 1.0,
        }
    )

    def predict_probabilities(run_name: str, events: list[dict]) -> dict:
        scores = train_and_score(
            table(spark, "benchmark_events", events), f"{tmp_path}/{run_name}"
        )
        return dict(as_rows(scores.select("id", "slow_probability")))

    original_scores = predict_probabilities("first", rows)
    assert 10**17 in original_scores and all(
        0 <= probability <= 1 for probability in original_scores.values()
    )
    perturbed_rows = [
        row | {"latency_ms": 999.0} if row["id"] in original_scores else row
        for row in reversed(rows)
    ]
    assert predict_probabilities("second", perturbed_rows) == original_scores
