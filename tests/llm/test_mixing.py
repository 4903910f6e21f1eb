from collections import Counter

import pytest
from pyspark.sql import functions as F

from changewake.llm import queries
from changewake.llm.mixing import Curriculum, mix_documents, plan_mix
from tests.llm.corpora import (
    frame,
    find_python_operators,
    split_words,
    with_conflicting_columns,
)


def expected_capped_targets(sizes: dict) -> dict:
    """Allocate 150% of the total size across sources using repeating weights 3, 1, 2.

    Each target is capped at twice the source's size, and the excess is redistributed.
    """
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [name for name in sources if name not in capped]
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_plan_meets_capped_targets_regardless_of_partitioning(spark, strained):
    sources = ["hot"] * 6 + ["", "B", "a", "é", None]
    rows = [
        (i, "w\x0b" * (1 + i * 7 % 23), "en", sources[i % len(sources)])
        for i in range(400)
    ]
    rows += [
        (400, None, "en", "void"),
        (401, " ", "en", "a"),
        (402, "w\xa0w " * 300, "en", "hot"),
    ]
    edge_cases = [rows[3], (None, "no id", "en", "hot")]
    plan_df = plan_mix(
        with_conflicting_columns(frame(spark, rows + edge_cases)), queries.CURRICULUM
    )
    plan_rows = sorted(plan_df.collect())
    assert [(row.doc_id, row["size"], row.source) for row in plan_rows] == [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
        assert row.taken == len(row.positions) * row["size"] <= 2 * row["size"]
    targets = expected_capped_targets(sizes)
    assert [row.target for row in plan_rows] == pytest.approx(
        [targets[row.source] for row in plan_rows]
    )
    assert all(row.source_size == sizes[row.source] for row in plan_rows)
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= (150 if name == "hot" else 12)
        for name in sizes
    )
    assert not find_python_operators(plan_df)
    assert (
        sorted(plan_mix(frame(strained, rows[::-1]), queries.CURRICULUM).collect())
        == plan_rows
    )


def test_positions_follow_cumulative_schedule_weights(spark):
    def get_schedule(source, _):
        weights = F.when(source == "rising", F.lit([0.0, 2.0])).when(
            source == "flat", F.lit([1.0])
        )
        return weights.when(source == "early", F.lit([4.0, 0.0, 0.0]))

    sources = ["rising", "flat", "early", "unwanted"]
    docs = frame(spark, [(i, "one two", "en", sources[i % 4]) for i in range(800)])
    plan_rows = plan_mix(docs, Curriculum(get_schedule, volume=0.75)).collect()
    for progress in (0.1, 0.3, 0.5, 0.8):
        sample_counts = Counter(
            row.source for row in plan_rows for pos in row.positions if pos <= progress
        )
        expected = [progress**2, progress, 1 - max(1 - 2 * progress, 0) ** 2, 0]
        assert [sample_counts[name] / 200 for name in sources] == pytest.approx(
            expected, abs=0.005
        )


def test_mix_returns_complete_documents_in_training_order(spark):
    rows = [(i, "w " * (i % 5), None, f"s{i % 3}") for i in range(60)]
    docs = with_conflicting_columns(
        frame(spark, [*rows, rows[1], (60, "w " * 200_000, None, "a")])
    )
    mixed_df = mix_documents(docs, queries.CURRICULUM)
    plan_rows = plan_mix(docs, queries.CURRICULUM).collect()
    samples = sorted(
        (pos, row.doc_id, row["size"]) for row in plan_rows for pos in row.positions
    )
    assert mixed_df.columns == docs.columns and not find_python_operators(mixed_df)
    actual = [
        (row.doc_id, len(split_words(row.text)), row.position)
        for row in mixed_df.collect()
    ]
    assert actual == [(doc_id, size, "own") for _, doc_id, size in samples]


def test_empty_table(spark):
    assert mix_documents(frame(spark, []), queries.CURRICULUM).collect() == []
