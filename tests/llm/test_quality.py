import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changewake.llm import queries
from changewake.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_regression,
    compute_text_statistics,
)
from tests.llm.corpora import frame, make_prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_synthetic_text(doc_id: int) -> str:
    """Generate synthetic text, deliberately corrupting every fourth document."""
    text = make_prose(20 + 7 * doc_id % 200, doc_id)
    return text if doc_id % 4 else text.replace(" ", "### ")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 8192, 2.0, 0)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    assert fit_isotonic_regression([0.0, 0.8, 0.2, 1.0], [1, 1, 3, 1]) == pytest.approx(
        [0, 0.35, 0.35, 1]
    )


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(0)
    rates = rng.random(30) * np.linspace(0.2, 1, 30)
    counts = rng.integers(1, 9, 30)

    def weighted_mean(first: int, last: int) -> float:
        return np.average(rates[first : last + 1], weights=counts[first : last + 1])

    expected = [
        max(
            min(weighted_mean(first, last) for last in range(i, 30))
            for first in range(i + 1)
        )
        for i in range(30)
    ]
    assert fit_isotonic_regression(rates, counts) == pytest.approx(expected)


def test_distributed_fit_solves_normal_equations_and_scores_edge_cases(spark):
    texts = {doc_id: make_synthetic_text(doc_id) for doc_id in range(120)}
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts]
    edge_case_labels = [(1, 1), (None, 0), (200, None), (201, 7), (999, 0)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, texts[1]),
        (None, texts[1]),
        (202, make_prose(200_000, 1)),
    ]
    docs = with_conflicting_columns(frame(spark, [*texts.items(), *edge_cases]))
    model = fit_quality_model(
        docs, frame(spark, labels + edge_case_labels, LABELS_SCHEMA), ridge=0.1
    )

    features = model.features(compute_text_statistics(pa.array(texts.values())))
    targets = np.array([label for _, label in labels]) - 0.75
    gradient = features.T @ (features @ model.weights - targets) + 0.1 * model.weights
    assert np.abs(gradient).max() < 1e-8

    scores = dict(docs.select("doc_id", model.probability("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[200] == scores[201]
    )
    filtered_df = drop_low_quality(docs, model, 0.3)
    retained_ids = [row.doc_id for row in filtered_df.collect() if row.text]
    assert filtered_df.columns == docs.columns
    assert retained_ids == [
        *(doc_id for doc_id in texts if doc_id % 4),
        None,
        None,
        202,
    ]


def test_broadcast_and_shuffle_joins_produce_same_model(spark, strained):
    texts = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(90)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)]
    broadcast_model, shuffle_model = (
        fit_quality_model(frame(session, texts), frame(session, labels, LABELS_SCHEMA))
        for session in (spark, strained)
    )
    assert broadcast_model.weights == pytest.approx(shuffle_model.weights)
    assert broadcast_model.curve_probabilities == pytest.approx(
        shuffle_model.curve_probabilities
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = frame(spark, [(1, "one"), (2, None)])
    model = fit_quality_model(docs, frame(spark, labels, LABELS_SCHEMA))
    assert docs.select(model.probability("text")).collect() == [(score,), (score,)]


def test_empty_table(spark):
    docs = frame(spark, [])
    model = fit_quality_model(docs, frame(spark, [(1, 1)], LABELS_SCHEMA))
    assert drop_low_quality(docs, model, 0.3).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(predictions[doc_id].held_out for doc_id in held_out)
    assert (
        np.mean(
            [
                predictions[doc_id].predicted == label
                for doc_id, label in held_out.items()
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rescored = queries.quality_scores(spark, str(tmp_path)).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [predictions[row.doc_id].score for row in rescored]
    )
