"""Quality classifier: ridge regression on random Fourier features with isotonic calibration.

Training uses every labelled document. Each task computes the normal equations for its partition,
Spark aggregates them, and the driver solves a single fixed-size system. Calibration uses
leave-one-out scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.arrays import (
    build_shingle_sets,
    encode_utf8,
    text_slices,
    to_lists,
    to_matrix,
    hash_words,
)
from changewake.llm.frames import use_small_arrow_batches
from changewake.operators.skew import fits_broadcast
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import materialize

# Byte classes whose relative frequencies in a text are used as statistics.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": "\n",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_bytes",
    "stutter",
    "repeated_trigrams",
)
_MAX_Z_SCORE = 4.0
_MIN_STDDEV = 0.02
_CALIBRATION_STEPS = 200


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, computed over the full text."""
    return np.vstack(
        [_compute_slice_statistics(texts[rows]) for rows in text_slices(texts)]
    )


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    text_bytes = encode_utf8(texts)
    words = hash_words(texts)
    histograms = np.array([np.bincount(row[:-1], minlength=256) for row in text_bytes])
    # Smooth the denominator so a single character cannot inflate the ratio of a very short text.
    class_ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / (text_bytes.sizes + 20)
        for chars in _BYTE_CLASSES.values()
    ]
    frequencies = histograms / text_bytes.sizes[:, None]
    entropy = -(frequencies * np.log2(np.where(histograms, frequencies, 1))).sum(axis=1)

    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.sizes > 0]] = False
    trigram_counts = np.maximum(words.sizes - 2, words.sizes > 0)
    return np.column_stack(
        [
            *class_ratios,
            entropy,
            np.log1p(words.sizes),
            np.log((text_bytes.sizes + 20) / (words.sizes + 3)),
            words.row_sums(repeats_previous) / (words.sizes + 1),
            (trigram_counts - build_shingle_sets(words, 3).sizes)
            / (trigram_counts + 1),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means, stddevs, num_features: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(means), num_features // 2)
        )
        return cls(np.array(means), np.maximum(stddevs, _MIN_STDDEV), frequencies)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probability(self, text_col: Column | str) -> Column:
        """Return the probability that a text is high quality.

        The full text is scored regardless of length. Null is treated as an empty string.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = (self.features(compute_text_statistics(texts)) * self.weights).sum(
                axis=1
            )
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_probabilities)
            )

        return predict_quality(text_col)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts `labels` (`doc_id`, `quality` 0 or 1) from the `text` of `docs`.

    Null or out-of-range labels and rows with a null id are skipped. Multiple labels for one id are
    averaged, and documents are not deduplicated. Other columns are ignored. If only one class is
    present, the model always predicts that class's value; with no labelled documents, it
    predicts 0.5.
    """

    def aggregate_statistics(agg_func) -> Column:
        indices = range(len(STATISTICS))
        return F.array(
            *(F.zeroifnull(agg_func(F.col("statistics")[i])) for i in indices)
        )

    use_small_arrow_batches(docs.sparkSession)
    examples = materialize(
        _build_training_examples(docs, labels),
        prior=F.avg("label"),
        means=aggregate_statistics(F.avg),
        deviations=aggregate_statistics(F.stddev_pop),
    )
    prior, means, stddevs = (
        examples.metrics[key] for key in ("prior", "means", "deviations")
    )
    feature_map = FourierFeatures.draw(means, stddevs, num_features, bandwidth, seed)
    if not examples.size:
        return QualityModel(feature_map, np.zeros(1), np.zeros(1), np.array([0.5]))

    train_df = examples.rows.coalesce(get_shuffle_task_count(docs.sparkSession))
    gram, moments = _build_normal_equations(train_df, feature_map, prior)
    # Avoid `inv`: its multithreaded LU can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + ridge)) @ eigenvectors.T
    weights = inverse @ moments
    scores, rates, counts = _bin_leave_one_out_scores(
        train_df, feature_map, prior, weights, inverse
    ).T
    return QualityModel(
        feature_map, weights, scores, fit_isotonic_regression(rates, counts)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`, preserving duplicates and all columns."""
    return docs.filter(model.probability("text") >= threshold)


def fit_isotonic_regression(rates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to `rates`, weighted by `counts`, by pooling adjacent violators."""
    blocks = []
    for rate, count in zip(rates, counts):
        width = 1
        while blocks and blocks[-1][0] > rate:
            prev_rate, prev_count, prev_width = blocks.pop()
            rate += prev_count / (prev_count + count) * (prev_rate - rate)
            count += prev_count
            width += prev_width
        blocks.append((rate, count, width))
    block_rates, _, widths = zip(*blocks)
    return np.repeat(block_rates, widths).clip(0, 1)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `statistics` and `label` of each labelled document without shuffling any text.

    If the labels can be broadcast, join first and compute statistics only for labelled documents.
    Otherwise, compute statistics for all documents and join those to the labels.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_lists(compute_text_statistics(texts))

    valid_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    statistics = compute_statistics("text").alias("statistics")
    if fits_broadcast(valid_labels.rows, valid_labels.size):
        return texts.join(F.broadcast(valid_labels.rows), "doc_id").select(
            statistics, "label"
        )
    return (
        texts.select("doc_id", statistics)
        .join(valid_labels.rows, "doc_id")
        .drop("doc_id")
    )


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            features = feature_map(to_matrix(batch["statistics"]))
            sums = sums + features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - prior]
            )
        if np.ndim(sums):
            yield pa.record_batch(
                {"equation": np.arange(len(sums)), "terms": to_lists(sums)}
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        terms = to_matrix(group["terms"]).sum(axis=0, keepdims=True)
        return pa.table({"equation": group["equation"][:1], "terms": to_lists(terms)})

    schema = "equation bigint, terms array<double>"
    partial_sums = train_df.mapInArrow(sum_partition, schema)
    totals = partial_sums.groupBy("equation").applyInArrow(merge_partial_sums, schema)
    augmented_matrix = np.array([terms for _, terms in sorted(totals.collect())])
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _bin_leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Return the mean score, mean label and count per fixed-width bin of leave-one-out scores."""

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(to_matrix(statistics))
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * (labels.to_numpy() - prior)) / (
            1 - leverage
        )
        return pa.array(scores.clip(-2, 2))

    bins = (
        train_df.select(
            score_leave_one_out("statistics", "label").alias("score"), "label"
        )
        .groupBy(F.floor(F.col("score") * _CALIBRATION_STEPS))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    return np.array(sorted(bins.collect()))[:, 1:]
