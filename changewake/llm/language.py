"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams, with document frequencies from all labelled
texts. The weights are trained by follow-the-regularised-leader (FTRL) with an elastic-net penalty
(McMahan et al., 2013). In each epoch, every shard of examples trains independently from the shared
state, and Spark averages the resulting states. Probabilities are calibrated by temperature scaling,
with a single temperature fitted on held-out examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.arrays import (
    RaggedArray,
    split_batches,
    text_slices,
    to_lists,
    to_matrix,
)
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import materialize

UNDETERMINED = "und"
# A feature id and the 12-bit row index within a slice fit together in one 32-bit sort key.
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_SPACE = ord(" ")
# Bounds the model size, which is at most one weight per feature and language.
_MAX_LANGUAGES = 256
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Texts are sampled by hash, up to roughly `examples_per_language` per language. One in every
    `calibration_every` sampled texts is held out to fit the temperature.
    """

    examples_per_language: int = 4000
    calibration_every: int = 8
    shard_examples: int = 1500
    batch_examples: int = 16
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Compute the FTRL weights from the linear and squared gradient accumulators."""
        soft_thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with `weights` for the L1-selected `features`, one column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: RaggedArray, values: np.ndarray) -> np.ndarray:
        dense_weights = np.zeros(_FEATURES, np.float32)
        logits = np.zeros((len(ngrams), len(self.languages)))
        for language_index, language_weights in enumerate(self.weights.T):
            dense_weights[self.features] = language_weights
            logits[:, language_index] = ngrams.row_sums(
                dense_weights[ngrams.values] * values
            )
        return logits

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` and its `score`, without truncating the text.

        Ties go to the first language in code point order. The result is `und` with score 0 if the
        text is null or has no letters, or if the model had no training data.
        """

        @F.arrow_udf("struct<lang string, score double>")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[row_slice]) for row_slice in text_slices(texts)]
            )

        return identify(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        ngrams, values = _tf_idf(texts, self.idf)
        probabilities = np.exp(
            _log_softmax(self.logits(ngrams, values) / self.temperature)
        )
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions[ngrams.sizes == 0] = UNDETERMINED
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from the `text` column alone.

    Rows with a null language or no letters are ignored. Duplicate rows count towards document
    frequencies but form a single example. Empty input produces a model that always predicts `und`.
    """
    spark = docs.sparkSession
    labelled_df = docs.select("text", "lang").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    counts = dict(
        labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    if not counts:
        empty = np.zeros(0, int)
        return LanguageModel([UNDETERMINED], np.ones(_FEATURES), empty, empty[:, None])

    languages = sorted(counts)
    idf = _compute_idf(labelled_df, sum(counts.values()))
    examples = materialize(
        _build_training_examples(
            labelled_df, languages, counts, spark.sparkContext.broadcast(idf), config
        )
    )
    num_shards = max(1, math.ceil(examples.size / config.shard_examples))
    features = np.zeros(0, int)
    state = np.zeros((0, 2 * len(languages)))
    for epoch in range(config.epochs):
        features, state = _train_epoch(
            examples.rows.filter("NOT calibrates"),
            num_shards,
            features,
            state,
            config,
            epoch,
        )
    weights = config.weights(*np.hsplit(state, 2)).astype(np.float32)
    is_nonzero = weights.any(axis=1)
    model = LanguageModel(languages, idf, features[is_nonzero], weights[is_nonzero])
    return replace(
        model, temperature=_fit_temperature(examples.rows.filter("calibrates"), model)
    )


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts. Texts without letters have none.

    Letters are lower-cased, and each run of other characters is collapsed to a single space.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(codepoints).astype(np.uint32)
    for codepoint in np.flatnonzero(char_map):
        char_map[codepoint] = (
            ord(chr(codepoint).lower()[0]) if chr(codepoint).isalpha() else _SPACE
        )
    codepoints = char_map[codepoints]
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    is_letter = codepoints != _SPACE
    keep_mask = np.r_[
        True, is_letter[1:] | is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    ]
    codepoints = codepoints[keep_mask]
    row_ids = row_ids[keep_mask]

    keys = []
    hashes = np.ones(len(codepoints), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[: len(codepoints) - shift] ^ codepoints[shift:]
        ) * _HASH_MULTIPLIER
        is_ngram = (
            row_ids[: len(hashes)] == row_ids[shift:] if shift else codepoints != _SPACE
        )
        keys.append(
            (row_ids[shift:] << _FEATURE_BITS | hashes >> (32 - _FEATURE_BITS))[
                is_ngram
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(unique_keys >> _FEATURE_BITS, np.arange(len(padded) + 1))
    return RaggedArray((unique_keys % _FEATURES).astype(np.int32), offsets), counts


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return sparse, L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    ngrams, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams.values]
    norms = np.sqrt(ngrams.row_sums(values * values))
    return ngrams, (values / np.repeat(norms, ngrams.sizes)).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _count_ngrams(batch["text"])[0].values, minlength=_FEATURES
            )
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "count": counts[features]})

    partial_counts = labelled_df.select("text").mapInArrow(
        count_partition, "feature bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_frequencies = np.zeros(_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _build_training_examples(
    labelled_df: DataFrame,
    languages: list[str],
    counts: dict[str, int],
    idf: Broadcast,
    config: TrainingConfig,
) -> DataFrame:
    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams, values = _tf_idf(batch["text"], idf.value)
            with_ngrams = batch.drop_columns("text").append_column(
                "grams", ngrams.to_arrow()
            )
            yield with_ngrams.append_column(
                "tf_idf", RaggedArray(values, ngrams.offsets).to_arrow()
            )

    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    class_size = F.get(F.lit([counts[language] for language in languages]), label)
    text_hash = F.xxhash64("text")
    # Skip the holdout for languages with few texts, which need all of them for training.
    is_holdout = (F.pmod(F.xxhash64(text_hash), config.calibration_every) == 0) & (
        class_size > 2 * config.calibration_every
    )
    sample_df = labelled_df.filter(
        F.pmod(text_hash, class_size) < config.examples_per_language
    ).distinct()
    return sample_df.select(
        "text",
        text_hash.alias("ticket"),
        label.alias("label"),
        is_holdout.alias("calibrates"),
    ).mapInArrow(
        vectorise,
        "ticket bigint, label int, calibrates boolean, grams array<int>, tf_idf array<float>",
    )


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    features: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train for one epoch and return the feature ids and their updated FTRL state.

    Each state row holds the linear accumulators for all languages, followed by the squared ones.
    """
    spark = examples.sparkSession
    broadcast_state = spark.sparkContext.broadcast((features, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        global_ids, global_state = broadcast_state.value
        ngrams = RaggedArray.from_arrow(shard["grams"])
        values = RaggedArray.from_arrow(shard["tf_idf"])
        feature_ids, columns = np.unique(ngrams.values, return_inverse=True)
        initial_state = np.zeros((len(feature_ids), global_state.shape[1]))
        initial_state[np.isin(feature_ids, global_ids)] = global_state[
            np.isin(global_ids, feature_ids)
        ]

        shard_state = initial_state.copy()
        labels = shard["label"].to_numpy()
        order = np.lexsort((labels, shard["turn"].to_numpy()))
        for row_ids in np.array_split(
            order, math.ceil(len(order) / config.batch_examples)
        ):
            batch = RaggedArray(columns, ngrams.offsets).take(row_ids)
            _apply_ftrl_update(
                shard_state, batch, values.take(row_ids).values, labels[row_ids], config
            )
        return pa.table({"feature": feature_ids, "state": to_lists(shard_state)})

    sharded_df = examples.withColumn("turn", F.xxhash64("ticket", F.lit(epoch)))
    sharded_df = sharded_df.withColumn("shard", F.pmod("turn", F.lit(num_shards)))
    mean_state = F.array(
        *(F.avg(F.col("state")[column]) for column in range(state.shape[1]))
    )
    averaged = (
        sharded_df.repartition(
            min(4 * num_shards, get_shuffle_task_count(spark)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(train_shard, "feature int, state array<double>")
        .groupBy("feature")
        .agg(mean_state.alias("state"))
        .toArrow()
    )
    broadcast_state.destroy()
    return (
        (averaged["feature"].to_numpy(), to_matrix(averaged["state"]))
        if averaged
        else (features, state)
    )


def _apply_ftrl_update(
    state: np.ndarray,
    ngrams: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Apply one FTRL-Proximal step in place, updating only the features in the mini-batch."""
    active_features, columns = np.unique(ngrams.values, return_inverse=True)
    batch = np.zeros((len(ngrams), len(active_features)))
    batch[ngrams.owners, columns] = values
    linear, squared = np.hsplit(state[active_features], 2)
    weights = config.weights(linear, squared)

    errors = np.exp(_log_softmax(batch @ weights))
    errors[np.arange(len(labels)), labels] -= 1
    gradient = batch.T @ errors
    new_squared = squared + gradient * gradient
    linear = (
        linear
        + gradient
        - (np.sqrt(new_squared) - np.sqrt(squared)) / config.alpha * weights
    )
    state[active_features] = np.hstack([linear, new_squared])


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on `examples`, or 1 if there are none."""
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    # Smooth the labels as in Platt scaling, to avoid overconfidence when all predictions are correct.
    smoothing = 1 / (num_examples + 2)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = RaggedArray.from_arrow(batch["tf_idf"]).values
            logits = model.logits(RaggedArray.from_arrow(batch["grams"]), values)
            num_classes = logits.shape[1]
            targets = (
                np.eye(num_classes)[batch["label"].to_numpy()] * (1 - smoothing)
                + smoothing / num_classes
            )
            losses = [
                -(targets * _log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    losses = examples.mapInArrow(sum_losses, "temperature double, loss double")
    totals = losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return totals.orderBy("loss", "temperature").first().temperature
