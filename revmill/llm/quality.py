"""A text quality classifier: logistic regression on hashed word n-grams.

Training runs follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad click prediction: a
view from the trenches", 2013) on shards of the examples and averages their states after each epoch
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
Scoring is a single pass of sparse dot products against a fixed-size broadcast weight vector.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, lit, pmod, xxhash64

from revmill.llm.arrays import (
    to_ragged_bytes,
    to_ragged_array,
    to_list_array,
    parent_row_indices,
    unique_counts,
)
from revmill.llm.columns import with_struct_fields
from revmill.llm.tasks import SHUFFLE_CLEANUP_CONF, TaskSchema, apply_text_udf, store
from revmill.llm.words import (
    WHITESPACE,
    EncodedWords,
    hash_strings,
    is_any_of,
    ngram_starts,
    hash_sequences,
    split_runs,
)
from revmill.session import session_settings

PUNCTUATION = string.punctuation.encode()
BIAS_INDEX = 0
REPEATED_WORD_MARKER = np.uint64(1)
# Each word yields four features, so the feature arrays take about 50x the size of the text.
FEATURE_SLICE_BYTES = 1 << 20

SCORE_SCHEMA = TaskSchema(score=pa.float64())
FEATURE_SCHEMA = TaskSchema(slots=pa.list_(pa.int32()), values=pa.list_(pa.float32()))
STATE_UPDATE_SCHEMA = TaskSchema(shard=pa.int32(), change=pa.binary())


@dataclass(frozen=True)
class TrainingConfig:
    """Feature settings and training hyperparameters.

    Training uses at most ``most_examples`` labelled documents, sampled by a hash of their ids.
    Each shard runs ``shard_updates`` updates per epoch and holds roughly that many examples.
    """

    feature_bits: int = 18
    longest_ngram: int = 2
    most_examples: int = 24_000
    shard_updates: int = 4_000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.5
    l2: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed solely from the full ``text``.

        All rows are returned, including duplicates. Null text is treated as empty and scored by the
        bias alone. Other columns pass through, but an existing ``score`` column is replaced.
        """
        spark = documents.sparkSession
        training = self.training
        weights = spark.sparkContext.broadcast(self.weights)

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            indices, values, offsets = extract_hashed_features(texts, training)
            return {
                "score": _sigmoid(
                    np.add.reduceat(weights.value[indices] * values, offsets[:-1])
                )
            }

        scores = apply_text_udf(spark, predict, SCORE_SCHEMA, FEATURE_SLICE_BYTES)
        return with_struct_fields(documents, scores, SCORE_SCHEMA.types)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``label_col`` from ``text``, joining ``labels`` on ``doc_id``.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Each id yields
    one example, using its mean label and minimum text. With no examples, every score is 0.5.
    The model is independent of the input partitioning.
    """
    examples, n_examples = _build_training_examples(
        documents, labels, label_col, training
    )
    n_shards = math.ceil(n_examples / training.shard_updates)
    state = np.zeros((2, 1 << training.feature_bits))
    for epoch in range(training.epochs if n_shards else 0):
        state = state + _compute_epoch_update(
            examples, n_shards, state, epoch, training
        )
    return QualityModel(_compute_ftrl_weights(*state, training), training)


def extract_hashed_features(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return sparse feature vectors in CSR form: indices, values and row offsets.

    Words are case-sensitive, and a run of punctuation counts as a word. N-grams are built from both
    words and word shapes, which generalise to unseen words. Each value is the square root of the
    n-gram's relative frequency, giving unit L2 norm at any text length, excluding the bias term.
    """
    data, offsets = to_ragged_bytes(texts)
    char_classes = is_any_of(data, PUNCTUATION).view(np.uint8) + ~is_any_of(
        data, WHITESPACE
    )
    words = split_runs(data, offsets, char_classes)
    bits = training.feature_bits
    keys = [np.arange(len(texts)) << bits | BIAS_INDEX]
    totals = np.zeros(len(texts))
    hash_streams = _hash_words_and_shapes(words)
    for ngram_size in range(1, training.longest_ngram + 1):
        starts, counts = ngram_starts(words.bounds, ngram_size)
        row_keys = parent_row_indices(counts) << bits
        for hashes in hash_streams:
            indices = (hash_sequences(hashes, starts, ngram_size) >> (64 - bits)).view(
                np.int64
            )
            keys.append(row_keys | np.maximum(indices, BIAS_INDEX + 1))
            totals += counts
    unique_keys, counts = unique_counts(np.concatenate(keys))
    rows = unique_keys >> bits
    indices = unique_keys & ((1 << bits) - 1)
    values = np.where(
        indices == BIAS_INDEX, 1.0, np.sqrt(counts / np.maximum(totals, 1)[rows])
    )
    return indices, values, np.searchsorted(rows, np.arange(len(texts) + 1))


def _hash_words_and_shapes(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = words.distinct()
    shape_hashes = hash_strings([_shape(word) for word in vocabulary])[words.codes]
    is_repeat = np.zeros(len(shape_hashes) + 1, bool)
    is_repeat[1:-1] = words.codes[1:] == words.codes[:-1]
    is_repeat[words.bounds] = False
    shape_hashes[is_repeat[:-1]] = REPEATED_WORD_MARKER
    return hash_strings(vocabulary)[words.codes], shape_hashes


def _shape(word: bytes) -> bytes:
    """Return the word's shape token, prefixed with a space so it cannot collide with a word."""
    if word.islower():
        return b" lower"
    if word.istitle():
        return b" title"
    if word.isupper():
        return b" upper"
    if word.isdigit():
        return b" number"
    return b" " + word[:2] if word[0] in PUNCTUATION else b" other"


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> tuple[DataFrame, int]:
    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        indices, values, offsets = extract_hashed_features(texts, training)
        return {
            "slots": to_list_array(indices.astype(np.int32), offsets),
            "values": to_list_array(values.astype(np.float32), offsets),
        }

    label_value = col(label_col).cast("double")
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_value).alias("target"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.most_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = labelled.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
    features = apply_text_udf(
        documents.sparkSession, featurize, FEATURE_SCHEMA, FEATURE_SLICE_BYTES
    )
    examples, metrics = store(
        with_struct_fields(texts, features, FEATURE_SCHEMA.types).drop("text"),
        "examples",
    )
    return examples, metrics["rows"]


def _compute_epoch_update(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    epoch: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Run one epoch and return the state delta, averaged across shards.

    The state holds each feature's adjusted gradient sum and squared gradient sum.
    """
    spark = examples.sparkSession
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        all_indices, offsets = to_ragged_array(shard["slots"])
        all_values, _ = to_ragged_array(shard["values"])
        targets = shard["target"].to_numpy()
        order = np.random.default_rng(epoch).permutation(
            np.argsort(shard["doc_id"].to_numpy())
        )
        gradient_sums, squared_sums = local_state = broadcast_state.value.copy()
        for row in np.resize(order, max(training.shard_updates, len(order))):
            row_slice = slice(offsets[row], offsets[row + 1])
            indices = all_indices[row_slice]
            values = all_values[row_slice]
            old_squared_sums = squared_sums[indices]
            weights = _compute_ftrl_weights(
                gradient_sums[indices], old_squared_sums, training
            )
            gradient = (_sigmoid((weights * values).sum()) - targets[row]) * values
            squared_sums[indices] = new_squared_sums = old_squared_sums + gradient**2
            sigma = (
                np.sqrt(new_squared_sums) - np.sqrt(old_squared_sums)
            ) / training.learning_rate
            gradient_sums[indices] += gradient - sigma * weights
        delta = (local_state - broadcast_state.value).astype(np.float32)
        return STATE_UPDATE_SCHEMA.table(
            shard=[key[0].as_py()], change=[delta.tobytes()]
        )

    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        updates = sorted(
            by_shard.applyInArrow(train_shard, STATE_UPDATE_SCHEMA.spark).collect()
        )
    broadcast_state.unpersist()
    total_delta = sum(
        np.frombuffer(row.change, np.float32).astype(float) for row in updates
    )
    return total_delta.reshape(state.shape) / len(updates)


def _compute_ftrl_weights(
    gradient_sums: np.ndarray, squared_sums: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised linear loss."""
    soft_thresholded = np.sign(gradient_sums) * np.maximum(
        np.abs(gradient_sums) - training.l1, 0
    )
    curvature = (
        training.smoothing + np.sqrt(squared_sums)
    ) / training.learning_rate + training.l2
    return -soft_thresholded / curvature


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
