"""Tests for the quality classifier on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from revmill.llm.quality import (
    TrainingConfig,
    extract_hashed_features,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_edge_case_rows
from tests.support import collect_by_key, create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"
SHARDED_TRAINING_CONFIG = TrainingConfig(feature_bits=14, shard_updates=150)


def text(doc_id: int) -> str:
    """Generate synthetic text, corrupting every third document in one of three ways."""
    rng = random.Random(doc_id)
    words = ["".join(rng.choices("aeinrst", k=3)) for _ in range(rng.randrange(20, 90))]
    if doc_id % 3:
        return " ".join(
            " ".join(words[n : n + 7]).capitalize() + "." for n in range(0, 90, 7)
        )
    return rng.choice(
        ["$$$ ".join(words), " ".join(words).upper(), f"{words[0]} " * len(words)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, text(doc_id)) for doc_id in range(600)])


@pytest.fixture(scope="module")
def labels():
    return [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_quality_model(
        corpus, create_df(spark, labels, LABEL_SCHEMA), training=SHARDED_TRAINING_CONFIG
    )


def test_classifies_held_out_documents(model, corpus):
    scores = collect_by_key(
        model.score(corpus.filter("doc_id >= 400")), "doc_id", "score"
    )
    assert (
        np.mean(
            [(score >= 0.7) == (doc_id % 3 > 0) for doc_id, score in scores.items()]
        )
        > 0.98
    )


def test_l1_penalty_produces_sparse_weights(model):
    assert 0 < np.count_nonzero(model.weights) < len(model.weights) / 20


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model, corpus, labels
):
    dirty_labels = [*labels, *labels[:50], (None, 1), (401, None), (402, 7), (9_999, 0)]
    duplicated_df = (
        corpus.union(corpus).repartition(5).withColumn("target", lit("clash"))
    )
    retrained = train_quality_model(
        duplicated_df,
        create_df(spark, dirty_labels, LABEL_SCHEMA),
        training=SHARDED_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_score_is_sigmoid_of_dot_product_with_full_text_features(spark, model):
    rows = with_edge_case_rows(
        [text(1), text(1) * 3_000, text(1) * 3_000 + text(0) * 3_000]
    )
    scored_df = model.score(documents(spark, rows).withColumn("score", lit("old")))
    for content, score in (actual := collect_sorted_rows(scored_df, "text", "score")):
        indices, values, _ = extract_hashed_features(
            pa.array([content or ""]), SHARDED_TRAINING_CONFIG
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.weights[indices] @ values))
        )
    assert len(actual) == len(rows)
    assert dict(actual)[rows[2][1]] < dict(actual)[rows[1][1]]


def test_empty_training_set_scores_every_document_one_half(spark):
    edge_case_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    untrained = train_quality_model(
        edge_case_df,
        create_df(spark, [], LABEL_SCHEMA),
        training=SHARDED_TRAINING_CONFIG,
    )
    assert {
        score
        for (score,) in collect_sorted_rows(untrained.score(edge_case_df), "score")
    } == {0.5}
    assert untrained.score(edge_case_df.limit(0)).isEmpty()
