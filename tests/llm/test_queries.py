"""Tests for corpus reports on generated tables against SQL, brute force and held-out labels."""

from __future__ import annotations

from functools import cache

import duckdb
import numpy as np
import pytest

from revmill.llm import definitions, queries
from tests.support import (
    SPARK_TYPES,
    collect_by_key,
    get_data_folder,
    sort_rows,
    collect_sorted_rows,
)


@cache
def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["passages", "copies", "contamination"],
)
def test_report_matches_reference_sql(spark, report, statement):
    source = get_data_folder("sf0.001")
    actual = report(spark, source)
    expected = connect_duckdb(source).sql(statement)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert collect_sorted_rows(actual) == sort_rows(expected.fetchall())


def test_nearest_neighbour_recall_is_at_least_90_percent(spark):
    source = get_data_folder("sf0.1")
    exact_knn_sql = """
        SELECT q.vec_id, v.vec_id FROM embeddings AS q JOIN embeddings AS v ON q.vec_id <> v.vec_id
        WHERE q.vec_id % 20 = 0
        QUALIFY row_number() OVER (
            PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, v.embedding) DESC) <= 20"""
    expected = set(connect_duckdb(source).sql(exact_knn_sql).fetchall())
    actual = set(
        collect_sorted_rows(
            queries.nearest_vectors(spark, source), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_predicts_held_out_quality_labels(spark):
    source = get_data_folder("sf0.01")
    held_out_df = queries.quality_scores(spark, source).filter("held_out")
    predictions = collect_by_key(held_out_df, "doc_id", "predicted")
    labels = connect_duckdb(source).sql("SELECT doc_id, quality FROM labels").fetchall()
    for quality in (0, 1):
        class_predictions = [
            predictions[doc_id]
            for doc_id, label in labels
            if doc_id in predictions and label == quality
        ]
        assert np.mean(np.equal(class_predictions, quality)) >= 0.94
