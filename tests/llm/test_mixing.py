"""Tests for Poisson resampling against a directly computed reference distribution."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from revmill.llm.columns import ROW_STRUCT_COL
from revmill.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_temperature_weights,
)
from tests.llm.support import documents
from tests.support import collect_by_key, create_df, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = [
    ("hot", 1.0),
    ("small", 1.5),
    ("small", 0.5),
    ("tiny", 1.0),
    (None, 1.0),
    ("off", 0.0),
]
RATES = {"hot": 0.25, "small": 4.0, "tiny": 1000.0, None: 1000 / 499}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = (
        ["hot"] * 4_000
        + ["small"] * 500
        + ["tiny"]
        + [None] * 499
        + ["off", "unlisted"]
    )
    return documents(
        spark, [(n, "four", source) for n, source in enumerate(sources)], SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark):
    invalid_weights = [("absent", 9.0), ("hot", None), ("hot", float("nan"))]
    return create_df(spark, WEIGHTS + invalid_weights, "source string, weight double")


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_sampling_rates_reflect_source_weights(corpus, weights):
    assert collect_by_key(
        compute_sampling_rates(corpus, weights), "source", "rate"
    ) == pytest.approx(RATES)


def test_copy_counts_match_inverse_poisson_cdf(corpus, weights):
    hashed_rows = corpus.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id, source, row_hash in hashed_rows
        if source in RATES
        for copy_index in range(
            poisson_quantile(RATES[source], row_hash % 2**64 / 2**64)
        )
    ]
    assert collect_sorted_rows(
        mix_sources(corpus, weights, seed=3), "doc_id", "copy"
    ) == sorted(expected)


def test_mix_matches_weights_and_is_shuffled(corpus, weights):
    mixed_rows = mix_sources(corpus, weights, epochs=2).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"hot": 2_000, "small": 4_000, "tiny": 2_000, None: 2_000}, 0.08
    )
    assert sum(a.source == b.source for a, b in pairwise(mixed_rows)) < 0.32 * len(
        mixed_rows
    )


def test_mix_is_independent_of_partitioning_and_broadcast_joins(
    corpus, weights, request
):
    expected = collect_sorted_rows(mix_sources(corpus, weights))
    request.getfixturevalue("splitting")
    assert collect_sorted_rows(mix_sources(corpus.repartition(7), weights)) == expected


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [
        (None, None, "a"),
        (1, "", "a"),
        (2, "x" * 10**5, "a"),
        (2, "x" * 10**5, "a"),
    ]
    edge_case_df = documents(spark, [*rows, (3, None, "sizeless")], SCHEMA)
    conflicting_df = edge_case_df.withColumns(
        {name: lit(name) for name in ("copy", "rate", "key", ROW_STRUCT_COL)}
    )
    mixed_df = mix_sources(
        conflicting_df, compute_temperature_weights(conflicting_df, 0.5), epochs=30
    )
    row_counts = Counter(
        collect_sorted_rows(mixed_df, "doc_id", "copy", "rate", "key", ROW_STRUCT_COL)
    )
    assert {(row[0], occurrences) for row, occurrences in row_counts.items()} == {
        (None, 1),
        (1, 1),
        (2, 2),
    }
    assert {row[2:] for row in row_counts} == {("rate", "key", ROW_STRUCT_COL)}
    assert mix_sources(
        edge_case_df.limit(0), compute_temperature_weights(edge_case_df.limit(0), 0.5)
    ).isEmpty()
