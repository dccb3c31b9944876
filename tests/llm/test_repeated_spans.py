"""Test suffix sorting and repeated span removal against brute-force implementations."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, timestamp_seconds, unix_seconds

from revmill.llm.repeated_spans import PartitionConfig, remove_repeated_spans
from revmill.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
)
from tests.support import sort_rows, collect_sorted_rows

SMALL_BLOCK_CONFIG = PartitionConfig(
    block_bytes=3_000, bucket_bytes=2_000, hot_stretches=3
)

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abaab"]), st.integers(1, 70)
    )
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs))


def find_repeated_spans_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_seen.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = [False] * len(data)
        for start in range(0 if doc_id is None else len(data) - width + 1):
            if first_seen[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (doc_id, [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return sort_rows(results)


def corpus() -> list[tuple]:
    rng = random.Random(2)
    base_words = generate_words(rng, 120)
    passage = " ".join(generate_words(rng, 15))
    texts = [
        " ".join(replace_random_words(rng, base_words, edits % 4))
        for edits in range(25)
    ]
    texts += [
        " ".join([*generate_words(rng, n), passage[: 45 + n], *generate_words(rng, 5)])
        for n in range(40)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(12)]
    texts += ["=" * n for n in (49, 50, 51, 500)] + ["\x00" * 80, "\x00" * 60]
    texts += [
        "x" * 30,
        "x" * 30,
        "only within itself, " * 20,
        " ".join(generate_words(rng, 12_000) + base_words),
    ]
    texts += [f"{n} {passage[n : n + 70]}; " * 4 for n in range(12)]
    rng.shuffle(texts)
    return with_edge_case_rows([" ".join(base_words), *texts])


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    repetitive_bytes | st.binary(max_size=200), st.integers(1, 3), st.integers(8, 400)
)
def test_buckets_form_the_suffix_array(data, step, bucket_size):
    suffixes = np.arange(0, len(data), step)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), bucket_size).buckets(suffixes)
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        suffixes, key=lambda start: data[start:]
    )


@pytest.mark.parametrize(
    ("width", "spreading"),
    [
        (50, PartitionConfig()),
        (50, SMALL_BLOCK_CONFIG),
        (9, SMALL_BLOCK_CONFIG),
        (130, SMALL_BLOCK_CONFIG),
    ],
)
def test_span_removal_matches_brute_force(spark, width, spreading):
    rows = corpus()
    result_df = remove_repeated_spans(documents(spark, rows), width, spreading)
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "kept"
    ) == find_repeated_spans_brute_force(rows, width)


def test_merges_adjacent_matches_and_preserves_other_columns(spark):
    rows = [(1, "abcdefgh"), (2, "12345678"), (3, "<abcdefgh12345678>")]
    extra_columns = {
        "block": lit("mine"),
        "kept": lit(1),
        "at": timestamp_seconds(lit(5)),
    }
    result_df = remove_repeated_spans(
        documents(spark, rows).withColumns(extra_columns), 8
    )
    last_doc_df = result_df.filter("doc_id = 3").withColumn("at", unix_seconds("at"))
    assert collect_sorted_rows(last_doc_df, "block", "at", "spans", "kept") == [
        ("mine", 5, [(1, 17)], b"<>")
    ]


def test_handles_multi_megabyte_repetitive_text(spark):
    rows = [(2, "again and " * 10**6 + "end"), (1, "again and " * 6), (3, "x" * 10**7)]
    result_df = remove_repeated_spans(documents(spark, rows)).withColumn(
        "kept", length("kept")
    )
    expected = [(1, [], 60), (2, [(0, 10**7)], 3), (3, [], 10**7)]
    assert collect_sorted_rows(result_df, "doc_id", "spans", "kept") == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, None), (2, "short")]])
def test_handles_empty_null_and_short_inputs(spark, rows):
    result_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "kept"
    ) == find_repeated_spans_brute_force(rows, 50)
