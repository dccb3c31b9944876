"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from revmill.llm import jaccard_join
from revmill.llm.arrays import lengths_to_offsets
from revmill.llm.columns import ROW_STRUCT_COL
from revmill.llm.count_tree import CountTree
from revmill.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

SMALL_TILE_CONFIG = SimilarityConfig(
    3, 85, groups=16, tile_tokens=700, block_bytes=9_000, bucket_bytes=30_000
)


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + size]) for start in starts)


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def components(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], config.percent
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            strict=True,
        )
    )


def corpus() -> list[tuple]:
    """Generate duplicates, near-threshold variants, a chain, a shared passage and short texts."""
    rng = random.Random(3)
    base_words = generate_words(rng, 100)
    chain = generate_words(rng, 260)
    passage = generate_words(rng, 60)
    texts = [replace_random_words(rng, base_words, rng.randrange(4)) for _ in range(70)]
    texts += [chain[start : start + 100] for start in range(0, 160, 5)]
    texts += [passage + generate_words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(1, 6), vocabulary=2) for _ in range(40)]
    texts += [generate_words(rng, 50) for _ in range(20)]
    long_doc = generate_words(rng, 20_000)
    texts += [long_doc, replace_random_words(rng, long_doc, 100)]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [*map(" ".join, texts), "TWO\twords\n", "ÉCOLE", "école"]
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(-6, 6), min_size=1), min_size=1, max_size=90),
    st.integers(1, 100),
)
def test_count_tree_pairs_match_brute_force(sets, percent):
    sizes = np.array([len(members) for members in sets])
    tokens = np.concatenate([sorted(members) for members in sets])
    tree = CountTree(
        tokens, lengths_to_offsets(sizes), sizes, len(sets), percent, groups=4
    )
    all_indices = np.arange(len(sets))
    assert sorted(
        (a, b, overlap) for b, a, overlap in tree.links(all_indices, all_indices)
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TILE_CONFIG])
def test_components_match_brute_force(spark, similarity):
    rows = corpus()
    components_df = JaccardJoin(documents(spark, rows), similarity).components()
    assert collect_sorted_rows(components_df) == components(rows, similarity)


def test_classes_and_pairs_match_brute_force(splitting):
    rows = sorted({row for row in corpus() if row[0] is not None})
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    class_ids = {
        members: doc_id for doc_id, members in reversed(shingle_sets.items()) if members
    }
    join = JaccardJoin(
        documents(splitting, rows), replace(SMALL_TILE_CONFIG, percent=90)
    )
    assert collect_sorted_rows(join.classes()) == [
        (n, class_ids.get(members, n)) for n, members in shingle_sets.items()
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(class_ids.values()), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 90)
    ]
    assert_same_rows(collect_sorted_rows(join.pairs()), expected)


def test_near_duplicates_matching_only_the_original_need_one_tile_visit_each(
    spark, monkeypatch
):
    rng = random.Random(9)
    real_visit = jaccard_join._visit
    visit_counts = []
    original = generate_words(rng, 200, vocabulary=10**6)
    near_duplicates = [
        [
            f"own{n}" if position in edit_positions else word
            for position, word in enumerate(original)
        ]
        for n, edit_positions in enumerate(
            rng.sample(range(3, 195, 4), 3) for _ in range(300)
        )
    ]

    def spy_on_visit(tiles, visits, *args, **kwargs):
        visit_counts.append(visits.count())
        return real_visit(tiles, visits, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_visit", spy_on_visit)
    docs_df = documents(spark, enumerate(map(" ".join, [*near_duplicates, original])))
    components_df = JaccardJoin(
        docs_df, SimilarityConfig(3, 90, tile_tokens=9_000)
    ).components()
    assert set(collect_sorted_rows(components_df, "component_id")) == {(0,)}
    assert 0 < sum(visit_counts) < 2 * len(near_duplicates)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (None, "A B C D E"),
        (7, "a b c d"),
        (8, "a b c"),
    ]
    rows += [(9, None), (9, None), (None, "alone")]
    conflicting_df = documents(spark, rows).withColumns(
        {"stays": lit("x"), ROW_STRUCT_COL: lit("y")}
    )
    deduplicated_df = JaccardJoin(
        conflicting_df, SimilarityConfig(shingle_words=1, percent=80)
    ).representatives()
    expected = [(None, "alone"), (5, "a b c d e"), (8, "a b c"), (9, None), (9, None)]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "x", "y") for row in expected
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
