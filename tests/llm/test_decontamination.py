"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from revmill.llm import decontamination
from revmill.llm.decontamination import (
    MatchConfig,
    mark_contamination,
    remove_contaminated,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
)
from tests.support import (
    capture_executed_plans,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def meets_containment_threshold(
    window: list[bytes], candidate: list[bytes], config: MatchConfig
) -> bool:
    if config.containment == 1:
        return window == candidate
    size = min(config.shingle_words, len(window))
    matches = [
        window[n : n + size] == candidate[n : n + size]
        for n in range(len(window) - size + 1)
    ]
    return sum(matches) >= math.ceil(config.containment * len(matches))


def find_contamination_brute_force(
    rows: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    windows = [
        (item_id, words[start : start + config.window_words])
        for item_id, text in items
        if (words := tokenize_words(text))
        for start in range(max(len(words) - config.window_words + 1, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    window, words[start : start + len(window)], config
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(results)


def tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    passages = [generate_words(rng, length, 60) for length in (2, 3, 9, 10, 11, 25, 30)]
    passages.append(passages[-1][:12] + generate_words(rng, 5))
    items = [(n + 7, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        (100, "WORD!"),
        (100, "two, words"),
        (None, "straße"),
        (3, None),
        (4, "?"),
        items[5],
    ]
    texts = [
        generate_words(rng, rng.randrange(3), 60)
        + replace_random_words(rng, words, n_edits)[offset:]
        + generate_words(rng, offset, 60)
        for words in passages
        for n_edits in (0, 1)
        for offset in (0, 1, 4)
    ]
    texts += [
        passages[3][:5],
        passages[3][5:],
        generate_words(rng, 2_000, 60) + passages[5] * 2,
    ]
    return (
        with_edge_case_rows(
            rng.choice([" ", ",\n", "_"]).join(words) for words in texts
        ),
        items,
    )


@pytest.mark.parametrize(
    ("matching", "shard_bytes"),
    [
        (MatchConfig(), 10**6),
        (MatchConfig(), 250),
        (MatchConfig(containment=0.5), 10**6),
        (MatchConfig(containment=0.5), 250),
        (MatchConfig(window_words=2), 10**6),
        (MatchConfig(window_words=2), 250),
    ],
)
def test_mark_contamination_matches_brute_force(spark, matching, shard_bytes):
    rows, items = tables()
    marked_df = mark_contamination(
        documents(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        matching,
        shard_bytes=shard_bytes,
    )
    actual = collect_sorted_rows(
        marked_df, "doc_id", "n_words", "hit_words", "item_ids"
    )
    assert actual == find_contamination_brute_force(rows, items, matching)


def test_index_is_built_only_on_executors(spark, monkeypatch):
    # Workers import the module independently, so the patch only affects the driver.
    for index_cls in (decontamination.BenchmarkWindows, decontamination.PrefixIndex):
        monkeypatch.setattr(
            index_cls, "__init__", lambda *_: pytest.fail("built outside a task")
        )
    marked_df = mark_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [(7, "b")], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(marked_df, "hit_words", "item_ids") == [([1], ["7"])]


def test_large_benchmark_materializes_corpus_once_and_marks_entire_long_text(spark):
    words = [f"w{n}" for n in range(1_200)]
    items_df = create_df(
        spark, [(n, " ".join(words[n : n + 10])) for n in range(1_191)], ITEM_SCHEMA
    )
    docs_df = create_df(
        spark, [(" ".join(words), "mine")], "text string, carried_along string"
    )
    with capture_executed_plans() as plans:
        marked_df = mark_contamination(docs_df, items_df, shard_bytes=20_000)
    assert sum("carried_along" in plan for plan in plans[spark]) == 1
    assert collect_sorted_rows(
        marked_df, "carried_along", "n_words", "hit_words", "item_ids"
    ) == [("mine", 1_200, list(range(1_200)), sorted(map(str, range(1_191))))]


def test_preserves_clean_documents_without_shuffle(spark):
    docs_df = create_df(
        spark,
        [(1, "a secret b"), (2, "secrets"), (3, None)],
        "doc_id long, text string",
    )
    conflicting_df = docs_df.withColumn("hit_words", lit("mine"))
    clean_df = remove_contaminated(
        conflicting_df, create_df(spark, [(1, "Secret")], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == [(2, "secrets", "mine"), (3, None, "mine")]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = mark_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "n_words", "hit_words", "item_ids") == [
        (2, [], [])
    ]
    assert mark_contamination(
        documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
