"""Tests for the corpus pipeline on generated documents with known cases injected."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from revmill.llm.columns import ROW_STRUCT_COL
from revmill.llm.token_shards import TokenShards
from revmill.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import get_data_folder, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
CONFLICTING_COLUMNS = (
    "score",
    ROW_STRUCT_COL,
    "block",
    "n_words",
    "copy",
    "shard",
    "dotted.name",
)
JUNK, COPY, NEAR_COPY, LEAK = range(9_001, 9_005)


@pytest.fixture(scope="module")
def source() -> str:
    return get_data_folder("sf0.001")


def build_uncontaminated_texts(source: str) -> list[str]:
    """Return high-quality texts with each line's words reversed so that none matches a benchmark."""
    labels, docs = (
        pq.read_table(f"{source}/{name}.parquet") for name in ("labels", "documents")
    )
    high_quality = (
        docs.join(labels, "doc_id").sort_by("doc_id").to_pandas().query("quality == 1")
    )
    long_texts = high_quality[high_quality.n_chars > 2_000].drop_duplicates("lang").text
    return [
        "\n".join(" ".join(reversed(line.split())) for line in text.splitlines())
        for text in long_texts
    ]


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, source):
    first, second, third, *_ = build_uncontaminated_texts(source)
    benchmark_text = pq.read_table(f"{source}/benchmark.parquet")["text"][0].as_py()
    # The JUNK document is a deliberately corrupted text.
    injected_rows = [
        (JUNK, "$$$ ".join(first.split())),
        (COPY, first),
        (NEAR_COPY, f"Also {second}"),
    ]
    texts = [
        (1, first),
        (1, first),
        (2, second),
        *injected_rows,
        (LEAK, f"{third}\n{benchmark_text}"),
    ]
    rows = [(*row, "web") for row in texts] + [
        (None, text, None) for text in EDGE_CASE_TEXTS
    ]
    docs_df = documents(spark, rows, SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source))
        assert docs_df.dtypes == expected_dtypes and {
            row[3:] for row in collect_sorted_rows(docs_df)
        } == {CONFLICTING_COLUMNS}
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id") if doc_id]
        )
    assert ids_by_stage[:3] == [[1, 1, 2, COPY, NEAR_COPY, LEAK], [1, 2, LEAK], [1, 2]]
    written_df = corpus_pipeline.write_token_ids(spark, docs_df, source)
    assert collect_sorted_rows(written_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


def test_run_writes_shuffled_contiguous_token_stream(spark, source, target):
    report = collect_sorted_rows(
        corpus_pipeline.run(spark, source, target), "start", "n_tokens", "doc_id"
    )
    starts, lengths, doc_ids = map(list, zip(*report, strict=True))
    assert starts == [sum(lengths[:i]) for i in range(len(report))]
    assert doc_ids != sorted(doc_ids) and max(Counter(doc_ids).values()) > 1
    assert TokenShards(spark, target).documents().count() == len(report) > 100


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, source, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, [], SCHEMA), source).isEmpty()
