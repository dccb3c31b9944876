"""Test token counts and token shards against the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revmill.llm.pretokens import (
    MAX_CACHED_PRETOKEN_BYTES,
    CachedEncoder,
    TokenIdCache,
    PretokenizerConfig,
    Vocabulary,
)
from revmill.llm.queries import token_checksums, resolve_tokenizer_path
from revmill.llm.token_counts import LengthTable, count_tokens
from revmill.llm.token_shards import FileLayout, write_token_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_rows,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [
    *"aZ09 \n\t\r.,'<|>=!é×ÀßÿµİΣ漢🙂\x00\x1c\x7f\x85\xa0\u0301\u0338\u1680\u2003\u2028\u3000",
    *("'s", "'ll", "  ", "word", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def load_encoder(name: str) -> CachedEncoder:
    return CachedEncoder(Vocabulary.read(resolve_tokenizer_path(name)))


def encode(encoder: CachedEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def corpus() -> list[tuple]:
    rng = random.Random(1)
    return with_edge_case_rows(
        " ".join(generate_words(rng, length)) for length in [*range(1, 300), 60_000]
    )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    assert encode(load_encoder(name), texts) == [
        load_reference_encoder(name)(text) for text in texts
    ]


@pytest.mark.parametrize("cache_bytes", [0, 300])
def test_full_cache_does_not_change_token_ids(cache_bytes):
    encoder = CachedEncoder(Vocabulary.read(resolve_tokenizer_path(BYTES)), cache_bytes)
    for _ in range(2):
        assert encode(encoder, EDGE_CASE_TEXTS) == [
            load_reference_encoder(BYTES)(text or "") for text in EDGE_CASE_TEXTS
        ]


def test_cache_respects_size_limit_and_retains_frequent_entries():
    id_cache = TokenIdCache(1_000)
    cache_misses = []
    oversized_pretoken = b"x" * (MAX_CACHED_PRETOKEN_BYTES + 1)

    def fake_encode(pretokens: pa.Array) -> pa.Array:
        cache_misses.extend(pretokens.to_pylist())
        return pc.binary_reverse(pretokens)

    for batch in range(50):
        rare_pretokens = [f"rare{batch}.{i}".encode() for i in range(5)]
        lookup_keys = [
            *rare_pretokens,
            oversized_pretoken,
            *[b"common"] * (batch >= 20),
        ]
        actual = id_cache.get(pa.array(lookup_keys, pa.large_binary()), fake_encode)
        assert actual.to_pylist() == [pretoken[::-1] for pretoken in lookup_keys]
        assert id_cache.size <= 1_000
    assert (
        cache_misses.count(b"common") <= 2
        and cache_misses.count(oversized_pretoken) == 50
    )


def test_unsupported_pretokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_bytes())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert PretokenizerConfig.of(tokenizer_config) is None
    config_bytes = json.dumps(tokenizer_config).encode()
    text = "one, two.\nThree"
    expected = Tokenizer.from_buffer(config_bytes).encode(text).ids
    assert encode(CachedEncoder(Vocabulary(".json", config_bytes)), [text]) == [
        expected
    ]


@given(
    st.dictionaries(st.binary(min_size=1, max_size=23), st.integers(0, 23)),
    st.lists(st.binary()),
)
def test_length_table_matches_dict_lookup(lengths, extra_keys):
    table = LengthTable(
        pa.array(list(lengths), pa.binary()), np.array(list(lengths.values()))
    )
    lookup_keys = [
        *lengths,
        *extra_keys,
        *[key + b"\x00" for key in lengths],
        *[key * 30 for key in lengths],
    ]
    actual = table.get(pa.array(lookup_keys, pa.binary()))
    assert actual.tolist() == [lengths.get(key, -1) for key in lookup_keys]


@pytest.mark.parametrize(("name", "entries"), [(BYTES, 50), (WORDS, 0), (PIECES, 1000)])
def test_token_counts_match_reference_tokenizer(spark, name, entries):
    rows = corpus()
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(name), table_entries=entries
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(load_reference_encoder(name)(text)))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


def test_length_table_contains_most_frequent_pretokens_across_partitions(
    spark, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_values.append(value)
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    partition_local_words = [f" only{letter}" for letter in "abcdefgh"]
    # " spread" is more frequent than " runner" only after counts are summed across partitions.
    texts = (
        [word * 200 for word in partition_local_words]
        + [" spread"] * 120
        + [" runner" * 100]
        + [""] * 50_000
    )
    count_tokens(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_path(BYTES),
        table_entries=9,
    )
    (table,) = [value for value in broadcast_values if isinstance(value, LengthTable)]
    frequent_words = [*partition_local_words, " spread"]
    lengths = [len(load_reference_encoder(BYTES)(word)) for word in frequent_words]
    assert table.get(pa.array([*frequent_words, " runner"])).tolist() == [*lengths, -1]


def test_count_tokens_avoids_shuffle_and_overwrites_only_output_columns(spark):
    input_df = create_df(
        spark, [("a b", "old", "kept")], "text string, n_tokens string, pretoken string"
    )
    counts_df = count_tokens(input_df, resolve_tokenizer_path(BYTES))
    assert collect_sorted_rows(counts_df, "n_tokens", "pretoken") == [(2, "kept")]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(input_df.limit(0), resolve_tokenizer_path(BYTES)).isEmpty()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Return shards with small row groups, their path and the expected (doc_id, tokens) in order."""
    path = tmp_path_factory.mktemp("shards") / "set"
    rows = corpus()
    conflicting_df = documents(spark, rows).withColumns(
        {"shard": lit("x"), "start": lit(9)}
    )
    layout = FileLayout(row_group_bytes=1 << 14, page_documents=8)
    shards = write_token_shards(
        conflicting_df, str(path), resolve_tokenizer_path(WORDS), 2, layout=layout
    )
    expected = [
        (doc_id, [*load_reference_encoder(WORDS)(text or ""), 2])
        for doc_id, text in sort_rows(rows)
    ]
    return shards, path, expected


def test_shards_round_trip(written):
    shards, _, expected = written
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert collect_sorted_rows(token_checksums(shards)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(expected, start_offsets, strict=False)
    ]


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (1234, 98_765), (50, 50), (10**9, 10**9 + 5)]
)
def test_token_range_returns_slice_of_token_stream(written, start, stop):
    shards, _, expected = written
    actual = collect_sorted_rows(shards.token_range(start, stop), "start", "input_ids")
    token_stream = [token for _, ids in expected for token in ids]
    assert [token for _, ids in actual for token in ids] == token_stream[start:stop]


def test_shards_support_predicate_pushdown_and_column_pruning(written):
    shards, path, _ = written
    footers = [pq.read_metadata(file) for file in path.glob("tokens/*.parquet")]
    assert max(footer.num_row_groups for footer in footers) > 1
    doc_id_chunk, *_, input_ids_chunk = map(
        footers[0].row_group(0).column, range(footers[0].num_columns)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and "RLE_DICTIONARY" in input_ids_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and input_ids_chunk.has_offset_index
    plan = get_physical_plan(shards.documents().filter("doc_id = 7").select("n_tokens"))
    assert "EqualTo(doc_id,7)" in plan and "input_ids" not in plan


def test_unsorted_shards_preserve_input_order(spark, target):
    input_df = create_df(
        spark, [(n * 7 % 20, "a b") for n in range(20)], "doc_id long, text string"
    )
    layout = FileLayout(dictionary_ids=False)
    shards = write_token_shards(
        input_df, target, resolve_tokenizer_path(BYTES), 0, order_by=(), layout=layout
    )
    assert shards.manifest.count() > 1
    actual = collect_sorted_rows(shards.documents(), "start", "doc_id")
    assert actual == [(3 * n, n * 7 % 20) for n in range(20)]


def test_empty_input_writes_empty_dataset(spark, target):
    shards = write_token_shards(
        documents(spark, []), target, resolve_tokenizer_path(WORDS), 2
    )
    assert token_checksums(shards).isEmpty()
