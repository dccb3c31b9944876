"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A
document span missing at most k of these shingles must contain at least one of any k + 1, so only
the prefix of the k + 1 rarest shingles is joined (Xiao, Wang, Lin and Yu, "Efficient similarity
joins for near duplicate detection", 2008). A shingle match gives a candidate position for the
window. If the window fits within the document there, the span is verified word by word.

If the benchmark's measured size fits in one shard, it is indexed in a single task and broadcast.
The corpus is then scanned twice, to count shingles and to probe the index, and is never shuffled.
Larger benchmarks are joined with the corpus by ``window_join``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    isnotnull,
    octet_length,
    sort_array,
)

from revmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_sorted_indices,
    to_list_array,
    parent_row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_size,
    unique_counts,
)
from revmill.llm.columns import pack_row, unpack_row, with_struct_fields
from revmill.llm.tasks import (
    TaskSchema,
    slice_batches,
    apply_text_udf,
    prepare_workers,
    store,
)
from revmill.llm.window_join import join_windows
from revmill.llm.words import (
    NOT_ALPHANUMERIC,
    ngram_starts,
    hash_sequences,
    split_words,
)

UNKNOWN = -1
CANDIDATE_BATCH_SIZE = 1 << 18

CONTAMINATION_SCHEMA = TaskSchema(
    n_words=pa.int64(), hit_words=pa.list_(pa.int32()), item_ids=pa.list_(pa.string())
)
SHINGLE_FREQUENCY_SCHEMA = TaskSchema(shingle=pa.int64(), occurrences=pa.int64())
BENCHMARK_ITEM_SCHEMA = TaskSchema(item_id=pa.string(), text=pa.string())
PICKLED_RESULT_SCHEMA = TaskSchema(pickled=pa.binary())


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of equal length that has at least the fraction ``containment`` of its
    shingles at the same offsets. A containment of 1 requires the same words in the same order.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    separators: bytes = NOT_ALPHANUMERIC

    def windows_of(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position and size, and the number of windows per item."""
        item_lengths = np.diff(offsets)
        sizes = np.minimum(item_lengths, self.window_words)
        counts = np.where(sizes > 0, item_lengths - sizes + 1, 0)
        return concat_ranges(offsets[:-1], counts), np.repeat(sizes, counts), counts

    def shingles_of(
        self, window_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle size, shingle count and minimum matches for each window size."""
        shingle_sizes = np.minimum(window_sizes, self.shingle_words)
        n_shingles = window_sizes - shingle_sizes + 1
        min_matches = np.ceil(n_shingles * self.containment - 1e-9).astype(np.int64)
        return shingle_sizes, n_shingles, np.maximum(min_matches, 1)


class BenchmarkWindows:
    """Deduplicated benchmark windows, with their shingles and the items that contain them."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.matching = config
        words = split_words(items["text"], config.separators)
        self._codes_by_word = {word: code for code, word in enumerate(words.distinct())}
        self.codes = words.codes
        self.item_ids = items["item_id"].combine_chunks()

        starts, sizes, counts = config.windows_of(words.bounds)
        window_keys = to_binary_array(
            words.codes[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
        window_ids = window_keys.dictionary_encode().indices.to_numpy()
        sort_order = np.argsort(window_ids)
        self.items = parent_row_indices(counts)[sort_order]
        self.item_bounds = lengths_to_offsets(np.bincount(window_ids))
        unique_indices = sort_order[self.item_bounds[:-1]]
        self.starts = starts[unique_indices]
        self.sizes = sizes[unique_indices]

        self.shingle_sizes, self.n_shingles, self.needed = config.shingles_of(
            self.sizes
        )
        self.shingles, self.shingle_at = self._index_shingles(words.bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of word codes from the benchmark vocabulary."""
        words = split_words(texts, self.matching.separators)
        code_lookup = [
            self._codes_by_word.get(word, UNKNOWN) for word in words.distinct()
        ]
        return np.array(code_lookup, np.int32)[words.codes], words.bounds

    def find_shingles(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of the benchmark shingles found in encoded texts."""
        word_hashes = mix_hash64(codes)
        unknown_cumsum = lengths_to_offsets(codes == UNKNOWN)
        positions = [np.zeros(0, np.int64)]
        shingle_ids = [np.zeros(0, np.int64)]
        for size in np.flatnonzero(np.bincount(self.shingle_sizes)).tolist():
            starts, _ = ngram_starts(offsets, size)
            starts = starts[unknown_cumsum[starts + size] == unknown_cumsum[starts]]
            indices = find_sorted_indices(
                self.shingles, hash_sequences(word_hashes, starts, size)
            )
            positions.append(starts[indices >= 0])
            shingle_ids.append(indices[indices >= 0])
        return np.concatenate(positions), np.concatenate(shingle_ids)

    def _index_shingles(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = mix_hash64(self.codes)
        shingle_hashes = np.zeros(len(self.codes), np.uint64)
        lengths = np.diff(offsets)
        for size in range(1, self.matching.shingle_words + 1):
            item_mask = np.minimum(lengths, self.matching.shingle_words) == size
            size = min(size, self.matching.window_words)
            starts = concat_ranges(
                offsets[:-1][item_mask], lengths[item_mask] - size + 1
            )
            shingle_hashes[starts] = hash_sequences(word_hashes, starts, size)
        unique_hashes, _ = unique_counts(shingle_hashes)
        return unique_hashes, find_sorted_indices(unique_hashes, shingle_hashes)


class PrefixIndex:
    """Inverted index from shingle to (window, offset), covering each window's rarest shingles."""

    def __init__(self, windows: BenchmarkWindows, frequencies: np.ndarray) -> None:
        counts = windows.n_shingles
        offsets = np.arange(counts.max(initial=0))
        shingle_ids = windows.shingle_at.take(
            windows.starts[:, None] + offsets, mode="clip"
        )
        padded_freqs = np.where(
            offsets < counts[:, None], frequencies[shingle_ids], np.iinfo(np.int64).max
        )
        window_ids, ranks = np.nonzero(offsets <= (counts - windows.needed)[:, None])
        prefix_offsets = np.argsort(padded_freqs, axis=1, kind="stable")[
            window_ids, ranks
        ]
        prefix_shingles = shingle_ids[window_ids, prefix_offsets]
        sort_order = np.argsort(prefix_shingles)
        self.windows = window_ids[sort_order]
        self.offsets = prefix_offsets[sort_order]
        self.bounds = lengths_to_offsets(
            np.bincount(prefix_shingles, minlength=len(windows.shingles))
        )


def mark_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate documents with their matches in a benchmark of ``item_id`` and ``text`` rows.

    Adds ``n_words`` (the word count), ``hit_words`` (the sorted, zero-based positions of words
    covered by a matching window) and ``item_ids`` (the matched items, sorted as strings). These
    replace existing columns of the same name. Other columns pass through.

    All document rows are returned, including duplicates. A null text has no words, and an item
    without words has no windows. Item IDs are deduplicated. Items with a null ID contribute to
    ``hit_words`` but not to ``item_ids``. An empty benchmark produces no matches. Benchmarks up to
    ``shard_bytes`` in size are broadcast and larger ones are joined, with identical results.
    """
    prepare_workers(documents_df.sparkSession)
    items_df, size_bytes = _deduplicate_items(benchmark_df)
    if size_bytes <= shard_bytes:
        marked_df = with_struct_fields(
            documents_df,
            _detect_contamination(documents_df, items_df, config),
            CONTAMINATION_SCHEMA.types,
        )
    else:
        marked_df = join_windows(documents_df, items_df, config)
    result_cols = {
        "hit_words": sort_array("hit_words"),
        "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
    }
    return marked_df.withColumns(result_cols)


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    marked_df = mark_contamination(
        documents_df.select("text", pack_row()), benchmark_df, config
    )
    return unpack_row(marked_df.filter(F.size("hit_words") == 0))


def _deduplicate_items(benchmark_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct items with non-null text, and their total size in bytes."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    size_bytes = F.sum(octet_length(concat_ws("", "item_id", "text")))
    stored_df, metrics = store(
        items_df.filter(isnotnull("text")).distinct(), "benchmark", size=size_bytes
    )
    return stored_df, metrics["size"] or 0


def _build_and_broadcast(
    df: DataFrame, schema: TaskSchema, build_fn: Callable[[pa.Table], object]
) -> Broadcast:
    """Run ``build_fn`` on a bounded number of rows in a single task and broadcast the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            [batch.cast(schema.arrow) for batch in batches], schema.arrow
        )
        yield PICKLED_RESULT_SCHEMA.batch(pickled=[pickle.dumps(build_fn(table))])

    # Spark starts no task for empty input, so fall back to building on the driver.
    rows = df.repartition(1).mapInArrow(run, PICKLED_RESULT_SCHEMA.spark).collect()
    result = pickle.loads(rows[0]["pickled"]) if rows else build_fn(schema.table())
    return df.sparkSession.sparkContext.broadcast(result)


def _detect_contamination(
    documents_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> Column:
    spark = documents_df.sparkSession
    windows_bc = _build_and_broadcast(
        items_df, BENCHMARK_ITEM_SCHEMA, lambda table: BenchmarkWindows(table, config)
    )

    def build_prefix_index(shingle_counts: pa.Table) -> PrefixIndex:
        frequencies = np.zeros(len(windows_bc.value.shingles), np.int64)
        frequencies[shingle_counts["shingle"].to_numpy()] = shingle_counts[
            "occurrences"
        ].to_numpy()
        return PrefixIndex(windows_bc.value, frequencies)

    prefix_index_bc = _build_and_broadcast(
        _count_corpus_shingles(documents_df, windows_bc),
        SHINGLE_FREQUENCY_SCHEMA,
        build_prefix_index,
    )

    def search(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        windows = windows_bc.value
        codes, offsets = windows.encode(texts)
        is_hit = np.zeros(len(codes), bool)
        pairs = np.zeros(0, np.int64)
        for text_ids, starts, window_ids in _find_matches(
            codes, offsets, windows, prefix_index_bc.value
        ):
            is_hit[concat_ranges(starts, windows.sizes[window_ids])] = True
            for new_pairs in _pack_text_item_pairs(text_ids, window_ids, windows):
                pairs, _ = unique_counts(np.concatenate([pairs, new_pairs]))
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        hits -= np.repeat(offsets[:-1], np.diff(hit_offsets))
        item_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        return {
            "n_words": np.diff(offsets),
            "hit_words": to_list_array(hits.astype(np.int32), hit_offsets),
            "item_ids": to_list_array(
                windows.item_ids.take(pairs & 0xFFFFFFFF), item_offsets
            ),
        }

    return apply_text_udf(spark, search, CONTAMINATION_SCHEMA)


def _count_corpus_shingles(
    documents_df: DataFrame, windows_bc: Broadcast[BenchmarkWindows]
) -> DataFrame:
    """Count the occurrences of each shingle of the benchmark shard across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_shingles = len(windows_bc.value.shingles)
        windows = windows_bc.value
        totals = np.zeros(n_shingles, np.int64)
        for batch in slice_batches(batches):
            _, shingle_ids = windows.find_shingles(*windows.encode(batch["text"]))
            totals += np.bincount(shingle_ids, minlength=n_shingles)
        yield SHINGLE_FREQUENCY_SCHEMA.batch(
            shingle=np.flatnonzero(totals), occurrences=totals[totals > 0]
        )

    partial_counts_df = documents_df.select(col("text").cast("string")).mapInArrow(
        count_partition, SHINGLE_FREQUENCY_SCHEMA.spark
    )
    return partial_counts_df.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _find_matches(
    codes: np.ndarray,
    offsets: np.ndarray,
    windows: BenchmarkWindows,
    prefix_index: PrefixIndex,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield verified matches in bounded batches of (text IDs, start positions, window IDs)."""
    positions, shingle_ids = windows.find_shingles(codes, offsets)
    posting_starts = prefix_index.bounds[shingle_ids]
    counts = prefix_index.bounds[shingle_ids + 1] - posting_starts
    for batch in slice_by_size(counts, CANDIDATE_BATCH_SIZE):
        postings = concat_ranges(posting_starts[batch], counts[batch])
        hit_positions = np.repeat(positions[batch], counts[batch])
        window_ids = prefix_index.windows[postings]
        starts = hit_positions - prefix_index.offsets[postings]
        text_ids = np.searchsorted(offsets, hit_positions, "right") - 1
        sizes = windows.sizes[window_ids]
        max_local_starts = offsets[text_ids + 1] - offsets[text_ids] - sizes
        local_starts = starts - offsets[text_ids]
        in_bounds = (
            (max_local_starts >= 0)
            & (local_starts >= 0)
            & (local_starts <= max_local_starts)
        )
        for size in np.flatnonzero(np.bincount(sizes[in_bounds])).tolist():
            indices = np.flatnonzero(in_bounds & (sizes == size))
            indices = indices[
                _verify_candidates(
                    codes, starts[indices], window_ids[indices], size, windows
                )
            ]
            yield text_ids[indices], starts[indices], window_ids[indices]


def _verify_candidates(
    codes: np.ndarray,
    starts: np.ndarray,
    window_ids: np.ndarray,
    size: int,
    windows: BenchmarkWindows,
) -> np.ndarray:
    """Check that each span has enough of its window's shingles, comparing words, not hashes."""
    word_offsets = np.arange(size)
    word_matches = (
        codes[starts[:, None] + word_offsets]
        == windows.codes[windows.starts[window_ids][:, None] + word_offsets]
    )
    shingle_size = min(size, windows.matching.shingle_words)
    shingle_matches = np.lib.stride_tricks.sliding_window_view(
        word_matches, shingle_size, axis=1
    )
    return shingle_matches.all(axis=2).sum(axis=1) >= windows.needed[window_ids]


def _pack_text_item_pairs(
    text_ids: np.ndarray, window_ids: np.ndarray, windows: BenchmarkWindows
) -> Iterator[np.ndarray]:
    """Yield batches of (text, item) index pairs packed as int64, with text in the high 32 bits."""
    unique_pairs, _ = unique_counts(text_ids << 32 | window_ids)
    window_ids = unique_pairs & 0xFFFFFFFF
    item_starts = windows.item_bounds[window_ids]
    counts = windows.item_bounds[window_ids + 1] - item_starts
    for batch in slice_by_size(counts, CANDIDATE_BATCH_SIZE):
        item_indices = windows.items[concat_ranges(item_starts[batch], counts[batch])]
        yield np.repeat(
            unique_pairs[batch] - window_ids[batch], counts[batch]
        ) | item_indices
