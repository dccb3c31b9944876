"""Prefix-filtered join of documents with a benchmark that is too large to broadcast.

The windows, their rarest shingles and the document shingles are joined as DataFrames, so the
number of corpus scans does not grow with the benchmark. Each candidate is verified word by word
against the document chunk in which it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
)

from revmill.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_row_indices,
    concat_ranges,
)
from revmill.llm.columns import temp_column_name, with_struct_fields
from revmill.llm.tasks import TaskSchema, slice_batches, apply_text_udf, store
from revmill.llm.words import EncodedWords, ngram_starts, hash_sequences, split_words
from revmill.operators.joins import lookup

if TYPE_CHECKING:
    from revmill.llm.decontamination import MatchConfig

CHUNK_WORDS = 256
# Overlapping windows repeat each word many times, so use smaller batch slices than elsewhere.
SLICE_BYTES = 1 << 19

WORD_LIST_TYPE = pa.list_(pa.binary())
WINDOW_SCHEMA = TaskSchema(
    item_id=pa.string(),
    words=WORD_LIST_TYPE,
    shingles=pa.list_(pa.int64()),
    needed=pa.int64(),
)
SHINGLE_SCHEMA = TaskSchema(
    document=pa.int64(), n_words=pa.int64(), place=pa.int64(), shingle=pa.int64()
)
CHUNK_SCHEMA = TaskSchema(document=pa.int64(), piece=pa.int64(), passage=WORD_LIST_TYPE)
WORD_COUNT_SCHEMA = TaskSchema(n_words=pa.int64())


def join_windows(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add ``n_words`` and the unordered ``hit_words`` and ``item_ids`` of all matches."""
    id_col = temp_column_name()
    hit_words_col = temp_column_name()
    item_ids_col = temp_column_name()
    with_ids, _ = store(
        documents.withColumn(id_col, monotonically_increasing_id()), "numbered"
    )
    texts = with_ids.select(col(id_col).alias("document"), col("text").cast("string"))
    windows, widths = _build_windows(items, config)
    candidates = _find_candidates(_extract_shingles(texts, widths, config), windows)
    matches, _ = store(
        _verified(candidates, windows, _split_into_chunks(texts, config)), "occurrences"
    )

    position = explode(sequence("start", col("start") + col("size") - 1)).alias("place")
    document_key = col("document").alias(id_col)
    positions = matches.select("document", position).groupBy(document_key)
    hit_words = positions.agg(
        collect_set(col("place").cast("int")).alias(hit_words_col)
    )
    matched_windows = matches.select("document", "window_id").distinct()
    window_items = windows.select("window_id", explode("item_ids").alias("item_id"))
    doc_items = lookup(
        matched_windows, window_items, "window_id", "inner", spread_by=["document"]
    )
    item_ids = doc_items.groupBy(document_key).agg(
        collect_set("item_id").alias(item_ids_col)
    )

    def count_words(batch: pa.Array) -> dict[str, np.ndarray]:
        return {"n_words": np.diff(split_words(batch, config.separators).bounds)}

    joined = with_ids.join(hit_words.join(item_ids, id_col, "left"), id_col, "left")
    with_word_counts = with_struct_fields(
        joined,
        apply_text_udf(joined.sparkSession, count_words, WORD_COUNT_SCHEMA),
        ["n_words"],
    )
    array_cols = {
        "hit_words": coalesce(hit_words_col, array()),
        "item_ids": coalesce(item_ids_col, array()),
    }
    return with_word_counts.withColumns(array_cols).drop(
        id_col, hit_words_col, item_ids_col
    )


def _build_windows(
    items: DataFrame, config: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return the distinct windows with their item ids, and the distinct shingle widths."""

    def emit_windows(
        batch: pa.RecordBatch, words: EncodedWords
    ) -> Iterator[pa.RecordBatch]:
        starts, sizes, counts = config.windows_of(words.bounds)
        widths, n_shingles, min_matches = config.shingles_of(sizes)
        positions = concat_ranges(starts, n_shingles)
        widths = np.repeat(widths, n_shingles)
        word_hashes = words.hashes()
        hashes = np.zeros(len(positions), np.uint64)
        for width in np.flatnonzero(np.bincount(widths)).tolist():
            hashes[widths == width] = hash_sequences(
                word_hashes, positions[widths == width], width
            )
        yield WINDOW_SCHEMA.batch(
            item_id=batch["item_id"].take(parent_row_indices(counts)),
            words=_decode_word_spans(words, starts, sizes),
            shingles=to_list_array(
                hashes.view(np.int64), lengths_to_offsets(n_shingles)
            ),
            needed=min_matches,
        )

    grouped = _map_word_batches(items, emit_windows, WINDOW_SCHEMA, config).groupBy(
        "words", "shingles", "needed"
    )
    distinct_windows = grouped.agg(collect_set("item_id").alias("item_ids"))
    derived_cols = {
        "window_id": monotonically_increasing_id(),
        "size": size("words"),
        "width": size("words") - size("shingles") + 1,
    }
    windows, _ = store(distinct_windows.withColumns(derived_cols), "windows")
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    # Force a sort-merge join: windows compress so well that file size understates broadcast size.
    return windows.hint("merge"), widths


def _extract_shingles(
    texts: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    def emit_shingles(
        batch: pa.RecordBatch, words: EncodedWords
    ) -> Iterator[pa.RecordBatch]:
        word_hashes = words.hashes()
        for width in widths:
            starts, counts = ngram_starts(words.bounds, width)
            yield SHINGLE_SCHEMA.batch(
                document=np.repeat(batch["document"].to_numpy(), counts),
                n_words=np.repeat(np.diff(words.bounds), counts),
                place=starts - np.repeat(words.bounds[:-1], counts),
                shingle=hash_sequences(word_hashes, starts, width).view(np.int64),
            )

    return _map_word_batches(texts, emit_shingles, SHINGLE_SCHEMA, config)


def _split_into_chunks(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Split documents into overlapping word chunks that contain every window starting in them."""

    def emit_chunks(
        batch: pa.RecordBatch, words: EncodedWords
    ) -> Iterator[pa.RecordBatch]:
        counts = -(-np.diff(words.bounds) // CHUNK_WORDS)
        row_idx = parent_row_indices(counts)
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        starts = words.bounds[row_idx] + chunk_idx * CHUNK_WORDS
        sizes = np.minimum(
            words.bounds[row_idx + 1] - starts, CHUNK_WORDS + config.window_words - 1
        )
        passage = _decode_word_spans(words, starts, sizes)
        yield CHUNK_SCHEMA.batch(
            document=batch["document"].take(row_idx), piece=chunk_idx, passage=passage
        )

    return _map_word_batches(texts, emit_chunks, CHUNK_SCHEMA, config)


def _find_candidates(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Join on each window's rarest shingles to find in-bounds candidate starts in documents."""
    prefix_length = (size("shingles") - col("needed") + 1).alias("prefix")
    exploded_shingles = posexplode("shingles").alias("offset", "shingle")
    window_shingles = windows.select(
        "window_id", "size", prefix_length, exploded_shingles
    )
    frequencies = shingles.groupBy("shingle").count().hint("merge")
    with_counts = lookup(
        window_shingles, frequencies, "shingle", spread_by=["window_id"]
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    rarest = with_counts.withColumn("nth", row_number().over(by_frequency)).filter(
        "nth <= prefix"
    )
    in_corpus = rarest.filter(isnotnull("count")).select(
        "shingle", "window_id", "size", "offset"
    )
    prefixes, _ = store(in_corpus, "prefixes")

    matched = lookup(
        shingles, prefixes, "shingle", "inner", spread_by=["document", "place"]
    )
    start = col("place") - col("offset")
    in_bounds = matched.filter(start.between(0, col("n_words") - col("size")))
    candidates = in_bounds.select(
        "document", start.alias("start"), "window_id"
    ).distinct()
    return store(candidates, "candidates")[0]


def _verified(
    candidates: DataFrame, windows: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Keep candidates that match enough of their window's shingles, comparing words, not hashes."""
    window_words = windows.select("window_id", "words", "size", "width", "needed")
    with_words = lookup(
        candidates, window_words, "window_id", "inner", spread_by=["document", "start"]
    )
    with_chunk_idx = with_words.withColumn("piece", floor(col("start") / CHUNK_WORDS))
    with_passages = with_chunk_idx.join(chunks.hint("merge"), ["document", "piece"])
    chunk_offset = (col("start") % CHUNK_WORDS).cast("int")
    matching_positions = F.filter(
        sequence(lit(1), col("size") - col("width") + 1),
        lambda i: F.slice("passage", chunk_offset + i, "width")
        == F.slice("words", i, "width"),
    )
    verified = with_passages.filter(size(matching_positions) >= col("needed"))
    return verified.select("document", "start", "size", "window_id")


def _map_word_batches(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, EncodedWords], Iterator[pa.RecordBatch]],
    schema: TaskSchema,
    config: MatchConfig,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield from batch_fn(batch, split_words(batch["text"], config.separators))

    return texts.mapInArrow(process_partition, schema.spark)


def _decode_word_spans(
    words: EncodedWords, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    flat_words = words.vocabulary.take(words.codes[concat_ranges(starts, sizes)])
    return to_list_array(flat_words.cast(pa.binary()), lengths_to_offsets(sizes))
