"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *minimizer* is the minimum hash of
its k-grams. Equal windows have equal minimizers, so the suffix array can be built independently for
each minimizer bucket. Adjacent windows usually share a minimizer and are shuffled as one *segment*.

1. Count all minimizers. A suffix with a unique minimizer has no duplicates and is not shuffled.
2. Shuffle the remaining segments to their buckets, deduplicating within each block first. To limit
   skew, the windows of a hot minimizer are partitioned individually by a hash of all their bytes.
3. Sort each bucket's suffixes blockwise (see ``suffix_array``) and mark every suffix whose window
   also occurs in a document with a lower id.
4. Send the marks back to their source blocks and remove the marked spans.

Hashes are used only for partitioning. Duplicates are identified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revmill.llm.arrays import (
    GOLDEN,
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    to_list_array,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix_hash64,
    slice_by_size,
    to_bytes_list,
)
from revmill.llm.blocks import (
    DocumentBlocks,
    HashFrequencies,
    hash_to_bucket,
    unpack_messages,
)
from revmill.llm.columns import unpack_row
from revmill.llm.suffix_array import SuffixSorter
from revmill.llm.tasks import SLICE_BYTES, TaskSchema, byte_lengths
from revmill.llm.words import hash_strings

# Limited by the width of a mark's bitmask, which has one bit per window.
MAX_SEGMENT_WINDOWS = 32
WINDOW_BATCH_SIZE = 1 << 15

LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1")])
# A mark holds a bitmask of duplicate windows. If it has a back-reference (``twin``), it applies
# only where the referenced segment is also marked.
MARK_DTYPE = np.dtype([("start", "<i4"), ("windows", "<u4"), ("twin", "<i4")])
NO_BACKREF = -1
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})

SHUFFLE_PAYLOAD_SCHEMA = TaskSchema(
    bucket=pa.int64(),
    block=pa.int64(),
    places=pa.binary(),
    texts=pa.binary(),
    marks=pa.binary(),
)
MARK_SCHEMA = TaskSchema(block=pa.int64(), marks=pa.binary())
DEDUPLICATED_TEXT_SCHEMA = TaskSchema(spans=pa.list_(SPAN_TYPE), kept=pa.binary())


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect the results.

    There is one bucket per ``bucket_bytes`` of the corpus. A minimizer with more than
    ``hot_stretches`` segments is treated as a hot key and split across buckets.
    """

    block_bytes: int = SLICE_BYTES
    bucket_bytes: int = 8 << 20
    hot_stretches: int = 20_000


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a lower ``doc_id``.

    Matching uses the original UTF-8 bytes and never crosses document boundaries. Two columns are
    added or replaced: ``spans``, the maximal removed byte ranges ``[start, end)``, and ``kept``,
    the remaining bytes, which may contain truncated multi-byte characters.

    All rows are returned, and null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks = DocumentBlocks(documents, config.block_bytes)
    n_buckets = blocks.buckets(config.bucket_bytes)

    def emit_payloads(
        block_id: int, rows: pa.RecordBatch, counts: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        frequencies = HashFrequencies(counts, n_buckets)
        for segments in _find_candidate_segments(
            block_id, rows, frequencies, min_bytes, config
        ):
            yield from _pack_shuffle_payloads(block_id, segments, min_bytes, n_buckets)

    def mark_bucket(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _mark_bucket_duplicates(payloads, min_bytes, 2 * config.bucket_bytes)

    minimizer_counts = blocks.count_repeats(
        lambda rows: _find_segments(rows, min_bytes)[2], n_buckets
    )
    shuffle_payloads = blocks.deliver(
        minimizer_counts, emit_payloads, SHUFFLE_PAYLOAD_SCHEMA
    )
    marks = shuffle_payloads.groupBy("bucket").applyInArrow(
        mark_bucket, MARK_SCHEMA.spark
    )
    deduplicated = blocks.annotate(
        marks, partial(_remove_marked_spans, width=min_bytes), DEDUPLICATED_TEXT_SCHEMA
    )
    return unpack_row(deduplicated, spans=col("spans"), kept=col("kept"))


def _find_segments(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count and minimizer of each segment in a block."""
    data, offsets = to_ragged_bytes(rows["text"])
    is_eligible = (np.diff(offsets) >= width) & np.asarray(rows["doc_id"].is_valid())
    boundaries = np.column_stack([offsets[:-1], offsets[1:] - width + 1])[
        is_eligible
    ].ravel()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    n_windows = max(len(data) - width + 1, 0)
    all_starts = [np.zeros(0, np.int64)]
    all_minimizers = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, WINDOW_BATCH_SIZE):
        min_hashes = _compute_minimizers(
            data[offset : offset + WINDOW_BATCH_SIZE + width - 1], width
        )
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes) | is_boundary[offset : offset + len(min_hashes)]
        )
        all_starts.append(offset + run_starts)
        all_minimizers.append(mix_hash64(min_hashes[run_starts]))
    starts = np.concatenate(all_starts)
    minimizers = np.concatenate(all_minimizers)
    window_counts = np.diff(starts, append=n_windows)
    in_document = np.searchsorted(boundaries, starts, "right") % 2 == 1
    n_segments = np.where(in_document, -(-window_counts // MAX_SEGMENT_WINDOWS), 0)
    offsets_in_run = MAX_SEGMENT_WINDOWS * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    window_counts = np.minimum(
        np.repeat(window_counts, n_segments) - offsets_in_run, MAX_SEGMENT_WINDOWS
    )
    return (
        np.repeat(starts, n_segments) + offsets_in_run,
        window_counts,
        np.repeat(minimizers, n_segments),
    )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is about half the window width."""
    kgram_bytes = 8 * max(width // 16, 1)
    chunk_hashes = mix_hash64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashes = chunk_hashes[: len(data) - kgram_bytes + 1].copy()
    for offset in range(8, kgram_bytes, 8):
        hashes *= GOLDEN
        hashes += chunk_hashes[offset : offset + len(hashes)]
    covered = 1
    kgrams_per_window = width - kgram_bytes + 1
    while step := min(covered, kgrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _find_candidate_segments(
    block_id: int,
    rows: pa.RecordBatch,
    frequencies: HashFrequencies,
    width: int,
    config: PartitionConfig,
) -> Iterator[pa.Table]:
    """Yield the block's candidate duplicate segments, with ``route`` and ``twin`` columns.

    ``route`` is the partition key. ``twin`` is a back-reference to the first identical segment in
    the same document, or ``NO_BACKREF`` if the segment duplicates one with a lower ``doc_id``.
    """
    data, offsets = to_ragged_bytes(rows["text"])
    doc_ids = rows["doc_id"].fill_null(0).to_numpy()
    max_segment_bytes = width + MAX_SEGMENT_WINDOWS - 1
    sliding_view = sliding_window_view(
        np.pad(data, (0, max_segment_bytes)), max_segment_bytes
    )

    def build_segments(starts: np.ndarray, window_counts: np.ndarray) -> pa.Table:
        sizes = window_counts + width - 1
        segment_data = sliding_view[starts][
            np.arange(max_segment_bytes) < sizes[:, None]
        ]
        segments = pa.table(
            {
                "block": np.full(len(starts), block_id),
                "doc_id": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
                "start": starts,
                "text": to_binary_array(segment_data, lengths_to_offsets(sizes)),
            }
        )
        codes = _dictionary_encode_segments(segments)
        is_original = ~_is_duplicate(segments, codes)
        backrefs = np.full(len(starts), NO_BACKREF)
        backrefs[is_original] = _min_per_group(starts[is_original], codes[is_original])
        return segments.append_column("twin", [backrefs])

    starts, window_counts, minimizers = _find_segments(rows, width)
    counts = frequencies.counts(minimizers)
    starts, window_counts, minimizers, counts = (
        x[counts > 1] for x in (starts, window_counts, minimizers, counts)
    )
    segments = build_segments(starts, window_counts).append_column(
        "route", [minimizers]
    )
    is_hot = (counts > config.hot_stretches) & (segments["twin"].to_numpy() == starts)
    yield segments.filter(~is_hot)
    starts, window_counts = starts[is_hot], window_counts[is_hot]
    for chunk in slice_by_size(window_counts, 8 * WINDOW_BATCH_SIZE):
        window_starts = concat_ranges(starts[chunk], window_counts[chunk])
        single_windows = build_segments(window_starts, np.ones_like(window_starts))
        yield single_windows.append_column(
            "route", [hash_strings(to_bytes_list(single_windows["text"]))]
        )


def _dictionary_encode_segments(segments: pa.Table) -> np.ndarray:
    """Return a dictionary code per segment; segments with identical bytes share a code."""
    return segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()


def _min_per_group(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    group_min = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, codes, values)
    return group_min[codes]


def _is_duplicate(segments: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Flag segments identical to one in this table with a lower ``doc_id``; all their windows repeat."""
    doc_ids = segments["doc_id"].to_numpy()
    return doc_ids > _min_per_group(doc_ids, codes)


def _pack_shuffle_payloads(
    block_id: int, segments: pa.Table, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed payload of distinct segments per bucket.

    The remaining segments are marked locally, and their marks pass through an arbitrary bucket.
    """
    needs_shuffle = segments["twin"].to_numpy() == segments["start"].to_numpy()
    for marks in _pack_marks(segments.filter(~needs_shuffle), width)["marks"]:
        passthrough_bucket = hash_to_bucket(mix_hash64(np.array([block_id])), n_buckets)
        yield SHUFFLE_PAYLOAD_SCHEMA.batch(
            bucket=passthrough_bucket,
            block=[block_id],
            places=[None],
            texts=[None],
            marks=[marks.as_py()],
        )
    originals = segments.filter(needs_shuffle)
    bucket_ids = hash_to_bucket(originals["route"].to_numpy(), n_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    originals = originals.take(order)
    bucket_ids = bucket_ids[order]
    run_starts, lengths = run_starts_and_lengths(run_start_mask(bucket_ids))
    data, offsets = to_ragged_bytes(originals["text"])
    fields = [originals["doc_id"], originals["start"], np.diff(offsets) - width + 1]
    texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)]).to_pylist()
    yield SHUFFLE_PAYLOAD_SCHEMA.batch(
        bucket=bucket_ids[run_starts],
        block=np.full(len(run_starts), block_id),
        places=to_binary_array(
            np.rec.fromarrays(fields, LOCATION_DTYPE), lengths_to_offsets(lengths)
        ),
        texts=list(map(zstandard.ZstdCompressor(level=1).compress, texts)),
        marks=[None] * len(run_starts),
    )


def _unpack_shuffle_payloads(payloads: pa.RecordBatch, width: int) -> pa.Table:
    locations, lengths = unpack_messages(payloads["places"], LOCATION_DTYPE)
    texts = map(
        zstandard.ZstdDecompressor().decompress,
        payloads["texts"].drop_null().to_pylist(),
    )
    offsets = lengths_to_offsets(locations["windows"].astype(np.int64) + width - 1)
    return pa.table(
        {
            "block": np.repeat(payloads["block"].to_numpy(), lengths),
            "doc_id": locations["doc_id"].copy(),
            "start": locations["start"].copy(),
            "text": to_binary_array(np.frombuffer(b"".join(texts), np.uint8), offsets),
            "twin": np.full(len(locations), NO_BACKREF, np.int8),
        }
    )


def _mark_bucket_duplicates(
    payloads: Iterator[pa.RecordBatch], width: int, max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the marks for a bucket's duplicate windows.

    Duplicates are flushed whenever the buffer fills, so memory scales with the distinct segments.
    """
    buffer: list[pa.Table] = []

    def flush_duplicates() -> pa.RecordBatch:
        segments = pa.concat_tables(buffer)
        is_duplicate = _is_duplicate(segments, _dictionary_encode_segments(segments))
        buffer[:] = [segments.filter(~is_duplicate)]
        return _pack_marks(segments.filter(is_duplicate), width)

    for batch in payloads:
        yield batch.select(["block", "marks"]).drop_null().cast(MARK_SCHEMA.arrow)
        for chunk in slice_by_size(byte_lengths(batch["texts"]), max_buffer_bytes // 4):
            buffer.append(_unpack_shuffle_payloads(batch[chunk], width))
            if sum(segments.nbytes for segments in buffer) > max_buffer_bytes:
                yield flush_duplicates()
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer[0].nbytes)
    yield flush_duplicates()
    yield _pack_marks(buffer[0], width, _find_duplicate_windows(buffer[0], width))


def _find_duplicate_windows(segments: pa.Table, width: int) -> np.ndarray:
    """Return a bitmask per segment of the windows that also occur under a lower ``doc_id``.

    Segments flagged by ``_is_duplicate`` must already have been filtered out.
    """
    encoded = segments["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = to_ragged_bytes(encoded.dictionary)
    doc_ids = np.zeros(len(encoded.dictionary), np.int64)
    doc_ids[codes] = segments["doc_id"].to_numpy()
    bitmasks = np.zeros(len(doc_ids), np.int64)
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    for positions, group_sizes in SuffixSorter(data).repeats(suffixes, width):
        segment_ids = np.searchsorted(offsets, positions, "right") - 1
        min_doc_ids = np.minimum.reduceat(
            doc_ids[segment_ids], lengths_to_offsets(group_sizes)[:-1]
        )
        is_duplicate = doc_ids[segment_ids] > np.repeat(min_doc_ids, group_sizes)
        np.add.at(
            bitmasks,
            segment_ids[is_duplicate],
            1 << (positions - offsets[segment_ids])[is_duplicate],
        )
    return bitmasks[codes]


def _pack_marks(
    segments: pa.Table, width: int, bitmasks: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build one message per block marking the windows in ``bitmasks``, or all windows by default."""
    if bitmasks is None:
        bitmasks = (1 << (byte_lengths(segments["text"]) - width + 1)) - 1
    block_ids = segments["block"].to_numpy()
    order = np.flatnonzero(bitmasks)
    order = order[np.argsort(block_ids[order], kind="stable")]
    run_starts, lengths = run_starts_and_lengths(run_start_mask(block_ids[order]))
    marks = np.rec.fromarrays(
        [segments["start"], bitmasks, segments["twin"]], MARK_DTYPE
    )[order]
    return MARK_SCHEMA.batch(
        block=block_ids[order[run_starts]],
        marks=to_binary_array(marks, lengths_to_offsets(lengths)),
    )


def _resolve_marked_windows(marks: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a mask of the byte offsets at which a duplicate window starts.

    Single-window back-references are resolved first, because a longer segment may refer to one
    that was split into single windows.
    """
    is_repeated = np.zeros(n_bytes + 1, bool)
    has_backref = marks["twin"] != NO_BACKREF
    for subset in (
        marks[~has_backref],
        marks[has_backref & (marks["windows"] == 1)],
        marks[has_backref],
    ):
        bits = np.unpackbits(subset["windows"].copy().view(np.uint8), bitorder="little")
        mark_idx, window_idx = np.nonzero(
            bits.view(bool).reshape(-1, MAX_SEGMENT_WINDOWS)
        )
        backrefs = subset["twin"][mark_idx]
        is_repeated[subset["start"][mark_idx] + window_idx] = (
            backrefs == NO_BACKREF
        ) | is_repeated[backrefs + window_idx]
    return is_repeated


def _remove_marked_spans(
    rows: pa.RecordBatch, messages: pa.Table, width: int
) -> dict[str, pa.Array]:
    data, offsets = to_ragged_bytes(rows["text"])
    is_repeated = _resolve_marked_windows(
        unpack_messages(messages["marks"], MARK_DTYPE)[0], len(data)
    )
    transitions = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts = transitions[0::2]
    ends = transitions[1::2] + width - 1
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(row_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    run_starts, lengths = run_starts_and_lengths(is_span_start)
    row_idx = row_idx[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + lengths - 1]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], type=SPAN_TYPE
    )
    return {
        "spans": to_list_array(spans, span_offsets),
        "kept": to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
