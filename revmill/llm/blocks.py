"""Block-based corpus storage with batched message passing between blocks.

One Spark row per shingle or byte is too expensive for operators that work at that granularity.
Instead, documents are materialized once as compressed blocks, giving every row and byte a stable
address. Each shuffled row then packs all the data for one (block, bucket) pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type

from revmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    find_sorted_indices,
    run_start_mask,
    run_starts_and_lengths,
    unique_counts,
)
from revmill.llm.columns import ROW_STRUCT_COL, temp_column_name
from revmill.llm.tasks import (
    TaskSchema,
    byte_lengths,
    slice_batches,
    prepare_workers,
    release_memory,
    store,
)

LOW_32_BITS_MASK = 0xFFFFFFFF

BLOCK_SCHEMA = TaskSchema(block=pa.int64(), text_bytes=pa.int64(), packed=pa.binary())
HASH_COUNT_SCHEMA = TaskSchema(
    block=pa.int64(), bucket=pa.int64(), tails=pa.binary(), counts=pa.binary()
)

# Parquet options tuned for a small number of large, already compressed rows.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class DocumentBlocks:
    """Documents with all their columns, stored in blocks of about ``block_bytes`` of ``text``."""

    def __init__(self, documents: DataFrame, block_bytes: int) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for batch in slice_batches(batches, block_bytes):
                payload = _serialize(batch)
                size = byte_lengths(batch["text"]).sum()
                yield BLOCK_SCHEMA.batch(
                    block=[next(block_ids)], text_bytes=[size], packed=[payload]
                )

        prepare_workers(documents.sparkSession)
        required_cols = {
            "doc_id": col("doc_id").cast("long"),
            "text": col("text").cast("string"),
        }
        typed_df = documents.withColumns(required_cols)
        renamed_df = typed_df.toDF(
            *[
                name if name in required_cols else temp_column_name()
                for name in typed_df.columns
            ]
        )
        blocks_df = renamed_df.mapInArrow(serialize_blocks, BLOCK_SCHEMA.spark)
        stored_df, metrics = store(
            blocks_df, "blocks", BLOCK_WRITE_OPTIONS, size=F.sum("text_bytes")
        )
        self._row_type = to_arrow_type(typed_df.schema.toNullable())
        self._stored = stored_df.select("block", "packed")
        self.text_bytes = metrics["size"] or 0

    def buckets(self, bucket_bytes: int) -> int:
        """Return the number of buckets needed for about ``bucket_bytes`` of text per bucket."""
        return max(math.ceil(self.text_bytes / bucket_bytes), 1)

    def count_repeats(
        self, hash_fn: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
    ) -> DataFrame:
        """Count 64-bit hashes across all blocks and return messages for ``HashFrequencies``.

        Counts are pre-aggregated per block, so frequent hashes do not cause bucket skew. Each
        block receives totals only for its hashes that occur more than once in the corpus.
        """

        def count_block_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"], batch["packed"], strict=True
                ):
                    fingerprints, counts = unique_counts(
                        _fingerprints(hash_fn(_deserialize(payload)), num_buckets)
                    )
                    starts, lengths = run_starts_and_lengths(
                        run_start_mask(fingerprints >> 32)
                    )
                    offsets = lengths_to_offsets(lengths)
                    yield HASH_COUNT_SCHEMA.batch(
                        block=pa.repeat(block_id, len(starts)),
                        bucket=fingerprints[starts] >> 32,
                        tails=to_binary_array(fingerprints.astype(np.uint32), offsets),
                        counts=to_binary_array(
                            _saturating_cast(counts, np.uint16), offsets
                        ),
                    )
            release_memory()

        partial_counts_df = self._stored.mapInArrow(
            count_block_hashes, HASH_COUNT_SCHEMA.spark
        )
        return partial_counts_df.groupBy("bucket").applyInArrow(
            _filter_duplicate_hashes, HASH_COUNT_SCHEMA.spark
        )

    def deliver(
        self,
        messages: DataFrame,
        block_fn: Callable[[int, pa.RecordBatch, pa.Table], Iterable[pa.RecordBatch]],
        output_schema: TaskSchema,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's ID, rows and cogrouped messages (possibly empty)."""

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            batch = _deserialize(block["packed"][0])
            results = list(block_fn(block["block"][0].as_py(), batch, block_messages))
            release_memory()
            return pa.Table.from_batches(results, output_schema.arrow)

        cogrouped = self._stored.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(process_block, output_schema.spark)

    def annotate(
        self,
        messages: DataFrame,
        annotate_fn: Callable[[pa.RecordBatch, pa.Table], Mapping[str, Any]],
        annotation_schema: TaskSchema,
    ) -> DataFrame:
        """Return each document as a ``ROW_STRUCT_COL`` struct plus the ``annotate_fn`` columns."""
        row_type = self._row_type
        output_schema = TaskSchema(
            **{ROW_STRUCT_COL: row_type}, **annotation_schema.types
        )

        def annotate_block(
            _: int, batch: pa.RecordBatch, block_messages: pa.Table
        ) -> list[pa.RecordBatch]:
            row_structs = (
                batch.rename_columns(row_type.names).to_struct_array().cast(row_type)
            )
            return [
                output_schema.batch(
                    **{ROW_STRUCT_COL: row_structs},
                    **annotate_fn(batch, block_messages),
                )
            ]

        return self.deliver(messages, annotate_block, output_schema)


class HashFrequencies:
    """Lookup of corpus-wide frequencies for the hashes in one block.

    A hash is fingerprinted by its bucket and low 32 bits, so about one in a few thousand collides
    with another and shares its count. A count of 1 is exact, and counts are consistent across
    blocks.
    """

    def __init__(self, messages: pa.Table, num_buckets: int) -> None:
        sorted_messages = messages.sort_by("bucket")
        low_bits, lengths = unpack_messages(sorted_messages["tails"], np.uint32)
        self._prints = (
            np.repeat(sorted_messages["bucket"].to_numpy() << 32, lengths) | low_bits
        )
        self._counts = np.append(
            unpack_messages(sorted_messages["counts"], np.uint32)[0], np.uint32(1)
        )
        self._buckets = num_buckets

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each hash."""
        return self._counts[
            find_sorted_indices(self._prints, _fingerprints(hashes, self._buckets))
        ]


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its high 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def unpack_messages(
    messages: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary messages into a flat array of values and the number of values per message."""
    data, offsets = to_ragged_bytes(messages)
    values = data.view(dtype)
    return values, np.diff(offsets) // values.itemsize


def _fingerprints(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_bucket(hashes, num_buckets) << 32 | (
        hashes & LOW_32_BITS_MASK
    ).astype(np.int64)


def _filter_duplicate_hashes(announced: pa.Table) -> pa.Table:
    low_bits, lengths = unpack_messages(announced["tails"], np.uint32)
    counts, _ = unpack_messages(announced["counts"], np.uint16)
    sorted_keys = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts, blocks_per_hash = run_starts_and_lengths(run_start_mask(sorted_keys >> 32))
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    totals = np.empty(len(low_bits), np.uint32)
    totals[order] = np.repeat(_saturating_cast(sums, np.uint32), blocks_per_hash)
    is_duplicate = totals > 1
    offsets = lengths_to_offsets(is_duplicate)[lengths_to_offsets(lengths)]
    duplicate_counts = HASH_COUNT_SCHEMA.table(
        block=announced["block"].to_numpy(),
        bucket=announced["bucket"].to_numpy(),
        tails=to_binary_array(low_bits[is_duplicate], offsets),
        counts=to_binary_array(totals[is_duplicate], offsets),
    )
    return duplicate_counts.filter(np.diff(offsets) > 0)


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
