"""Exact token counts without shuffling texts, using a two-tier lookup of pre-token lengths.

The first tier is a compact hash table of frequent pre-tokens, broadcast to all executors. Misses
fall back to the second tier, a per-worker cache in front of the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from revmill.llm.arrays import lengths_to_offsets, to_ragged_bytes, mix_hash64
from revmill.llm.columns import with_struct_fields
from revmill.llm.pretokens import (
    ID_BYTES,
    CachedEncoder,
    Vocabulary,
    get_worker_encoder,
)
from revmill.llm.tasks import (
    TaskSchema,
    byte_lengths,
    slice_batches,
    apply_text_udf,
    prepare_workers,
)

# A key holds the zero-padded bytes of a pre-token, with the byte length in its last byte.
KEY_BYTES = 24

TOKEN_COUNT_SCHEMA = TaskSchema(n_bytes=pa.int64(), n_tokens=pa.int64())
PRETOKEN_FREQUENCY_SCHEMA = TaskSchema(
    pretoken=pa.large_binary(), occurrences=pa.int64()
)
PRETOKEN_LENGTH_SCHEMA = TaskSchema(pretoken=pa.large_binary(), n_tokens=pa.int64())


class LengthTable:
    """An open-addressing hash table that maps short pre-tokens to their token counts.

    Full keys are stored and compared, so there are no false positives. The load factor is <= 0.5.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray) -> None:
        keys = _keys(pretokens)
        self._keys = np.zeros((2 * len(keys) + 1, keys.shape[1]), np.uint64)
        self._lengths = np.full(len(self._keys), -1, np.int16)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            inserted = np.zeros(len(pending), bool)
            inserted[np.unique(slots, return_index=True)[1]] = True
            inserted &= self._lengths[slots] < 0
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = pending[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        keys = _keys(pretokens)
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            found = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[found]] = self._lengths[slots[found]]
            is_collision = ~found & (self._lengths[slots] >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._keys)
        return lengths

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = mix_hash64(hashes + key_part)
        return (hashes % len(self._keys)).astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    table_entries: int = 1 << 17,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, matching the tokenizer library.

    A first pass over all documents selects up to ``table_entries`` of the most frequent pre-tokens
    for the broadcast table, at 52 bytes each. The table size affects only performance.

    All rows are returned, including duplicates. A null text is treated as empty. Other columns pass
    through, but existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_path))
    length_table = _build_length_table(documents, vocabulary, table_entries)
    broadcast_table = spark.sparkContext.broadcast(length_table)

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        encoder = get_worker_encoder(vocabulary.value)
        pretokens = encoder.split(texts)
        lengths = broadcast_table.value.get(pretokens.vocabulary)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = _encoded_lengths(encoder, pretokens.vocabulary.take(misses))
        offsets = lengths_to_offsets(lengths[pretokens.codes])
        return {
            "n_bytes": byte_lengths(texts),
            "n_tokens": np.diff(offsets[pretokens.bounds]),
        }

    return with_struct_fields(
        documents,
        apply_text_udf(spark, count_batch_tokens, TOKEN_COUNT_SCHEMA),
        TOKEN_COUNT_SCHEMA.types,
    )


def _build_length_table(
    documents: DataFrame, vocabulary: Broadcast[Vocabulary], max_entries: int
) -> LengthTable:
    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(vocabulary.value)
        for batch in slice_batches(batches):
            pretokens = encoder.split(batch["text"])
            fits_key = byte_lengths(pretokens.vocabulary) < KEY_BYTES
            counts = np.bincount(pretokens.codes)[fits_key]
            yield PRETOKEN_FREQUENCY_SCHEMA.batch(
                pretoken=pretokens.vocabulary.filter(fits_key), occurrences=counts
            )

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(vocabulary.value)
        for batch in batches:
            pretokens = batch["pretoken"].cast(pa.large_binary())
            yield PRETOKEN_LENGTH_SCHEMA.batch(
                pretoken=pretokens, n_tokens=_encoded_lengths(encoder, pretokens)
            )

    prepare_workers(documents.sparkSession)
    partial_counts = documents.select(col("text").cast("string")).mapInArrow(
        count_pretokens, PRETOKEN_FREQUENCY_SCHEMA.spark
    )
    total_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("total")
    )
    most_frequent = total_counts.orderBy(desc("total"), "pretoken").limit(max_entries)
    pretoken_lengths = most_frequent.mapInArrow(
        compute_lengths, PRETOKEN_LENGTH_SCHEMA.spark
    ).toArrow()
    return LengthTable(
        pretoken_lengths["pretoken"], pretoken_lengths["n_tokens"].to_numpy()
    )


def _encoded_lengths(encoder: CachedEncoder, pretokens: pa.Array) -> np.ndarray:
    return byte_lengths(encoder.packed_ids(pretokens)) // ID_BYTES


def _keys(pretokens: pa.Array) -> np.ndarray:
    data, offsets = to_ragged_bytes(pretokens)
    sizes = np.minimum(np.diff(offsets), KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[offsets[:-1]]
    keys[np.arange(KEY_BYTES) >= sizes[:, None]] = 0
    keys[:, -1] = sizes
    return keys.view(np.uint64)
