"""Token ids stored as Parquet list columns, for training and for selective reads.

A dataset is a directory with two tables. ``tokens`` has one file per shard and one row per
document. ``manifest`` has one row per shard with its offset in the global token stream; it is
written last, so its presence marks the dataset as complete. Tasks therefore do not need the sizes
of other shards, and every text is tokenized only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from revmill.functions.values import ColumnLike
from revmill.llm.arrays import to_list_array
from revmill.llm.pretokens import Vocabulary, get_worker_encoder
from revmill.llm.tasks import (
    SHUFFLE_CLEANUP_CONF,
    TaskSchema,
    slice_batches,
    prepare_workers,
)
from revmill.session import session_settings

TOKEN_SCHEMA = TaskSchema(
    doc_id=pa.int64(),
    shard=pa.int32(),
    shard_offset=pa.int64(),
    n_tokens=pa.int64(),
    input_ids=pa.list_(pa.int32()),
)
MANIFEST_SCHEMA = "shard int, n_documents long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings. Readers can skip row groups and, via the page index, pages."""

    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 128
    dictionary_ids: bool = True

    def options(self) -> dict[str, str | int | bool]:
        """Return writer options. Version 2 pages delta-encode integers that have no dictionary."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#input_ids.list.element": self.dictionary_ids,
        }


class TokenShards:
    """Reader for a token dataset. ``start`` is a document's offset in the global token stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tokens = spark.read.schema(TOKEN_SCHEMA.spark).parquet(f"{path}/tokens")
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``input_ids`` for every document.

        Filters on ``doc_id`` and ``n_tokens`` are pushed down, and ids are read only if selected.
        """
        return self._placed(self._tokens)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range ``[start, stop)``, trimmed to it."""
        shard_stop = col("shard_start") + col("shard_tokens")
        shards_in_range = self.manifest.filter(
            (col("shard_start") < stop) & (shard_stop > start)
        )
        shard_position = struct("shard", "shard_start")
        first, last = shards_in_range.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or start >= stop:
            return self.documents().filter(lit(False))
        shard = col("shard")
        offset = col("shard_offset")
        candidates = self._tokens.filter(
            shard.between(first.shard, last.shard)
            & ((shard < last.shard) | (offset < stop - last.shard_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "input_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlapping = self._placed(candidates).filter(length > 0)
        return overlapping.withColumns(
            {"start": slice_start, "n_tokens": length, "input_ids": ids}
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        """Add global ``start`` offsets. The broadcast holds only two numbers per writer task."""
        shard_starts = broadcast(self.manifest.select("shard", "shard_start"))
        start = (col("shard_start") + col("shard_offset")).alias("start")
        return tokens.join(shard_starts, "shard").select(
            "doc_id", start, "n_tokens", "input_ids"
        )


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    order_by: Sequence[ColumnLike] = ("doc_id",),
    layout: FileLayout = FileLayout(),
) -> TokenShards:
    """Tokenize each full ``text``, append ``eos_id``, and write a dataset to an unused ``path``.

    Documents are sorted by ``order_by`` ascending, with nulls first and ties broken by text hash.
    An empty ``order_by`` preserves the input order and avoids a shuffle.

    All rows are written, including duplicates. A null or empty text yields only ``eos_id``. Columns
    other than ``doc_id`` and ``text`` are dropped, and empty input produces an empty dataset.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_path))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_batches(batches):
            ids, offsets = get_worker_encoder(vocabulary.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield TOKEN_SCHEMA.batch(
                doc_id=batch["doc_id"],
                shard=np.full(len(batch), shard),
                shard_offset=tokens_written + offsets[:-1],
                n_tokens=np.diff(offsets),
                input_ids=to_list_array(ids, offsets),
            )
            tokens_written += len(ids)

    ordered = documents.orderBy(*order_by, xxhash64("text")) if order_by else documents
    texts = ordered.select(col("doc_id").cast("long"), col("text").cast("string"))
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        encoded = texts.mapInArrow(encode_shard, TOKEN_SCHEMA.spark)
        encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
    _write_manifest(spark, path)
    return TokenShards(spark, path)


def _write_manifest(spark: SparkSession, path: str) -> None:
    tokens = spark.read.schema(TOKEN_SCHEMA.spark).parquet(f"{path}/tokens")
    shard_stats = tokens.groupBy("shard").agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_stats.withColumn("shard_start", shard_start).write.parquet(f"{path}/manifest")
