"""Queries that run each operator with production settings on the corpus tables in a source folder.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. For operators that
produce text or files, the query reports counts and checksums of the output.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from revmill.functions.values import zero_if_null
from revmill.llm.arrays import to_ragged_array
from revmill.llm.decontamination import mark_contamination
from revmill.llm.jaccard_join import JaccardJoin, SimilarityConfig
from revmill.llm.mixing import mix_sources, compute_temperature_weights
from revmill.llm.neighbours import TreeIndex
from revmill.llm.quality import QualityModel, train_quality_model
from revmill.llm.repeated_spans import remove_repeated_spans
from revmill.llm.token_counts import count_tokens
from revmill.llm.token_shards import TokenShards, write_token_shards
from revmill.sources.scratch import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
QUALITY_THRESHOLD = 0.7
SOURCE_EXPONENT = 0.5
QUERY_STRIDE, NEIGHBOURS = 20, 20
MIN_REPEAT_BYTES = 50
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, percent=90)


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_corpus_table(spark, source, "documents")
    counts = count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def write_and_checksum_tokens(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids in ``doc_id`` order, then checksum them from the files."""
    shards = write_token_shards(
        read_corpus_table(spark, source, "documents"),
        output_dir or scratch_path(spark, "tokens"),
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return token_checksums(shards)


def token_checksums(shards: TokenShards) -> DataFrame:
    """Return each stored document's offset, token count and checksum.

    The checksum is the CRC-32 of its token ids as little-endian 32-bit integers.
    """

    @arrow_udf("long")
    def checksum(input_ids: pa.Array) -> pa.Array:
        ids, offsets = to_ragged_array(input_ids)
        ids_int32 = ids.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids_int32[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    ids_crc32 = checksum("input_ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", ids_crc32)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return TreeIndex(embeddings).search(queries, NEIGHBOURS)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are never trained on."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return train_quality_model(read_corpus_table(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scored = build_quality_model(spark, source).score(
        read_corpus_table(spark, source, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, source, "documents")
    return mix_sources(
        documents, compute_temperature_weights(documents, SOURCE_EXPONENT)
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document statistics."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    n_bytes = zero_if_null(octet_length("text")).cast("long")
    return remove_repeated_spans(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 90% word-trigram Jaccard similarity."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return JaccardJoin(documents, NEAR_DUPLICATE_CONFIG).components()


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words per document fall in a benchmark 10-gram, and which items match."""
    marked = mark_contamination(
        read_corpus_table(spark, source, "documents").select("doc_id", "text"),
        read_corpus_table(spark, source, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
