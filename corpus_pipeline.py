"""Pipeline that converts raw documents into shuffled token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the source directory. Intermediate
results are checkpointed as Parquet on shared storage, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input columns, including any extra
ones, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revmill.llm import queries
from revmill.llm.columns import pack_row, unpack_row
from revmill.llm.decontamination import remove_contaminated
from revmill.llm.jaccard_join import JaccardJoin
from revmill.llm.mixing import mix_sources, compute_temperature_weights
from revmill.llm.tasks import store
from revmill.llm.token_shards import write_token_shards
from revmill.sources.scratch import scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    scored_df = queries.build_quality_model(spark, sf_dir).score(
        docs.select("text", pack_row())
    )
    return unpack_row(scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one. Documents with no words never match and are all kept.
    """
    return JaccardJoin(docs).representatives()


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter benchmark items must match in full. Documents with no words are kept, and duplicate
    rows are either all kept or all dropped.
    """
    return remove_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    Upsampled copies keep their original ID. A null source is treated as its own group.
    """
    weights = compute_temperature_weights(docs, queries.SOURCE_EXPONENT)
    return unpack_row(
        mix_sources(docs.select("doc_id", "source", "text", pack_row()), weights)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token ID shards in the shuffled input order and return checksums of the written data.

    Every row is written. Null text produces only the end-of-document token.
    """
    tokenizer_path = queries.resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    path = target or scratch_path(spark, "tokens")
    shards = write_token_shards(docs, path, tokenizer_path, queries.END_ID, order_by=())
    return queries.token_checksums(shards)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("mixing", mix_and_shuffle),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token shards are written to ``target``, which must be an unused directory. If it is omitted,
    they go to a scratch directory that is removed when the application ends.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs, _ = store(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, target)
