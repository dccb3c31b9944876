"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

# A key is hot if its row count exceeds this setting.
ROWS_PER_KEY_SETTING = "spark.revmill.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 10_000

# Any key ranked beyond this limit accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 2_000
# Expected number of sampled rows for a key at the hot key threshold.
EXPECTED_SAMPLE_HITS = 30


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def detect_hot_keys(
    df: DataFrame, key_hash: Column, count_col: str | None = None
) -> list[int]:
    """Return the hashes of hot keys, estimated from a small sample of the input.

    Sampling is skipped if the input has one row per key with its frequency in ``count_col``. The
    result only controls partitioning, so a bad estimate affects performance but not correctness.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if count_col:
        fraction = 1.0
        counts = df.select(key_hash.alias("key"), col(count_col).alias("count"))
    else:
        fraction = min(EXPECTED_SAMPLE_HITS / threshold, 1.0)
        counts = (
            df.select(key_hash.alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
        )
    hot_keys = counts.filter(col("count") > threshold * fraction).orderBy(desc("count"))
    return [row["key"] for row in hot_keys.take(MAX_HOT_KEYS)]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcast_candidate(df: DataFrame) -> bool:
    """Check whether the total size of a DataFrame's source files is within the broadcast threshold.

    Files are compressed, so this is not an upper bound and must not be used to force a broadcast.
    It only indicates that Spark is likely to broadcast, making hot key detection unnecessary.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes <= get_broadcast_threshold(df.sparkSession)
