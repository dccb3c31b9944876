"""Find strings at edit distance 1 without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    encode,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)

BYTES_PER_CHAR = 4
# Sentinel ``gap`` value for an unmodified string, which matches a deletion at any position.
ANY_POSITION = 0


def find_single_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all string pairs ``a < b`` that differ by one insertion, deletion or substitution.

    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting a character from one yields the other. Joining on hashes of these
    deletion variants therefore produces only true pairs, except for hash collisions, which the
    final Levenshtein check removes. Each variant shuffles three numbers, regardless of its length.

    Neither side is broadcast. Spark would estimate the variants' size from the compressed input,
    even though there is one variant per character, and collect them all on the driver.
    """
    # A fixed-width encoding allows deleting a character by offset without scanning the prefix.
    encoded = df.select(
        encode(text_col, "UTF-32").alias("letters"), col(text_col).alias("label")
    )
    labels = encoded.select(xxhash64("letters").alias("id"), "label")
    char_offsets = sequence(lit(1), length("letters"), lit(BYTES_PER_CHAR))
    variant_hash = xxhash64(overlay("letters", lit(b""), "gap", BYTES_PER_CHAR))
    variants = (
        encoded.filter("label <> ''")
        .withColumn("id", xxhash64("letters"))
        .withColumn("gap", explode(char_offsets))
        .select("id", "gap", variant_hash.alias("form"))
    )
    originals = labels.select(
        "id", lit(ANY_POSITION).alias("gap"), col("id").alias("form")
    )
    left = variants.withColumn("gap", explode(array("gap", lit(ANY_POSITION))))
    right = variants.unionByName(originals).withColumnRenamed("id", "other_id")
    matches = left.join(right.hint("merge"), ["form", "gap"]).filter("id <> other_id")
    candidates = matches.select("id", "other_id").distinct()
    return (
        candidates.join(labels.toDF("id", "one").hint("merge"), "id")
        .join(labels.toDF("other_id", "other").hint("merge"), "other_id")
        .filter(levenshtein("one", "other", 1) == 1)
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .distinct()
    )
