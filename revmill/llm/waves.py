"""Salted cogroup of bounded groups with arbitrarily many rows, without overloading any task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from revmill.operators.joins import lookup


def salted_cogroup(
    bounded_df: DataFrame,
    skewed_df: DataFrame,
    on: str,
    id_col: str,
    row_weight: Column,
) -> PandasCogroupedOps:
    """Cogroup by key, salting ``skewed_df`` into buckets with a total ``row_weight`` of about 1.

    Rows of ``bounded_df`` are replicated to every bucket of their key, or dropped if unmatched.
    ``skewed_df`` is read more than once, so it should be materialized.
    """
    salt_counts = skewed_df.groupBy(on).agg(ceil(F.sum(row_weight)).alias("waves"))
    with_salt_counts = lookup(skewed_df, salt_counts, on, "inner", spread_by=[id_col])
    salted = with_salt_counts.withColumn("wave", pmod(xxhash64(id_col), "waves"))
    all_salts = explode(sequence(lit(0), col("waves") - 1))
    replicated = bounded_df.join(salt_counts, on).withColumn("wave", all_salts)
    # Spark rejects a cogroup whose sides share column lineage, so re-alias the columns of each.
    left, right = (
        side.toDF(*side.columns).groupBy(on, "wave") for side in (replicated, salted)
    )
    return left.cogroup(right)
