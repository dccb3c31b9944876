"""Top-N and latest-record selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from revmill.functions.values import ColumnLike


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int = 1,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in the ``place`` column.

    Spark applies the limit in every task before the shuffle (for ``n`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(col(place) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` values."""
    order_by = [desc(name) for name in version_cols]
    return top_n_per_key(df, keys, order_by, place="_place").drop("_place")
