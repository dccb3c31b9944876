"""Exact medians that, unlike Spark's ``median``, never buffer a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from revmill.functions.values import ColumnLike, column, alias_columns
from revmill.operators.ordered import group_sum, running_sum, apply_window_scans


def median_and_totals(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    median_col: str,
    /,
    **totals: Column,
) -> DataFrame:
    """Return one row per group with the named ``totals`` and the exact median of non-null values.

    The median is derived from cumulative counts over a histogram of distinct values. ``totals``
    must be counts or sums, because they are pre-aggregated per value and then summed to avoid a
    second pass over the input. For an even count, the median is the mean of the two middle values.
    """
    histogram = rows.groupBy(*keys, column(value).cast("double").alias("_value")).agg(
        count(value).alias("_count"), *alias_columns(totals)
    )
    cumulative = apply_window_scans(
        histogram,
        keys,
        ["_value"],
        _through=running_sum("_count"),
        _all=group_sum("_count"),
    )
    midpoint_offset = col("_through") * 2 - col("_all")
    lower = F.min(when(midpoint_offset >= 0, col("_value")))
    upper = F.min(when(midpoint_offset > 0, col("_value")))
    return cumulative.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in totals],
        ((lower + upper) / 2).alias(median_col),
    )
