"""Monthly time series helpers. At most one row per key and month keeps window sizes bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from revmill.functions.dates import month_index
from revmill.functions.values import ColumnLike, column, case_when


def monthly_window(keys: Sequence[str], month_col: str) -> WindowSpec:
    """Build a per-key window ordered by month; range frames count calendar months, not rows."""
    return Window.partitionBy(*keys).orderBy(month_index(month_col))


def value_at_month_offset(value: ColumnLike, window: WindowSpec, offset: int) -> Column:
    """Return the value ``offset`` months later (earlier if negative), or null if no row exists."""
    return F.max(value).over(window.rangeBetween(offset, offset))


def first_positive_in_lookback(
    current: ColumnLike, fallback: ColumnLike, window: WindowSpec, months: int
) -> Column:
    """Return ``current`` if positive, else the latest positive ``fallback`` in the lookback period.

    The lookback covers the previous ``months`` calendar months. The result is a struct of
    ``value`` and ``months_back``, or null if no candidate is positive.
    """
    candidates = [column(current)]
    candidates += [
        value_at_month_offset(fallback, window, -lag) for lag in range(1, months + 1)
    ]
    return case_when(
        (value > 0, struct(value.alias("value"), lit(lag).alias("months_back")))
        for lag, value in enumerate(candidates)
    )
