"""Aggregate expressions that use partial aggregation, so large groups need no extra memory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count_if,
    expr,
    size,
    sort_array,
    when,
)

from revmill.functions.values import (
    TOTAL_TYPE,
    ColumnLike,
    column,
    zero_if_null,
    yes_no_flag,
)


def total(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Sum the amounts that match an optional condition, returning null if there are none."""
    return F.sum(amount if condition is None else when(condition, column(amount))).cast(
        TOTAL_TYPE
    )


def sum_if_or_zero(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Sum the amounts that match an optional condition, returning 0 if there are none."""
    return zero_if_null(total(amount, condition))


def amount_if(condition: Column, amount: ColumnLike) -> Column:
    """Return the amount if the condition is true, else 0, so non-matching rows sum as 0."""
    return when(condition, column(amount)).otherwise(0)


def conditional_totals(
    amount: ColumnLike, conditions: Mapping[str, Column]
) -> list[Column]:
    """Return one aliased sum per condition, computed in a single pass; null if no rows match."""
    return [
        total(amount, condition).alias(name) for name, condition in conditions.items()
    ]


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aliased row count per condition, computed in a single pass."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def any_flag(condition: Column) -> Column:
    """Return ``Y`` if any row in the group matches the condition, otherwise ``N``."""
    return yes_no_flag(count_if(condition) > 0)


def concat_ordered(value_col: str, order_col: str) -> Column:
    """Concatenate non-null values in order with ``", "``, keeping duplicates; null if none.

    This buffers the entire group, so use it only for groups created by exploding a single row.
    """
    return expr(f"listagg(`{value_col}`, ', ') WITHIN GROUP (ORDER BY `{order_col}`)")


def concat_distinct(value_col: ColumnLike, separator: str = ",") -> Column:
    """Concatenate the distinct non-null values in sorted order, returning null if there are none.

    Values are deduplicated before the shuffle, so a group's state is no larger than its result.
    """
    distinct_values = sort_array(collect_set(value_col))
    return when(size(distinct_values) > 0, array_join(distinct_values, separator))
