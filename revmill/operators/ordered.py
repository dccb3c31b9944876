"""Window functions for groups that may be too large for one task.

A standard window sends each group to a single task. ``apply_window_scans`` first detects hot keys
and range-partitions their rows, by key and sort order, into slices of roughly equal size. Windows
then run within each slice, and the state needed from the group's other slices (a count, a sum or
a boundary value) is carried over from a small summary. All other groups use a standard window.

Groups with a calendar-bounded size, such as one row per month, can use a standard window directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from revmill.functions.values import ColumnLike, column, zero_if_null
from revmill.operators.joins import null_safe_join
from revmill.operators.skew import detect_hot_keys, get_hot_key_threshold
from revmill.sources.scratch import materialize, materialize_with_metrics

SLICE_COL = "_slice"
UNSLICED = -1


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into three phases.

    ``summary`` aggregates a group's rows within one slice, given their sort key. ``carry`` derives
    each slice's carryover value from a window over the group's slice summaries. ``result`` combines
    a window within the slice with that carryover, which is null for unsliced groups.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[WindowSpec, Column], Column]


def position() -> WindowScan:
    """Compute the 1-based row number within the group."""
    return _row_number_scan(row_number())


def rank() -> WindowScan:
    """Compute the rank within the group: 1 plus the number of rows that sort strictly earlier."""
    return _row_number_scan(F.rank())


def running_sum(value: ColumnLike) -> WindowScan:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return WindowScan(
        lambda sort_key: F.sum(value),
        lambda sums, summary_window: F.sum(sums).over(_preceding_frame(summary_window)),
        lambda rows, carry: zero_if_null(carry)
        + zero_if_null(F.sum(value).over(_cumulative_frame(rows))),
    )


def running_min(value: ColumnLike) -> WindowScan:
    """Compute the cumulative minimum through the current row, ignoring nulls."""
    return WindowScan(
        lambda sort_key: F.min(value),
        lambda minima, summary_window: F.min(minima).over(
            _preceding_frame(summary_window)
        ),
        lambda rows, carry: least(carry, F.min(value).over(_cumulative_frame(rows))),
    )


def group_sum(value: ColumnLike) -> WindowScan:
    """Compute the group total for every row in the group."""
    return WindowScan(
        lambda sort_key: F.sum(value),
        lambda sums, summary_window: F.sum(sums).over(_unbounded_frame(summary_window)),
        lambda rows, carry: coalesce(carry, F.sum(value).over(_unbounded_frame(rows))),
    )


def first_value(value: ColumnLike) -> WindowScan:
    """Get the value from the group's first row."""
    wrapped = struct(column(value).alias("value"))
    return WindowScan(
        lambda sort_key: min_by(wrapped, sort_key),
        lambda values, summary_window: first(values).over(
            _cumulative_frame(summary_window)
        ),
        lambda rows, carry: coalesce(
            carry, first(wrapped).over(_cumulative_frame(rows))
        )["value"],
    )


def previous_value(value: ColumnLike) -> WindowScan:
    """Get the previous row's value (``lag``), or null on the group's first row."""
    return _offset_scan(value, max_by, lag)


def next_value(value: ColumnLike) -> WindowScan:
    """Get the next row's value (``lead``), or null on the group's last row."""
    return _offset_scan(value, min_by, lead)


def apply_window_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    /,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, computed over each group in ascending order with nulls first.

    Null keys form their own group; with no keys, the whole table is one group. Negate a value to
    sort descending, or sort by ``isNull()`` first to put nulls last. The input is eagerly
    materialized to shared storage, because the rest of the plan depends on its size.
    """
    unsliced = rows.withColumn(SLICE_COL, lit(UNSLICED))
    staged, metrics = materialize_with_metrics(unsliced, "groups", rows=count("*"))
    partition_cols = list(keys) or [SLICE_COL]
    key_hash = xxhash64(*partition_cols)
    carry_cols = dict.fromkeys(scans, lit(None))
    if metrics["rows"] > get_hot_key_threshold(rows.sparkSession) and (
        hot_keys := detect_hot_keys(staged, key_hash)
    ):
        is_hot_key = key_hash.isin(hot_keys)
        sliced = _slice(staged.filter(is_hot_key), keys, order_by)
        partition_cols = [SLICE_COL, *keys]
        carryover = broadcast(_compute_slice_carryover(sliced, keys, order_by, scans))
        staged = staged.filter(~is_hot_key).unionByName(
            null_safe_join(sliced, carryover, partition_cols, "left"),
            allowMissingColumns=True,
        )
        carry_cols = {name: col(_carry_column_name(name)) for name in scans}
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    result_cols = {
        name: scan.result(window, carry_cols[name]) for name, scan in scans.items()
    }
    return staged.withColumns(result_cols).drop(
        SLICE_COL, *map(_carry_column_name, scans)
    )


def _slice(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition rows into slices, materialized so recomputation cannot shift boundaries."""
    partitioned = rows.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned.withColumn(SLICE_COL, spark_partition_id()), "slices"
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Compute each scan's carryover value per slice and group.

    Slices are contiguous ranges, so the result has fewer rows than slices plus hot keys.
    """
    sort_key = struct(*order_by)
    scans_by_col = {_carry_column_name(name): scan for name, scan in scans.items()}
    summaries = sliced.groupBy(SLICE_COL, *keys).agg(
        *[scan.summary(sort_key).alias(name) for name, scan in scans_by_col.items()]
    )
    window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    carry_cols = [
        scan.carry(col(name), window).alias(name) for name, scan in scans_by_col.items()
    ]
    return summaries.select(SLICE_COL, *keys, *carry_cols)


def _row_number_scan(rank_expr: Column) -> WindowScan:
    return WindowScan(
        lambda sort_key: count("*"),
        lambda counts, summary_window: F.sum(counts).over(
            _preceding_frame(summary_window)
        ),
        lambda rows, carry: zero_if_null(carry).cast("bigint") + rank_expr.over(rows),
    )


def _offset_scan(
    value: ColumnLike,
    boundary_agg: Callable[..., Column],
    offset_fn: Callable[..., Column],
) -> WindowScan:
    def compute_result(rows: WindowSpec, carry: Column) -> Column:
        is_boundary = offset_fn(SLICE_COL).over(rows).isNull()
        return when(is_boundary, carry).otherwise(offset_fn(value).over(rows))

    return WindowScan(
        lambda sort_key: boundary_agg(value, sort_key),
        lambda boundary_values, summary_window: offset_fn(boundary_values).over(
            summary_window
        ),
        compute_result,
    )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
