"""Temporal joins between entities and their events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from revmill.functions.aggregates import conditional_counts
from revmill.operators.joins import lookup
from revmill.operators.ordered import running_sum, apply_window_scans


def get_earliest_events(
    events: DataFrame, keys: Sequence[str], time_col: str, payload_cols: Sequence[str]
) -> DataFrame:
    """Return each key's earliest time and payload; ties go to the smallest payload, nulls last."""
    grouped = events.filter(isnotnull(time_col)).groupBy(*keys)
    tiebreakers = [expr for name in payload_cols for expr in (isnull(name), name)]
    earliest = grouped.agg(F.min(struct(time_col, *tiebreakers)).alias("_first"))
    return earliest.select(
        *keys, *[f"_first.{name}" for name in (time_col, *payload_cols)]
    )


def join_first_event_after(
    entities: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    time_col: str,
    payload_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join each entity to its earliest event at or after ``start_col``.

    Entities must be unique by ``keys``, so that each event matches at most one entity.
    """
    events = events.select(*keys, time_col, *payload_cols).filter(isnotnull(time_col))
    joined = lookup(
        events, entities.select(*keys, start_col), keys, "inner", spread_by=[time_col]
    )
    # Hash-aggregate to the earliest time per payload first, leaving few rows to sort.
    eligible = joined.filter(col(time_col) >= col(start_col))
    earliest = eligible.groupBy(*keys, *payload_cols).agg(
        F.min(time_col).alias(time_col)
    )
    if payload_cols:
        earliest = get_earliest_events(earliest, keys, time_col, payload_cols)
    return entities.join(earliest, list(keys), "left")


def count_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    time_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add to each interval a count per condition of its key's events in ``[start, end)``.

    A null end is unbounded; a null start or key matches no events. Interval rows are deduplicated.
    """
    bounds = aggregate_interval_bounds(intervals, key, start_col, end_col)
    with_bounds = lookup(events, bounds, key, "inner", spread_by=[time_col])
    segments = with_bounds.groupBy(
        key, interval_segment_start(time_col).alias(time_col)
    )
    counts = segments.agg(*conditional_counts(conditions))
    return sum_in_intervals(
        intervals, counts, key, start_col, end_col, time_col, list(conditions)
    )


def aggregate_interval_bounds(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute each key's earliest and latest interval bounds for ``interval_segment_start``."""
    return intervals.groupBy(key).agg(
        F.min(start_col).alias("first_start"),
        F.max(start_col).alias("last_start"),
        F.min(end_col).alias("first_end"),
        greatest(F.max(start_col), F.max(end_col)).alias("last_border"),
    )


def interval_segment_start(time_col: str) -> Column:
    """Map an event time to a representative time that falls in the same intervals.

    Returns null before the first interval. Requires the ``aggregate_interval_bounds`` columns.
    Events with no boundary between them usually map to the same time, so they can be aggregated
    before sorting: a key with one interval has two segments regardless of its event count.
    """
    event_time = col(time_col)
    in_all_intervals = (event_time >= col("last_start")) & (
        event_time < col("first_end")
    )
    return (
        when(event_time >= col("last_border"), col("last_border"))
        .when(in_all_intervals, col("last_start"))
        .when(event_time >= col("first_start"), event_time)
    )


def sum_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    time_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` for each distinct interval over its key's events in ``[start, end)``.

    A join would pair every event of a hot key with every one of its intervals. Instead, events
    and interval boundaries are unioned into one timeline, and each sum is the running sum at the
    interval's end minus the running sum at its start.
    """
    valid_events = events.filter(isnotnull(key) & isnotnull(time_col))
    is_empty = isnull(start_col) | (col(end_col) < col(start_col))
    effective_end = when(is_empty, col(start_col)).otherwise(col(end_col))
    endpoints = array(
        struct(col(start_col).alias("_at"), lit(-1).alias("_sign")),
        struct(effective_end.alias("_at"), lit(1).alias("_sign")),
    )
    boundaries = intervals.distinct().select(
        key, struct("*").alias("_row"), inline(endpoints)
    )
    event_points = valid_events.select(key, col(time_col).alias("_at"), *measures)
    # Boundaries sort before events at the same time; the hash lets tied boundaries span slices.
    order_by = [isnull("_at"), "_at", isnull("_sign"), xxhash64("_row")]
    timeline = apply_window_scans(
        event_points.unionByName(boundaries, allowMissingColumns=True),
        [key],
        order_by,
        **{name: running_sum(name) for name in measures},
    )
    return (
        timeline.filter(isnotnull("_sign"))
        .groupBy(key, "_row")
        .agg(*[F.sum(col(name) * col("_sign")).alias(name) for name in measures])
        .select("_row.*", *measures)
    )
