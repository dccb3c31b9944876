"""Compute working time between two wall-clock timestamps in constant time per row.

The cumulative working time up to a timestamp is derived from the number of full weeks, the
weekday and the time of day. The working time in an interval is the difference between the
cumulative values at its endpoints, so the cost does not depend on the interval's length.

The formulas are SQL strings so that DataFrame code and the SQL function share one definition.
``start`` and ``end`` must therefore be column names or SQL expressions.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from revmill.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from revmill.settings import THURSDAY, WorkCalendar


def working_micros(
    start: str, end: str, calendar: WorkCalendar = WorkCalendar()
) -> Column:
    """Return working time in microseconds, or 0 for an empty, reversed or null interval."""
    return expr(
        f"IF(({start}) < ({end}), {_working_micros_sql(start, end, calendar)}, 0)"
    )


def working_hours(
    start: str,
    end: str,
    calendar: WorkCalendar = WorkCalendar(),
    *,
    clamp: bool = False,
) -> Column:
    """Return total working time rounded to hours, or 0 for an empty, reversed or null interval.

    If the interval falls entirely before opening time on a single working day, the result is the
    negated number of hours from ``end`` to opening time. Set ``clamp`` to return 0 instead.
    """
    return expr(_rounded_hours_sql(start, end, calendar, clamp))


def register_working_hours(
    spark: SparkSession,
    name: str = "business_hours",
    calendar: WorkCalendar = WorkCalendar(),
    *,
    clamp: bool = False,
) -> None:
    """Register ``working_hours`` as the temporary SQL function ``name(start, end)``."""
    body = _rounded_hours_sql("span_start", "span_end", calendar, clamp)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        f"(span_start TIMESTAMP_NTZ, span_end TIMESTAMP_NTZ) RETURNS BIGINT RETURN {body}"
    )


def _rounded_hours_sql(
    start: str, end: str, calendar: WorkCalendar, clamp: bool
) -> str:
    hours = f"({_working_micros_sql(start, end, calendar)} + {MICROS_PER_HOUR // 2}) DIV {MICROS_PER_HOUR}"
    if not clamp:
        micros_until_open = (
            f"({_time_to_micros(calendar.opens)} - {_time_of_day_sql(end)})"
        )
        is_before_open = f"{_day_index_sql(start)} = {_day_index_sql(end)} AND {_is_working_day_sql(end, calendar)} AND {micros_until_open} > 0"
        hours = f"IF({is_before_open}, -(({micros_until_open} + {MICROS_PER_HOUR // 2}) DIV {MICROS_PER_HOUR}), {hours})"
    return f"IF(({start}) < ({end}), {hours}, 0)"


def _working_micros_sql(start: str, end: str, calendar: WorkCalendar) -> str:
    return f"({_cumulative_working_micros_sql(end, calendar)} - {_cumulative_working_micros_sql(start, calendar)})"


def _cumulative_working_micros_sql(timestamp: str, calendar: WorkCalendar) -> str:
    workdays = set(calendar.working_days)
    workday_micros = _time_to_micros(calendar.closes) - _time_to_micros(calendar.opens)
    prior_workday_counts = ", ".join(
        str(sum(day < weekday for day in workdays)) for weekday in range(7)
    )
    full_days = f"FLOOR({_day_index_sql(timestamp)} / 7) * {len(workdays)} + ARRAY({prior_workday_counts})[{_weekday_sql(timestamp)}]"
    partial_day_micros = f"LEAST(GREATEST({_time_of_day_sql(timestamp)} - {_time_to_micros(calendar.opens)}, 0), {workday_micros})"
    return f"(({full_days}) * {workday_micros} + IF({_is_working_day_sql(timestamp, calendar)}, {partial_day_micros}, 0))"


def _day_index_sql(timestamp: str) -> str:
    """Build SQL for the number of days since the Sunday before 1970-01-01 (a Thursday)."""
    return f"(UNIX_DATE(CAST({timestamp} AS DATE)) + {THURSDAY})"


def _weekday_sql(timestamp: str) -> str:
    return f"PMOD({_day_index_sql(timestamp)}, 7)"


def _is_working_day_sql(timestamp: str, calendar: WorkCalendar) -> str:
    return (
        f"{_weekday_sql(timestamp)} IN ({', '.join(map(str, calendar.working_days))})"
    )


def _time_of_day_sql(timestamp: str) -> str:
    """Build SQL for the number of microseconds since midnight.

    Casting an interval to BIGINT truncates it to whole seconds, so it is scaled before the cast.
    """
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return f"CAST((CAST({timestamp} AS TIMESTAMP_NTZ) - {midnight}) * {MICROS_PER_SECOND} AS BIGINT)"


def _time_to_micros(value: time) -> int:
    return (
        value.hour * MICROS_PER_HOUR
        + value.minute * MICROS_PER_MINUTE
        + value.second * MICROS_PER_SECOND
        + value.microsecond
    )
