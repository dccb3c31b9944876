"""Calendar arithmetic on dates and wall-clock timestamps.

These functions are independent of the session time zone. Spark's ``date_trunc`` and
``timestamp_diff`` depend on it, even for ``timestamp_ntz`` values, and are off by one hour
around daylight saving time transitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    dayofweek,
    explode,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    sequence,
    to_date,
    trunc,
    year,
)

from revmill.functions.values import ColumnLike, column

# Time units, in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

ISO_DATETIME_PATTERN = r"\A(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_wall_clock(text: ColumnLike) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any offset; null if invalid."""
    return regexp_extract(text, ISO_DATETIME_PATTERN, 1).try_cast("timestamp_ntz")


def in_period(time: ColumnLike, start: date, end: date | None = None) -> Column:
    """Check ``start <= time < end`` using plain comparisons to allow predicate pushdown."""
    start_filter = column(time) >= timestamp_ntz_literal(start)
    return (
        start_filter
        if end is None
        else start_filter & (column(time) < timestamp_ntz_literal(end))
    )


def day_of_week(time: ColumnLike) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time) - 1


def hour_start(time: ColumnLike) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_start(time: ColumnLike) -> Column:
    """Return the Sunday on or before the given date."""
    return date_sub(to_date(time), day_of_week(time))


def month_start(time: ColumnLike) -> Column:
    """Return the first day of the month."""
    return trunc(time, "month")


def month_index(time: ColumnLike) -> Column:
    """Return an index that increases by one for each calendar month."""
    return year(time) * 12 + month(time)


def calendar_month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries between ``start`` and ``end``."""
    return month_index(end) - month_index(start)


def explode_months(first_month: ColumnLike, last_month: ColumnLike) -> Column:
    """Generate one row per month start from ``first_month`` to ``last_month``, inclusive."""
    return explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))


def elapsed_micros(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return (
        (column(end) - column(start)).cast("decimal(19,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def epoch_micros(time: ColumnLike) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch, for use in arithmetic."""
    return elapsed_micros(timestamp_ntz_literal(date(1970, 1, 1)), time)


def elapsed_time(start: ColumnLike, end: ColumnLike, micros_per_unit: int) -> Column:
    """Return the duration from ``start`` to ``end`` in the given unit, without rounding."""
    return elapsed_micros(start, end) / micros_per_unit


def micros_to_whole_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units, discarding the remainder."""
    return call_function("div", micros, lit(micros_per_unit))
