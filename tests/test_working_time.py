"""Test working time against manually calculated results and a day-by-day reference implementation."""

from __future__ import annotations

from datetime import datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revmill.functions.working_time import (
    register_working_hours,
    working_hours,
    working_micros,
)
from revmill.session import session_settings
from revmill.settings import WorkCalendar
from tests.support import create_df

INTERVAL_SCHEMA = "a timestamp_ntz, b timestamp_ntz"

# (start, end, expected hours, expected clamped hours). Dates are in January 2024; the 7th is a Sunday.
CASES = [
    ("08 10:00", "08 14:29", 4, 4),
    ("08 10:00", "08 14:30", 5, 5),
    ("08 07:00", "08 10:00", 1, 1),
    ("08 19:00", "09 10:00", 1, 1),
    ("08 17:00", "09 08:00", 1, 1),
    ("11 17:00", "14 10:00", 2, 2),
    ("12 10:00", "13 15:00", 0, 0),
    ("12 06:00", "12 07:00", 0, 0),
    ("07 09:00", "14 09:00", 45, 45),
    ("08 12:00", "08 10:00", 0, 0),
    ("08 06:00", "08 06:00", 0, 0),
    ("08 06:00", "08 07:00", -2, 0),
    ("08 06:00", "08 08:30", -1, 0),
    ("08 10:00", None, 0, 0),
]


def parse_january_timestamp(day_and_time: str | None) -> datetime | None:
    return day_and_time and datetime.fromisoformat(f"2024-01-{day_and_time}")


def count_working_micros_by_day(
    start: datetime, end: datetime, calendar: WorkCalendar
) -> int:
    working_duration = timedelta()
    for offset in range((end.date() - start.date()).days + 1):
        day = start.date() + timedelta(offset)
        if day.isoweekday() % 7 in calendar.working_days:
            opens_at, closes_at = (
                datetime.combine(day, t) for t in (calendar.opens, calendar.closes)
            )
            working_duration += max(
                min(end, closes_at) - max(start, opens_at), timedelta()
            )
    return working_duration // timedelta(microseconds=1)


def test_working_hours_match_expected_values_in_python_and_sql(spark):
    intervals_df = create_df(
        spark,
        [
            (parse_january_timestamp(start), parse_january_timestamp(end))
            for start, end, *_ in CASES
        ],
        INTERVAL_SCHEMA,
    )
    register_working_hours(spark, "hours_worked")
    actual = intervals_df.select(
        working_hours("a", "b"), working_hours("a", "b", clamp=True)
    ).collect()
    assert actual == [case[2:] for case in CASES]
    assert intervals_df.selectExpr("hours_worked(a, b)").collect() == [
        case[2:3] for case in CASES
    ]


def test_sql_function_interprets_dates_and_timestamps_in_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        register_working_hours(spark, "hours_worked")
        hours_df = spark.sql(
            "SELECT hours_worked(DATE '2024-01-08', TIMESTAMP '2024-01-08 03:00:00Z')"
        )
        assert hours_df.first() == (3,)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    spans=st.lists(
        st.tuples(*[st.datetimes(datetime(1969, 10, 1), datetime(1970, 4, 1))] * 2),
        min_size=20,
    ),
    days=st.sets(st.integers(0, 6), min_size=1),
    hours=st.sets(st.times().map(lambda t: t.replace(fold=0)), min_size=2, max_size=2),
)
def test_working_micros_match_reference_implementation_for_any_calendar(
    spark, spans, days, hours
):
    calendar = WorkCalendar(tuple(days), *sorted(hours))
    actual = (
        create_df(spark, spans, INTERVAL_SCHEMA)
        .select(working_micros("a", "b", calendar))
        .collect()
    )
    assert actual == [
        (count_working_micros_by_day(start, end, calendar),) for start, end in spans
    ]


@pytest.mark.parametrize(
    "wrong", [{"working_days": (7,)}, {"working_days": ()}, {"opens": time(19)}]
)
def test_invalid_calendars_are_rejected(wrong):
    with pytest.raises(ValueError):
        WorkCalendar(**wrong)
