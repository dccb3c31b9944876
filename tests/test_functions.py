"""Test column functions against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from revmill.functions import dates, id_lists, json_values, text, values
from revmill.session import session_settings
from tests.support import collect_by_key, create_df, collect_sorted_rows

# Each case is (function of one string column, {input: expected}). Malformed inputs are synthetic.
TEXT_CASES = {
    "strip_markup": (
        text.strip_markup,
        {
            "&lt;p&gt;Hi &amp; bye&lt;/p&gt;": "Hi &amp; bye",
            "a &lt; b &gt; c": "a  c",
            "<a\nhref>x</a> < y": "x < y",
            "<script>run()</script>": "run()",
            "<b>$1" + "<" * 300_000: "$1" + "<" * 300_000,
            None: None,
        },
    ),
    "fit_width": (
        lambda c: text.fit_width(c, 2),
        {"🔧éx": "🔧é", "a": "a", None: None},
    ),
    "normalized": (text.normalized, {" Café.EXAMPLE ": "café.example", "\ta": "\ta"}),
    "same_label": (
        lambda c: text.same_label(c, "FINAL BILL"),
        {"Final Bill  ": True, " FINAL BILL": False, None: None},
    ),
    "phone_key": (
        text.phone_key,
        {
            "+999 (000) 123-4567": "0001234567",
            "123456789": None,
            "٠١٢٣٤٥٦٧٨٩": None,
            None: None,
        },
    ),
    "parse_integer": (
        values.parse_integer,
        {" 12 ": 12, "-007": -7, "1.0": None, "12\n": None, "9" * 20: None, "": None},
    ),
    "parse_whole_number": (
        values.parse_whole_number,
        {"7": 7, "7.0": 7, "7e1": 70, "7.5": None, "1e30": None, "x": None},
    ),
    "fill_blank": (lambda c: values.fill_blank(c, "-"), {"": "-", None: "-", " ": " "}),
    "replace_placeholders": (
        lambda c: values.replace_placeholders(c, ["0", ""], "-"),
        {"0": "-", "": "-", "00": "00", None: None},
    ),
    "parse_wall_clock": (
        dates.parse_wall_clock,
        {
            "2025-01-31T08:00:00+02:00": datetime(2025, 1, 31, 8),
            "2025-01-31 08:00:00.25Z": datetime(2025, 1, 31, 8, 0, 0, 250_000),
            "2025-02-30T08:00:00": None,
            "2025-01-31": None,
            "": None,
        },
    ),
    "pieces": (id_lists.pieces, {"a, b,,a,": ["a", " b", "", "a", ""], "": None}),
    "mentioned_ids": (
        id_lists.mentioned_ids,
        {" a , b,,a,A": ["a", "b", "A"], "a;b": ["a;b"], " ": []},
    ),
    "other_ids": (
        lambda c: id_lists.other_ids(c, lit("a")),
        {"a,b,,a, a": "b,, a", "a": ""},
    ),
    "json_text": (
        lambda c: json_values.json_text(c, "id"),
        {
            '{"id": 5000000007.0}': "5000000007.0",
            '{"x": {"id": 1}, "id": "a \\"b\\""}': 'a "b"',
            '{"id": null}': None,
            "{'id': 7}": None,
            '{"id": 7': None,
        },
    ),
    "json_id": (
        json_values.json_id,
        {
            '{"id": "7"}': 7,
            '{"id": 9007199254740993.0}': 9007199254740993,
            '{"id": 7.5}': None,
        },
    ),
    "json_ids": (
        json_values.json_ids,
        {
            '[7, "7", 7.0, null, 2.5, "x", [1], 8]': [7, 8],
            "[]": [],
            "{}": None,
            "[1,": None,
        },
    ),
    "is_not_array": (
        json_values.is_not_array,
        {"[]": False, "{}": True, "null": True, None: False},
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_string_function_returns_expected_values(spark, name):
    column_fn, expected = TEXT_CASES[name]
    input_df = create_df(spark, [(value,) for value in expected], "value string")
    assert (
        collect_by_key(
            input_df.withColumn("result", column_fn("value")), "value", "result"
        )
        == expected
    )


def test_rounds_half_away_from_zero_and_floor_preserves_null(spark):
    input_df = create_df(
        spark, [(Decimal("2.50"),), (Decimal("-0.50"),), (None,)], "x decimal(18,2)"
    )
    result_df = input_df.select(values.round_to_integer("x"), values.floor_at_zero("x"))
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (-1, 0),
        (3, Decimal("2.50")),
    ]


def test_percent_rounds_half_up(spark):
    counts_df = create_df(
        spark, [(1, 16), (29, 2000), (3, 3), (0, 0)], "part bigint, whole bigint"
    )
    percentages = collect_by_key(
        counts_df.withColumn("share", values.percent("part", "whole")), "part", "share"
    )
    assert percentages == {1: Decimal("6.3"), 29: Decimal("1.5"), 3: 100, 0: None}


def test_date_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    end_time = datetime(2025, 3, 9, 12)
    interval_df = create_df(
        spark, [(dst_gap_time, end_time)], "a timestamp_ntz, b timestamp_ntz"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = interval_df.select(
            dates.hour_start("a"),
            dates.week_start("a"),
            dates.day_of_week("a"),
            dates.elapsed_micros("a", "b"),
        ).first()
    assert actual == (
        datetime(2025, 3, 9, 2),
        date(2025, 3, 9),
        0,
        570 * dates.MICROS_PER_MINUTE - 1,
    )
