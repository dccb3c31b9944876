"""Test the temporal URL list join against hand-computed cases and a per-capture list replay.

All hosts and lists are synthetic.
"""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from revmill.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import (
    collect_by_key,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

CAPTURE_SCHEMA = "id long, url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, "
    "effective_at timestamp_ntz, expires_at timestamp_ntz"
)


def day(number: int | None) -> datetime | None:
    return None if number is None else datetime(2025, 1, 1) + timedelta(number)


def create_entries_df(spark, entries):
    return create_df(
        spark, [(*entry[:3], *map(day, entry[3:])) for entry in entries], ENTRY_SCHEMA
    )


def evaluate_captures(spark, captures, entries):
    rows = [(n, url, day(fetch_day)) for n, (url, fetch_day) in enumerate(captures)]
    return flag_blocked_captures(
        create_df(spark, rows, CAPTURE_SCHEMA), create_entries_df(spark, entries)
    )


def find_effective_rule(
    site: str, as_of_day: float, entries: list[tuple]
) -> tuple | None:
    """Return the (list name, pattern, action) in effect for a site on the given day, or None."""
    events = [
        (
            -1 if start is None else start,
            ACTIONS.index(action),
            end or math.inf,
            name,
            pattern,
        )
        for name, pattern, action, start, end in entries
    ]
    latest_rules = {
        event[3:]: event[1:3] for event in sorted(events) if event[0] <= as_of_day
    }
    host, _, path = site.partition("/")
    candidates = [
        (
            domain.count("."),
            pattern.count("/"),
            action_priority,
            name,
            pattern,
            ACTIONS[action_priority],
        )
        for (name, pattern), (action_priority, end) in latest_rules.items()
        for domain, slash, prefix in [pattern.partition("/")]
        if ACTIONS[action_priority] != "remove"
        and as_of_day < end
        and f".{host}".endswith(f".{domain}")
        if f"/{path}/".startswith(f"{slash}{prefix}/")
    ]
    return max(candidates)[3:] if candidates else None


def test_effective_rules_match_list_replay(splitting):
    rng = random.Random(6)
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "b.a.hot.example",
        "shot.example",
        "other.test",
    ]

    def generate_site() -> str:
        return rng.choice(hosts) + rng.choice(["", "", "/x", "/x/y", "/xy"])

    def generate_day(non_null_probability: float) -> int | None:
        return rng.randrange(1, 30) if rng.random() < non_null_probability else None

    entries = [
        (
            rng.choice("AB"),
            generate_site(),
            rng.choice(ACTIONS),
            generate_day(0.9),
            generate_day(0.3),
        )
        for _ in range(120)
    ]
    captures = [(generate_site(), generate_day(0.95)) for _ in range(500)]
    flagged_df = evaluate_captures(
        splitting,
        [(f"https://{url}", fetch_day) for url, fetch_day in captures],
        entries,
    )
    actual = {
        n: listing and listing[:3]
        for n, listing in collect_by_key(flagged_df, "id", "listing").items()
    }
    assert actual == {
        n: find_effective_rule(url, fetch_day or 99, entries)
        for n, (url, fetch_day) in enumerate(captures)
    }
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(flagged_df)
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A", "Bad.example.", "block", 1, None),
        ("A", "bad.example", "remove", 3, None),
        ("A", "bad.example/", "allow", 5, None),
        ("A", "bad.example", "block", 5, 8),
        ("A", "bad.example", "block", 5, 8),
        (None, "bad.example", "allow", None, None),
        ("A", "late.example", "block", 5, 4),
        ("A", None, "block", 1, None),
        ("A", "bad.example", None, 2, None),
    ]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries))
    assert collect_sorted_rows(
        intervals_df, "list_name", "pattern", "action", "valid_from", "valid_to"
    ) == [
        (None, "bad.example", "allow", None, None),
        ("A", "bad.example", "block", day(1), day(3)),
        ("A", "bad.example", "block", day(5), day(8)),
    ]


def test_urls_are_matched_by_host_and_whole_path_segments(spark):
    expected = {
        "HTTP://user:pw@WWW.Bad.Example.:8080/a?b#c": True,
        " bad.example:443": True,
        "//bad.example/" + "long/" * 20_000: True,
        "https://bad.example//fine/page": False,
        "https://bad.example/finer": True,
        "https://bad.example@good.example/": False,
        "https://good.example/?next=//bad.example": False,
        "https://notbad.example": False,
        "https://[::1]:80/": False,
        "": False,
        None: False,
    }
    entries = [
        ("A", "bad.example", "block", 1, None),
        ("B", "bad.example/fine", "allow", 1, None),
    ]
    flagged_df = evaluate_captures(spark, [(url, 1) for url in expected], entries)
    assert collect_by_key(flagged_df, "url", "blocked") == expected


def test_handles_empty_inputs_duplicate_rows_and_column_name_conflicts(spark):
    captures_df = create_df(spark, [(1, "bad.example", day(2))] * 2, CAPTURE_SCHEMA)
    conflicting_df = captures_df.withColumns(
        {name: lit(name) for name in ("blocked", "moment", "action")}
    )
    entries_df = create_entries_df(
        spark, [("A", "bad.example", "block", 1, None)]
    ).drop("expires_at")
    actual = collect_sorted_rows(
        flag_blocked_captures(conflicting_df, entries_df), "blocked", "moment", "action"
    )
    assert actual == [(True, "moment", "action")] * 2
    assert (
        collect_sorted_rows(
            flag_blocked_captures(captures_df, entries_df.limit(0)), "blocked"
        )
        == [(False,)] * 2
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
