"""Test streaming tables with late-arriving data, duplicates, restarts and replayed batches."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from revmill.settings import ScoringRules
from revmill.sources.files import Folder
from revmill.sources.lake import read_table
from revmill.sources.tables import warehouse_table
from revmill.streaming import alerts, board, ingest, sessions, totals
from revmill.streaming.runtime import Feed, LiveTable, should_apply_batch
from tests.support import (
    create_arrow_table,
    collect_by_key,
    capture_executed_plans,
    count_rewritten_partitions,
    collect_sorted_rows,
)


@pytest.fixture
def feed(tmp_path) -> Feed:
    for table in ("interactions", "leads", "billing_lines", "tasks"):
        (tmp_path / "landing" / table).mkdir(parents=True)
    return Feed(str(tmp_path / "landing"))


@pytest.fixture
def crash(monkeypatch) -> Callable:
    """Return a runner that fails a job after its first table commit, before Spark checkpoints the batch."""
    original_create_text = Folder.create_text

    def create_text_then_fail(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        raise InterruptedError

    def run_with_failure(start_stream: Callable[[], LiveTable]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            patch.setattr(Folder, "create_text", create_text_then_fail)
            start_stream().finish()

    return run_with_failure


def write_landing_file(feed: Feed, table: str, *rows: dict) -> None:
    pq.write_table(
        create_arrow_table(table, rows),
        Path(feed.landing, table, f"{uuid4().hex}.parquet"),
    )


def monday_at(time: str) -> datetime:
    return datetime.fromisoformat(f"2026-02-02 {time}")


def call(call_id: int, lead_ids: str, time: str | None, **overrides) -> dict:
    return {
        "interaction_id": call_id,
        "customer_ids": lead_ids,
        "interaction": "call",
        "interaction_at": time and monday_at(time),
        "products": "lead - product_a",
        "loaded_at": "2026-02-03 10:00",
        **overrides,
    }


def test_interactions_are_ingested_exactly_once_across_restarts(spark, feed, target):
    write_landing_file(
        feed,
        "interactions",
        call(1, "a", "10:00"),
        call(1, "a", "10:00"),
        call(2, "a", None),
    )
    ingest.ingest_interactions(spark, feed, target).finish()
    late_event = call(3, "a", None, interaction="email", interaction_at="2025-01-05")
    write_landing_file(feed, "interactions", call(1, "a", "10:00"), late_event)
    interactions_df = ingest.ingest_interactions(spark, feed, target).finish()
    assert collect_by_key(
        interactions_df, "interaction_id", "status", "interaction_month", "is_late"
    ) == {
        1: (None, date(2026, 2, 1), False),
        3: ("Sent", date(2025, 1, 1), True),
    }
    assert Path(target, "interactions", "interaction_month=2025-01-01").is_dir()
    quarantine_df = spark.read.parquet(f"{target}/interactions_quarantine")
    assert collect_sorted_rows(quarantine_df, "interaction_id") == [(2,)]


def test_contact_counts_exclude_duplicates_and_contacts_before_lead_entry(
    spark, feed, lake, target
):
    lead = {"leadid": "a", "product": "product_a", "date_entered": monday_at("09:00")}
    leads_df = read_table(spark, lake(leads=[lead]), "leads")
    answered_call = call(1, "a, a,b", "11:00", status="answered")
    write_landing_file(feed, "interactions", answered_call, call(2, "a", "08:59"))
    totals.count_lead_contacts(spark, feed, leads_df, target).finish()
    write_landing_file(
        feed,
        "interactions",
        answered_call,
        call(3, "a", "09:00", interaction="email", status="answered"),
    )
    counts_df = totals.count_lead_contacts(spark, feed, leads_df, target).finish()
    assert collect_sorted_rows(counts_df) == [
        ("a", 2, 1, 0, 0, 1, monday_at("09:00"), monday_at("11:00"))
    ]


def test_hourly_traffic_updates_after_each_micro_batch(spark, feed, target):
    live_table = totals.count_hourly_traffic(
        spark, Feed(feed.landing, interval="100 milliseconds"), target
    )
    try:
        write_landing_file(
            feed,
            "interactions",
            call(1, "a", "10:00", duration=30),
            call(2, "a", "10:59:59", duration=-5),
        )
        live_table.queries[0].processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == [
            (monday_at("10:00"), None, 2, 2, 0, 30)
        ]
        write_landing_file(
            feed,
            "interactions",
            call(3, "a", "10:30", direction="inbound", status="not_answered"),
        )
        live_table.queries[0].processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == [
            (monday_at("10:00"), None, 3, 3, 1, 30)
        ]
        assert any(
            "rocksdb" in progress.json
            for progress in live_table.queries[0].recentProgress
        )
    finally:
        live_table.stop()


def test_billing_batch_replay_is_idempotent(spark, feed, lake, target, crash):
    invoices_df = read_table(
        spark, lake(invoices=[{"invoice_id": 1, "is_deleted": False}]), "invoices"
    )
    billing_line = {
        "invoice_id": 1,
        "invoice_date": "2026-01-15",
        "customer_type": "pbx",
        "is_deleted": False,
    }

    def start_stream() -> LiveTable:
        return totals.aggregate_billing_totals(spark, feed, invoices_df, target)

    write_landing_file(
        feed, "billing_lines", billing_line | {"feature_total_price": -30}
    )
    crash(start_stream)
    assert collect_sorted_rows(start_stream().finish()) == [
        (date(2026, 1, 1), None, 1, 0, "N", 0)
    ]
    write_landing_file(
        feed,
        "billing_lines",
        billing_line
        | {"feature_total_price": 100, "customerinvoicestatus": "Final bill "},
    )
    assert collect_sorted_rows(start_stream().finish()) == [
        (date(2026, 1, 1), None, 2, 70, "Y", 100)
    ]


def test_lost_checkpoint_raises_instead_of_being_treated_as_replay(spark, target):
    table = warehouse_table(spark, target, "totals").replace(
        spark.range(1), last_batch=2
    )
    assert (should_apply_batch(table, 2), should_apply_batch(table, 3)) == (False, True)
    with pytest.raises(RuntimeError, match="holds batch 2"):
        should_apply_batch(table, 0)


def test_late_event_merges_two_sessions(spark, feed, target, crash):
    def start_stream() -> LiveTable:
        return sessions.track_sessions(spark, feed, target)

    write_landing_file(
        feed,
        "interactions",
        call(1, "a", "10:00"),
        call(2, "a", "10:30"),
        call(3, "b", "10:10"),
    )
    assert start_stream().finish().count() == 3
    write_landing_file(
        feed,
        "interactions",
        call(2, "a", "10:30"),
        call(4, "a", "10:15", interaction="sms"),
    )
    crash(start_stream)
    assert collect_sorted_rows(start_stream().finish()) == [
        ("a", monday_at("10:00"), monday_at("10:30"), 3, 2),
        ("b", monday_at("10:10"), monday_at("10:10"), 1, 1),
    ]


def test_session_can_span_month_boundary(spark, feed, target):
    times = [
        "2026-01-31 23:10",
        "2026-01-31 23:35",
        "2026-02-01 00:04",
        "2026-02-01 00:34",
    ]
    times = [datetime.fromisoformat(time) for time in times]
    write_landing_file(
        feed,
        "interactions",
        *[call(n, "a", None, interaction_at=t) for n, t in enumerate(times)],
    )
    assert collect_sorted_rows(
        sessions.track_sessions(spark, feed, target).finish()
    ) == [
        ("a", times[0], times[2], 3, 3),
        ("a", times[3], times[3], 1, 1),
    ]


def test_late_arriving_contact_updates_or_retracts_alert(spark, feed, target, crash):
    def start_stream() -> LiveTable:
        return alerts.monitor_lead_responses(spark, feed, target)

    def make_leads(*lead_ids: str) -> list[dict]:
        return [
            {"leadid": leadid, "date_entered": monday_at("09:00")}
            for leadid in lead_ids
        ]

    write_landing_file(feed, "leads", *make_leads("a", "b"))
    write_landing_file(
        feed, "interactions", call(1, "a", "17:00"), call(2, "before-its-lead", "15:00")
    )
    crash(start_stream)
    assert collect_by_key(
        start_stream().finish(), "leadid", "waited_hours", "alert"
    ) == {
        "a": (8, "late_response"),
        "b": (171, "no_response"),
    }
    write_landing_file(feed, "leads", *make_leads("before-its-lead"))
    write_landing_file(
        feed,
        "interactions",
        call(3, "a", "13:29"),
        call(4, "b", "13:30"),
        call(5, "b", "08:00"),
    )
    assert collect_by_key(
        start_stream().finish(), "leadid", "waited_hours", "alert"
    ) == {
        "b": (5, "late_response"),
        "before-its-lead": (6, "late_response"),
    }


def test_after_hours_contacts_count_once_as_of_date_advances(spark, feed, target):
    def collect_alerts_as_of(day: int) -> dict:
        live_table = alerts.monitor_lead_responses(
            spark, feed, target, ScoringRules(date(2026, 2, day))
        )
        return collect_by_key(live_table.finish(), "leadid", "waited_hours", "alert")

    write_landing_file(
        feed, "leads", {"leadid": "a", "date_entered": monday_at("09:00")}
    )
    write_landing_file(feed, "interactions", call(1, "a", "19:00"))
    assert collect_alerts_as_of(2) == {"a": (9, "no_response")}
    write_landing_file(
        feed, "leads", {"leadid": "b", "date_entered": "2026-02-03 17:00"}
    )
    assert collect_alerts_as_of(3) == {"a": (9, "late_response")}


def test_running_response_monitor_picks_up_date_changes(spark, feed, target):
    dates = [date(2026, 2, 2)]
    polling_feed = Feed(feed.landing, interval="100 milliseconds")
    live_table = alerts.monitor_lead_responses(
        spark, polling_feed, target, today=lambda: dates[-1]
    )
    try:
        write_landing_file(
            feed, "leads", {"leadid": "a", "date_entered": monday_at("16:00")}
        )
        live_table.queries[0].processAllAvailable()
        assert live_table.read().isEmpty()
        dates.append(date(2026, 2, 3))
        write_landing_file(
            feed, "leads", {"leadid": "b", "date_entered": "2026-02-03 10:00"}
        )
        live_table.queries[0].processAllAvailable()
        assert collect_by_key(live_table.read(), "leadid", "waited_hours") == {
            "a": 11,
            "b": 8,
        }
    finally:
        live_table.stop()


def test_response_monitor_rewrites_only_changed_partitions_and_resolves_pending_contacts(
    spark, feed, target
):
    state_table = warehouse_table(spark, target, "response_watch", "entry_period")
    pending_table = warehouse_table(
        spark, target, "response_watch_parked", "contact_day"
    )

    def run_and_count_rewrites() -> int:
        return count_rewritten_partitions(
            state_table,
            lambda: alerts.monitor_lead_responses(spark, feed, target).finish(),
        )

    write_landing_file(
        feed,
        "leads",
        *[{"leadid": f"l{n}", "date_entered": f"2026-02-0{n}"} for n in (1, 2, 3)],
    )
    write_landing_file(feed, "interactions", call(1, "old,unknown", "10:00"))
    assert (
        run_and_count_rewrites(),
        collect_sorted_rows(pending_table.read(), "leadid"),
    ) == (3, [("old",), ("unknown",)])
    write_landing_file(feed, "leads", {"leadid": "old", "date_entered": "2025-06-01"})
    assert (
        run_and_count_rewrites(),
        collect_sorted_rows(pending_table.read(), "leadid"),
    ) == (1, [("unknown",)])
    for expected in (1, 0):
        write_landing_file(feed, "interactions", call(2, "l2,old", "11:00"))
        assert (
            run_and_count_rewrites(),
            collect_sorted_rows(pending_table.read(), "leadid"),
        ) == (expected, [("unknown",)])


def test_batch_scans_response_state_once_for_lookup_and_once_for_rewrite(
    spark, feed, target
):
    write_landing_file(
        feed, "leads", {"leadid": "a", "date_entered": monday_at("09:00")}
    )
    write_landing_file(feed, "interactions", call(1, "b,unknown", "15:00"))
    alerts.monitor_lead_responses(spark, feed, target).wait()
    write_landing_file(
        feed, "leads", {"leadid": "b", "date_entered": monday_at("09:00")}
    )
    write_landing_file(
        feed, "interactions", call(2, "a", "17:00"), call(1, "b,unknown", "15:00")
    )
    with capture_executed_plans() as plans:
        alerts_df = alerts.monitor_lead_responses(spark, feed, target).finish()
    assert collect_by_key(alerts_df, "leadid", "waited_hours") == {"a": 8, "b": 6}
    pending_table = warehouse_table(
        spark, target, "response_watch_parked", "contact_day"
    )
    assert collect_sorted_rows(pending_table.read()) == [
        ("unknown", monday_at("15:00"), date(2026, 2, 2))
    ]
    assert len(re.findall("FileScan.*/response_watch/data", "".join(plans[spark]))) == 2


def test_task_board_recomputes_only_partitions_with_changed_tasks(spark, feed, target):
    board_table = warehouse_table(spark, target, "task_board", "id_range")

    def run_and_count_rewrites(*task_ids: int, time: str) -> int:
        timestamps = {"updated_at": monday_at(time), "loaded_at": monday_at(time)}
        write_landing_file(
            feed, "tasks", *[{"id": task_id, **timestamps} for task_id in task_ids]
        )
        return count_rewritten_partitions(
            board_table,
            lambda: board.maintain_task_board(spark, feed, target, 10).finish(),
        )

    assert [
        run_and_count_rewrites(1, 11, 21, time="09:00"),
        run_and_count_rewrites(11, time="10:00"),
        run_and_count_rewrites(11, time="10:00"),
    ] == [3, 1, 0]


def test_task_board_drops_empty_groups_and_ignores_stale_versions(
    spark, feed, target, crash
):
    def start_stream() -> LiveTable:
        return board.maintain_task_board(spark, feed, target)

    def make_task_version(task_id: int, time: str, stage: str) -> dict:
        timestamps = {"updated_at": monday_at(time), "loaded_at": monday_at(time)}
        return {
            "id": task_id,
            "stage": json.dumps({"name": stage}),
            "completed": stage == "Done",
            **timestamps,
        }

    write_landing_file(
        feed,
        "tasks",
        make_task_version(1, "10:00", "Doing"),
        make_task_version(2, "09:00", "Doing"),
        make_task_version(3, "09:00", "Review"),
    )
    assert start_stream().finish().count() == 2
    write_landing_file(
        feed,
        "tasks",
        make_task_version(1, "11:00", "Done"),
        make_task_version(2, "08:00", "Backlog"),
        make_task_version(3, "12:00", "Done"),
    )
    crash(start_stream)
    assert collect_sorted_rows(start_stream().finish()) == [
        (None, "Doing", 1, 1, monday_at("09:00")),
        (None, "Done", 2, 0, monday_at("12:00")),
    ]


def test_malformed_json_lines_are_quarantined_and_files_load_exactly_once(
    spark, feed, target, crash
):
    def start_stream() -> LiveTable:
        return ingest.ingest_tasks(spark, feed, target)

    record = {
        "id": 1,
        "title": 'Say "hi"\r\n🔧',
        "updated_at": "2026-02-02T10:00:00.000001",
        "project": {"id": 5000000007.0},
        "assigned": [1, None, 1],
    }
    # Synthetic examples of malformed records.
    malformed_lines = [
        json.dumps(record)[:-1],
        '{"id": "one"}',
        '{"id": 2}{"id": 3}',
        '{"id": 2}, {"id": 3}',
        '{"id": 4} garbage',
        '{"id": 4}] garbage',
        '[{"id": 5}]',
        "[]",
        "",
        '{"error": "rate limit"}',
        "<html>",
    ]
    Path(feed.landing, "tasks", "page1.json").write_text(
        "\n".join([json.dumps(record), *malformed_lines])
    )
    crash(start_stream)
    start_stream().finish()
    assert collect_sorted_rows(
        start_stream().finish(), "title", "updated_at", "project_id", "assigned_count"
    ) == [(record["title"], monday_at("10:00:00.000001"), 5000000007, 3)]
    quarantine_df = warehouse_table(spark, target, "tasks_quarantine").read()
    assert collect_sorted_rows(quarantine_df) == [
        (line, "page1.json") for line in sorted(malformed_lines)
    ]
