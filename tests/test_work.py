"""Tests for project and task jobs against hand-computed results. All people are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from revmill.plans.work import reports, versions
from revmill.sources.tables import warehouse_table
from tests.support import (
    collect_by_key,
    count_rewritten_partitions,
    collect_sorted_rows,
)

PEOPLE = [
    {"id": 1, "first_name": "Ann", "last_name": "Lee"},
    {"id": 2, "first_name": "Bo", "last_name": "Kim"},
    {"id": 3, "first_name": "Cy"},
]
TEAMS = {
    "[2, 1]": "Bo Kim, Ann Lee",
    '[1, "1", 1.0]': "Ann Lee, Ann Lee, Ann Lee",
    "[1, 3, 99, null]": "Ann Lee",
    "[]": None,
    "{}": None,
    None: None,
}


def make_task(
    task_id: int,
    updated_at: str = "2026-01-01",
    loaded_at: str = "2026-01-01",
    **fields,
) -> dict:
    return {"id": task_id, "updated_at": updated_at, "loaded_at": loaded_at, **fields}


def test_flattens_projects_and_logs_data_quality_issues(spark, lake, target, caplog):
    projects = [
        {
            "id": i,
            "assigned": team,
            "title": "é" * 1200,
            "created_at": "soon",
            "description": "<p>",
        }
        for i, team in enumerate(TEAMS)
    ]
    flat_df = reports.projects_flat(
        spark, lake(projects=projects, people=PEOPLE), target
    )
    assert collect_by_key(flat_df, "project_id", "assigned_users") == dict(
        enumerate(TEAMS.values())
    )
    assert set(collect_sorted_rows(flat_df, "title", "created_at", "description")) == {
        ("é" * 1000, None, "<p>")
    }
    assert "{'unreadable_times': 6, 'assigned_not_array': 1}" in caplog.text


def test_flattens_latest_version_of_each_task(spark, lake, target, caplog):
    tasks = [
        make_task(
            1,
            "2026-01-02",
            description="<b></b>" * 1000 + "x" * 4000,
            estimated_hours="2.5",
        ),
        make_task(
            1,
            "2026-01-01",
            "2026-02-01",
            description="old, but fetched last",
            assigned="7",
        ),
        make_task(2, creator='{"id": "2"}', completed_by=3, assigned="{}"),
    ]
    flat_df = reports.tasks_flat(spark, lake(tasks=tasks, people=PEOPLE), target)
    assert collect_by_key(
        flat_df, "task_id", "description", "estimated_hours", "creator", "completed_by"
    ) == {
        1: ("x" * 3800, 3, None, None),
        2: (None, None, "Bo Kim", None),
    }
    assert "{'assigned_not_array': 1}" in caplog.text


def test_upsert_resumes_from_first_incomplete_batch(spark, lake, target, monkeypatch):
    source = lake(
        tasks=[
            make_task(1, "2026-01-05", "2026-01-06", title="first"),
            make_task(1, "2026-01-20", "2026-02-02", title=None),
            make_task(1, "2026-01-01", "2026-03-02", title="oldest, arriving last"),
            make_task(2, "2026-03-01", "2026-03-02", title="new"),
        ]
    )
    batch_boundaries = [date(2026, 2, 1), date(2026, 3, 1)]
    original_newest_versions = versions.newest_versions
    merge_calls = []

    def fail_on_second_merge(df):
        merge_calls.append(df)
        if len(merge_calls) == 2:
            raise InterruptedError
        return original_newest_versions(df)

    monkeypatch.setattr(versions, "newest_versions", fail_on_second_merge)
    with pytest.raises(InterruptedError):
        reports.tasks_upsert(spark, source, target, batch_boundaries)
    merged_df = reports.tasks_upsert(spark, source, target, batch_boundaries)
    assert len(merge_calls) == 4
    assert collect_by_key(merged_df, "id", "title", "first_loaded_at") == {
        1: (None, datetime(2026, 1, 6)),
        2: ("new", datetime(2026, 3, 2)),
    }


def test_upsert_rewrites_only_changed_partitions(spark, lake, target):
    table = warehouse_table(spark, target, "tasks_current", versions.ID_RANGE_COLUMN)
    tasks = [make_task(task_id, "2026-02-01", "2026-02-02") for task_id in (1, 11, 21)]
    updated_tasks = [*tasks, make_task(11, "2026-02-03", "2026-02-04")]

    def upsert(rows: list[dict], width: int = 10) -> int:
        source = lake(tasks=rows)
        return count_rewritten_partitions(
            table, lambda: reports.tasks_upsert(spark, source, target, [], width)
        )

    assert [upsert(tasks), upsert(updated_tasks), upsert(updated_tasks)] == [3, 1, 0]
    with pytest.raises(ValueError, match="10 ids per range"):
        upsert(updated_tasks, width=20)
