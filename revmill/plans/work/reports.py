"""Entry points for the project and task tables and their reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from revmill.plans.work import flatten, people, progress, versions
from revmill.settings import DEFAULT_AS_OF, WorkCalendar, shift_months
from revmill.sources.lake import read_table, read_tables
from revmill.sources.tables import StoredTable, warehouse_table

log = logging.getLogger(__name__)

PROJECT_SOURCES = ("projects", "people", "categories")
TASK_SOURCES = ("tasks", "people")
DEFAULT_BATCH_BOUNDARIES = (
    shift_months(DEFAULT_AS_OF, -6),
    shift_months(DEFAULT_AS_OF, -1),
)


def projects_flat(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``projects_flat`` table from raw projects, resolving IDs to names.

    Parse error counts are logged and saved in the table metadata under ``defects``.
    """
    observation = Observation()
    flattened = flatten.flatten_projects(*read_tables(spark, source, *PROJECT_SOURCES))
    observed = flattened.observe(
        observation, *flatten.project_parse_error_counts()
    ).select(*flatten.PROJECT_COLUMNS)
    table = warehouse_table(spark, target, "projects_flat").replace(
        observed, defects=observation
    )
    _log_quality_metrics(table)
    return table.read()


def tasks_flat(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``tasks_flat`` table from the latest tasks, resolving names and stripping markup.

    The count of non-array assignee lists is logged and saved in the table metadata under
    ``defects``.
    """
    observation = Observation()
    flattened = flatten.flatten_tasks(*read_tables(spark, source, *TASK_SOURCES))
    observed = flattened.observe(observation, flatten.invalid_assigned_count()).select(
        *flatten.TASK_COLUMNS
    )
    table = warehouse_table(spark, target, "tasks_flat").replace(
        observed, defects=observation
    )
    _log_quality_metrics(table)
    return table.read()


def tasks_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_borders: Sequence[date] = DEFAULT_BATCH_BOUNDARIES,
    ids_per_range: int = versions.DEFAULT_IDS_PER_RANGE,
) -> DataFrame:
    """Upsert task versions into the ``tasks_current`` table in batches.

    Batches are split by load time at ``batch_borders``, which should be past dates. Reruns skip
    batches that are already merged, but always merge the final, open-ended batch to pick up new
    arrivals. Only ID range partitions with changed tasks are rewritten, so set ``ids_per_range``
    to roughly the number of new IDs per day.
    """
    tasks = read_table(spark, source, "tasks")
    table = warehouse_table(
        spark, target, "tasks_current", partition_by=versions.ID_RANGE_COLUMN
    )
    *closed_batches, (_, open_batch_filter) = versions.iter_arrival_batches(
        sorted(batch_borders)
    )
    for name, batch_filter in closed_batches:
        if name not in (merged_batches := table.note(versions.MERGED_BATCHES_KEY, [])):
            metadata = {versions.MERGED_BATCHES_KEY: [*merged_batches, name]}
            versions.merge_batch(
                table, tasks.filter(batch_filter), ids_per_range, **metadata
            )
    versions.merge_batch(table, tasks.filter(open_batch_filter), ids_per_range)
    return table.read().drop(versions.ID_RANGE_COLUMN)


def task_stage_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``task_stage_history`` table with one row per period a task spent in a stage."""
    periods = versions.build_stage_periods(read_table(spark, source, "tasks")).drop(
        "next_stage"
    )
    return warehouse_table(spark, target, "task_stage_history").replace(periods).read()


def task_stage_flow(spark: SparkSession, source: str) -> DataFrame:
    """Summarize stage transitions and time in stage to identify bottlenecks and rework."""
    return versions.summarize_stage_transitions(
        versions.build_stage_periods(read_table(spark, source, "tasks"))
    )


def task_completion(spark: SparkSession, source: str) -> DataFrame:
    """Return task counts, completion rate and mean progress per project and task list."""
    return progress.summarize_completion(_current(spark, source))


def task_work_time(
    spark: SparkSession, source: str, calendar: WorkCalendar = WorkCalendar()
) -> DataFrame:
    """Compare estimated and actual duration for each completed task."""
    return progress.compute_task_durations(_current(spark, source), calendar)


def overdue_tasks(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return open tasks that are past their project's end date."""
    projects = read_table(spark, source, "projects")
    return progress.find_overdue_tasks(_current(spark, source), projects, as_of)


def project_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return each project's start, end, duration and completion for a Gantt chart."""
    return progress.build_project_timeline(
        _current(spark, source), read_table(spark, source, "projects")
    )


def task_backlog_daily(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily burn-down of open tasks per project."""
    return progress.compute_daily_backlog(_current(spark, source), as_of)


def task_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Return each task's root and depth, flagging broken and circular parent links."""
    return progress.resolve_task_hierarchy(_current(spark, source))


def task_tree_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate task counts, completions and estimates over each task and all its subtasks."""
    return progress.roll_up_subtasks(_current(spark, source))


def workload(spark: SparkSession, source: str) -> DataFrame:
    """Tasks and estimated open work per assignee."""
    return people.compute_assignee_workload(
        _current(spark, source), read_table(spark, source, "people")
    )


def workload_stage_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return task counts by assignee and stage for a workload heatmap."""
    return people.pivot_tasks_by_stage(_current(spark, source))


def team_productivity(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly completions per person, their four-week rolling mean and median turnaround."""
    return people.compute_weekly_throughput(_current(spark, source))


def _current(spark: SparkSession, source: str) -> DataFrame:
    return flatten.get_latest_tasks(read_table(spark, source, "tasks"))


def _log_quality_metrics(table: StoredTable) -> None:
    error_counts = table.note("defects")
    level = logging.WARNING if any(error_counts.values()) else logging.INFO
    log.log(level, "%s: %s", table.location, error_counts)
