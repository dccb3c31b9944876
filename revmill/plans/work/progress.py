"""Project progress metrics. All functions expect the latest version of each task."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    to_date,
    when,
)

from revmill.functions.dates import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    micros_to_whole_units,
)
from revmill.functions.values import zero_if_null, parse_whole_number, safe_divide
from revmill.functions.working_time import working_micros
from revmill.operators.forests import resolve_roots, aggregate_subtrees
from revmill.operators.joins import lookup
from revmill.plans.work.flatten import estimate_minutes, is_completed
from revmill.settings import WorkCalendar
from revmill.sources.scratch import materialize


def summarize_completion(tasks: DataFrame) -> DataFrame:
    """Compute open and completed task counts and mean progress per project and task list."""
    return tasks.groupBy("project_id", "list_name").agg(
        count("*").alias("tasks"),
        count_if(~is_completed()).alias("open_tasks"),
        count_if(is_completed()).alias("completed_tasks"),
        safe_divide(count_if(is_completed()), count("*")).alias("completion_rate"),
        avg("percent_progress").alias("mean_progress"),
    )


def finished_tasks(tasks: DataFrame) -> DataFrame:
    """Return completed tasks with a known, non-negative duration."""
    return tasks.filter(is_completed() & (col("completed_at") >= col("created_at")))


def compute_task_durations(tasks: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Compare each completed task's estimate with its elapsed and working time."""
    interval = ("created_at", "completed_at")
    durations = finished_tasks(tasks).select(
        "task_id",
        "list_name",
        estimate_minutes().alias("estimate_minutes"),
        micros_to_whole_units(elapsed_micros(*interval), MICROS_PER_MINUTE).alias(
            "elapsed_minutes"
        ),
        micros_to_whole_units(
            working_micros(*interval, calendar), MICROS_PER_MINUTE
        ).alias("working_minutes"),
    )
    return durations.withColumn(
        "overrun_ratio", safe_divide("elapsed_minutes", "estimate_minutes")
    )


def find_overdue_tasks(tasks: DataFrame, projects: DataFrame, as_of: date) -> DataFrame:
    """Return open tasks past their project's end date. Tasks have no due date of their own."""
    past_deadlines = projects.filter(col("end_date") < as_of).select(
        col("id").alias("project_id"), col("end_date").alias("deadline")
    )
    open_tasks = _with_numeric_project_id(tasks.filter(~is_completed()))
    candidates = materialize(
        open_tasks.select("task_id", "project_id", "title", "stage_name"), "open"
    )
    overdue = lookup(candidates, past_deadlines, "project_id", "inner")
    return overdue.withColumn("days_overdue", datediff(lit(as_of), "deadline"))


def build_project_timeline(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Join each project's planned dates with the date range and completion rate of its tasks."""
    task_stats = (
        _with_numeric_project_id(tasks)
        .groupBy("project_id")
        .agg(
            count("*").alias("tasks"),
            count_if(is_completed()).alias("completed_tasks"),
            safe_divide(count_if(is_completed()), count("*")).alias("completion_rate"),
            F.min("created_at").alias("first_task_at"),
            F.max(when(is_completed(), col("completed_at"))).alias("last_completed_at"),
        )
    )
    schedules = projects.select(
        col("id").alias("project_id"),
        "start_date",
        "end_date",
        datediff("end_date", "start_date").alias("duration_days"),
    )
    counts = {name: zero_if_null(name) for name in ("tasks", "completed_tasks")}
    return schedules.join(task_stats, "project_id", "left").withColumns(counts)


def compute_daily_backlog(tasks: DataFrame, as_of: date) -> DataFrame:
    """Count opened, closed and still-open tasks per project and day, including days with no events.

    Each task is modeled as an open and a close event to avoid one row per task per open day.
    """
    open_date = to_date("created_at")
    close_date = greatest(open_date, to_date(coalesce("completed_at", "updated_at")))
    events = tasks.filter(open_date <= as_of).select(
        "project_id",
        posexplode(array(open_date, when(is_completed(), close_date))).alias(
            "closing", "event_day"
        ),
    )
    daily_counts = (
        events.filter(col("event_day") <= as_of)
        .groupBy("project_id", "event_day")
        .agg(
            F.sum(1 - col("closing")).alias("opened"), F.sum("closing").alias("closed")
        )
    )
    window = Window.partitionBy("project_id").orderBy("event_day")
    next_event_day = lead("event_day").over(window)
    intervals = daily_counts.withColumns(
        {
            "open_tasks": F.sum(col("opened") - col("closed")).over(window),
            "quiet_until": coalesce(date_sub(next_event_day, 1), lit(as_of)),
        }
    )
    days = intervals.withColumn(
        "calendar_day", explode(sequence("event_day", "quiet_until"))
    )
    is_event_day = col("calendar_day") == col("event_day")
    counts = [
        when(is_event_day, col(name)).otherwise(0).alias(name)
        for name in ("opened", "closed")
    ]
    return days.select("project_id", "calendar_day", *counts, "open_tasks")


def resolve_task_hierarchy(tasks: DataFrame) -> DataFrame:
    """Resolve each task's root and depth, and report whether its parent links are valid."""
    roots = resolve_roots(tasks.select(col("task_id").alias("id"), "parent_id"))
    return roots.select(
        col("id").alias("task_id"), "root_id", col("depth").cast("int"), "link_state"
    )


def roll_up_subtasks(tasks: DataFrame) -> DataFrame:
    """Aggregate task counts, completions and estimates over each task and all its subtasks."""
    nodes = tasks.select(
        col("task_id").alias("id"),
        "parent_id",
        lit(1).cast("bigint").alias("subtree_tasks"),
        is_completed().cast("bigint").alias("completed_tasks"),
        zero_if_null(estimate_minutes()).alias("estimate_minutes"),
    )
    totals = aggregate_subtrees(
        nodes, ["subtree_tasks", "completed_tasks", "estimate_minutes"]
    )
    return totals.select(
        col("id").alias("task_id"),
        "subtree_tasks",
        "completed_tasks",
        "height",
        "estimate_minutes",
    )


def _with_numeric_project_id(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("project_id", parse_whole_number("project_id"))
