"""Workload and throughput per person. All functions expect the latest version of each task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    size,
    unix_date,
    when,
)

from revmill import vocabulary as words
from revmill.functions.aggregates import amount_if, conditional_counts
from revmill.functions.dates import MICROS_PER_HOUR, elapsed_time, week_start
from revmill.functions.json_values import json_ids
from revmill.functions.values import zero_if_null
from revmill.operators.medians import median_and_totals
from revmill.plans.work.flatten import (
    estimate_minutes,
    is_completed,
    build_person_name_lookup,
)

TREND_WEEKS = 4


def explode_assignees(tasks: DataFrame) -> DataFrame:
    """Return one row per task and assignee. Unassigned tasks get a null ``person_id``."""
    with_team = tasks.withColumn("team", json_ids("assigned"))
    with_team_size = with_team.withColumn("team_size", greatest(size("team"), lit(1)))
    return with_team_size.withColumn("person_id", explode_outer("team"))


def compute_assignee_workload(tasks: DataFrame, people: DataFrame) -> DataFrame:
    """Compute task counts and estimated open minutes per assignee.

    Minutes are reported both in full and split evenly among each task's assignees.
    """
    open_minutes = amount_if(~is_completed(), zero_if_null(estimate_minutes()))
    workload = (
        explode_assignees(tasks)
        .groupBy("person_id")
        .agg(
            count("*").alias("tasks"),
            count_if(~is_completed()).alias("open_tasks"),
            F.sum(open_minutes).alias("open_minutes"),
            F.sum(open_minutes / col("team_size")).alias("shared_open_minutes"),
        )
    )
    with_names = workload.join(
        build_person_name_lookup(people).toDF("person_id", "full_name"),
        "person_id",
        "left",
    )
    return with_names.select(
        "person_id", "full_name", *workload.drop("person_id").columns
    )


def pivot_tasks_by_stage(tasks: DataFrame) -> DataFrame:
    """Count each assignee's tasks by stage, with null and unknown stages in ``other_stage``."""
    stage = col("stage_name")
    stage_conditions = {name.lower(): stage == name for name in words.STAGES}
    stage_conditions["other_stage"] = stage.isNull() | ~stage.isin(*words.STAGES)
    return (
        explode_assignees(tasks)
        .groupBy("person_id")
        .agg(*conditional_counts(stage_conditions))
    )


def compute_weekly_throughput(tasks: DataFrame) -> DataFrame:
    """Compute weekly completions per person, their four-week rolling mean and median turnaround."""
    turnaround_hours = elapsed_time("created_at", "completed_at", MICROS_PER_HOUR)
    completed = tasks.filter(
        is_completed() & isnotnull("completed_at") & isnotnull("completed_by")
    )
    group_keys = {
        "person_id": col("completed_by"),
        "week_start": week_start("completed_at"),
    }
    weekly_stats = median_and_totals(
        completed.withColumns(group_keys),
        list(group_keys),
        when(turnaround_hours >= 0, turnaround_hours),
        "median_hours",
        completed_tasks=count("*"),
    )
    window = Window.partitionBy("person_id").orderBy(unix_date("week_start"))
    rolling_total = F.sum("completed_tasks").over(
        window.rangeBetween(-7 * (TREND_WEEKS - 1), 0)
    )
    return weekly_stats.withColumn("four_week_mean", rolling_total / TREND_WEEKS)
