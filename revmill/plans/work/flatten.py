"""Flatten raw project and task records and resolve IDs to names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
)

from revmill.functions.aggregates import concat_ordered
from revmill.functions.dates import parse_wall_clock
from revmill.functions.json_values import (
    is_not_array,
    parse_json_array,
    json_id,
    json_text,
)
from revmill.functions.text import fit_width, full_name, strip_markup
from revmill.functions.values import zero_if_null, parse_whole_number, round_to_integer
from revmill.operators.joins import lookup_role_labels
from revmill.operators.ranking import latest_per_key

# Maximum lengths of the warehouse's text columns.
LABEL_WIDTH = 1000
DESCRIPTION_WIDTH = 3800

TASK_VERSION_COLUMNS = ("updated_at", "loaded_at")
PROJECT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")

PROJECT_COLUMNS = (
    "project_id",
    "title",
    "created_at",
    "creator",
    "manager",
    "assigned_users",
    "category",
    "start_date",
    "end_date",
    "updated_at",
    "description",
)
TASK_COLUMNS = (
    "task_id",
    "ticket_number",
    "project_id",
    "list_name",
    "stage_name",
    "title",
    "creator",
    "assigned_users",
    "comment_count",
    "percent_progress",
    "parent_task",
    "sub_tasks",
    "created_at",
    "start_date",
    "updated_at",
    "description",
    "completed",
    "completed_at",
    "completed_by",
    "estimated_mins",
    "estimated_hours",
)


def task_labels() -> dict[str, Column]:
    """Return expressions that extract a task's project, list and stage from its JSON columns."""
    return {
        "project_id": json_text("project", "id"),
        "list_name": json_text("task_list", "name"),
        "stage_name": json_text("stage", "name"),
    }


def is_completed() -> Column:
    """Return whether a task is completed, treating null as open."""
    return col("completed").eqNullSafe(True)


def estimate_minutes() -> Column:
    """Combine the rounded hour and minute estimates into minutes; null only if both are missing."""
    hours = round_to_integer("estimated_hours", "bigint")
    minutes = round_to_integer("estimated_mins", "bigint")
    return coalesce(hours * 60 + zero_if_null(minutes), minutes)


def get_latest_tasks(tasks: DataFrame) -> DataFrame:
    """Return the latest version of each task, with its project, list and stage extracted."""
    latest = latest_per_key(tasks, ["id"], TASK_VERSION_COLUMNS)
    return latest.withColumns(task_labels()).withColumnRenamed("id", "task_id")


def build_person_name_lookup(people: DataFrame) -> DataFrame:
    """Build a lookup from ``id`` to full name (``label``), null if either name part is missing."""
    return people.select("id", full_name().alias("label"))


def with_assignee_names(records: DataFrame, key: str, people: DataFrame) -> DataFrame:
    """Add ``assigned_users``: the names matching the IDs in ``assigned``, in array order.

    Only a record's first exploded row carries its wide columns, so the input is read once and
    does not need to be joined back.
    """
    exploded = records.select(
        key,
        struct("*").alias("record"),
        posexplode_outer(parse_json_array("assigned")).alias("slot", "element"),
    ).withColumn("record", when(zero_if_null("slot") == 0, col("record")))
    with_names = lookup_role_labels(
        exploded,
        build_person_name_lookup(people),
        {"name": parse_whole_number("element")},
    )
    aggregated = with_names.groupBy(key).agg(
        first("record", ignorenulls=True).alias("record"),
        concat_ordered("name", "slot").alias("assigned_users"),
    )
    return aggregated.select("record.*", "assigned_users")


def flatten_projects(
    projects: DataFrame, people: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per project with ``PROJECT_COLUMNS`` and raw values for auditing.

    ``project_parse_error_counts`` needs the raw values. The description keeps its markup.
    """
    with_names = lookup_role_labels(
        with_assignee_names(projects, "id", people),
        build_person_name_lookup(people),
        {role: json_id(role) for role in ("creator", "manager")},
    )
    category_names = categories.withColumnRenamed("category_name", "label")
    label_columns = ("title", "creator", "manager", "category")
    return (
        lookup_role_labels(
            with_names, category_names, {"category": json_id("category")}
        )
        .withColumns({name: fit_width(name, LABEL_WIDTH) for name in label_columns})
        .withColumn("raw_times", struct(*PROJECT_TIMESTAMP_COLUMNS))
        .withColumns(
            {name: parse_wall_clock(name) for name in PROJECT_TIMESTAMP_COLUMNS}
        )
        .withColumnRenamed("id", "project_id")
        .select(*PROJECT_COLUMNS, "raw_times", "assigned")
    )


def project_parse_error_counts() -> list[Column]:
    """Return aggregates counting the values that fail to parse and become null when flattened."""
    created_errors, updated_errors = (
        count_if(isnotnull(f"raw_times.{name}") & isnull(name))
        for name in PROJECT_TIMESTAMP_COLUMNS
    )
    return [
        (created_errors + updated_errors).alias("unreadable_times"),
        invalid_assigned_count(),
    ]


def invalid_assigned_count() -> Column:
    """Count the ``assigned`` values that are present but are not JSON arrays."""
    return count_if(is_not_array("assigned")).alias("assigned_not_array")


def flatten_tasks(tasks: DataFrame, people: DataFrame) -> DataFrame:
    """Return one row per task with ``TASK_COLUMNS`` and the raw ``assigned`` value for auditing."""
    latest_tasks = get_latest_tasks(tasks).drop("project", "task_list", "stage")
    with_names = lookup_role_labels(
        with_assignee_names(latest_tasks, "task_id", people),
        build_person_name_lookup(people),
        {"creator": json_id("creator"), "completed_by": col("completed_by")},
    )
    cleaned_columns = {
        "description": fit_width(strip_markup("description"), DESCRIPTION_WIDTH),
        "estimated_mins": round_to_integer("estimated_mins"),
        "estimated_hours": round_to_integer("estimated_hours"),
    }
    return (
        with_names.withColumns(cleaned_columns)
        .withColumnsRenamed({"ticket": "ticket_number", "parent_id": "parent_task"})
        .select(*TASK_COLUMNS, "assigned")
    )
