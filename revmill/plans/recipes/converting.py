"""Row-level cleaning and conversion recipes for text, numbers, timestamps, id lists and JSON."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    length,
    lit,
    month,
    substr,
    to_date,
    year,
)

from revmill.functions import dates, id_lists, text
from revmill.functions.json_values import json_id
from revmill.functions.values import (
    TOTAL_TYPE,
    alias_columns,
    parse_integer,
    safe_divide,
    round_to_integer,
)
from revmill.operators.id_matching import explode_mentions
from revmill.plans.work.flatten import DESCRIPTION_WIDTH, LABEL_WIDTH, task_labels
from revmill.settings import DEFAULT_AS_OF
from revmill.sources.lake import read_table


def lead_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each lead's full name, or null if the first or last name is missing."""
    return read_table(spark, source, "leads").select(
        "leadid", text.full_name().alias("full_name")
    )


def subscription_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Count billing lines and distinct raw domain spellings per normalized subscription key."""
    lines = read_table(spark, source, "billing_lines").withColumnRenamed(
        "domain_name", "spelling"
    )
    return lines.groupBy(
        text.normalized("spelling").alias("domain_name"),
        parse_integer("customer_id").alias("customer_id"),
    ).agg(count("*").alias("line_count"), count_distinct("spelling").alias("spellings"))


def plain_task_descriptions(spark: SparkSession, source: str) -> DataFrame:
    """Strip markup from each task version's description; flag if it fits the warehouse column."""
    plain_text = text.strip_markup("description")
    return read_table(spark, source, "tasks").select(
        "id",
        "updated_at",
        plain_text.alias("plain_text"),
        (length(plain_text) <= DESCRIPTION_WIDTH).alias("fits_warehouse"),
    )


def fitted_project_titles(spark: SparkSession, source: str) -> DataFrame:
    """Truncate project titles to the warehouse column width and return the overflow separately."""
    return read_table(spark, source, "projects").select(
        "id",
        text.fit_width("title", LABEL_WIDTH).alias("fitted_title"),
        substr("title", lit(LABEL_WIDTH + 1)).alias("overflow"),
    )


def typed_projects(spark: SparkSession, source: str) -> DataFrame:
    """Cast project timestamps and ids to their target types; unparseable values become null."""
    return read_table(spark, source, "projects").select(
        col("id").cast("string").alias("project_code"),
        dates.parse_wall_clock("created_at").alias("created_at"),
        to_date(dates.parse_wall_clock("updated_at")).alias("updated_on"),
        json_id("category").alias("category_id"),
    )


def interaction_periods(spark: SparkSession, source: str) -> DataFrame:
    """Truncate each interaction's timestamp to the hour, day, week and month."""
    trunc_funcs = {
        "hour_start": dates.hour_start,
        "day_start": to_date,
        "week_start": dates.week_start,
        "month_start": dates.month_start,
    }
    period_cols = [
        trunc("interaction_at").alias(name) for name, trunc in trunc_funcs.items()
    ]
    return read_table(spark, source, "interactions").select(
        "interaction_id", *period_cols
    )


def lead_entry_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the year, month and day of week (Sunday is 0) from each lead's entry time."""
    return read_table(spark, source, "leads").select(
        "leadid",
        year("date_entered").alias("entry_year"),
        month("date_entered").alias("entry_month"),
        dates.day_of_week("date_entered").alias("day_of_week"),
    )


def lead_deadlines(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each lead's deadlines, age in days and seconds from entry to last status change."""
    entered_at = col("date_entered")
    return read_table(spark, source, "leads").select(
        "leadid",
        (entered_at + expr("INTERVAL 1 DAY")).alias("follow_up_at"),
        (entered_at + expr("INTERVAL 6 MONTHS")).alias("archive_at"),
        datediff(lit(as_of), entered_at).alias("age_days"),
        dates.elapsed_time(entered_at, "status_changed", dates.MICROS_PER_SECOND).alias(
            "seconds_to_status"
        ),
    )


def opportunity_line_values(spark: SparkSession, source: str) -> DataFrame:
    """Compute each opportunity line's total, rounded and daily value, assuming a 30-day month."""
    line_value = col("product_amount") * col("product_price")
    return read_table(spark, source, "opportunities").select(
        "leadid",
        line_value.cast(TOTAL_TYPE).alias("line_value"),
        round_to_integer(line_value, "bigint").alias("rounded_value"),
        safe_divide(line_value, lit(30)).alias("daily_value"),
    )


def interaction_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Explode each interaction's id list into one row per id."""
    interactions = read_table(spark, source, "interactions").select(
        "interaction_id", "customer_ids"
    )
    return explode_mentions(interactions, "customer_ids", "leadid")


def list_companions(spark: SparkSession, source: str) -> DataFrame:
    """Extract the first id, list length and remaining ids from each interaction's id list."""
    id_array = id_lists.pieces("customer_ids")
    return read_table(spark, source, "interactions").select(
        "interaction_id",
        id_array[0].alias("first_id"),
        array_size(id_array).alias("list_length"),
        id_lists.other_ids("customer_ids", id_array[0]).alias("other_ids"),
    )


def task_version_labels(spark: SparkSession, source: str) -> DataFrame:
    """Extract the project, list, stage and creator from each task version's JSON columns."""
    return read_table(spark, source, "tasks").select(
        "id",
        "updated_at",
        *alias_columns(task_labels()),
        json_id("creator").alias("creator_id"),
    )
