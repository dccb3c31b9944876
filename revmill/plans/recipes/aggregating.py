"""Aggregation recipes: totals, counts, flags and label lists per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from revmill.functions import aggregates
from revmill.functions.dates import month_start
from revmill.operators.id_matching import explode_mentions
from revmill.plans.billing.monthly import is_final_bill
from revmill.plans.contact.calls import contact_counters
from revmill.plans.work.flatten import with_assignee_names
from revmill.sources.lake import read_table, read_tables


def billed_by_month_and_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the line count and billed amount per month and customer type."""
    return (
        read_table(spark, source, "billing_lines")
        .groupBy(month_start("invoice_date").alias("billing_month"), "customer_type")
        .agg(
            count("*").alias("line_count"),
            aggregates.total("feature_total_price").alias("amount"),
        )
    )


def invoice_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Sum each invoice's charges and refunds (null if none) and final-bill lines (0 if none)."""
    price = col("feature_total_price")
    return (
        read_table(spark, source, "billing_lines")
        .groupBy("invoice_id")
        .agg(
            *aggregates.conditional_totals(
                price, {"charged": price > 0, "refunded": price < 0}
            ),
            aggregates.sum_if_or_zero(price, is_final_bill()).alias("final_bill"),
        )
    )


def agent_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count each agent's calls by outcome, chats and emails after deduplicating interactions."""
    raw_interactions = read_table(spark, source, "interactions")
    return (
        raw_interactions.select(
            "interaction_id", "admin_user_name", "interaction", "status"
        )
        .distinct()
        .groupBy("admin_user_name")
        .agg(*aggregates.conditional_counts(contact_counters()))
    )


def customer_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Count permanent and temporary accounts per customer, and sum permanent account profit."""
    is_permanent = col("is_temporary") == 0
    return (
        read_table(spark, source, "customers")
        .groupBy("customer_id")
        .agg(
            count_if(is_permanent).alias("lasting_accounts"),
            count_if(col("is_temporary") == 1).alias("temporary_accounts"),
            aggregates.total("estimated_profit", is_permanent).alias("lasting_profit"),
        )
    )


def final_invoice_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each invoice has any final-bill line."""
    lines = read_table(spark, source, "billing_lines")
    return lines.groupBy("invoice_id").agg(
        aggregates.any_flag(is_final_bill()).alias("if_final_bill")
    )


def project_teams(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate each project's assignee names, preserving list order."""
    projects, people = read_tables(spark, source, "projects", "people")
    return with_assignee_names(projects.select("id", "assigned"), "id", people).drop(
        "assigned"
    )


def customer_tariffs(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's distinct tariff groups and categories as sorted lists."""
    agg_exprs = [
        aggregates.concat_distinct(name).alias(name)
        for name in ("account_group", "groupcategory")
    ]
    return read_table(spark, source, "customers").groupBy("customer_id").agg(*agg_exprs)


def agent_lead_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct (agent, lead id) pairs found in interactions."""
    mentions = explode_mentions(
        read_table(spark, source, "interactions"), "customer_ids", "leadid"
    )
    return mentions.select("admin_user_name", "leadid").distinct()
