"""Window and ordering recipes: lag/lead, calendar lookbacks, sorting and top-N per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_first, desc_nulls_last, isnull

from revmill.operators.ordered import next_value, previous_value, apply_window_scans
from revmill.operators.ranking import top_n_per_key
from revmill.operators.series import monthly_window, first_positive_in_lookback
from revmill.plans.revenue.subscriptions import (
    compute_monthly_amounts,
    subscription_lines,
)
from revmill.sources.lake import read_table


def previous_lead_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each lead with the status of the previous lead assigned to the same agent."""
    leads = read_table(spark, source, "leads").select(
        "leadid", "assign_to", "date_entered", "status"
    )
    return apply_window_scans(
        leads, ["assign_to"], _entry_order(), previous_status=previous_value("status")
    )


def next_lead_entry(spark: SparkSession, source: str) -> DataFrame:
    """Return each lead with the entry time of the next lead from the same lead source."""
    leads = read_table(spark, source, "leads").select(
        "leadid", "lead_source", "date_entered"
    )
    return apply_window_scans(
        leads,
        ["lead_source"],
        _entry_order(),
        next_entered_at=next_value("date_entered"),
    )


def last_paid_amounts(spark: SparkSession, source: str, months: int = 2) -> DataFrame:
    """Find the last positive amount within a ``months`` lookback per subscription billing month."""
    monthly_amounts = compute_monthly_amounts(
        subscription_lines(read_table(spark, source, "billing_lines"))
    )
    window = monthly_window(["domain_name"], "billing_month")
    last_paid_df = monthly_amounts.withColumn(
        "paid", first_positive_in_lookback("amount", "amount", window, months)
    )
    return last_paid_df.select(
        "domain_name",
        "billing_month",
        col("paid.value").alias("last_paid"),
        "paid.months_back",
    )


def newest_leads_first(spark: SparkSession, source: str) -> DataFrame:
    """Sort leads by entry time descending, with nulls first."""
    leads = read_table(spark, source, "leads").select(
        "leadid", "product", "date_entered"
    )
    return leads.orderBy(desc_nulls_first("date_entered"), "leadid")


def best_account_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's most profitable account."""
    accounts = read_table(spark, source, "customers").select(
        "customer_id", "accountid", "estimated_profit"
    )
    order_by = [desc_nulls_last("estimated_profit"), "accountid"]
    return top_n_per_key(accounts, ["customer_id"], order_by).drop("place")


def _entry_order() -> list:
    return [isnull("date_entered"), "date_entered", "leadid"]
