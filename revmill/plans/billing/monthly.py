"""Aggregate billing lines into monthly totals per subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from revmill import vocabulary as words
from revmill.functions.aggregates import amount_if, any_flag
from revmill.functions.dates import month_start
from revmill.functions.text import normalize_label, normalized, same_label
from revmill.functions.values import AMOUNT_TYPE, floor_at_zero, parse_integer
from revmill.operators.joins import attach_aggregates, null_safe_join
from revmill.operators.ordered import previous_value, apply_window_scans
from revmill.settings import BillingRules

SUBSCRIPTION_KEY = ("domain_name", "customer_id")
MONTHLY_KEY = ("invoice_date", *SUBSCRIPTION_KEY, "invoice_num", "customer_name")


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows, treating a null ``is_deleted`` as deleted."""
    return df.filter(~col("is_deleted"))


def is_final_bill() -> Column:
    """Check whether a line belongs to a churned customer's final invoice."""
    return same_label("customerinvoicestatus", words.FINAL_BILL)


def filter_recurring_lines(billing_lines: DataFrame, rules: BillingRules) -> DataFrame:
    """Return non-deleted billing lines for subscription customer types."""
    return exclude_deleted(billing_lines).filter(
        col("customer_type").isin(*rules.customer_types)
    )


def compute_invoice_weights(
    invoices: DataFrame, sales_ledger: DataFrame, rules: BillingRules
) -> DataFrame:
    """Return eligible invoices with a weight: the number of times their lines are counted.

    A subscription's first invoices include setup charges, so they count only once per sale made
    by Support. Later invoices count once per customer sales record, with a minimum of one. The
    weight avoids the fan-out of joining every line to every sales record.
    """
    with_sales = attach_aggregates(
        exclude_deleted(invoices),
        sales_ledger.filter(col("ledger") == words.GENERAL_LEDGER),
        "customer_id",
        count("*").alias("sales"),
        count_if(same_label("createdbydepartment", words.SUPPORT_DEPARTMENT)).alias(
            "by_support"
        ),
    )
    is_established = col("invoice_num") >= rules.settled_invoice_num
    weight = when(is_established, coalesce("sales", lit(1))).otherwise(
        col("by_support")
    )
    weighted = with_sales.select("invoice_id", "invoice_num", weight.alias("weight"))
    return weighted.filter("weight > 0")


def select_eligible_lines(
    billing_lines: DataFrame,
    invoices: DataFrame,
    sales_ledger: DataFrame,
    rules: BillingRules,
) -> DataFrame:
    """Return recurring revenue lines with normalized keys, invoice month and weight.

    Lines that differ only in price are pre-aggregated before the invoice join, which shrinks large
    invoices; Spark's skew handling covers any remaining skew. This also greatly reduces the input
    to the sort that later selects a canonical spelling of each customer name.
    """
    line_totals = (
        filter_recurring_lines(billing_lines, rules)
        .filter((col("invoice_date") >= rules.read_from) & isnotnull("invoice_id"))
        .groupBy(
            "invoice_id",
            month_start("invoice_date").alias("invoice_date"),
            *SUBSCRIPTION_KEY,
            "customer_name",
            is_final_bill().alias("is_final"),
        )
        .agg(F.sum("feature_total_price").alias("price"))
    )
    weights = compute_invoice_weights(invoices, sales_ledger, rules)
    keys = {
        "domain_name": normalized("domain_name"),
        "customer_id": parse_integer("customer_id"),
    }
    weighted = null_safe_join(line_totals, weights, ["invoice_id"], "inner")
    return weighted.withColumns(keys).drop("invoice_id")


def compute_monthly_totals(lines: DataFrame, rules: BillingRules) -> DataFrame:
    """Aggregate by subscription, month, invoice number and name, adding the previous row's total.

    Names that differ only in case or trailing spaces are grouped together. The lag is row-based,
    so it skips unbilled months and may refer to another invoice in the same month.
    """
    amount = col("price") if rules.count_lines_once else col("price") * col("weight")
    name_key = normalize_label("customer_name").alias("name_key")
    totals = lines.groupBy(
        "invoice_date", *SUBSCRIPTION_KEY, "invoice_num", name_key
    ).agg(
        F.min("customer_name").alias("customer_name"),
        floor_at_zero(F.sum(amount))
        .cast(AMOUNT_TYPE)
        .alias("current_month_total_features"),
        F.sum(amount_if(col("is_final"), amount)).cast(AMOUNT_TYPE).alias("final_bill"),
        any_flag(col("is_final")).alias("if_final_bill"),
    )
    return apply_window_scans(
        totals,
        SUBSCRIPTION_KEY,
        ["invoice_date", "invoice_num", "name_key"],
        prev_month_total=previous_value("current_month_total_features"),
    ).drop("name_key")
