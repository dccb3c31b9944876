"""Billing quality checks: invoice reconciliation and late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
)

from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.dates import month_start, calendar_month_diff
from revmill.functions.values import (
    TOTAL_TYPE,
    case_when,
    floor_at_zero,
    zero_if_null,
    parse_integer,
)
from revmill.plans.billing.monthly import exclude_deleted
from revmill.settings import BillingRules


def reconcile_invoices(invoices: DataFrame, billing_lines: DataFrame) -> DataFrame:
    """Return the most severe mismatch between each invoice's header and non-deleted lines."""
    has_lines = isnotnull("line_count")
    is_active = col("is_deleted").eqNullSafe(False)
    customer_matches = (
        equal_null("customer_id", "lowest_customer")
        & equal_null("customer_id", "highest_customer")
        & (isnull("customer_id") == col("lacks_customer"))
    )
    problem = case_when(
        [
            (isnull("has_header"), "no_header"),
            (is_active & ~has_lines, "no_lines"),
            (has_lines & ~is_active, "deleted_header"),
            (has_lines & ~customer_matches, "customer_mismatch"),
        ]
    )
    return (
        invoices.withColumn("has_header", lit(True))
        .join(_aggregate_invoice_lines(billing_lines), "invoice_id", "full")
        .select(
            "invoice_id",
            problem.alias("problem"),
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("amount").alias("amount"),
        )
        .filter(isnotnull("problem"))
    )


def compute_restatements(billing_lines: DataFrame, rules: BillingRules) -> DataFrame:
    """Aggregate lines by invoice month and months of arrival delay, with a running total."""
    totals_by_delay = (
        exclude_deleted(billing_lines)
        .filter(isnotnull("invoice_date"))
        .groupBy(
            month_start("invoice_date").alias("invoice_month"),
            floor_at_zero(calendar_month_diff("invoice_date", "loaded_at")).alias(
                "months_late"
            ),
        )
        .agg(
            count("*").alias("line_count"),
            sum_if_or_zero("feature_total_price").alias("amount"),
        )
    )
    cumulative_window = Window.partitionBy("invoice_month").orderBy("months_late")
    return totals_by_delay.withColumns(
        {
            "restated_total": F.sum("amount").over(cumulative_window).cast(TOTAL_TYPE),
            "missed_by_refresh": col("months_late") >= rules.refresh_months,
        }
    )


def _aggregate_invoice_lines(billing_lines: DataFrame) -> DataFrame:
    """Aggregate lines per invoice. The min and max customer ids suffice to detect a mismatch."""
    customer_id = parse_integer("customer_id")
    return (
        exclude_deleted(billing_lines)
        .filter(isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            total("feature_total_price").alias("amount"),
            F.min(customer_id).alias("lowest_customer"),
            F.max(customer_id).alias("highest_customer"),
            bool_or(customer_id.isNull()).alias("lacks_customer"),
        )
    )
