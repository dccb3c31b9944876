"""Subscription retention and churn metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    product,
    row_number,
    struct,
    when,
)

from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.dates import explode_months, month_index, calendar_month_diff
from revmill.functions.values import zero_if_null, safe_divide
from revmill.operators.series import monthly_window
from revmill.plans.revenue.subscriptions import subscription_lines
from revmill.sources.scratch import materialize_with_metrics


def compute_cohort_retention(monthly_amounts: DataFrame) -> DataFrame:
    """Compute monthly subscription and revenue retention for each first-payment cohort."""
    is_paying = col("revenue") > 0
    subscription_window = monthly_window(["domain_name"], "billing_month")
    first_paid_month = F.min(when(is_paying, col("billing_month"))).over(
        subscription_window
    )
    cohort_totals, metrics = materialize_with_metrics(
        monthly_amounts.withColumn("cohort_month", first_paid_month)
        .groupBy("cohort_month", "billing_month")
        .agg(count_if(is_paying).alias("paying"), total("revenue").alias("revenue")),
        "cohorts",
        last_month=F.max("billing_month"),
    )
    month_spine = cohort_totals.filter("cohort_month = billing_month").select(
        "cohort_month",
        explode_months("cohort_month", lit(metrics["last_month"]).cast("date")).alias(
            "billing_month"
        ),
        struct("paying", "revenue").alias("at_start"),
    )
    return month_spine.join(
        cohort_totals, ["cohort_month", "billing_month"], "left"
    ).select(
        "cohort_month",
        calendar_month_diff("cohort_month", "billing_month").alias("months_since"),
        zero_if_null("paying").alias("paying"),
        zero_if_null("revenue").alias("revenue"),
        safe_divide(zero_if_null("paying"), "at_start.paying").alias(
            "subscription_retention"
        ),
        safe_divide(zero_if_null("revenue"), "at_start.revenue").alias(
            "revenue_retention"
        ),
    )


def find_payment_streaks(monthly_amounts: DataFrame) -> DataFrame:
    """Find each subscription's streaks of consecutive paid months and the gap before each."""
    paid_month_number = row_number().over(
        monthly_window(["domain_name"], "billing_month")
    )
    streaks = (
        monthly_amounts.filter("revenue > 0")
        .withColumn("months_missed", month_index("billing_month") - paid_month_number)
        .groupBy("domain_name", "months_missed")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            total("revenue").alias("revenue"),
        )
    )
    prev_months_missed = lag("months_missed").over(
        monthly_window(["domain_name"], "first_month")
    )
    gap = col("months_missed") - prev_months_missed
    return streaks.withColumn("gap_before", gap).drop("months_missed")


def find_lapsed_without_final_bill(
    billing_lines: DataFrame, as_of: date, min_unbilled_months: int
) -> DataFrame:
    """Find subscriptions with no final bill and at least ``min_unbilled_months`` unbilled months.

    Only whole months and lines up to ``as_of`` are considered. A final bill counts if it falls in
    or after the last paid month, so a later refund does not invalidate it, and one issued before a
    reactivation does not cover a second lapse.
    """
    lines = subscription_lines(billing_lines.filter(col("invoice_date") <= as_of))
    monthly_bills = lines.groupBy("domain_name", "billing_month").agg(
        sum_if_or_zero("price").alias("amount"), bool_or("is_final").alias("is_final")
    )
    paid_month = when(col("amount") > 0, col("billing_month"))
    last_final_month = F.max(when(col("is_final"), col("billing_month")))
    subscriptions = monthly_bills.groupBy("domain_name").agg(
        F.max("billing_month").alias("last_month"),
        (calendar_month_diff(F.max("billing_month"), lit(as_of)) - 1).alias(
            "months_unbilled"
        ),
        max_by("amount", paid_month).alias("last_paid"),
        (last_final_month.isNull() | (last_final_month < F.max(paid_month))).alias(
            "is_silent"
        ),
    )
    has_lapsed = (col("months_unbilled") >= min_unbilled_months) & col("is_silent")
    return subscriptions.filter(has_lapsed).drop("is_silent")


def estimate_survival_curve(lines: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival by tenure month, censoring subscriptions with no final bill.

    The unpartitioned windows process only one row per tenure month.
    """
    churn_month = F.min(when(col("is_final"), col("billing_month")))
    tenure = calendar_month_diff(
        F.min("billing_month"), coalesce(churn_month, F.max("billing_month"))
    )
    tenure_counts = (
        lines.groupBy("domain_name")
        .agg(tenure.alias("tenure_months"), churn_month.isNotNull().alias("has_left"))
        .groupBy("tenure_months")
        .agg(
            count_if("has_left").alias("churned"),
            count_if(~col("has_left")).alias("censored"),
        )
    )
    exit_count = col("churned") + col("censored")
    desc_window, asc_window = (
        Window.orderBy(order("tenure_months")) for order in (desc, asc)
    )
    risk_table = tenure_counts.withColumn(
        "at_risk", F.sum(exit_count).over(desc_window)
    )
    period_survival = 1 - safe_divide("churned", "at_risk")
    curve = risk_table.withColumn("survival", product(period_survival).over(asc_window))
    return curve.select("tenure_months", "at_risk", "churned", "censored", "survival")
