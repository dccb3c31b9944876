"""The billing detail table: monthly totals, revenue changes and final bill values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, lit, when

from revmill.functions.values import AMOUNT_TYPE, is_yes
from revmill.operators.joins import lookup
from revmill.operators.series import monthly_window, first_positive_in_lookback
from revmill.plans.billing.monthly import MONTHLY_KEY, SUBSCRIPTION_KEY
from revmill.settings import BillingRules

SUBSCRIPTION_MONTH_KEY = (*SUBSCRIPTION_KEY, "invoice_date")


def compute_lost_revenue(monthly: DataFrame, rules: BillingRules) -> DataFrame:
    """Compute churned revenue, as ``lost``, for each subscription and month with a final bill.

    A final bill is usually prorated or empty, so it understates the loss. ``lost.value`` is the
    month's previous total. If that is 0, it falls back to the previous total of the regular bills
    one, then two calendar months earlier; ``lost.months_back`` records the offset used. ``lost``
    is null if no candidate is positive.
    """
    is_final = is_yes("if_final_bill")
    history = monthly.groupBy(*SUBSCRIPTION_MONTH_KEY).agg(
        bool_or(is_final).alias("leaves"),
        F.max("prev_month_total").alias("before_any"),
        F.max(when(~is_final, col("prev_month_total"))).alias("before_regular"),
    )
    churned_subscriptions = (
        monthly.filter(is_final).select(*SUBSCRIPTION_KEY).distinct()
    )
    history = history.join(churned_subscriptions, list(SUBSCRIPTION_KEY))
    window = monthly_window(SUBSCRIPTION_KEY, "invoice_date")
    lost_revenue = first_positive_in_lookback(
        "before_any", "before_regular", window, rules.churn_lookback_months
    )
    churn_months = history.withColumn("lost", lost_revenue).filter(
        "leaves AND before_any IS NOT NULL"
    )
    return churn_months.select(*SUBSCRIPTION_MONTH_KEY, "lost")


def compute_final_bill_values(monthly: DataFrame, rules: BillingRules) -> DataFrame:
    """Return each final bill with its billed amount, churn value and valuation basis."""
    final_bills = monthly.filter(is_yes("if_final_bill"))
    return lookup(
        final_bills, compute_lost_revenue(monthly, rules), SUBSCRIPTION_MONTH_KEY
    ).select(
        *MONTHLY_KEY,
        col("final_bill").alias("billed_amount"),
        coalesce("lost.value", "final_bill").alias("final_bill"),
        coalesce(concat(lit("p"), "lost.months_back"), lit("billed")).alias("basis"),
    )


def build_recent_detail(monthly: DataFrame, rules: BillingRules) -> DataFrame:
    """Build detail rows for the months this run refreshes, with the change from the previous total.

    Starting or pausing is neither expansion nor contraction, so a move from or to 0 counts as no
    change. Only the output is filtered to recent months, as older ones feed totals and churn values.
    """
    current = col("current_month_total_features")
    previous = col("prev_month_total")
    delta = current - previous
    change = when((current != 0) & (previous != 0), delta).when(delta.isNotNull(), 0)
    recent = monthly.filter(col("invoice_date") >= rules.first_owned_month)
    return lookup(
        recent, compute_lost_revenue(monthly, rules), SUBSCRIPTION_MONTH_KEY
    ).select(
        "invoice_date",
        *SUBSCRIPTION_KEY,
        "current_month_total_features",
        coalesce("lost.value", "final_bill").alias("final_bill"),
        "if_final_bill",
        "prev_month_total",
        when(~is_yes("if_final_bill"), change).cast(AMOUNT_TYPE).alias("diff_features"),
        "customer_name",
    )
