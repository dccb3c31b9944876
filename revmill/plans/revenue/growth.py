"""Revenue growth analysis: monthly bridge, customer concentration and billing anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.dates import explode_months, calendar_month_diff
from revmill.functions.values import case_when, alias_columns, zero_if_null, safe_divide
from revmill.operators.ordered import (
    group_sum,
    position,
    running_sum,
    apply_window_scans,
)
from revmill.operators.series import monthly_window
from revmill.plans.billing.monthly import exclude_deleted
from revmill.sources.scratch import materialize

# ABC analysis: the cumulative revenue percentage cutoff for each class, and the fallback class.
REVENUE_CLASSES = {"A": 80, "B": 95}
LOWEST_CLASS = "C"


def build_revenue_bridge(monthly_amounts: DataFrame) -> DataFrame:
    """Break down each month's change from opening to closing revenue by movement type."""
    previous, current = col("before"), col("now")
    is_activated = (previous == 0) & (current > 0)
    is_retained = (previous > 0) & (current > 0)
    agg_exprs = {
        "opening": total(previous),
        "new_revenue": total(current, is_activated & col("is_first")),
        "reactivated": total(current, is_activated & ~col("is_first")),
        "expansion": total(current - previous, is_retained & (current > previous)),
        "contraction": total(previous - current, is_retained & (current < previous)),
        "lost": total(previous, current == 0),
        "closing": total(current),
    }
    monthly_totals = materialize(
        _pair_consecutive_months(monthly_amounts)
        .groupBy("billing_month")
        .agg(bool_or("is_billed").alias("is_billed"), *alias_columns(agg_exprs))
    )
    month_range = monthly_totals.filter("is_billed").agg(
        F.min("billing_month").alias("first"), F.max("billing_month").alias("last")
    )
    return (
        month_range.select(explode_months("first", "last").alias("billing_month"))
        .join(monthly_totals, "billing_month", "left")
        .select(
            "billing_month", *[zero_if_null(name).alias(name) for name in agg_exprs]
        )
    )


def compute_revenue_concentration(
    billing_lines: DataFrame, invoices: DataFrame, since: date
) -> DataFrame:
    """Rank paying customers by revenue, with their cumulative share and ABC class."""
    invoice_totals = (
        exclude_deleted(billing_lines)
        .filter(col("invoice_date") >= since)
        .groupBy("invoice_id")
        .agg(total("feature_total_price").alias("billed"))
    )
    customer_revenue = (
        invoice_totals.join(
            exclude_deleted(invoices).filter(isnotnull("customer_id")), "invoice_id"
        )
        .groupBy("customer_id")
        .agg(sum_if_or_zero("billed").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked_df = apply_window_scans(
        customer_revenue,
        [],
        [-col("revenue"), "customer_id"],
        place=position(),
        so_far=running_sum("revenue"),
        overall=group_sum("revenue"),
    )
    preceding_revenue = col("so_far") - col("revenue")
    class_conditions = [
        (preceding_revenue * 100 < col("overall") * cutoff, name)
        for name, cutoff in REVENUE_CLASSES.items()
    ]
    return ranked_df.select(
        "customer_id",
        "revenue",
        "place",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        case_when(class_conditions, LOWEST_CLASS).alias("revenue_class"),
    )


def detect_billing_anomalies(
    monthly_amounts: DataFrame,
    factor: int = 3,
    baseline_months: int = 6,
    min_months: int = 3,
) -> DataFrame:
    """Return months billed above ``factor`` or below ``1 / factor`` times the trailing median."""
    baseline_window = monthly_window(["domain_name"], "billing_month").rangeBetween(
        -baseline_months, -1
    )
    history_df = monthly_amounts.withColumn(
        "recent", sort_array(collect_list("amount").over(baseline_window))
    )
    baseline = expr(
        "(get(recent, (size(recent) - 1) DIV 2) + get(recent, size(recent) DIV 2)) / 2"
    )
    amount = col("amount")
    anomaly = when(amount > baseline * factor, "spike").when(
        amount * factor < baseline, "drop"
    )
    has_baseline = (size("recent") >= min_months) & (baseline > 0)
    return history_df.filter(has_baseline & anomaly.isNotNull()).select(
        "domain_name",
        "billing_month",
        "amount",
        baseline.cast("double").alias("baseline"),
        anomaly.alias("anomaly"),
    )


def _pair_consecutive_months(monthly_amounts: DataFrame) -> DataFrame:
    """Pair previous and current revenue for each billed month and the month following it."""
    window = monthly_window(["domain_name"], "billing_month")
    has_previous_month = (
        calendar_month_diff(lag("billing_month").over(window), "billing_month") == 1
    )
    has_next_month = (
        calendar_month_diff("billing_month", lead("billing_month").over(window)) == 1
    )
    lagged_df = monthly_amounts.withColumns(
        {
            "before": when(has_previous_month, lag("revenue").over(window)).otherwise(
                0
            ),
            "is_first": count_if(col("revenue") > 0).over(window) == 1,
            "steps": when(has_next_month, lit([0])).otherwise(lit([0, 1])),
        }
    )
    is_billed = col("step") == 0
    return lagged_df.withColumn("step", explode("steps")).select(
        add_months("billing_month", "step").alias("billing_month"),
        is_billed.alias("is_billed"),
        "is_first",
        when(is_billed, col("before")).otherwise(col("revenue")).alias("before"),
        when(is_billed, col("revenue")).otherwise(0).alias("now"),
    )
