"""The customer success dashboard, computed from the billing detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
)

from revmill.functions.aggregates import amount_if, total
from revmill.functions.values import TOTAL_TYPE, is_yes, safe_divide
from revmill.operators.ranking import top_n_per_key

SUMMED_MEASURES = (
    "total_features",
    "final_bill",
    "total_features_difference",
    "total_decreasing_features",
)


def summarize_months(detail: DataFrame) -> DataFrame:
    """Aggregate recurring revenue, churn, change, net change and contraction by month."""
    is_final = is_yes("if_final_bill")
    monthly = detail.groupBy("invoice_date").agg(
        total(amount_if(~is_final, "current_month_total_features")).alias(
            "total_features"
        ),
        total(amount_if(is_final, "final_bill")).alias("final_bill"),
        total("diff_features").alias("total_features_difference"),
        total("diff_features", col("diff_features") < 0).alias(
            "total_decreasing_features"
        ),
    )
    return _with_net_change(monthly)


def with_overstatement(monthly: DataFrame, reported: DataFrame) -> DataFrame:
    """Add the amount by which each month's revenue in ``reported`` exceeds that in ``monthly``."""
    reported_totals = reported.select(
        "invoice_date", col("total_features").alias("claimed")
    )
    excess = (col("claimed") - col("total_features")).cast(TOTAL_TYPE)
    return (
        monthly.join(reported_totals, "invoice_date")
        .withColumn("overstatement", excess)
        .drop("claimed")
    )


def summarize_quarters(monthly: DataFrame) -> DataFrame:
    """Roll up the monthly summary by quarter and add the growth in average monthly revenue.

    Each month contributes to its own quarter and to the next quarter's baseline.
    """
    is_current = col("months_ahead") == 0
    quarter = add_months(trunc("invoice_date", "quarter"), "months_ahead")
    current_avg = safe_divide(total("total_features", is_current), count_if(is_current))
    previous_avg = safe_divide(
        total("total_features", ~is_current), count_if(~is_current)
    )
    quarterly = (
        monthly.withColumn("months_ahead", explode(lit([0, 3])))
        .groupBy(quarter.alias("quarter_start"))
        .agg(
            count_if(is_current).cast("int").alias("month_count"),
            *[total(name, is_current).alias(name) for name in SUMMED_MEASURES],
            (safe_divide(current_avg, previous_avg) - 1).alias("monthly_growth"),
        )
    )
    return _with_net_change(quarterly.filter("month_count > 0"))


def count_lifecycle_stages(detail: DataFrame) -> DataFrame:
    """Count distinct billed, new, expanding, contracting and churned customers per month."""
    stages = {
        "new_customers": isnull("prev_month_total"),
        "expanding_customers": col("diff_features") > 0,
        "contracting_customers": col("diff_features") < 0,
        "churned_customers": is_yes("if_final_bill"),
    }
    customers = detail.groupBy("invoice_date", "customer_id").agg(
        *[bool_or(condition).alias(stage) for stage, condition in stages.items()]
    )
    return customers.groupBy("invoice_date").agg(
        count("customer_id").alias("billed_customers"),
        *[
            count_if(col(stage) & isnotnull("customer_id")).alias(stage)
            for stage in stages
        ],
    )


def get_top_revenue_movements(detail: DataFrame, n: int) -> DataFrame:
    """Return each month's top ``n`` customers by expansion, contraction and churn amount."""
    movements = (
        detail.filter(isnotnull("customer_id"))
        .groupBy("invoice_date", "customer_id")
        .agg(
            total("diff_features").alias("expansion"),
            (-total("diff_features")).alias("contraction"),
            total("final_bill", is_yes("if_final_bill")).alias("churn"),
        )
        .unpivot(["invoice_date", "customer_id"], None, "movement", "amount")
        .filter("amount > 0")
    )
    group_cols = ["invoice_date", "movement"]
    top_movements = top_n_per_key(
        movements, group_cols, [desc("amount"), "customer_id"], n
    )
    return top_movements.select(*group_cols, "place", "customer_id", "amount")


def _with_net_change(summary: DataFrame) -> DataFrame:
    """Insert the revenue change net of churn directly after ``total_features_difference``."""
    net_change = (col("total_features_difference") - col("final_bill")).cast(TOTAL_TYPE)
    columns = summary.columns
    insert_at = columns.index("total_features_difference") + 1
    return summary.select(
        *columns[:insert_at],
        net_change.alias("feature_diff_minus_final_bill"),
        *columns[insert_at:],
    )
