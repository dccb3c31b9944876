"""Entry points for subscription analytics."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from revmill.plans.revenue import features, growth, retention
from revmill.plans.revenue.subscriptions import (
    compute_monthly_amounts,
    subscription_lines,
)
from revmill.settings import DEFAULT_AS_OF, shift_months
from revmill.sources.lake import read_table, read_tables


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly revenue change into new, reactivated, expansion, contraction and lost."""
    return growth.build_revenue_bridge(
        compute_monthly_amounts(_read_subscription_lines(spark, source))
    )


def revenue_concentration(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank customers by the past year's revenue, with their cumulative share and ABC class."""
    tables = read_tables(spark, source, "billing_lines", "invoices")
    return growth.compute_revenue_concentration(*tables, since=shift_months(as_of, -12))


def billing_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect monthly bills that deviate sharply from the subscription's trailing median."""
    return growth.detect_billing_anomalies(
        compute_monthly_amounts(_read_subscription_lines(spark, source))
    )


def revenue_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute subscription and revenue retention over time for each start-month cohort."""
    return retention.compute_cohort_retention(
        compute_monthly_amounts(_read_subscription_lines(spark, source))
    )


def billing_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find streaks of consecutive paid months per subscription, and the gaps between them."""
    return retention.find_payment_streaks(
        compute_monthly_amounts(_read_subscription_lines(spark, source))
    )


def customer_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of subscriptions still active after each month of tenure."""
    return retention.estimate_survival_curve(_read_subscription_lines(spark, source))


def silent_churn(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, quiet_months: int = 2
) -> DataFrame:
    """Find subscriptions that lapsed without a final bill; the summary omits this churn."""
    billing_lines = read_table(spark, source, "billing_lines")
    return retention.find_lapsed_without_final_bill(billing_lines, as_of, quiet_months)


def feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Count the subscriptions that have, added or dropped each feature per month."""
    return features.compute_feature_adoption(_read_subscription_lines(spark, source))


def feature_bundles(
    spark: SparkSession, source: str, min_support: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find sets of features that are frequently purchased together."""
    return features.find_frequent_bundles(
        _read_subscription_lines(spark, source), min_support
    )


def _read_subscription_lines(spark: SparkSession, source: str) -> DataFrame:
    return subscription_lines(read_table(spark, source, "billing_lines"))
