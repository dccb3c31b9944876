"""Billing aggregates per subscription, keyed by domain name ignoring case and padding.

These aggregates produce one row per subscription and month regardless of the number of lines,
which keeps per-subscription window partitions small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, nullif, sort_array

from revmill import vocabulary as words
from revmill.functions.aggregates import sum_if_or_zero
from revmill.functions.dates import month_start
from revmill.functions.text import normalized
from revmill.functions.values import floor_at_zero
from revmill.plans.billing.monthly import is_final_bill, exclude_deleted


def billed_feature() -> Column:
    """Return a billing line's feature name, or null for refunds."""
    return nullif("feature_name", lit(words.REFUND_FEATURE))


def subscription_lines(billing_lines: DataFrame) -> DataFrame:
    """Select and normalise the non-deleted lines that have an invoice date and a domain."""
    valid_lines = exclude_deleted(billing_lines).filter(
        "invoice_date IS NOT NULL AND domain_name IS NOT NULL"
    )
    return valid_lines.select(
        normalized("domain_name").alias("domain_name"),
        month_start("invoice_date").alias("billing_month"),
        billed_feature().alias("feature_name"),
        col("feature_total_price").alias("price"),
        is_final_bill().alias("is_final"),
    )


def compute_monthly_amounts(lines: DataFrame) -> DataFrame:
    """Compute net ``amount`` and ``revenue`` (floored at 0) per subscription and billing month."""
    return lines.groupBy("domain_name", "billing_month").agg(
        sum_if_or_zero("price").alias("amount"),
        floor_at_zero(sum_if_or_zero("price")).alias("revenue"),
    )


def collect_feature_sets(lines: DataFrame, *keys: str) -> DataFrame:
    """Collect the sorted, distinct ``features`` per key.

    Each array may be empty and is bounded by the size of the product catalogue.
    """
    return lines.groupBy(*keys).agg(
        sort_array(collect_set("feature_name")).alias("features")
    )
