"""Feature adoption, churn and frequent bundles across subscriptions."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_union,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from revmill.functions.aggregates import sum_if_or_zero
from revmill.functions.dates import calendar_month_diff
from revmill.functions.values import zero_if_null, safe_divide
from revmill.operators.series import monthly_window
from revmill.plans.revenue.subscriptions import collect_feature_sets
from revmill.sources.scratch import materialize_with_metrics


def compute_feature_adoption(lines: DataFrame) -> DataFrame:
    """Compute subscriber count, adoption rate, adds, drops and revenue per month and feature.

    Adds and drops require bills in two consecutive months. Each bill is also counted once under a
    null sentinel feature, which gives the month's total billed subscriptions in the same pass.
    """
    window = monthly_window(["domain_name"], "billing_month")
    has_previous_month = (
        calendar_month_diff(lag("billing_month").over(window), "billing_month") == 1
    )
    bills = collect_feature_sets(lines, "domain_name", "billing_month").withColumn(
        "earlier",
        when(has_previous_month, lag("features").over(window)).otherwise(
            col("features")
        ),
    )
    features_with_sentinel = array_append(
        array_union("features", "earlier"), lit(None).cast("string")
    )
    has_feature = array_contains("features", col("feature_name"))
    had_feature = array_contains("earlier", col("feature_name"))
    group_keys = ["billing_month", "feature_name"]
    feature_counts = (
        bills.withColumn("feature_name", explode(features_with_sentinel))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("bills"),
            count_if(has_feature).alias("holders"),
            count_if(has_feature & ~had_feature).alias("added"),
            count_if(had_feature & ~has_feature).alias("dropped"),
        )
        .withColumn("bills", F.max("bills").over(Window.partitionBy("billing_month")))
    )
    feature_revenue = lines.groupBy(*group_keys).agg(
        sum_if_or_zero("price").alias("revenue")
    )
    return (
        feature_counts.filter(isnotnull("feature_name"))
        .join(feature_revenue, group_keys, "left")
        .select(
            *group_keys,
            "holders",
            safe_divide("holders", "bills").alias("adoption_rate"),
            "added",
            "dropped",
            zero_if_null("revenue").alias("revenue"),
        )
    )


def find_frequent_bundles(lines: DataFrame, min_support: Decimal) -> DataFrame:
    """Find itemsets of two or more features that meet ``min_support`` across monthly bills."""
    bills = collect_feature_sets(
        lines.filter(isnotnull("feature_name")), "domain_name", "billing_month"
    )
    baskets, metrics = materialize_with_metrics(
        bills.select("features"), "baskets", baskets=count("*")
    )
    basket_count = max(metrics["baskets"], 1)
    # Lower the threshold by half a basket so floating-point rounding cannot change the cutoff.
    adjusted_support = (ceil(min_support * basket_count) - 0.5) / basket_count
    itemsets = (
        FPGrowth(itemsCol="features", minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )
