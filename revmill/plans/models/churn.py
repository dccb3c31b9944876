"""Churn model: predicts the risk of an upcoming final bill from recent billing history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    isnotnull,
    log,
    log1p,
    size,
    when,
)

from revmill.functions.aggregates import sum_if_or_zero
from revmill.functions.dates import calendar_month_diff
from revmill.functions.values import floor_at_zero, zero_if_null, safe_divide
from revmill.operators.joins import flag_matches
from revmill.operators.series import monthly_window
from revmill.plans.models.training import (
    fit_and_reload,
    positive_probability,
    with_laplace_smoothing,
)
from revmill.settings import Holdout, shift_months
from revmill.sources.scratch import materialize

FEATURE_COLUMNS = (
    "breadth",
    "features_shed",
    "features_gained",
    "share_of_peak",
    "is_unpaid",
    "tenure",
)
RECENT_MONTHS = 3


def predict_churn(lines: DataFrame, holdout: Holdout, model_path: str) -> DataFrame:
    """Return the churn outcome and risk of each subscription active in the month before the cutoff.

    Each earlier subscription month with a fully observed label window is one training example.
    """
    month = col("billing_month")
    features = materialize(
        _build_monthly_features(lines.filter(month < holdout.cutoff)), "churn-signals"
    )
    churns_within_horizon = calendar_month_diff(month, "left_in") <= holdout.months
    train_df = features.filter(
        month < shift_months(holdout.cutoff, -holdout.months)
    ).withColumn("label", churns_within_horizon.eqNullSafe(True).cast("double"))
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=15),
    ]
    model = fit_and_reload(
        stages, with_laplace_smoothing(train_df, [0.0, 1.0]).fillna(0), model_path
    )
    scored = model.transform(features.filter(month == shift_months(holdout.cutoff, -1)))
    final_lines = lines.filter(
        col("is_final") & (month >= holdout.cutoff) & (month < holdout.end)
    )
    return flag_matches(scored, final_lines, "domain_name", "churned").select(
        "domain_name", "churned", positive_probability().alias("risk")
    )


def _build_monthly_features(lines: DataFrame) -> DataFrame:
    """Build one feature row per subscription and billed month before its first final bill."""
    bills = lines.groupBy("domain_name", "billing_month").agg(
        size(collect_set("feature_name")).alias("held"),
        floor_at_zero(sum_if_or_zero("price", isnotnull("feature_name"))).alias(
            "charged"
        ),
        bool_or("is_final").alias("is_final"),
    )
    history_window = monthly_window(["domain_name"], "billing_month")
    recent_window = history_window.rangeBetween(-RECENT_MONTHS, 0)
    final_month = when(col("is_final"), col("billing_month"))
    feature_exprs = {
        "breadth": log1p("held"),
        "features_shed": F.max("held").over(recent_window) - col("held"),
        "features_gained": col("held") - F.min("held").over(recent_window),
        "share_of_peak": zero_if_null(
            safe_divide("charged", F.max("charged").over(recent_window))
        ),
        "is_unpaid": (col("charged") == 0).cast("int"),
        "tenure": log(count("*").over(history_window)),
        "left_in": F.min(final_month).over(Window.partitionBy("domain_name")),
    }
    return bills.withColumns(feature_exprs).filter(
        "left_in IS NULL OR left_in > billing_month"
    )
