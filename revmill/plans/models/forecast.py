"""Monthly revenue forecasts per feature, extrapolated from a linear trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, sequence

from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.dates import calendar_month_diff
from revmill.functions.values import floor_at_zero, zero_if_null, safe_divide
from revmill.plans.billing.monthly import exclude_deleted
from revmill.plans.revenue.subscriptions import billed_feature
from revmill.settings import Holdout
from revmill.sources.scratch import materialize

DEFAULT_DECAY = 0.5


def forecast_feature_revenue(
    billing_lines: DataFrame, holdout: Holdout, decay: float
) -> DataFrame:
    """Return actual, forecast and last pre-cutoff month's revenue per feature and holdout month.

    The forecast extrapolates an exponentially weighted least-squares fit of the feature's history,
    in which each month has ``decay`` times the weight of the following month.
    """
    step, revenue = col("step"), col("revenue")
    weight = F.pow(lit(decay), -1 - step)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(step * revenue) - weighted_mean(step) * weighted_mean(
        revenue
    )
    slope = zero_if_null(
        safe_divide(covariance, weighted_mean(step**2) - weighted_mean(step) ** 2)
    )
    series = _build_monthly_series(billing_lines, holdout)
    trends = (
        series.filter(step < 0)
        .groupBy("feature_name")
        .agg(
            slope.alias("slope"),
            (weighted_mean(revenue) - slope * weighted_mean(step)).alias("level"),
            total("revenue", step == -1).alias("last_revenue"),
        )
    )
    forecast = F.round(floor_at_zero(col("level") + col("slope") * step), 2)
    return (
        series.filter(step >= 0)
        .join(trends, "feature_name")
        .select(
            "feature_name",
            add_months(lit(holdout.cutoff), step).alias("billing_month"),
            col("revenue").alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
            "last_revenue",
        )
    )


def evaluate_forecast(forecasts: DataFrame) -> dict:
    """Compute the total absolute error of the forecast and of a naive last-month baseline."""
    prediction_columns = {
        "model_error": "forecast_revenue",
        "baseline_error": "last_revenue",
    }
    errors = [
        F.sum(F.abs(col(column) - col("actual_revenue"))).cast("double").alias(metric)
        for metric, column in prediction_columns.items()
    ]
    return forecasts.agg(*errors).first().asDict()


def _build_monthly_series(billing_lines: DataFrame, holdout: Holdout) -> DataFrame:
    """Return zero-filled revenue per pre-cutoff feature and ``step`` (months from the cutoff)."""
    step = col("step")
    monthly_revenue = materialize(
        exclude_deleted(billing_lines)
        .filter(billed_feature().isNotNull() & (col("invoice_date") < holdout.end))
        .groupBy(
            "feature_name",
            calendar_month_diff(lit(holdout.cutoff), "invoice_date").alias("step"),
        )
        .agg(sum_if_or_zero("feature_total_price").alias("revenue"))
    )
    return (
        monthly_revenue.filter(step < 0)
        .groupBy("feature_name")
        .agg(explode(sequence(F.min(step), lit(holdout.months - 1))).alias("step"))
        .join(monthly_revenue, ["feature_name", "step"], "left")
        .withColumn("revenue", zero_if_null("revenue"))
    )
