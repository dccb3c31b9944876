"""Task duration model, based on each task's estimate, list, title and team size."""

from __future__ import annotations

from math import sqrt

from pyspark.ml.feature import FeatureHasher, HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    percentile_approx,
)

from revmill.functions.dates import (
    MICROS_PER_HOUR,
    elapsed_time,
    in_period,
    timestamp_ntz_literal,
)
from revmill.functions.json_values import json_ids
from revmill.functions.values import floor_at_zero, zero_if_null
from revmill.plans.models.training import (
    SCORE_DECIMALS,
    fit_and_reload,
    with_laplace_smoothing,
)
from revmill.plans.work.flatten import estimate_minutes
from revmill.plans.work.progress import finished_tasks
from revmill.settings import Holdout

FEATURE_COLUMNS = ("list_name", "log_estimate", "has_estimate", "log_team_size")
# The combined dimension is small enough for the single-pass normal equation solver.
NUM_HASH_FEATURES = 256
NUM_TEXT_FEATURES = 512


def build_completed_task_features(latest_tasks: DataFrame) -> DataFrame:
    """Return completed tasks with their ``actual_hours`` and model features."""
    estimate_hours = floor_at_zero(zero_if_null(estimate_minutes())) / 60
    return finished_tasks(latest_tasks).select(
        "task_id",
        "created_at",
        "completed_at",
        elapsed_time("created_at", "completed_at", MICROS_PER_HOUR).alias(
            "actual_hours"
        ),
        coalesce("title", lit("")).alias("title"),
        "list_name",
        log1p(estimate_hours).alias("log_estimate"),
        (estimate_hours > 0).cast("double").alias("has_estimate"),
        log1p(zero_if_null(array_size(json_ids("assigned")))).alias("log_team_size"),
    )


def predict_duration(
    completed_tasks: DataFrame, holdout: Holdout, model_path: str
) -> DataFrame:
    """Return actual and predicted hours for tasks created on or after the cutoff.

    Durations are heavily skewed, so the model is linear in ``ln(1 + hours)``.
    """
    labelled = _select_training_rows(completed_tasks, holdout).withColumn(
        "label", log1p("actual_hours")
    )
    train_df = with_laplace_smoothing(labelled, [0.0]).fillna("", ["title"])
    stages = [
        FeatureHasher(
            inputCols=list(FEATURE_COLUMNS),
            outputCol="facts",
            numFeatures=NUM_HASH_FEATURES,
        ),
        Tokenizer(inputCol="title", outputCol="words"),
        HashingTF(
            inputCol="words",
            outputCol="wording",
            numFeatures=NUM_TEXT_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["facts", "wording"], outputCol="features"),
        LinearRegression(
            regParam=1 / sqrt(train_df.count()), elasticNetParam=1.0, solver="normal"
        ),
    ]
    model = fit_and_reload(stages, train_df, model_path)
    predicted_hours = F.round(expm1(floor_at_zero("prediction")), SCORE_DECIMALS)
    scored = model.transform(
        completed_tasks.filter(in_period("created_at", holdout.cutoff))
    )
    return scored.select(
        "task_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def evaluate_duration_model(
    completed_tasks: DataFrame, scored: DataFrame, holdout: Holdout
) -> dict:
    """Compute the mean absolute log error of the model and of a training-median baseline."""
    median = (
        _select_training_rows(completed_tasks, holdout)
        .agg(percentile_approx("actual_hours", 0.5))
        .first()[0]
    )

    def mean_abs_log_error(predicted_hours: Column) -> Column:
        return avg(F.abs(log1p(predicted_hours) - log1p("actual_hours")))

    metrics = scored.agg(
        count("*").alias("rows"),
        mean_abs_log_error(col("predicted_hours")).alias("model_error"),
        mean_abs_log_error(lit(median)).alias("baseline_error"),
    )
    return metrics.first().asDict()


def _select_training_rows(completed_tasks: DataFrame, holdout: Holdout) -> DataFrame:
    return completed_tasks.filter(
        col("completed_at") < timestamp_ntz_literal(holdout.cutoff)
    )
