"""Lead conversion model, using only features available when the lead is entered."""

from __future__ import annotations

from math import sqrt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revmill import vocabulary as words
from revmill.functions.dates import day_of_week, in_period, timestamp_ntz_literal
from revmill.plans.models.training import (
    fit_and_reload,
    positive_probability,
    with_laplace_smoothing,
)
from revmill.settings import Holdout

ENTRY_FEATURE_COLUMNS = (
    "product",
    "activity",
    "created_by",
    "lead_source",
    "media",
    "country",
    "do_not_call",
    "campaignnum",
    "marketing_campaign",
)
NUM_HASH_FEATURES = 2**12
# About 1.5 standard deviations of the label, for conversion rates near 20%.
CHANCE_CORRELATION = 0.6


def predict_conversion(
    leads: DataFrame, holdout: Holdout, model_path: str
) -> DataFrame:
    """Return the outcome and predicted conversion probability of each lead in the holdout period.

    Feature hashing handles unseen campaigns and agents without a vocabulary. The L1 penalty
    scales as ``1 / sqrt(n)`` for ``n`` training rows, the same rate as chance correlations.
    """
    features = leads.select(
        "leadid",
        "date_entered",
        col("status").eqNullSafe(words.CONVERTED).alias("converted"),
        day_of_week("date_entered").cast("string").alias("weekday"),
        *[col(name).cast("string") for name in ENTRY_FEATURE_COLUMNS],
    )
    history = features.filter(
        col("date_entered") < timestamp_ntz_literal(holdout.cutoff)
    )
    labelled = history.withColumn("label", col("converted").cast("double"))
    train_df = with_laplace_smoothing(labelled, [0.0, 1.0])
    l1_penalty = CHANCE_CORRELATION / sqrt(train_df.count())
    stages = [
        FeatureHasher(
            inputCols=[*ENTRY_FEATURE_COLUMNS, "weekday"],
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(regParam=l1_penalty, elasticNetParam=1.0, maxIter=20),
    ]
    model = fit_and_reload(stages, train_df, model_path)
    holdout_df = features.filter(in_period("date_entered", holdout.cutoff, holdout.end))
    scored = model.transform(holdout_df)
    return scored.select(
        "leadid", "converted", positive_probability().alias("probability")
    )
