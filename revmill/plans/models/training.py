"""Shared model training utilities: smoothing, persistence and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, lit

# Round scores for reproducibility: floating-point sums across partitions vary between runs.
SCORE_DECIMALS = 6
ROC_BINS = 1000


def with_laplace_smoothing(train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Apply Laplace smoothing by adding one pseudo-example with null features per label.

    The effect is negligible on large datasets, but it prevents probabilities of exactly 0 or 1
    when the training set is small or contains a single class.
    """
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    pseudo_examples = single_row_df.select(explode(lit(list(labels))).alias("label"))
    return train_df.unionByName(pseudo_examples, allowMissingColumns=True)


def fit_and_reload(stages: list, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save the model to a new path and return the reloaded model."""
    Pipeline(stages=stages).fit(train_df).save(path)
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """Return a binary classifier's rounded probability of the positive class (label 1)."""
    return F.round(vector_to_array("probability")[1], SCORE_DECIMALS)


def evaluate_ranking(
    predictions: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Compute row counts, mean score and ROC AUC using a fixed number of score bins."""
    bins = predictions.groupBy(floor(col(score_col) * ROC_BINS)).agg(
        count_if(label_col), count_if(~col(label_col)), F.sum(score_col)
    )
    positives = negatives = 0
    concordant_pairs = score_sum = 0.0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    row_count = positives + negatives
    pair_count = positives * negatives
    return {
        "rows": row_count,
        "positives": positives,
        "mean_score": score_sum / row_count if row_count else None,
        "area_under_roc": concordant_pairs / pair_count if pair_count else None,
    }
