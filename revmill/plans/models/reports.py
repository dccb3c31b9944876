"""Entry points for the models.

Every run gets a new folder ``<target>/<job>/<run>``, which holds the fitted ``model`` and its
``quality.json``. Earlier runs are kept, so any published score can be traced to its model.
"""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from revmill.plans.models import churn, conversion, duration, forecast, segments, themes
from revmill.plans.models.training import evaluate_ranking
from revmill.plans.revenue.subscriptions import subscription_lines
from revmill.plans.work.flatten import get_latest_tasks
from revmill.settings import Holdout
from revmill.sources.files import Folder
from revmill.sources.lake import read_table
from revmill.sources.scratch import materialize, scratch_path
from revmill.sources.tables import warehouse_table

log = logging.getLogger(__name__)


def lead_conversion_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Predict at entry which leads will convert, so that agents can prioritize their calls."""
    run_path = _new_run_path(spark, target, "lead_conversion_model")
    leads = read_table(spark, source, "leads")
    scored = conversion.predict_conversion(leads, holdout, f"{run_path}/model")
    _report_metrics(
        spark, run_path, evaluate_ranking(scored, "converted", "probability")
    )
    return scored


def churn_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Predict which subscriptions will churn (receive a final bill) in the holdout period."""
    run_path = _new_run_path(spark, target, "churn_risk_model")
    scored = churn.predict_churn(
        _read_subscription_lines(spark, source), holdout, f"{run_path}/model"
    )
    _report_metrics(spark, run_path, evaluate_ranking(scored, "churned", "risk"))
    return scored


def task_duration_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Predict each task's duration from its estimate, list, title and team size."""
    run_path = _new_run_path(spark, target, "task_duration_model")
    tasks = get_latest_tasks(read_table(spark, source, "tasks"))
    completed_tasks = materialize(
        duration.build_completed_task_features(tasks), "finished-tasks"
    )
    scored = duration.predict_duration(completed_tasks, holdout, f"{run_path}/model")
    _report_metrics(
        spark,
        run_path,
        duration.evaluate_duration_model(completed_tasks, scored, holdout),
    )
    return scored


def revenue_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    holdout: Holdout = Holdout(),
    decay: float = forecast.DEFAULT_DECAY,
) -> DataFrame:
    """Forecast each feature's monthly revenue over the holdout period, alongside actuals."""
    billing_lines = read_table(spark, source, "billing_lines")
    forecasts = forecast.forecast_feature_revenue(billing_lines, holdout, decay)
    run_path = _new_run_path(spark, target, "revenue_forecast")
    _report_metrics(spark, run_path, forecast.evaluate_forecast(forecasts))
    return forecasts.drop("last_revenue")


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster subscriptions by the features they use and write the ``segment_profiles`` table."""
    subscriptions = segments.collect_subscription_features(
        _read_subscription_lines(spark, source)
    )
    feature_sets = segments.cluster_feature_sets(subscriptions, count)
    warehouse_table(spark, target, "segment_profiles").replace(
        segments.segment_profiles(feature_sets)
    )
    return segments.assign_segments(subscriptions, feature_sets)


def feature_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 3,
    segment_count: int = 5,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Recommend the features that each subscription is most likely to add."""
    lines = _read_subscription_lines(spark, source)
    is_history = col("billing_month") < holdout.cutoff
    subscriptions = segments.collect_subscription_features(lines.filter(is_history))
    feature_sets = segments.cluster_feature_sets(subscriptions, segment_count)
    recommendations = segments.recommend_features(subscriptions, feature_sets, count)
    metrics = segments.evaluate_recommendations(
        recommendations, lines.filter(~is_history)
    )
    _report_metrics(
        spark, _new_run_path(spark, target, "feature_recommendations"), metrics
    )
    exploded = recommendations.select(
        "domain_name", posexplode("suggested").alias("place", "feature_name")
    )
    return exploded.withColumn("place", col("place") + 1)


def task_themes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 6,
    terms: int = 6,
) -> DataFrame:
    """Cluster tasks into themes by title and description, and summarize the effort per theme.

    Each task's theme is written to the ``themed_tasks`` table; it is null for tasks with no tokens.
    """
    themed_tasks = themes.assign_themes(
        get_latest_tasks(read_table(spark, source, "tasks")), count
    )
    table = warehouse_table(spark, target, "themed_tasks").replace(themed_tasks)
    return themes.summarize_themes(table.read(), terms)


def _read_subscription_lines(spark: SparkSession, source: str) -> DataFrame:
    return subscription_lines(read_table(spark, source, "billing_lines"))


def _new_run_path(spark: SparkSession, target: str | None, job: str) -> str:
    if target is None:
        return scratch_path(spark, job)
    return f"{target}/{job}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def _report_metrics(spark: SparkSession, run: str, quality: dict) -> None:
    Folder(spark, run).create_text("quality.json", json.dumps(quality))
    log.info("%s: %s", run, quality)
