"""Evaluate models on holdout months and check for data leakage from those months."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, sequence

from revmill.operators.clustering import add_multi_hot_vectors
from revmill.plans.models import reports
from revmill.sources.tables import warehouse_table
from revmill.sql_definitions import with_dependencies
from tests.odd_data import EdgeCaseRowGenerator
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_data_folder,
    query,
    collect_sorted_rows,
)


@pytest.fixture
def source() -> str:
    return get_data_folder("sf0.1")


def read_report(target: str) -> dict:
    (report_path,) = Path(target).rglob("quality.json")
    return json.loads(report_path.read_text())


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def get_features_by_domain(source: str, condition: str) -> dict[str, set[str]]:
    sql = f"""-- uses: subscription_lines
        SELECT domain_name, list(feature_name) FROM subscription_lines
        WHERE feature_name IS NOT NULL AND {condition} GROUP BY 1"""
    return {
        domain: set(features)
        for domain, features in query(source, with_dependencies(sql))
    }


def test_conversion_model_meets_auc_threshold_and_is_calibrated(spark, source, target):
    scored_df = reports.lead_conversion_model(spark, source, target)
    labels, scores = np.array(
        collect_sorted_rows(scored_df, "converted", "probability")
    ).T
    assert area_under_roc(labels, scores) >= 0.7
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert read_report(target)["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=0.002
    )
    (model_path,) = Path(target).rglob("model")
    assert PipelineModel.load(str(model_path)).stages


def test_churn_model_meets_auc_threshold_and_scores_active_subscriptions(spark, source):
    scored_df = reports.churn_risk_model(spark, source)
    assert (
        area_under_roc(*np.array(collect_sorted_rows(scored_df, "churned", "risk")).T)
        >= 0.8
    )
    sql = """-- uses: subscription_lines
        SELECT domain_name, count(*) FILTER (is_final AND billing_month < '2026-02-01') > 0
        FROM subscription_lines GROUP BY 1
        HAVING bool_or(billing_month = '2025-10-01')
           AND count(*) FILTER (is_final AND billing_month < '2025-11-01') = 0"""
    assert_same_rows(
        collect_sorted_rows(scored_df, "domain_name", "churned"),
        query(source, with_dependencies(sql)),
    )


def test_duration_model_beats_median_baseline(spark, source, target):
    scored_df = reports.task_duration_model(spark, source, target)
    actual, predicted = np.log1p(
        collect_sorted_rows(scored_df, "actual_hours", "predicted_hours")
    ).T
    error = np.abs(actual - predicted).mean()
    assert error <= 0.7 * np.abs(actual - np.median(actual)).mean()
    assert read_report(target)["model_error"] == pytest.approx(error)


def test_forecast_beats_last_month_baseline(spark, source, target):
    forecasts = reports.revenue_forecast(spark, source, target).collect()
    error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in forecasts
    )
    assert read_report(target)["model_error"] == pytest.approx(error)
    assert error < read_report(target)["baseline_error"] / 2


def test_forecast_extrapolates_trends_and_floors_at_zero(spark, lake):
    revenue_by_feature = {
        "rising": {"08": 10, "09": 20, "10": 30, "12": 7},
        "gone": {"09": 9},
        "new": {"10": 5},
        "later": {"11": 1},
    }
    lines = [
        {
            "feature_name": name,
            "invoice_date": f"2025-{month}-15",
            "feature_total_price": price,
            "is_deleted": False,
        }
        for name, monthly_revenue in revenue_by_feature.items()
        for month, price in monthly_revenue.items()
    ]
    forecast_months = [date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1)]
    expected = {
        "rising": ([0, 7, 0], [40.0, 50.0, 60.0]),
        "gone": ([0] * 3, [0.0] * 3),
        "new": ([0] * 3, [5.0] * 3),
    }
    assert_same_rows(
        collect_sorted_rows(reports.revenue_forecast(spark, lake(billing_lines=lines))),
        [
            (name, *row)
            for name, series in expected.items()
            for row in zip(forecast_months, *series, strict=True)
        ],
    )


def test_forecast_fits_weighted_trend_over_full_history(spark, lake):
    prices = [900, 10, 30, 20, 50, 40, 70, 60, 90, 80]
    base_line = {"feature_name": "a", "is_deleted": False}
    lines = [
        base_line | {"invoice_date": date(2025, month, 1), "feature_total_price": price}
        for month, price in enumerate(prices, 1)
    ]
    month_offsets = np.arange(-10, 0)
    trend = np.polyfit(month_offsets, prices, 1, w=np.sqrt(0.6**-month_offsets))
    forecast_df = reports.revenue_forecast(spark, lake(billing_lines=lines), decay=0.6)
    predicted = [
        value
        for _, value in collect_sorted_rows(
            forecast_df, "billing_month", "forecast_revenue"
        )
    ]
    assert predicted == pytest.approx(np.polyval(trend, [0, 1, 2]), abs=0.01)


def test_multi_hot_vectors_support_high_cardinality_features(spark):
    feature_names = sequence(col("id") * 1000, col("id") * 1000 + 999).cast(
        "array<string>"
    )
    features_df = spark.range(270).withColumn("features", feature_names)
    vectors = [
        row.vector
        for row in add_multi_hot_vectors(features_df, "features", "vector").collect()
    ]
    assert np.array_equal(sum(vector.toArray() for vector in vectors), np.ones(270_000))


def test_segments_have_low_within_cluster_variance_and_match_profiles(
    spark, source, target
):
    segments = collect_by_key(
        reports.customer_segments(spark, source, target), "domain_name", "segment"
    )
    features_by_domain = get_features_by_domain(source, "true")
    vocabulary = sorted(set().union(*features_by_domain.values()))
    vectors = np.array(
        [
            [name in features_by_domain[domain] for name in vocabulary]
            for domain in features_by_domain
        ],
        float,
    )
    labels = np.array([segments[domain] for domain in features_by_domain])
    within_cluster_variance = sum(
        vectors[labels == n].var(axis=0).sum() * (labels == n).mean() for n in range(5)
    )
    assert within_cluster_variance <= 0.55 * vectors.var(axis=0).sum()
    profiles_df = warehouse_table(spark, target, "segment_profiles").read()
    assert dict(collect_sorted_rows(profiles_df, "segment", "segment_size")) == Counter(
        segments.values()
    )


def test_five_distinct_feature_sets_produce_five_segments(spark, lake):
    base_line = {"invoice_date": "2026-01-01", "is_deleted": False}
    lines = [
        base_line | {"domain_name": f"d{n}", "feature_name": f"f{min(n, 4)}"}
        for n in range(40)
    ]
    segments_df = reports.customer_segments(spark, lake(billing_lines=lines))
    assert Counter(row.segment for row in segments_df.collect()) == {
        0: 36,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }


def test_recommendations_exclude_past_features_and_beat_popularity_baseline(
    spark, source, target
):
    recommendations = defaultdict(dict)
    for domain, rank, feature in collect_sorted_rows(
        reports.feature_recommendations(spark, source, target)
    ):
        recommendations[domain][feature] = rank
    train_features = get_features_by_domain(source, "billing_month < '2025-11-01'")
    holdout_features = get_features_by_domain(source, "billing_month >= '2025-11-01'")
    assert recommendations.keys() == train_features.keys()
    assert all(
        list(recommendations[d].values()) == [1, 2, 3]
        and train_features[d].isdisjoint(recommendations[d])
        for d in train_features
    )
    adopted = {
        d: new_features
        for d in train_features
        if (new_features := holdout_features.get(d, set()) - train_features[d])
    }
    hit_rate = np.mean(
        [
            not new_features.isdisjoint(recommendations[domain])
            for domain, new_features in adopted.items()
        ]
    )
    assert read_report(target)["hit_rate"] == pytest.approx(hit_rate)
    assert hit_rate > 1.5 * read_report(target)["baseline_hit_rate"]


def test_themes_recover_known_topics_from_end_of_long_descriptions(spark, lake):
    topics = [["cable", "router", "switch"], ["banner", "poster", "slogan"]]
    tasks = [
        {
            "id": n,
            "title": f"Review the {topics[n % 3 == 0][n % 2]}" if n % 5 else None,
            "description": "<p>and so on</p> " * 600
            + " &amp; ".join(topics[n % 3 == 0]),
        }
        for n in range(60)
    ]
    themes_df = reports.task_themes(
        spark, lake(tasks=[*tasks, {"id": 99}]), count=2, terms=3
    )
    no_terms_row, *theme_rows = collect_sorted_rows(
        themes_df, "tasks", "task_share", "top_terms"
    )
    assert no_terms_row == (1, 1 / 61, None)
    actual = [
        (task_count, share, sorted(terms.split(", ")))
        for task_count, share, terms in theme_rows
    ]
    assert actual == [(20, 20 / 61, topics[1]), (40, 40 / 61, topics[0])]


def with_altered_future_outcomes(
    tables: dict[str, list[dict]],
) -> dict[str, list[dict]]:
    """Return the tables with row order reversed and outcomes changed on or after the cutoff."""

    def override_outcomes(table_name: str, time_col: str, **overrides) -> list[dict]:
        rows = reversed(tables[table_name])
        return [
            row | overrides if str(row[time_col] or "") >= "2025-11" else row
            for row in rows
        ]

    return {
        "leads": override_outcomes(
            "leads", "date_entered", status="Converted", customer_id=77
        ),
        "tasks": override_outcomes("tasks", "completed_at", completed_at="2027-01-01"),
        "billing_lines": override_outcomes(
            "billing_lines",
            "invoice_date",
            customerinvoicestatus="FINAL BILL",
            feature_name="novel",
        ),
    }


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (reports.lead_conversion_model, ["leadid", "probability"]),
        (reports.churn_risk_model, ["domain_name", "risk"]),
        (reports.task_duration_model, ["task_id", "predicted_hours"]),
        (
            reports.revenue_forecast,
            ["feature_name", "billing_month", "forecast_revenue"],
        ),
        (reports.feature_recommendations, ["domain_name", "place", "feature_name"]),
    ],
)
def test_models_score_edge_case_rows_without_data_leakage(spark, lake, model, columns):
    edge_case_tables = EdgeCaseRowGenerator(seed=3).tables()
    tables = {
        name: edge_case_tables[name][:70]
        + pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet").to_pylist()
        for name in ("leads", "tasks", "billing_lines")
    }
    predictions = collect_sorted_rows(model(spark, lake(**tables)), *columns)
    assert predictions and all(row[-1] is not None for row in predictions)
    assert set(predictions) <= set(
        collect_sorted_rows(
            model(spark, lake(**with_altered_future_outcomes(tables))), *columns
        )
    )
