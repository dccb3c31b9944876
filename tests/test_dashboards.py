"""Test the lead, campaign, billing and task dashboards against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from revmill.plans.billing import dashboard as billing
from revmill.plans.scoring import dashboard as scoring
from revmill.plans.staging import reports as staging
from revmill.plans.work import reports as work
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_sorted_rows,
)

JAN, FEB, APR = (date(2026, month, 1) for month in (1, 2, 4))


@pytest.fixture(scope="module")
def scores(spark):
    return create_df(
        spark,
        [
            ("ann", "Converted", "", "Y", "N", "N", "Excellent", 10, 1.0, 1, 4, 2),
            ("ann", "New", None, "N", "Y", "Y", "Critical", 1, 6.0, 9, 1, 0),
            ("bo", "New", "Web", "N", "N", "N", "Problematic", 2, None, 2, 1, 1),
        ],
        "assign_to string, status string, lead_source string, sold string, is_returning string, "
        "sla_breach string, quality_tier string, total_score int, first_response_hours double, "
        "lifetime_days int, total_interactions long, answered_calls long",
    ).selectExpr("*", "'Phone' AS entry_channel")


def test_lead_score_and_handling_summaries(scores):
    one_third_pct = Decimal("33.3")
    two_thirds_pct = Decimal("66.7")
    assert_same_rows(
        collect_sorted_rows(scoring.summarize_scores(scores)),
        [(3, 1, one_third_pct, 2, two_thirds_pct, 1, 13 / 3)],
    )
    assert collect_sorted_rows(scoring.summarize_handling(scores)) == [
        (3.5, 4.0, 2.0, 2.0, 1.0)
    ]


def test_lead_distribution_counts_all_leads_per_dimension(scores):
    distribution_df = scoring.compute_lead_distribution(scores)
    assert collect_by_key(
        distribution_df.filter("dimension = 'lead_source'"), "label", "leads"
    ) == {
        "Blank": 2,
        "Web": 1,
    }
    assert (
        collect_sorted_rows(
            distribution_df.groupBy("dimension").sum("leads"), "sum(leads)"
        )
        == [(3,)] * 4
    )


def test_ranks_agents_by_mean_score(scores):
    metric_cols = ("breaches", "median_response_hours", "mean_score", "score_rank")
    assert collect_by_key(scoring.rank_agents(scores), "assign_to", *metric_cols) == {
        "ann": (1, 3.5, 5.5, 1),
        "bo": (0, None, 2.0, 2),
    }


@pytest.fixture
def campaigns(lake) -> str:
    """Create four business leads entered on the same day: one won, one open, two with no offer."""
    base_lead = {
        "product": "product_b",
        "status": "New",
        "date_entered": "2026-02-01",
        "customer_id": 0,
    }
    converted_fields = {
        "customer_id": 7,
        "status": "Converted",
        "date_converted": "2026-02-11",
    }
    base_offer = {
        "is_deleted": False,
        "product_type_c": "features",
        "product_amount": 2,
    }
    return lake(
        leads=[
            base_lead
            | {"leadid": "won", "campaignnum": 1, "leadlifetime": 10}
            | converted_fields,
            base_lead | {"leadid": "open", "campaignnum": 1, "leadlifetime": 3},
            base_lead | {"leadid": "idle", "campaignnum": 2},
            base_lead | {"leadid": "walk-in"},
        ],
        opportunities=[
            base_offer
            | {
                "leadid": "won",
                "opportunity_mid_status": "SetupEnded",
                "product_price": 50,
            },
            base_offer
            | {
                "leadid": "open",
                "opportunity_mid_status": "Offered",
                "product_price": 15,
            },
        ],
        campaign_costs=[
            {
                "campaignid": 1,
                "cost_year": 2026,
                "cost_month": month,
                "cost_per_lead_ils": cost,
            }
            for month, cost in ((1, 99), (2, 20))
        ],
        invoices=[{"invoice_id": 1, "customer_id": 7, "is_deleted": False}],
        billing_lines=[
            {
                "invoice_id": 1,
                "invoice_date": day,
                "feature_total_price": 10,
                "is_deleted": False,
            }
            for day in ("2026-01-31", "2026-02-01")
        ],
    )


def test_funnel_aging_and_cohort_reports(spark, campaigns):
    funnel_df = staging.conversion_funnel(spark, campaigns)
    assert collect_sorted_rows(funnel_df) == [
        ("product_b", FEB, 4, 2, 1, 0.25, 6.5, 30)
    ]
    aging_df = staging.open_value_aging(spark, campaigns)
    assert collect_sorted_rows(aging_df, "age_band", "open_value", "agent_share") == [
        ("8-30", 30, 1.0)
    ]
    cohort_df = staging.lead_cohort_conversion(spark, campaigns)
    assert collect_sorted_rows(
        cohort_df, "leads", "within_7", "within_30", "median_days"
    ) == [(4, 0, 1, 10.0)]


def test_campaign_cost_uses_rate_for_lead_entry_month(spark, campaigns):
    roi_by_campaign = collect_by_key(
        staging.campaign_roi(spark, campaigns), "campaignnum", "total_cost", "roi"
    )
    assert roi_by_campaign == {1: (40, 1.5), 2: (None, None)}
    top_campaigns_df = staging.top_campaigns_per_month(spark, campaigns)
    assert collect_sorted_rows(
        top_campaigns_df, "place", "campaignnum", "month_share"
    ) == [(1, 1, 1.0), (2, 2, 0.0)]
    payback_df = staging.campaign_payback(spark, campaigns)
    assert collect_by_key(payback_df, "campaignnum", "payback") == {1: 0.25, 2: None}


def test_billing_dashboard_metrics(spark):
    rows = [
        (JAN, 1, "N", 100, 0, None, None),
        (FEB, 1, "N", 130, 0, 100, 30),
        (FEB, 2, "N", 10, 0, 50, -40),
        (APR, 1, "Y", 5, 130, 130, None),
        (APR, 2, "N", 30, 0, 10, 20),
    ]
    detail_df = create_df(
        spark,
        rows,
        "invoice_date date, customer_id long, if_final_bill string, "
        "current_month_total_features decimal(18,2), final_bill decimal(18,2), "
        "prev_month_total decimal(18,2), diff_features decimal(18,2)",
    )
    quarterly_df = billing.summarize_quarters(billing.summarize_months(detail_df))
    metric_cols = ("total_features", "feature_diff_minus_final_bill", "monthly_growth")
    assert collect_by_key(quarterly_df, "quarter_start", *metric_cols) == {
        JAN: (240, -10, None),
        APR: (30, -110, -0.75),
    }
    assert collect_sorted_rows(billing.count_lifecycle_stages(detail_df)) == [
        (JAN, 1, 1, 0, 0, 0),
        (FEB, 2, 0, 1, 1, 0),
        (APR, 2, 0, 1, 0, 1),
    ]
    assert collect_sorted_rows(billing.get_top_revenue_movements(detail_df, 1)) == [
        (FEB, "contraction", 1, 2, 40),
        (FEB, "expansion", 1, 1, 30),
        (APR, "churn", 1, 1, 130),
        (APR, "expansion", 1, 2, 20),
    ]


@pytest.fixture
def project(lake) -> str:
    """Create an ended project with a completed task (one assignee) and an open task (two)."""
    base_task = {
        "project": '{"id": 5}',
        "created_at": "2026-02-23 17:00",
        "estimated_hours": 1,
    }
    completed_fields = {
        "completed": True,
        "completed_at": "2026-02-25 10:00",
        "completed_by": 1,
    }
    return lake(
        projects=[{"id": 5, "start_date": "2026-02-01", "end_date": "2026-02-20"}],
        tasks=[
            base_task
            | {"id": 1, "assigned": "[1]", "stage": '{"name": "Done"}'}
            | completed_fields,
            base_task | {"id": 2, "assigned": '[1, "2", 2]', "estimated_mins": 30},
        ],
    )


def test_project_progress(spark, project):
    completion_df = work.task_completion(spark, project)
    assert collect_sorted_rows(
        completion_df, "tasks", "open_tasks", "completion_rate"
    ) == [(2, 1, 0.5)]
    assert collect_sorted_rows(work.task_work_time(spark, project)) == [
        (1, None, 60, 41 * 60, 11 * 60, 41.0)
    ]
    assert collect_sorted_rows(
        work.overdue_tasks(spark, project), "task_id", "days_overdue"
    ) == [(2, 6)]
    timeline = collect_sorted_rows(
        work.project_timeline(spark, project), "duration_days", "last_completed_at"
    )
    assert timeline == [(19, datetime(2026, 2, 25, 10))]
    backlog = collect_by_key(
        work.task_backlog_daily(spark, project), "calendar_day", "open_tasks"
    )
    assert {day.day: count for day, count in backlog.items()} == {
        23: 2,
        24: 2,
        25: 1,
        26: 1,
    }


def test_open_workload_is_split_across_assignees(spark, project):
    workloads = collect_by_key(
        work.workload(spark, project), "person_id", "tasks", "shared_open_minutes"
    )
    assert workloads == {1: (2, 45.0), 2: (1, 45.0)}
    stage_counts = collect_by_key(
        work.workload_stage_grid(spark, project), "person_id", "done", "other_stage"
    )
    assert stage_counts == {1: (1, 1), 2: (0, 1)}
    productivity_df = work.team_productivity(spark, project)
    assert collect_sorted_rows(
        productivity_df, "person_id", "median_hours", "four_week_mean"
    ) == [(1, 41.0, 0.25)]
