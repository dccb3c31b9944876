"""Test subscription reports against hand-computed results and check their invariants."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import pairwise

from revmill.plans.revenue import reports
from tests.odd_data import EdgeCaseRowGenerator
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))
FINAL = {"customerinvoicestatus": "FINAL BILL"}


def line(domain: str, month: date, price: int, **overrides) -> dict:
    base_line = {
        "domain_name": domain,
        "invoice_date": month.replace(day=15),
        "is_deleted": False,
    }
    return base_line | {"feature_total_price": price, **overrides}


def make_monthly_bills(**prices_by_domain: list[int | None]) -> list[dict]:
    """Build monthly billing lines per subscription, starting in January. None skips a month."""
    return [
        line(domain, date(2025, month, 1), price)
        for domain, monthly_prices in prices_by_domain.items()
        for month, price in enumerate(monthly_prices, 1)
        if price is not None
    ]


BILLING_HISTORY = make_monthly_bills(
    steady=[100, 120, 90, 90], paused=[50, None, -5, 30], late=[None, 10, 10]
)


def test_revenue_bridge_classifies_every_movement(spark, lake):
    assert collect_sorted_rows(
        reports.revenue_bridge(spark, lake(billing_lines=BILLING_HISTORY))
    ) == [
        (JAN, 0, 150, 0, 0, 0, 0, 150),
        (FEB, 150, 10, 0, 20, 0, 50, 130),
        (MAR, 130, 0, 0, 0, 30, 0, 100),
        (APR, 100, 0, 30, 0, 0, 10, 120),
    ]


def test_revenue_bridge_reconciles_on_edge_case_rows(spark, lake):
    monthly_rows = collect_sorted_rows(
        reports.revenue_bridge(spark, lake(**EdgeCaseRowGenerator(seed=4).tables()))
    )
    for (
        _,
        opening,
        new,
        reactivation,
        expansion,
        contraction,
        churn,
        closing,
    ) in monthly_rows:
        assert opening + new + reactivation + expansion - contraction - churn == closing
    assert len(monthly_rows) > 1 and all(
        previous[-1] == current[1] for previous, current in pairwise(monthly_rows)
    )


def test_computes_monthly_cohort_retention(spark, lake):
    assert_same_rows(
        collect_sorted_rows(
            reports.revenue_cohort_retention(spark, lake(billing_lines=BILLING_HISTORY))
        ),
        [
            (JAN, 0, 2, 150, 1.0, 1.0),
            (JAN, 1, 1, 120, 0.5, 0.8),
            (JAN, 2, 1, 90, 0.5, 0.6),
            (JAN, 3, 2, 120, 1.0, 0.8),
            (FEB, 0, 1, 10, 1.0, 1.0),
            (FEB, 1, 1, 10, 1.0, 1.0),
            (FEB, 2, 0, 0, 0.0, 0.0),
        ],
    )


def test_unbilled_and_refunded_months_break_a_streak(spark, lake):
    assert collect_sorted_rows(
        reports.billing_streaks(spark, lake(billing_lines=BILLING_HISTORY))
    ) == [
        ("late", FEB, MAR, 2, 20, None),
        ("paused", JAN, JAN, 1, 50, None),
        ("paused", APR, APR, 1, 30, 2),
        ("steady", JAN, APR, 4, 400, None),
    ]


def test_survival_counts_only_final_bills_as_churn(spark, lake):
    lines = make_monthly_bills(a=[1], b=[1, 1], c=[1, 1], d=[1, 1, 1, 1])
    lines += [line("a", FEB, 0, **FINAL), line("c", MAR, 0, **FINAL)]
    assert collect_sorted_rows(
        reports.customer_survival(spark, lake(billing_lines=lines))
    ) == [
        (1, 4, 1, 1, 0.75),
        (2, 2, 1, 0, 0.375),
        (3, 1, 0, 1, 0.375),
    ]


def test_refund_after_final_bill_is_not_silent_churn(spark, lake):
    lines = [line("refunded", JAN, 40, **FINAL), line("refunded", FEB, -10)]
    lines += [line("left twice", JAN, 40, **FINAL), line("left twice", MAR, 25)]
    lines += make_monthly_bills(quiet=[30, 20], recent=[None, None, None, 5])
    churn_df = reports.silent_churn(spark, lake(billing_lines=lines), as_of=JUN)
    assert collect_sorted_rows(churn_df) == [
        ("left twice", MAR, 2, 25),
        ("quiet", FEB, 3, 20),
    ]


def test_silent_churn_ignores_bills_after_as_of_date(spark, lake):
    source = lake(billing_lines=[line("returned", JAN, 30), line("returned", MAY, 30)])
    assert collect_sorted_rows(reports.silent_churn(spark, source, MAY)) == [
        ("returned", JAN, 3, 30)
    ]
    assert reports.silent_churn(spark, source, JUN).isEmpty()


def test_anomalies_require_three_prior_months_and_more_than_threefold_change(
    spark, lake
):
    lines = make_monthly_bills(
        up=[10, 12, 50, 37], down=[30, 30, 30, 9], edge=[3, 3, 3, 9], new=[1, 1, 99]
    )
    anomalies_df = reports.billing_anomalies(spark, lake(billing_lines=lines))
    assert collect_sorted_rows(anomalies_df) == [
        ("down", APR, 9, 30.0, "drop"),
        ("up", APR, 37, 12.0, "spike"),
    ]


def test_abc_classification_uses_cumulative_revenue_of_higher_ranked_customers(
    spark, lake
):
    revenue_by_customer = {1: 70, 2: 15, 3: 10, 4: 5, 5: -3}
    source = lake(
        billing_lines=[
            line("any", JUN, price, invoice_id=n)
            for n, price in revenue_by_customer.items()
        ],
        invoices=[
            {"invoice_id": n, "customer_id": n, "is_deleted": False}
            for n in revenue_by_customer
        ],
    )
    ranked_df = reports.revenue_concentration(spark, source)
    assert collect_by_key(
        ranked_df, "customer_id", "cumulative_share", "revenue_class"
    ) == {
        1: (0.7, "A"),
        2: (0.85, "A"),
        3: (0.95, "B"),
        4: (1.0, "C"),
    }


def test_feature_adoption_and_bundle_reports(spark, lake):
    features_by_bill = {("a", JAN): "xy", ("a", FEB): "xz", ("b", FEB): "xz"}
    source = lake(
        billing_lines=[
            line(*bill, 1, feature_name=name)
            for bill in features_by_bill
            for name in features_by_bill[bill]
        ]
    )
    assert collect_sorted_rows(
        reports.feature_adoption(spark, source).filter(f"billing_month = '{FEB}'")
    ) == [
        (FEB, "x", 2, 1.0, 0, 0, 2),
        (FEB, "y", 0, 0.0, 0, 1, 0),
        (FEB, "z", 2, 1.0, 1, 0, 2),
    ]
    assert collect_sorted_rows(
        reports.feature_bundles(spark, source, Decimal("0.5"))
    ) == [("x,z", 2, 2, 2 / 3)]
