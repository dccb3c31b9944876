"""Test the lead staging table against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from revmill.plans.staging import reports
from revmill.settings import StagingRules
from tests.support import collect_by_key, collect_sorted_rows


def lead(leadid: str, product: str | None, **overrides) -> dict:
    return {
        "leadid": leadid,
        "product": product,
        "date_entered": "2026-02-02",
        "status": "New",
        **overrides,
    }


def make_opportunity_line(
    leadid: str, status: str | None, amount: int, price: int, **overrides
) -> dict:
    line = {
        "leadid": leadid,
        "product_amount": amount,
        "product_price": price,
        "is_deleted": False,
    }
    return {
        **line,
        "opportunity_mid_status": status,
        "product_type_c": "features",
        **overrides,
    }


@pytest.mark.parametrize(("once", "profit"), [(False, 150), (True, 50)])
def test_aggregates_won_failed_and_open_opportunity_values(spark, lake, once, profit):
    source = lake(
        leads=[
            lead("A", "product_a", accountid="A1"),
            lead("B", "product_b"),
            lead("X", None),
        ],
        customers=[{"accountid": "A1", "estimated_profit": 50}],
        opportunities=[
            *[make_opportunity_line("A", "Failed", 1, 9)] * 3,
            make_opportunity_line("B", "SetupEnded", 2, 10),
            make_opportunity_line("B", "Failed", 1, 5),
            make_opportunity_line("B", "Quoted", 3, 4),
            make_opportunity_line("B", None, 1, 100),
            make_opportunity_line("B", "Quoted", 1, 100, is_deleted=None),
            make_opportunity_line("B", "Quoted", 1, 100, product_type_c="hardware"),
            make_opportunity_line("X", "Quoted", 1, 100),
        ],
    )
    buckets_df = reports.opportunity_buckets(
        spark, source, StagingRules(count_profit_once=once)
    )
    assert collect_sorted_rows(buckets_df) == [
        ("A", profit, None, None),
        ("B", 20, 5, 12),
        ("X", None, None, None),
    ]


def test_sales_use_product_specific_source_records(spark, lake):
    accounts = [("y", 0), ("x", 0), ("x", 1)]
    source = lake(
        leads=[
            *[lead(suffix, f"product_{suffix}", customer_id=9) for suffix in "abcd"],
            lead("none", "product_d", customer_id=0),
            lead("owner", "product_a", customer_id=1),
        ],
        customers=[
            {
                "accountid": f"A{n}",
                "customer_id": 1,
                "account_group": group,
                "is_temporary": is_temporary,
            }
            for n, (group, is_temporary) in enumerate(accounts)
        ],
    )
    columns = ("has_sale", "total_sales", "temp_sales", "sales_group")
    assert collect_by_key(reports.product_sales(spark, source), "leadid", *columns) == {
        "a": ("Yes", None, 0, None),
        "b": ("Yes", 0, 0, None),
        "c": ("Yes", None, 0, None),
        "d": ("Yes", 1, 0, None),
        "none": ("No", 0, 0, None),
        "owner": ("Yes", 2, 1, "x,y"),
    }


def test_load_fully_overwrites_staging_table(spark, lake, target):
    source = lake(
        leads=[
            lead(
                "july", "product_b", date_entered="2025-07-31 23:59:59", campaignnum=1
            ),
            lead(
                "august",
                "product_b",
                date_entered="2025-08-01",
                campaignnum=1,
                media="",
            ),
            lead("test", "product_b", status="Invalid_test"),
            lead("unknown", "product_b", status=None),
        ],
        campaign_costs=[
            {
                "campaignid": 1,
                "cost_year": 2025,
                "cost_month": 7,
                "cost_per_lead_usd": 3,
            }
        ],
    )
    january_df = reports.lead_staging(
        spark, source, target, StagingRules(date(2026, 1, 31))
    )
    assert collect_by_key(january_df, "leadid", "cost_per_lead_usd") == {
        "july": 3,
        "august": None,
    }
    february_df = reports.lead_staging(spark, source, target)
    assert collect_by_key(february_df, "leadid", "media") == {"august": "NoMedia"}
