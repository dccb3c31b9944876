"""Test billing detail, summary and refresh against hand-computed cases."""

from __future__ import annotations

from datetime import date

import pytest
from revmill.settings import BillingRules

RULES = BillingRules(as_of=date(2025, 5, 15))
INVOICE = {"invoice_id": 1, "invoice_num": 4, "customer_id": 1, "is_deleted": False}

# Billed amounts per customer, January to April 2025. None means no invoice; April is the final bill.
BILLS = {
    1: [100, 120, 90, 30],
    2: [80, 70, 0, 10],
    3: [60, 0, 0, 5],
    4: [None, None, None, 25],
    5: [-40, None, None, 15],
    6: [0, 50, None, None],
}


def line(customer_id: int, month: str, price: int, **overrides) -> dict:
    return {
        "invoice_id": 1,
        "invoice_date": f"{month}-15",
        "domain_name": f"d{customer_id}.example",
        "customer_id": str(customer_id),
        "feature_total_price": price,
        "customer_type": "pbx",
        "is_deleted": False,
        "loaded_at": f"{month}-15",
        **overrides,
    }


@pytest.fixture
def source(lake) -> str:
    lines = [
        line(
            customer_id,
            f"2025-0{month}",
            price,
            customerinvoicestatus="FINAL BILL" * (month == 4),
        )
        for customer_id, prices in BILLS.items()
        for month, price in enumerate(prices, 1)
        if price is not None
    ]
    return lake(billing_lines=lines, invoices=[INVOICE])


@pytest.mark.parametrize(
    ("as_of", "reads", "owns"),
    [
        (date(2026, 2, 26), date(2025, 2, 26), date(2025, 8, 1)),
        (date(2026, 2, 1), date(2025, 2, 1), date(2025, 7, 1)),
        (date(2025, 9, 30), date(2024, 12, 1), date(2025, 3, 1)),
        (date(2028, 2, 29), date(2027, 2, 28), date(2027, 8, 1)),
    ],
)
def test_read_and_refresh_window_start_dates(as_of, reads, owns):
    rules = BillingRules(as_of)
    assert (rules.read_from, rules.first_owned_month) == (reads, owns)
