"""Test the output tables and rule violation counts produced by lead validation."""

from __future__ import annotations

import logging

from revmill.plans.quality.reports import lead_validation
from revmill.sources.lake import read_table
from revmill.sources.tables import warehouse_table
from tests.support import collect_by_key, collect_sorted_rows

# A synthetic lead that passes every validation rule.
VALID_LEAD = {
    "product": "",
    "status": "New",
    "first_name": "Ann",
    "last_name": "",
    "date_entered": "2026-02-26 23:59",
}


def test_every_lead_is_accepted_unchanged_or_quarantined_with_reasons(
    spark, lake, target, caplog
):
    source = lake(
        leads=[
            VALID_LEAD | {"leadid": "good"},
            VALID_LEAD
            | {
                "leadid": "early",
                "date_entered": "2026-02-27",
                "date_converted": "2026-01-01",
            },
            {"leadid": "bare", "last_name": "ProTESTer"},
        ]
    )
    with caplog.at_level(logging.INFO, "revmill"):
        violations_df = lead_validation(spark, source, target)
    assert collect_by_key(violations_df, "leadid", "reasons", "reason_count") == {
        "early": ("future_entry,converted_before_entry", 2),
        "bare": ("no_entry_time,no_product,no_status,no_name,test_record", 5),
    }
    assert "'future_entry': 1" in caplog.text
    leads_df = read_table(spark, source, "leads")
    accepted_df = warehouse_table(spark, target, "leads_accepted").read()
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        leads_df.filter("leadid = 'good'")
    )
    quarantine_table = warehouse_table(spark, target, "leads_quarantine")
    assert quarantine_table.read().columns == [
        *leads_df.columns,
        "reasons",
        "reason_count",
    ]
    assert list(quarantine_table.note("per_rule").values()) == [1] * 7
