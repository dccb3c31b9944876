"""Test recipes whose results depend on duplicate rows or a previous load."""

from __future__ import annotations

from datetime import date

from revmill.plans.recipes import aggregating
from tests.support import collect_sorted_rows


def test_agent_activity_deduplicates_and_counts_outcomes_for_calls_only(spark, lake):
    interaction_types = {1: "call", 2: "omni_channel", 3: "sms", 4: "email"}
    rows = [
        {"interaction_id": n, "interaction": interaction_types[n], "status": "answered"}
        for n in interaction_types
    ]
    missed_call = {"interaction_id": 5, "interaction": "call", "status": "not_answered"}
    activity_df = aggregating.agent_activity(
        spark, lake(interactions=[*rows, rows[0], missed_call])
    )
    assert collect_sorted_rows(activity_df) == [(None, 5, 1, 1, 1, 1)]
