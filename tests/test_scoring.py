"""Test lead scoring against manually calculated results. All personal data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, time

import pytest

from revmill.plans.scoring import reports
from revmill.settings import ScoringRules, WorkCalendar
from revmill.sql_definitions import with_dependencies
from tests.odd_data import EdgeCaseRowGenerator
from tests.support import collect_by_key, get_physical_plan, query, collect_sorted_rows

RULES = ScoringRules(as_of=date(2024, 1, 31))


def lead(leadid: str, entered_at: str, status: str, lifetime: int, **overrides) -> dict:
    return {
        "leadid": leadid,
        "product": "product_a",
        "first_name": "Ann",
        "last_name": "Lee",
        "lead_source": "Other",
        "assign_to": "bo",
        "date_entered": f"2024-{entered_at}",
        "status": status,
        "leadlifetime": lifetime,
        **overrides,
    }


def make_contact(
    lead_ids: str, interaction_type: str, status: str | None, timestamp: str
) -> dict:
    return {
        "customer_ids": lead_ids,
        "interaction": interaction_type,
        "status": status,
        "interaction_at": f"2024-{timestamp}",
        "products": "lead - product_a",
    }


LEADS = [
    lead("L01", "01-08 10:00", "Converted", 1, accountid="A1"),
    lead("L02", "01-08 10:00", "Not Interested", 2),
    lead("L03", "01-09 09:00", "In Process", 2),
    lead("L04", "01-10 10:00", "New", 2),
    lead("L05", "01-10 10:00", "In Process", 1),
    lead("L06", "01-11 17:00", "Converted", 5, accountid="A6", assign_to="unassigned"),
    lead("L07", "01-10 10:00", "New", 0, last_name="Testa"),
    lead("L08", "01-10 10:00", "New", 0, last_name=None),
]
CONTACTS = [
    make_contact("L01", "call", "answered", "01-08 11:00"),
    make_contact("L02,L03", "call", "not_answered", "01-09 15:00"),
    make_contact("L05", "email", "answered", "01-10 13:00"),
    make_contact("L05", "call", "answered", "01-10 14:00"),
    make_contact("L06", "omni_channel", None, "01-14 10:00"),
]


@pytest.fixture
def source(lake) -> str:
    return lake(
        leads=LEADS,
        interactions=CONTACTS,
        customers=[{"accountid": "A1"}, {"accountid": "A6"}],
    )


def test_lead_scores_report_matches_expected_values(spark, source):
    reports.lead_scores(spark, source, RULES)
    rows = {row.leadid: row for row in spark.sql("SELECT * FROM lead_scores").collect()}

    def get_column(name: str) -> list:
        return [rows[leadid][name] for leadid in sorted(rows)]

    assert sorted(rows) == ["L01", "L02", "L03", "L04", "L05", "L06"]
    assert get_column("entry_channel") == [
        "Phone",
        "Phone",
        "Phone",
        "Unknown",
        "Email",
        "WhatsApp",
    ]
    assert get_column("first_response_hours") == [1, 14, 6, None, 3, 2]
    assert get_column("previous_lead_ids") == ["", "L03", "L02", "None", "", ""]
    assert get_column("previous_status") == [
        None,
        None,
        "Not Interested",
        None,
        None,
        None,
    ]
    assert get_column("total_interactions") == [1, 0, 1, 0, 2, 1]
    assert get_column("answered_calls") == [1, 0, 0, 0, 1, 0]
    expected_flags = {
        "is_returning": "NYYNNN",
        "sla_breach": "NYYNNN",
        "stale_new": "NNNYNN",
        "zero_contact": "NYNYNN",
        "unassigned": "NNNNNY",
        "returning_lost": "NNYNNN",
        "no_outbound_calls": "NYNYNY",
        "overdue_lifetime": "NNNNNY",
    }
    assert {
        flag: "".join(get_column(flag)) for flag in expected_flags
    } == expected_flags
    assert get_column("quality_tier") == [
        "Excellent",
        "Critical",
        "Critical",
        "Problematic",
        "Good",
        "Critical",
    ]
    assert get_column("total_score") == [10, 1, 1, 2, 3, 6]


def test_calendar_and_thresholds_are_configurable(spark, source):
    short_day_calendar = WorkCalendar(opens=time(11), closes=time(13))
    rules = replace(RULES, calendar=short_day_calendar, sla_hours=3, sale_bonus=20)
    scores = collect_by_key(
        reports.lead_scores(spark, source, rules), "leadid", "total_score"
    )
    assert scores == {"L01": 25, "L02": 1, "L03": 3, "L04": 2, "L05": 5, "L06": 21}


def test_lead_in_two_id_lists_has_two_rows_unless_deduplicated(spark, lake):
    source = lake(
        leads=LEADS,
        interactions=[*CONTACTS, make_contact("L02", "sms", None, "01-08 11:00")],
    )
    columns = ("previous_lead_ids", "total_interactions")
    counts_df = reports.interaction_counts(spark, source, RULES).filter(
        "leadid = 'L02'"
    )
    assert collect_sorted_rows(counts_df, *columns) == [("", 2), ("L03", 1)]
    deduplicated_df = reports.lead_scores_one_per_lead(spark, source, RULES).filter(
        "leadid = 'L02'"
    )
    assert collect_sorted_rows(deduplicated_df, *columns) == [("L03", 1)]


@pytest.mark.parametrize(
    ("match", "channel"), [("entry", "Unknown"), ("substring", "Email")]
)
def test_partial_id_matches_only_in_substring_mode(spark, lake, match, channel):
    source = lake(
        leads=LEADS[:1],
        interactions=[make_contact("L011", "email", None, "01-08 11:00")],
    )
    first_touch_df = reports.first_touch(spark, source, replace(RULES, id_match=match))
    assert collect_by_key(first_touch_df, "leadid", "entry_channel") == {"L01": channel}


def test_substring_scores_equal_entry_scores_on_clean_lists_of_fixed_width_ids(
    spark, source
):
    substring_scores_df = reports.lead_scores_by_substring(spark, source, RULES)
    assert collect_sorted_rows(substring_scores_df) == collect_sorted_rows(
        reports.lead_scores(spark, source, RULES)
    )


def test_substring_matching_equals_nested_loop_join_on_edge_cases(splitting, lake):
    source = lake(**EdgeCaseRowGenerator(seed=4).tables())
    reference_sql = """-- uses: active_leads
        SELECT leadid, min(interaction_at)
        FROM active_leads
        LEFT JOIN (SELECT * FROM interactions WHERE products = 'lead - product_a' AND EXISTS (
                       FROM leads WHERE product = 'product_a' AND contains(customer_ids, leadid)
                                    AND strftime(date_entered, '%Y-%m') = '2026-02'))
          ON contains(customer_ids, leadid) AND interaction_at >= date_entered
        GROUP BY leadid"""
    scores_df = reports.lead_scores_by_substring(splitting, source)
    first_touches = set(
        collect_sorted_rows(scores_df, "leadid", "first_interaction_at")
    )
    assert first_touches == set(query(source, with_dependencies(reference_sql)))


def test_future_lead_matches_only_when_listed_with_current_month_lead(spark, lake):
    source = lake(
        leads=[
            LEADS[6],
            lead("F1", "02-05 10:00", "New", 0),
            lead("F2", "02-05 10:00", "New", 0),
        ],
        interactions=[
            make_contact(ids, "call", None, "02-05 12:00") for ids in ("L07, F1", "F2")
        ],
    )
    hours = collect_by_key(
        reports.first_touch(spark, source, RULES), "leadid", "first_response_hours"
    )
    assert hours == {"F1": 2, "F2": None}


def test_matched_interactions_can_be_called_from_sql(spark, source):
    reports.matched_interactions(spark, source, RULES)
    for table in ("matched_interactions", "matched_interactions()"):
        emails_df = spark.sql(
            f"SELECT direction, status FROM {table} WHERE interaction = 'email'"
        )
        assert collect_sorted_rows(emails_df) == [("NONE", "Sent")]


def test_period_and_product_filters_are_pushed_down(spark, source):
    plan = get_physical_plan(reports.active_leads(spark, source, RULES))
    assert "EqualTo(product,product_a)" in plan
    assert "GreaterThanOrEqual(date_entered,2024-01-01T00:00)" in plan
    assert "description" not in plan
