"""Derive each lead's problem flags, quality tier and score from its handling metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, when

from revmill import vocabulary as words
from revmill.functions.values import case_when, is_yes, recode, yes_no_flag
from revmill.plans.scoring.handling import compute_handling_metrics
from revmill.settings import ScoringRules

FLAGS = (
    "sla_breach",
    "stale_new",
    "zero_contact",
    "unassigned",
    "returning_lost",
    "no_outbound_calls",
    "overdue_lifetime",
)
CRITICAL_FLAGS = ("sla_breach", "unassigned", "returning_lost", "overdue_lifetime")

# Quality tiers and their base scores.
CRITICAL = "Critical"
PROBLEMATIC = "Problematic"
GOOD = "Good"
EXCELLENT = "Excellent"
TIER_POINTS = {CRITICAL: 1, PROBLEMATIC: 2, GOOD: 3, EXCELLENT: 5}

REPORT_COLUMNS = (
    "leadid",
    "full_name",
    "date_entered",
    "lead_source",
    "entry_channel",
    "country",
    "assign_to",
    "status",
    "sold",
    "lifetime_days",
    "first_interaction_at",
    "first_response_hours",
    "is_returning",
    "previous_lead_ids",
    "previous_status",
    "total_interactions",
    "answered_calls",
    "unanswered_calls",
    "whatsapp_messages",
    "emails",
    *FLAGS,
    "quality_tier",
    "total_score",
)


def is_late(rules: ScoringRules) -> Column:
    """Return whether the first response breached the SLA, or null if there was no response."""
    return col("first_response_hours") > rules.sla_hours


def with_flags(handling_metrics: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add the problem flag columns. A condition that evaluates to null does not set its flag."""
    status = col("status")
    lifetime = col("lifetime_days")
    needs_contact = (status != words.CONVERTED) & (
        col("lead_source") != words.SELF_SERVICE_SOURCE
    )
    previously_unconverted = is_yes("is_returning") & (
        col("previous_status") != words.CONVERTED
    )
    conditions = {
        "sla_breach": is_late(rules),
        "stale_new": (status == words.NEW) & (lifetime > rules.stale_after_days),
        "zero_contact": needs_contact & (col("total_interactions") == 0),
        "unassigned": col("assign_to") == words.UNASSIGNED,
        "returning_lost": previously_unconverted & is_late(rules),
        "no_outbound_calls": col("answered_calls") + col("unanswered_calls") == 0,
        "overdue_lifetime": lifetime >= rules.overdue_days,
    }
    return handling_metrics.withColumns(
        {flag: yes_no_flag(conditions[flag]) for flag in FLAGS}
    )


def with_tier(flagged_leads: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add ``quality_tier`` based on the most severe flag, or on response time if none is set."""
    is_excellent = (
        (col("answered_calls") > 0)
        & (col("first_response_hours") <= rules.excellent_hours)
        & (col("lifetime_days") < rules.overdue_days)
    )
    tier_cases = [
        (_any_flag_set(CRITICAL_FLAGS), CRITICAL),
        (_any_flag_set(FLAGS), PROBLEMATIC),
        (is_excellent, EXCELLENT),
    ]
    return flagged_leads.withColumn("quality_tier", case_when(tier_cases, GOOD))


def grade_leads(handling_metrics: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add the flags and the tier, which do not depend on whether a lead was sold."""
    return with_tier(with_flags(handling_metrics, rules), rules)


def score_leads(
    leads: DataFrame, customers: DataFrame, interactions: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Build the score report: tier points plus a bonus for converted leads with an account."""
    graded_leads = grade_leads(
        compute_handling_metrics(leads, interactions, rules, customers), rules
    )
    is_sale = is_yes("sold") & (col("status") == words.CONVERTED)
    score = recode("quality_tier", TIER_POINTS) + when(
        is_sale, rules.sale_bonus
    ).otherwise(0)
    return graded_leads.withColumn("total_score", score).select(*REPORT_COLUMNS)


def _any_flag_set(flags: Iterable[str]) -> Column:
    return array_contains(array(*flags), "Y")
