"""Entry points for lead scoring and its dashboard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from revmill.functions.working_time import register_working_hours
from revmill.plans.scoring import dashboard, grading, handling, inputs
from revmill.settings import ScoringRules, WorkCalendar
from revmill.sources.jdbc import Database
from revmill.sources.lake import publish, read_table, read_tables

SCORING_SOURCES = ("leads", "customers", "interactions")
MATCHED_COLUMNS = (
    "customer_ids",
    "interaction",
    "interaction_at",
    "duration",
    "direction",
    "status",
    "phone_number",
    "admin_user_name",
    "department",
    "from_email",
    "to_email",
)


def lead_scores(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Score the handling of this month's leads (1 to 10) and publish the ``lead_scores`` view."""
    tables = read_tables(spark, source, *SCORING_SOURCES)
    return publish(grading.score_leads(*tables, rules), "lead_scores")


def lead_scores_one_per_lead(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return the score report using only each lead's longest chain, to avoid double counting."""
    tables = read_tables(spark, source, *SCORING_SOURCES)
    return grading.score_leads(*tables, replace(rules, one_row_per_lead=True))


def lead_scores_by_substring(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return the score report using substring matching on id lists, regardless of delimiter."""
    tables = read_tables(spark, source, *SCORING_SOURCES)
    return grading.score_leads(*tables, replace(rules, id_match="substring"))


def load_lead_scores(
    spark: SparkSession, warehouse: Database, table: str = "lead_scores"
) -> DataFrame:
    """Overwrite a database table's rows with the ``lead_scores`` view and read the table back."""
    warehouse.replace_rows(table, spark.table("lead_scores"))
    return warehouse.read_query(f"SELECT * FROM {table}", split_by="date_entered")


def matched_interactions(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Publish normalised interactions for this month's leads as view ``matched_interactions``."""
    matched = inputs.match_interactions(
        *read_tables(spark, source, "interactions", "leads"), rules
    )
    return publish(
        matched.select(*MATCHED_COLUMNS), "matched_interactions", as_function=True
    )


def active_leads(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return this month's non-test leads with their name, country and ``sold`` flag."""
    leads, customers = read_tables(spark, source, "leads", "customers")
    return inputs.with_sold_flag(inputs.select_active_leads(leads, rules), customers)


def business_hours(
    spark: SparkSession, source: str, calendar: WorkCalendar = WorkCalendar()
) -> DataFrame:
    """Compute the working hours from each lead's entry to its last status change.

    Registers the SQL function ``business_hours(start, end)`` as a side effect.
    """
    register_working_hours(spark, "business_hours", calendar)
    return read_table(spark, source, "leads").selectExpr(
        "leadid", "business_hours(date_entered, status_changed) AS working_hours"
    )


def first_touch(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each active lead's first interaction, channel and response time in working hours."""
    return _load_leads_with_first_touch(spark, source, rules).select(
        "leadid", "first_interaction_at", "entry_channel", "first_response_hours"
    )


def returning_leads(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return active leads chained by shared id list, with previous status and next entry time."""
    leads, interactions = read_tables(spark, source, "leads", "interactions")
    mapping = handling.map_leads_to_id_lists(leads, interactions, rules)
    chains = handling.build_lead_chains(
        inputs.select_active_leads(leads, rules), mapping, rules
    )
    return chains.select(*handling.CHAIN_COLUMNS)


def interaction_counts(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Count each active lead's calls, chats and emails up to the same person's next lead."""
    return _load_graded_leads(spark, source, rules).select(
        *handling.CHAIN_KEY, *handling.counter_conditions()
    )


def lead_flags(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each active lead's problem flags, such as an SLA breach."""
    return _load_graded_leads(spark, source, rules).select(
        *handling.CHAIN_KEY, *grading.FLAGS
    )


def lead_tier(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each active lead's quality tier, from Critical to Excellent."""
    return _load_graded_leads(spark, source, rules).select(
        *handling.CHAIN_KEY, "quality_tier"
    )


def lead_overview(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return the month's KPIs: leads, sales, returning leads and mean score."""
    tables = read_tables(spark, source, *SCORING_SOURCES)
    return dashboard.summarize_scores(grading.score_leads(*tables, rules))


def lead_distribution(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return counts and percentages of scored leads by status, tier, source and entry channel."""
    return dashboard.compute_lead_distribution(_load_graded_leads(spark, source, rules))


def flag_rates(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return the rate of each problem flag and the share of Critical or Problematic leads."""
    return dashboard.compute_flag_rates(_load_graded_leads(spark, source, rules))


def response_stats(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return response time, lifetime and interaction statistics for this month's leads."""
    return dashboard.summarize_handling(_load_graded_leads(spark, source, rules))


def sla_breach_by_channel(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Count first-response SLA breaches by entry channel and day."""
    return dashboard.count_daily_sla_breaches(
        _load_leads_with_first_touch(spark, source, rules), rules
    )


def agent_scorecard(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Rank sales agents by their mean lead score for this month."""
    return dashboard.rank_agents(lead_scores_one_per_lead(spark, source, rules))


def _load_graded_leads(
    spark: SparkSession, source: str, rules: ScoringRules
) -> DataFrame:
    leads, interactions = read_tables(spark, source, "leads", "interactions")
    return grading.grade_leads(
        handling.compute_handling_metrics(leads, interactions, rules), rules
    )


def _load_leads_with_first_touch(
    spark: SparkSession, source: str, rules: ScoringRules
) -> DataFrame:
    leads, interactions = read_tables(spark, source, "leads", "interactions")
    mapping = handling.map_leads_to_id_lists(leads, interactions, rules)
    contacts = handling.lead_contacts(mapping, interactions, rules)
    return handling.with_first_touch(
        inputs.select_active_leads(leads, rules), contacts, rules
    )
