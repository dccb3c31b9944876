"""Recipes for joining tables by key, period, role, id list and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, posexplode_outer

from revmill.functions.aggregates import total
from revmill.functions.json_values import parse_json_array, json_id
from revmill.functions.values import parse_whole_number
from revmill.operators import id_matching, joins, temporal
from revmill.plans.billing.monthly import exclude_deleted, filter_recurring_lines
from revmill.plans.contact.calls import is_call
from revmill.plans.staging.table import with_campaign_cost
from revmill.plans.work.flatten import build_person_name_lookup
from revmill.settings import BillingRules, IdMatch
from revmill.sources.lake import read_table, read_tables


def invoiced_lines(spark: SparkSession, source: str) -> DataFrame:
    """Inner join recurring lines to non-deleted invoices, adding the invoice number."""
    lines, invoices = read_tables(spark, source, "billing_lines", "invoices")
    headers = exclude_deleted(invoices).select("invoice_id", "invoice_num")
    recurring_lines = filter_recurring_lines(lines, BillingRules())
    return joins.lookup(recurring_lines, headers, "invoice_id", "inner").select(
        "invoice_id",
        "invoice_num",
        "invoice_date",
        "feature_name",
        "feature_total_price",
    )


def lead_offers(spark: SparkSession, source: str) -> DataFrame:
    """Left join leads to their opportunity lines; unmatched leads appear once."""
    leads, opportunities = read_tables(spark, source, "leads", "opportunities")
    return joins.left_join_children(
        leads.select("leadid", "product"), opportunities, "leadid"
    )


def lead_costs(spark: SparkSession, source: str) -> DataFrame:
    """Look up each lead's cost using its campaign's rate for the month of entry."""
    leads, costs = read_tables(spark, source, "leads", "campaign_costs")
    return with_campaign_cost(
        leads.select("leadid", "campaignnum", "date_entered"), costs
    )


def lead_account_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether the account referenced by each lead exists."""
    leads, customers = read_tables(spark, source, "leads", "customers")
    return joins.flag_matches(
        leads.select("leadid", "accountid"), customers, "accountid", "has_account"
    )


def project_roles(spark: SparkSession, source: str) -> DataFrame:
    """Look up the names of each project's creator and manager."""
    projects, people = read_tables(spark, source, "projects", "people")
    role_keys = {role: json_id(role) for role in ("creator", "manager")}
    return joins.lookup_role_labels(
        projects, build_person_name_lookup(people), role_keys
    ).select("id", *role_keys)


def lead_interactions(
    spark: SparkSession, source: str, match: IdMatch = "entry"
) -> DataFrame:
    """Left join leads to the interactions that reference them; unmatched leads appear once."""
    leads, interactions = read_tables(spark, source, "leads", "interactions")
    events = interactions.select(
        "customer_ids", "interaction_id", "interaction", "interaction_at"
    )
    joined_df = id_matching.id_list_join(
        leads.select("leadid", "product"), events, "customer_ids", "leadid", match
    )
    return joined_df.drop("customer_ids")


def interactions_with_known_leads(
    spark: SparkSession, source: str, match: IdMatch = "entry"
) -> DataFrame:
    """Return interactions that reference at least one existing lead (semi join)."""
    interactions, leads = read_tables(spark, source, "interactions", "leads")
    matched_df = id_matching.id_list_semi_join(
        interactions, leads, "customer_ids", "leadid", match
    )
    return matched_df.select("interaction_id", "customer_ids", "interaction_at")


def first_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Find each lead's first interaction at or after its entry time, across all products."""
    leads, mentions = _read_leads_and_mentions(spark, source, "date_entered")
    return temporal.join_first_event_after(
        leads, mentions, ["leadid"], "date_entered", "interaction_at", ["interaction"]
    )


def contacts_until_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Count each lead's interactions and calls from entry to conversion (open-ended if none)."""
    leads, mentions = _read_leads_and_mentions(
        spark, source, "date_entered", "date_converted"
    )
    count_conditions = {"interactions": lit(True), "calls": is_call()}
    return temporal.count_in_intervals(
        leads,
        mentions,
        "leadid",
        "date_entered",
        "date_converted",
        "interaction_at",
        count_conditions,
    )


def lead_customer_worth(spark: SparkSession, source: str) -> DataFrame:
    """Add the account count and total profit of each lead's customer; null if unmatched."""
    leads, customers = read_tables(spark, source, "leads", "customers")
    return joins.attach_aggregates(
        leads.select("leadid", "customer_id"),
        customers.filter("customer_id <> 0"),
        "customer_id",
        count("*").alias("accounts"),
        total("estimated_profit").alias("profit"),
    )


def project_members(spark: SparkSession, source: str) -> DataFrame:
    """Explode project assignees with their list positions, keeping projects that have none."""
    assignees = read_table(spark, source, "projects").select(
        "id", posexplode_outer(parse_json_array("assigned")).alias("slot", "person_id")
    )
    return assignees.withColumn("person_id", parse_whole_number("person_id"))


def _read_leads_and_mentions(
    spark: SparkSession, source: str, *times: str
) -> tuple[DataFrame, DataFrame]:
    leads, interactions = read_tables(spark, source, "leads", "interactions")
    mentions = id_matching.explode_mentions(interactions, "customer_ids", "leadid")
    return leads.select("leadid", *times), mentions
