"""Handling metrics for active leads: first touch, lead chains and interaction counts.

Interactions reference leads through delimited id lists. ``map_leads_to_id_lists`` resolves each
distinct list once, and all later steps use equi-joins on the list's surrogate key. The raw list
string is joined back only to report each lead's related ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    when,
)

from revmill import vocabulary as words
from revmill.functions.aggregates import conditional_counts
from revmill.functions.dates import timestamp_ntz_literal
from revmill.functions.id_lists import other_ids, pieces
from revmill.functions.values import yes_no_flag
from revmill.functions.working_time import working_hours
from revmill.operators import temporal
from revmill.operators.id_matching import (
    LIST_KEY,
    distinct_lists,
    lookup_by_list,
    match_lists,
)
from revmill.operators.joins import lookup
from revmill.operators.ranking import top_n_per_key
from revmill.plans.scoring import inputs
from revmill.settings import ScoringRules
from revmill.sources.scratch import materialize

CHAIN_KEY = ("leadid", "is_returning", "previous_lead_ids")
CHAIN_COLUMNS = (*CHAIN_KEY, "previous_status", "next_entered_at")
# Key, start and end columns of the interval in which interactions are attributed to a lead.
LEAD_INTERVAL_COLUMNS = ("leadid", "date_entered", "next_entered_at")


@dataclass(frozen=True)
class LeadListMapping:
    """The product's distinct id ``lists`` and their bridge table to active leads (``links``)."""

    lists: DataFrame
    links: DataFrame


def counter_conditions() -> dict[str, Column]:
    """Map each interaction count column to its predicate on normalised interactions."""
    return {
        "total_interactions": lit(True),
        "answered_calls": col("status") == words.ANSWERED,
        "unanswered_calls": col("status") == words.NOT_ANSWERED,
        "whatsapp_messages": col("interaction") == words.CHAT,
        "emails": col("interaction") == words.EMAIL,
    }


def map_leads_to_id_lists(
    leads: DataFrame, interactions: DataFrame, rules: ScoringRules
) -> LeadListMapping:
    """Map each active lead to the distinct id lists that contain it in the month's interactions.

    ``is_mentioned`` means the list's interactions are attributed to the lead. ``is_piece`` means
    the lead belongs to the list's chain, which requires its id to equal an untrimmed token. Chain
    members also get the previous lead's status and the next lead's entry time. Each list's window
    partition holds one narrow row per id.
    """
    id_lists = distinct_lists(
        inputs.filter_product_interactions(interactions, rules.product), "customer_ids"
    )
    recent_leads = inputs.filter_recent_leads(leads, rules).select(
        "leadid", "date_entered", "status", inputs.is_real_lead().alias("is_active")
    )
    match_mode = "entry_or_piece" if rules.id_match == "entry" else rules.id_match
    entered_in_month = col("date_entered") < timestamp_ntz_literal(
        rules.next_month_start
    )
    list_window = Window.partitionBy(LIST_KEY)
    chain_window = Window.partitionBy(LIST_KEY, "is_piece").orderBy(
        "date_entered", "leadid"
    )
    adjacent_lead_columns = {
        "previous_status": lag("status").over(chain_window),
        "next_entered_at": when(
            col("is_piece"), lead("date_entered").over(chain_window)
        ),
    }
    links = (
        match_lists(id_lists, recent_leads, "customer_ids", "leadid", match_mode)
        .withColumn(
            "of_month",
            bool_or(col("is_mentioned") & entered_in_month).over(list_window),
        )
        .filter("of_month AND is_active")
        .withColumns(adjacent_lead_columns)
        .select(
            LIST_KEY,
            "leadid",
            "date_entered",
            "is_mentioned",
            "is_piece",
            *adjacent_lead_columns,
        )
    )
    return LeadListMapping(id_lists, materialize(links, "lead-links"))


def lead_contacts(
    mapping: LeadListMapping, interactions: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Aggregate each active lead's interactions since entry into counts and an earliest timestamp.

    Returns one row per lead, interaction type and ``stretch`` (a time segment between the lead's
    chain boundaries). This is the only join over all interactions, and its output is aggregated
    immediately.
    """
    events = (
        inputs.normalize_interactions(
            inputs.filter_product_interactions(interactions, rules.product)
        )
        .filter(col("interaction_at") >= timestamp_ntz_literal(rules.month_start))
        .select("customer_ids", "interaction_at", "interaction", "status")
    )
    links_with_bounds = lookup(
        mapping.links.filter("is_mentioned").select(LIST_KEY, "leadid"),
        temporal.aggregate_interval_bounds(mapping.links, *LEAD_INTERVAL_COLUMNS),
        "leadid",
        spread_by=[LIST_KEY],
    )
    return (
        lookup_by_list(
            events, mapping.lists, links_with_bounds, "customer_ids", "inner"
        )
        .filter("interaction_at >= first_start")
        .groupBy(
            "leadid",
            "interaction",
            temporal.interval_segment_start("interaction_at").alias("stretch"),
        )
        .agg(
            F.min("interaction_at").alias("interaction_at"),
            *conditional_counts(counter_conditions()),
        )
    )


def with_first_touch(
    active_leads: DataFrame, contacts: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Add each lead's first contact timestamp, channel and response time in working hours."""
    first_contacts = temporal.get_earliest_events(
        contacts, ["leadid"], "interaction_at", ["interaction"]
    )
    response_hours = working_hours(
        "date_entered",
        "interaction_at",
        rules.calendar,
        clamp=rules.clamp_early_responses,
    )
    first_touch_columns = {
        "first_interaction_at": col("interaction_at"),
        "entry_channel": inputs.channel(),
        "first_response_hours": when(
            isnotnull("interaction_at"), response_hours.cast("double")
        ),
    }
    joined = active_leads.join(first_contacts, "leadid", "left").withColumns(
        first_touch_columns
    )
    return joined.drop("interaction_at", "interaction")


def build_lead_chains(
    active_leads: DataFrame, mapping: LeadListMapping, rules: ScoringRules
) -> DataFrame:
    """Build chains of active leads that share an id list.

    Each distinct list forms a separate chain, so a lead gets one row per distinct result. With
    ``one_row_per_lead``, only its longest list is used. A lead in no list gets a single row.
    """
    chain_members = mapping.links.filter("is_piece")
    unmatched_leads = active_leads.join(
        chain_members.select("leadid").distinct(), "leadid", "left_anti"
    ).select(
        "leadid",
        "date_entered",
        lit("N").alias("is_returning"),
        lit(words.NONE).alias("previous_lead_ids"),
    )
    id_lists = mapping.lists.withColumn("length", size(pieces("customer_ids")))
    member_lists = lookup(chain_members, id_lists, LIST_KEY, spread_by=["leadid"])
    if rules.one_row_per_lead:
        member_lists = top_n_per_key(
            member_lists, ["leadid"], [desc("length"), "customer_ids"]
        )
    matched_leads = member_lists.withColumns(
        {
            "is_returning": yes_no_flag(col("length") > 1),
            "previous_lead_ids": other_ids("customer_ids", "leadid"),
        }
    ).select(*CHAIN_COLUMNS, "date_entered")
    return matched_leads.unionByName(
        unmatched_leads, allowMissingColumns=True
    ).distinct()


def compute_handling_metrics(
    leads: DataFrame,
    interactions: DataFrame,
    rules: ScoringRules,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Compute first-touch metrics and interaction counts per active lead and chain.

    Counts stop at the next lead's entry. If ``customers`` is provided, the ``sold`` flag is added.
    """
    active_leads = inputs.select_active_leads(leads, rules)
    mapping = map_leads_to_id_lists(leads, interactions, rules)
    contacts = materialize(lead_contacts(mapping, interactions, rules), "lead-contacts")
    interaction_counts = temporal.sum_in_intervals(
        build_lead_chains(active_leads, mapping, rules),
        contacts,
        *LEAD_INTERVAL_COLUMNS,
        "stretch",
        list(counter_conditions()),
    ).drop("date_entered")
    lead_details = (
        active_leads
        if customers is None
        else inputs.with_sold_flag(active_leads, customers)
    )
    first_touches = with_first_touch(lead_details, contacts, rules)
    return lookup(
        interaction_counts,
        first_touches,
        "leadid",
        probe=mapping.links,
        spread_by=CHAIN_KEY,
    )
