"""Lead matching by phone number, shared id list or similar company name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, struct

from revmill.functions.dates import (
    MICROS_PER_HOUR,
    elapsed_micros,
    micros_to_whole_units,
)
from revmill.functions.text import normalized, phone_key
from revmill.operators import ordered
from revmill.operators.components import connected_components
from revmill.operators.id_matching import LIST_KEY, distinct_lists, match_lists
from revmill.operators.joins import attach_aggregates
from revmill.operators.similarity import find_single_edit_pairs
from revmill.sources.scratch import materialize


def find_duplicates_by_phone(leads: DataFrame) -> DataFrame:
    """Return leads that repeat an earlier phone number, with the original and previous lead ids."""
    keyed = leads.select(
        "leadid", "date_entered", phone_key("phone_mobile").alias("phone_key")
    )
    ranked = ordered.apply_window_scans(
        keyed.filter("phone_key IS NOT NULL AND date_entered IS NOT NULL"),
        ["phone_key"],
        ["date_entered", "leadid"],
        visit=ordered.position(),
        original_leadid=ordered.first_value("leadid"),
        previous=ordered.previous_value(struct("leadid", "date_entered")),
    )
    gap_micros = elapsed_micros("previous.date_entered", "date_entered")
    return ranked.filter("visit > 1").select(
        "leadid",
        "phone_key",
        "original_leadid",
        col("previous.leadid").alias("previous_leadid"),
        (col("visit") - 1).alias("repeat_number"),
        micros_to_whole_units(gap_micros, MICROS_PER_HOUR).alias(
            "hours_since_previous"
        ),
    )


def cluster_leads(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Cluster leads transitively linked by id lists and number each cluster's leads by entry time.

    Each lead gets an edge to the smallest lead id in its list, which avoids generating all pairs.
    """
    id_lists = distinct_lists(
        interactions.filter(col("customer_ids").contains(",")), "customer_ids"
    )
    lead_ids = leads.select("leadid").filter("leadid <> ''")
    min_lead_id = F.min("leadid").over(Window.partitionBy(LIST_KEY))
    edges = match_lists(id_lists, lead_ids, "customer_ids", "leadid").select(
        min_lead_id.alias("a"), col("leadid").alias("b")
    )
    components = connected_components(edges)
    cluster_ids = attach_aggregates(
        components, components, "label", F.min("id").alias("cluster_id")
    )
    linked_leads = leads.select("leadid", "date_entered").join(
        cluster_ids.select(col("id").alias("leadid"), "cluster_id"), "leadid"
    )
    clustered = ordered.apply_window_scans(
        linked_leads,
        ["cluster_id"],
        [isnull("date_entered"), "date_entered", "leadid"],
        cluster_size=ordered.group_sum(lit(1)),
        visit_number=ordered.position(),
    )
    one = lit(1).cast("bigint")
    singletons = leads.join(components, col("leadid") == col("id"), "left_anti").select(
        "leadid",
        col("leadid").alias("cluster_id"),
        one.alias("cluster_size"),
        one.alias("visit_number"),
    )
    return singletons.unionByName(clustered.drop("date_entered"))


def find_similar_company_names(leads: DataFrame, min_length: int) -> DataFrame:
    """Return pairs of company names at edit distance 1, with the lead count for each name."""
    name_counts = materialize(
        leads.select(normalized("company_name").alias("name"))
        .filter(length("name") >= min_length)
        .groupBy("name")
        .agg(count("*").alias("leads")),
        "company-names",
    )
    return (
        find_single_edit_pairs(name_counts, "name")
        .toDF("name_a", "name_b")
        .join(name_counts.toDF("name_a", "leads_a").hint("merge"), "name_a")
        .join(name_counts.toDF("name_b", "leads_b").hint("merge"), "name_b")
        .select("name_a", "name_b", "leads_a", "leads_b")
    )
