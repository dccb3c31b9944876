"""Streaming aggregates. Tables are partitioned by time; a batch rewrites only affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from revmill.functions.aggregates import (
    amount_if,
    any_flag,
    conditional_counts,
    sum_if_or_zero,
)
from revmill.functions.dates import hour_start, in_period, month_start, week_start
from revmill.functions.text import normalized
from revmill.functions.values import floor_at_zero
from revmill.operators.id_matching import explode_mentions
from revmill.operators.joins import lookup, filter_by_batch_keys
from revmill.plans.billing.monthly import (
    is_final_bill,
    exclude_deleted,
    filter_recurring_lines,
)
from revmill.plans.contact.calls import contact_counters, is_call, is_missed
from revmill.plans.scoring.inputs import (
    filter_current_month_leads,
    filter_product_interactions,
)
from revmill.settings import BillingRules, ScoringRules
from revmill.sources.scratch import staged
from revmill.sources.tables import warehouse_table
from revmill.streaming.runtime import Feed, LiveTable, deduplicate_interactions


def count_lead_contacts(
    spark: SparkSession,
    feed: Feed,
    leads: DataFrame,
    target: str,
    rules: ScoringRules = ScoringRules(),
) -> LiveTable:
    """Maintain ``lead_contact_counters``: call, chat and email counts per current-month lead."""
    interactions = (
        filter_product_interactions(feed.read(spark, "interactions"), rules.product)
        .filter(in_period("interaction_at", rules.month_start))
        .select(
            "interaction_id", "customer_ids", "interaction", "status", "interaction_at"
        )
    )
    current_leads = filter_current_month_leads(leads, rules).select(
        "leadid", "date_entered"
    )
    table = warehouse_table(
        spark, target, "lead_contact_counters", partition_by="entry_week"
    )
    merge_fn = _make_additive_merge(
        ["leadid", "entry_week"], first_contact_at=F.min, last_contact_at=F.max
    )

    def merge_batch(batch: DataFrame, **metadata: int) -> None:
        table.merge(
            _count_contacts_per_lead(batch, current_leads), merge_fn, **metadata
        )

    query = feed.apply_to(table, deduplicate_interactions(interactions), merge_batch)
    return LiveTable([query], lambda: table.read().drop("entry_week"))


def count_hourly_traffic(spark: SparkSession, feed: Feed, target: str) -> LiveTable:
    """Maintain ``hourly_traffic``: contact volume and talk time per department and clock hour."""
    interactions = (
        feed.read(spark, "interactions")
        .filter(isnotnull("interaction_at"))
        .select(
            "interaction_id",
            hour_start("interaction_at").alias("hour_start"),
            "department",
            is_call().alias("is_call"),
            (is_call() & is_missed()).alias("is_missed"),
            amount_if(is_call() & (col("duration") > 0), "duration").alias(
                "talk_seconds"
            ),
        )
    )
    hourly_totals = (
        deduplicate_interactions(interactions)
        .groupBy("hour_start", "department")
        .agg(
            count("*").alias("total_interactions"),
            count_if("is_call").alias("calls"),
            count_if("is_missed").alias("missed_calls"),
            F.sum("talk_seconds").alias("talk_seconds"),
        )
        .withColumn("month", month_start("hour_start"))
    )
    table = warehouse_table(spark, target, "hourly_traffic", partition_by="month")
    query = feed.apply_to(
        table, hourly_totals, partial(table.upsert, keys=["hour_start", "department"])
    )
    return LiveTable([query], lambda: table.read().drop("month"))


def aggregate_billing_totals(
    spark: SparkSession,
    feed: Feed,
    invoices: DataFrame,
    target: str,
    rules: BillingRules = BillingRules(),
) -> LiveTable:
    """Maintain ``billing_totals``: billed and final-bill amounts per subscription and month.

    Negative totals are stored unchanged so they offset later lines, and are floored at 0 on read.
    """
    lines = (
        filter_recurring_lines(feed.read(spark, "billing_lines"), rules)
        .filter(isnotnull("invoice_date"))
        .select(
            "invoice_id",
            month_start("invoice_date").alias("billing_month"),
            normalized("domain_name").alias("domain_name"),
            col("feature_total_price").alias("price"),
            is_final_bill().alias("is_final"),
        )
    )
    keys = ["billing_month", "domain_name"]
    table = warehouse_table(
        spark, target, "billing_totals", partition_by="billing_month"
    )

    def merge_batch(batch: DataFrame, **metadata: int) -> None:
        batch_invoices = filter_by_batch_keys(
            exclude_deleted(invoices), batch, "invoice_id"
        )
        invoiced_lines = lookup(batch, batch_invoices, "invoice_id", "left_semi")
        batch_totals = invoiced_lines.groupBy(*keys).agg(
            count("*").alias("line_count"),
            sum_if_or_zero("price").alias("total_features"),
            any_flag(col("is_final")).alias("if_final_bill"),
            sum_if_or_zero("price", col("is_final")).alias("final_bill"),
        )
        with staged(spark, batch_totals) as staged_totals:
            table.merge(
                staged_totals,
                _make_additive_merge(keys, if_final_bill=F.max),
                **metadata,
            )

    def read_totals() -> DataFrame:
        return table.read().withColumn(
            "total_features", floor_at_zero("total_features")
        )

    return LiveTable([feed.apply_to(table, lines, merge_batch)], read_totals)


def _count_contacts_per_lead(interactions: DataFrame, leads: DataFrame) -> DataFrame:
    return (
        lookup(
            explode_mentions(interactions, "customer_ids", "leadid"),
            leads,
            "leadid",
            "inner",
        )
        .filter("interaction_at >= date_entered")
        .groupBy("leadid", week_start("date_entered").alias("entry_week"))
        .agg(
            *conditional_counts(contact_counters()),
            F.min("interaction_at").alias("first_contact_at"),
            F.max("interaction_at").alias("last_contact_at"),
        )
    )


def _make_additive_merge(
    keys: Sequence[str], **agg_overrides: Callable[[str], Column]
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums each non-key column unless its aggregate is overridden."""

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_overrides.get(name, F.sum)(name).cast(dtype).alias(name)
            for name, dtype in updates.dtypes
            if name not in keys
        ]
        return existing.unionByName(updates).groupBy(*keys).agg(*agg_exprs)

    return merge_totals
