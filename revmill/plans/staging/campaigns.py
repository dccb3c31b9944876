"""Campaign cost, ROI and payback metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    to_date,
)

from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.values import zero_if_null, safe_divide
from revmill.operators.ordered import group_sum, position, apply_window_scans
from revmill.operators.temporal import get_earliest_events
from revmill.plans.staging.funnel import entry_month
from revmill.plans.staging.table import COST_COLUMNS, has_customer, with_campaign_cost


def compute_roi(leads_with_cost: DataFrame, currency: str) -> DataFrame:
    """Compute cost, won value and ROI per campaign and month, with costs in ``currency``."""
    monthly_totals = (
        leads_with_cost.filter(isnotnull("campaignnum"))
        .groupBy("campaignnum", entry_month())
        .agg(
            count("*").alias("leads"),
            count_if(has_customer()).alias("sold_leads"),
            total(COST_COLUMNS[currency]).alias("total_cost"),
            sum_if_or_zero("opportunity_sale").alias("won_value"),
        )
    )
    return monthly_totals.withColumns(
        {
            "roi": safe_divide(col("won_value") - col("total_cost"), "total_cost"),
            "cost_per_sale": safe_divide("total_cost", "sold_leads"),
        }
    )


def get_top_campaigns(leads_with_value: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top campaigns by won value, with their share of all campaigns' value."""
    monthly_totals = (
        leads_with_value.filter(col("campaignnum") != 0)
        .groupBy(entry_month(), "campaignnum")
        .agg(
            count("*").alias("leads"),
            count_if(has_customer()).alias("sold_leads"),
            sum_if_or_zero("opportunity_sale").alias("won_value"),
        )
    )
    sort_keys = [-col("won_value"), -col("sold_leads"), "campaignnum"]
    ranked = apply_window_scans(
        monthly_totals,
        ["entry_month"],
        sort_keys,
        place=position(),
        month_value=group_sum("won_value"),
    )
    return ranked.filter(col("place") <= top_n).select(
        "entry_month",
        col("place").cast("int"),
        "campaignnum",
        "leads",
        "sold_leads",
        "won_value",
        safe_divide("won_value", "month_value").alias("month_share"),
    )


def payback(
    leads: DataFrame,
    campaign_costs: DataFrame,
    invoices: DataFrame,
    billing_lines: DataFrame,
    currency: str,
) -> DataFrame:
    """Compare campaign cost with billed revenue, attributing customers by their first lead."""
    dated_leads = leads.filter(isnotnull("date_entered"))
    has_campaign = col("campaignnum") != 0
    campaign_spend = (
        with_campaign_cost(dated_leads.filter(has_campaign), campaign_costs)
        .groupBy("campaignnum")
        .agg(
            count("*").alias("leads"), total(COST_COLUMNS[currency]).alias("total_cost")
        )
    )
    attributed_customers = get_earliest_events(
        dated_leads.filter(has_customer()),
        ["customer_id"],
        "date_entered",
        ["leadid", "campaignnum"],
    ).filter(has_campaign)
    billed_since_entry = col("invoice_date") >= to_date("date_entered")
    campaign_revenue = (
        attributed_customers.join(
            _aggregate_daily_billing(invoices, billing_lines), "customer_id", "left"
        )
        .groupBy("campaignnum")
        .agg(
            count_distinct("customer_id").alias("customers_won"),
            total("billed", billed_since_entry).alias("billed_revenue"),
        )
    )
    return (
        campaign_spend.join(campaign_revenue, "campaignnum", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("customers_won", "billed_revenue")}
        )
        .withColumn("payback", safe_divide("billed_revenue", "total_cost"))
    )


def _aggregate_daily_billing(
    invoices: DataFrame, billing_lines: DataFrame
) -> DataFrame:
    """Pre-aggregate non-deleted billing per customer and day to limit skew from large customers."""
    invoice_totals = (
        billing_lines.filter(~col("is_deleted"))
        .groupBy("invoice_id", "invoice_date")
        .agg(total("feature_total_price").alias("billed"))
    )
    return (
        invoice_totals.join(invoices.filter(~col("is_deleted")), "invoice_id")
        .groupBy("customer_id", "invoice_date")
        .agg(total("billed").alias("billed"))
    )
