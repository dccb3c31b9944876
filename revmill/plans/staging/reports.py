"""Entry points for the lead staging table, the sales funnel and campaign results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from revmill.plans.staging import campaigns, funnel, table
from revmill.settings import StagingRules
from revmill.sources.lake import read_table, read_tables
from revmill.sources.tables import warehouse_table

STAGING_SOURCES = (
    "leads",
    "opportunities",
    "customers",
    "campaign_costs",
    "sales_ledger",
)


def lead_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = StagingRules(),
) -> DataFrame:
    """Rebuild the table ``lead_staging``: recent leads with campaign cost, value and sales."""
    staged_leads = table.stage_leads(
        *read_tables(spark, source, *STAGING_SOURCES), rules
    )
    return warehouse_table(spark, target, "lead_staging").replace(staged_leads).read()


def opportunity_buckets(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Return the won, lost and open opportunity value of each staged lead."""
    return _load_leads_with_value(spark, source, rules).select(
        "leadid", *table.VALUE_COLUMNS
    )


def product_sales(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Return each staged lead's sales counts and groups from the source for its product."""
    leads, customers, ledger = read_tables(
        spark, source, "leads", "customers", "sales_ledger"
    )
    leads_with_sales = table.with_sales(
        table.select_staging_leads(leads, rules), customers, ledger
    )
    return leads_with_sales.select("leadid", *table.SALES_COLUMNS)


def conversion_funnel(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Aggregate leads, proposals, sales, median lifetime and open value per product and month."""
    return funnel.compute_monthly_funnel(_load_leads_with_value(spark, source, rules))


def won_value_inflation(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Compute the won value overstated by counting an account's profit once per opportunity."""
    uncorrected_rules = replace(rules, count_profit_once=False)
    return funnel.compute_profit_overstatement(
        _load_leads_with_value(spark, source, uncorrected_rules)
    )


def open_value_aging(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Return open opportunity value by sales agent and lead age band."""
    leads, opportunities = read_tables(spark, source, "leads", "opportunities")
    leads_with_value = table.with_opportunity_values(
        table.select_staging_leads(leads, rules), opportunities
    )
    return funnel.summarize_open_value_by_age(leads_with_value, rules.as_of)


def lead_cohort_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute time to conversion per product and weekly cohort over the full lead history."""
    return funnel.compute_cohort_conversion(read_table(spark, source, "leads"))


def lead_source_rollup(
    spark: SparkSession, source: str, rules: StagingRules = StagingRules()
) -> DataFrame:
    """Return drill-down totals of leads and buyers by product, source and media."""
    return funnel.roll_up_by_source(
        table.select_staging_leads(read_table(spark, source, "leads"), rules)
    )


def campaign_roi(
    spark: SparkSession,
    source: str,
    currency: str = "ILS",
    rules: StagingRules = StagingRules(),
) -> DataFrame:
    """Compute cost, won value and ROI per campaign and month."""
    costs = read_table(spark, source, "campaign_costs")
    leads_with_cost = table.with_campaign_cost(
        _load_leads_with_value(spark, source, rules), costs
    )
    return campaigns.compute_roi(leads_with_cost, currency)


def top_campaigns_per_month(
    spark: SparkSession,
    source: str,
    count: int = 5,
    rules: StagingRules = StagingRules(),
) -> DataFrame:
    """Return each month's top ``count`` campaigns by won value."""
    return campaigns.get_top_campaigns(
        _load_leads_with_value(spark, source, rules), count
    )


def campaign_payback(
    spark: SparkSession, source: str, currency: str = "ILS"
) -> DataFrame:
    """Compare each campaign's cost with the revenue billed to the customers it acquired."""
    tables = read_tables(
        spark, source, "leads", "campaign_costs", "invoices", "billing_lines"
    )
    return campaigns.payback(*tables, currency)


def _load_leads_with_value(
    spark: SparkSession, source: str, rules: StagingRules
) -> DataFrame:
    leads, *related_tables = read_tables(
        spark, source, "leads", "opportunities", "customers"
    )
    return table.with_value(
        table.select_staging_leads(leads, rules), *related_tables, rules
    )
