"""Build the lead staging table.

Each child table is aggregated by its join key before the join. This keeps one row per lead and
avoids grouping by the lead's wide text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, nullifzero, when

from revmill import vocabulary as words
from revmill.functions.aggregates import (
    conditional_counts,
    conditional_totals,
    concat_distinct,
)
from revmill.functions.dates import in_period
from revmill.functions.values import (
    AMOUNT_TYPE,
    fill_blank,
    zero_if_null,
    recode,
    yes_no_flag,
)
from revmill.operators.joins import attach_aggregates, attach_monthly_rates, lookup
from revmill.settings import StagingRules
from revmill.sources.scratch import materialize

VALUE_COLUMNS = ("opportunity_sale", "opportunity_failed", "open_opportunity")
SALES_COLUMNS = (
    "has_sale",
    "total_sales",
    "temp_sales",
    "sales_group",
    "group_category",
)
COST_COLUMNS = {"USD": "cost_per_lead_usd", "ILS": "cost_per_lead_ils"}
KEY_COLUMNS = (
    "leadid",
    "product",
    "accountid",
    "customer_id",
    "campaignnum",
    "date_entered",
)
LEADING_COLUMNS = ("product", "activity", "leadid")
TRAILING_COLUMNS = (*COST_COLUMNS.values(), *VALUE_COLUMNS, *SALES_COLUMNS, "country")


def has_non_test_status() -> Column:
    """Return whether a lead's status is non-null and not the test status."""
    return col("status") != words.TEST_STATUS


def has_customer() -> Column:
    """Return whether a lead converted to a sale. The CRM uses customer ID 0 for no customer."""
    return col("customer_id") != 0


def select_staging_leads(leads: DataFrame, rules: StagingRules) -> DataFrame:
    """Select non-test leads entered since ``rules.first_day``, with no upper date bound."""
    recent_leads = leads.filter(
        in_period("date_entered", rules.first_day) & has_non_test_status()
    )
    return recent_leads.withColumn("media", fill_blank("media", words.NO_MEDIA))


def with_campaign_cost(leads: DataFrame, campaign_costs: DataFrame) -> DataFrame:
    """Add the campaign's cost per lead for the month in which each lead was entered."""
    rates = campaign_costs.withColumnRenamed("campaignid", "campaignnum")
    return attach_monthly_rates(
        leads, rates, "campaignnum", "date_entered", "cost_year", "cost_month"
    )


def aggregate_opportunities(opportunities: DataFrame) -> DataFrame:
    """Count opportunities per lead and sum the won, failed and open value of non-deleted ones."""
    status = col("opportunity_mid_status")
    is_eligible = ~col("is_deleted") & (col("product_type_c") == words.VALUED_LINE_TYPE)
    value = when(is_eligible, col("product_amount") * col("product_price"))
    buckets = {
        "won": status.isin(*words.WON_STATES),
        "failed": status == words.FAILED_STATE,
        "open": ~status.isin(*words.WON_STATES, words.FAILED_STATE),
    }
    return opportunities.groupBy("leadid").agg(
        count("*").alias("opportunities"), *conditional_totals(value, buckets)
    )


def with_opportunity_values(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add the ``opportunities`` count and, for business leads, the three value columns."""
    is_business = col("product") != words.PRIVATE_PRODUCT
    buckets = dict(zip(VALUE_COLUMNS, ("won", "failed", "open"), strict=True))
    return (
        leads.join(aggregate_opportunities(opportunities), "leadid", "left")
        .withColumns(
            {name: when(is_business, col(bucket)) for name, bucket in buckets.items()}
        )
        .drop(*buckets.values())
    )


def with_value(
    leads: DataFrame,
    opportunities: DataFrame,
    customers: DataFrame,
    rules: StagingRules,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add won, failed and open value. Private leads use estimated account profit as won value."""
    is_private = col("product") == words.PRIVATE_PRODUCT
    profits = customers.select("accountid", "estimated_profit")
    joined = with_opportunity_values(
        lookup(leads, profits, "accountid", probe=probe), opportunities
    )
    multiplier = (
        lit(1) if rules.count_profit_once else coalesce("opportunities", lit(1))
    )
    won_value = when(is_private, col("estimated_profit") * multiplier).otherwise(
        col("opportunity_sale")
    )
    return joined.withColumn("opportunity_sale", won_value.cast(AMOUNT_TYPE))


def with_sales(
    leads: DataFrame,
    customers: DataFrame,
    sales_ledger: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's sales groups and sales count, using the source for the lead's product.

    Accounts and both ledgers are unioned and aggregated together, replacing three joins with one.
    """
    is_cloud = (col("ledger") == words.CLOUD_LEDGER) & (col("saley_n") == "Yes")
    is_sim = col("ledger") == words.SIM_LEDGER
    sales_records = customers.filter(has_customer()).unionByName(
        sales_ledger.filter(is_cloud | is_sim), allowMissingColumns=True
    )
    count_conditions = {
        "accounts": isnotnull("accountid"),
        "lasting_accounts": col("is_temporary") == 0,
        "temporary_accounts": col("is_temporary") == 1,
        "cloud_sales": is_cloud,
        "sim_sales": is_sim,
    }
    joined = attach_aggregates(
        leads,
        sales_records,
        "customer_id",
        *conditional_counts(count_conditions),
        coalesce(
            concat_distinct(when(is_cloud, col("sales_group"))),
            concat_distinct("account_group"),
        ).alias("sales_group"),
        concat_distinct("groupcategory").alias("group_category"),
        probe=probe,
    )
    sales_by_product = {
        words.PRIVATE_PRODUCT: when(col("accounts") > 0, col("lasting_accounts")),
        words.CLOUD_PRODUCT: zero_if_null("cloud_sales"),
        words.SIM_PRODUCT: nullifzero("sim_sales"),
    }
    total_sales = when(~has_customer(), 0).otherwise(
        recode("product", sales_by_product, 1)
    )
    sales_columns = {
        "has_sale": yes_no_flag(has_customer(), "Yes", "No"),
        "total_sales": total_sales,
        "temp_sales": zero_if_null("temporary_accounts"),
    }
    return joined.withColumns(sales_columns).drop(*count_conditions)


def stage_leads(
    leads: DataFrame,
    opportunities: DataFrame,
    customers: DataFrame,
    campaign_costs: DataFrame,
    sales_ledger: DataFrame,
    rules: StagingRules,
) -> DataFrame:
    """Enrich recent leads with campaign cost, value and sales, keeping all source columns.

    The lookups run on the key columns only, materialized once. The wide lead rows are joined last.
    """
    recent_leads = select_staging_leads(leads, rules)
    keys = materialize(recent_leads.select(*KEY_COLUMNS), "lead-keys")
    lead_sales = with_sales(
        with_campaign_cost(keys, campaign_costs), customers, sales_ledger, keys
    )
    metrics = with_value(lead_sales, opportunities, customers, rules, keys).select(
        "leadid", *COST_COLUMNS.values(), *VALUE_COLUMNS, *SALES_COLUMNS
    )
    enriched = recent_leads.join(metrics, "leadid", "left")
    detail_columns = [
        name for name in leads.columns if name not in LEADING_COLUMNS + TRAILING_COLUMNS
    ]
    return enriched.select(*LEADING_COLUMNS, *detail_columns, *TRAILING_COLUMNS)
