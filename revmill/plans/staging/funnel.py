"""Sales funnel metrics: lead conversion and open opportunity value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    isnotnull,
    lit,
    when,
)

from revmill import vocabulary as words
from revmill.functions.aggregates import total, sum_if_or_zero
from revmill.functions.dates import (
    MICROS_PER_DAY,
    elapsed_time,
    month_start,
    week_start,
)
from revmill.functions.values import TOTAL_TYPE, fill_blank, case_when, safe_divide
from revmill.operators.medians import median_and_totals
from revmill.plans.staging.table import VALUE_COLUMNS, has_customer, has_non_test_status

# Inclusive upper bound in days for each age band; older leads fall into OLDEST_BAND.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"
CONVERSION_HORIZONS = (7, 30, 90)


def entry_month() -> Column:
    """Return the lead's entry month as a grouping column."""
    return month_start("date_entered").alias("entry_month")


def compute_monthly_funnel(leads_with_value: DataFrame) -> DataFrame:
    """Aggregate leads, proposals, sales, median lifetime and open value per product and month."""
    monthly_stats = median_and_totals(
        leads_with_value.withColumn("entry_month", entry_month()),
        ["product", "entry_month"],
        "leadlifetime",
        "median_lifetime",
        leads=count("*"),
        proposals=count(coalesce(*VALUE_COLUMNS)),
        sold_leads=count_if(has_customer()),
        open_value=sum_if_or_zero("open_opportunity"),
    )
    return monthly_stats.select(
        "product",
        "entry_month",
        "leads",
        "proposals",
        "sold_leads",
        safe_divide("sold_leads", "leads").alias("conversion_rate"),
        "median_lifetime",
        col("open_value").cast(TOTAL_TYPE),
    )


def compute_profit_overstatement(leads_with_value: DataFrame) -> DataFrame:
    """Compare the private product's monthly won value with its profit counted once per lead."""
    is_private = col("product") == words.PRIVATE_PRODUCT
    won_leads = leads_with_value.filter(is_private & isnotnull("opportunity_sale"))
    return won_leads.groupBy(entry_month()).agg(
        count("*").alias("leads"),
        count_if(col("opportunities") > 1).alias("inflated_leads"),
        total("opportunity_sale").alias("reported_value"),
        total("estimated_profit").alias("corrected_value"),
        total(col("opportunity_sale") - col("estimated_profit")).alias("overstatement"),
    )


def summarize_open_value_by_age(leads_with_value: DataFrame, as_of: date) -> DataFrame:
    """Sum open value per agent and age band, with each band's share of the agent's total."""
    age_days = datediff(lit(as_of), "date_entered")
    age_band = case_when(
        [(age_days <= max_days, label) for label, max_days in AGE_BANDS.items()],
        OLDEST_BAND,
    )
    band_totals = (
        leads_with_value.filter(isnotnull("open_opportunity"))
        .groupBy("assign_to", age_band.alias("age_band"))
        .agg(
            count("*").alias("leads"),
            total("open_opportunity").alias("open_value"),
            F.min("date_entered").alias("oldest_entered_at"),
        )
    )
    share = safe_divide(
        "open_value", F.sum("open_value").over(Window.partitionBy("assign_to"))
    )
    return band_totals.select(
        "assign_to",
        "age_band",
        "leads",
        "open_value",
        share.alias("agent_share"),
        "oldest_entered_at",
    )


def compute_cohort_conversion(leads: DataFrame) -> DataFrame:
    """Compute conversion counts and time to conversion per product and weekly entry cohort."""
    days_to_convert = elapsed_time("date_entered", "date_converted", MICROS_PER_DAY)
    cohorts = leads.filter(isnotnull("date_entered") & has_non_test_status()).select(
        "product",
        week_start("date_entered").alias("cohort_week"),
        when(
            (col("status") == words.CONVERTED) & (days_to_convert >= 0), days_to_convert
        ).alias("delay"),
    )
    return median_and_totals(
        cohorts,
        ["product", "cohort_week"],
        "delay",
        "median_days",
        leads=count("*"),
        converted=count("delay"),
        **{
            f"within_{limit}": count_if(col("delay") <= limit)
            for limit in CONVERSION_HORIZONS
        },
    )


def roll_up_by_source(staged_leads: DataFrame) -> DataFrame:
    """Roll up lead and buyer counts by product, source and media; depth 0 is the grand total.

    Leads are pre-aggregated per buyer, so the rollup expands groups instead of individual leads.
    """
    dimensions = ["product", "lead_source", "media"]
    counts_by_buyer = (
        staged_leads.withColumn("lead_source", fill_blank("lead_source", words.BLANK))
        .groupBy(*dimensions, when(has_customer(), col("customer_id")).alias("buyer"))
        .agg(count("*").alias("leads"), count_if(has_customer()).alias("sold_leads"))
    )
    # A rollup over empty input returns no grand total, so add a row of zeros.
    zero_row = counts_by_buyer.limit(0).agg(
        count("*").alias("leads"), count("*").alias("sold_leads")
    )
    rollup_input = counts_by_buyer.unionByName(zero_row, allowMissingColumns=True)
    totals = rollup_input.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("leads").alias("leads"),
        F.sum("sold_leads").alias("sold_leads"),
        count_distinct("buyer").alias("buyers"),
    )
    rate = safe_divide("sold_leads", "leads").alias("conversion_rate")
    filtered_totals = totals.filter("leads > 0 OR depth = 0")
    return filtered_totals.select(
        "depth", *dimensions, "leads", "sold_leads", "buyers", rate
    )
