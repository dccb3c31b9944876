"""Recipes for filtering rows, selecting columns and filling missing values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from revmill import vocabulary as words
from revmill.functions.dates import in_period
from revmill.functions.values import fill_blank, floor_at_zero, replace_placeholders
from revmill.plans.billing.monthly import exclude_deleted
from revmill.plans.scoring.inputs import channel, is_real_lead, normalize_interactions
from revmill.plans.staging.table import has_non_test_status
from revmill.settings import DEFAULT_AS_OF, shift_months
from revmill.sources.lake import read_table


def lead_contact_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Select each lead's contact columns and rename them to match a dialler's import schema."""
    column_mapping = {
        "leadid": "lead_id",
        "phone_mobile": "phone",
        "emails": "email",
        "assign_to": "agent",
    }
    return (
        read_table(spark, source, "leads")
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def open_opportunity_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return open opportunity lines that are recurring or have a quantity greater than one."""
    is_closed = col("opportunity_mid_status").isin(
        *words.WON_STATES, words.FAILED_STATE
    )
    is_recurring_or_multi_unit = (col("product_type_c") == words.VALUED_LINE_TYPE) | (
        col("product_amount") > 1
    )
    return read_table(spark, source, "opportunities").filter(
        ~is_closed & is_recurring_or_multi_unit
    )


def live_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices explicitly marked as not deleted, flagging which keys are populated."""
    return exclude_deleted(read_table(spark, source, "invoices")).select(
        "invoice_id",
        isnotnull("customer_id").alias("has_customer"),
        isnull("invoice_num").alias("is_unnumbered"),
    )


def real_leads(spark: SparkSession, source: str) -> DataFrame:
    """Filter out test leads by id, name or status, across all products and dates.

    Leads missing a full name or a status are also excluded.
    """
    non_test_leads = read_table(spark, source, "leads").filter(
        is_real_lead() & has_non_test_status()
    )
    return non_test_leads.select("leadid", "first_name", "last_name", "status")


def past_year_leads(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return leads entered since a year before ``as_of``, flagging its month and the prior six."""
    current_month = as_of.replace(day=1)
    period_flags = {
        "in_this_month": in_period(
            "date_entered", current_month, shift_months(current_month, 1)
        ),
        "in_recent_months": in_period("date_entered", shift_months(current_month, -6)),
    }
    leads = read_table(spark, source, "leads").select("leadid", "date_entered")
    return leads.filter(
        in_period("date_entered", shift_months(as_of, -12))
    ).withColumns(period_flags)


def interaction_channels(spark: SparkSession, source: str) -> DataFrame:
    """Return each interaction's channel, direction and status, normalized for reporting."""
    interactions = normalize_interactions(read_table(spark, source, "interactions"))
    return interactions.select(
        "interaction_id", channel().alias("channel"), "direction", "status"
    )


def lead_origins(spark: SparkSession, source: str) -> DataFrame:
    """Return each lead's source, media and country, with defaults for blanks and placeholders."""
    return read_table(spark, source, "leads").select(
        "leadid",
        fill_blank("lead_source", words.BLANK).alias("lead_source"),
        fill_blank("media", words.NO_MEDIA).alias("media"),
        replace_placeholders("country", words.UNKNOWN_COUNTRIES, words.NONE).alias(
            "country"
        ),
    )


def account_gains(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's estimated profit floored at 0, preserving nulls."""
    gain = floor_at_zero("estimated_profit").alias("gain")
    return read_table(spark, source, "customers").select(
        "accountid", "estimated_profit", gain
    )
