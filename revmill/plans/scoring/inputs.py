"""Filter and normalise the leads and interactions used for monthly scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from revmill import vocabulary as words
from revmill.functions.dates import in_period
from revmill.functions.text import contains_ignoring_case, full_name
from revmill.functions.values import recode, replace_placeholders, yes_no_flag
from revmill.operators.id_matching import id_list_semi_join
from revmill.operators.joins import flag_matches
from revmill.settings import ScoringRules


def channel() -> Column:
    """Map the interaction type to the channel name used in reports."""
    return recode("interaction", words.CHANNELS, words.UNKNOWN_CHANNEL)


def normalize_interactions(interactions: DataFrame) -> DataFrame:
    """Fill null directions and set email status to "Sent" so emails are not counted as calls."""
    is_email = col("interaction") == words.EMAIL
    return interactions.withColumns(
        {
            "direction": coalesce("direction", lit("NONE")),
            "status": when(is_email, "Sent").otherwise(col("status")),
        }
    )


def filter_product_interactions(interactions: DataFrame, product: str) -> DataFrame:
    """Return the interactions tagged as lead traffic for ``product``."""
    return interactions.filter(col("products") == words.LEAD_TAG_PREFIX + product)


def filter_recent_leads(leads: DataFrame, rules: ScoringRules) -> DataFrame:
    """Return the product's leads from the as-of month onwards, including future-dated ones."""
    is_recent = in_period("date_entered", rules.month_start)
    return leads.filter((col("product") == rules.product) & is_recent)


def filter_current_month_leads(leads: DataFrame, rules: ScoringRules) -> DataFrame:
    """Return the product's leads entered in the as-of month, including test records."""
    entered_in_month = in_period(
        "date_entered", rules.month_start, rules.next_month_start
    )
    return leads.filter((col("product") == rules.product) & entered_in_month)


def match_interactions(
    interactions: DataFrame, leads: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return the product's normalised interactions that reference any of the month's leads."""
    product_interactions = normalize_interactions(
        filter_product_interactions(interactions, rules.product)
    )
    current_leads = filter_current_month_leads(leads, rules)
    return id_list_semi_join(
        product_interactions, current_leads, "customer_ids", "leadid", rules.id_match
    )


def is_real_lead() -> Column:
    """Return a filter excluding the internal test lead, incomplete names and names with "test"."""
    is_test_name = contains_ignoring_case(full_name(), words.TEST_WORD)
    return (col("leadid") != words.TEST_LEAD_ID) & ~is_test_name


def select_active_leads(leads: DataFrame, rules: ScoringRules) -> DataFrame:
    """Select recent non-test leads with the columns needed for the score report."""
    valid_leads = filter_recent_leads(leads, rules).filter(is_real_lead())
    return valid_leads.select(
        "leadid",
        full_name().alias("full_name"),
        "date_entered",
        "lead_source",
        replace_placeholders("country", words.UNKNOWN_COUNTRIES, words.NONE).alias(
            "country"
        ),
        "assign_to",
        "status",
        col("leadlifetime").alias("lifetime_days"),
        "accountid",
    )


def with_sold_flag(active_leads: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace ``accountid`` with a ``sold`` flag, set if the account exists in ``customers``."""
    flagged_leads = flag_matches(active_leads, customers, "accountid", "sold")
    return flagged_leads.withColumn("sold", yes_no_flag(col("sold"))).drop("accountid")
