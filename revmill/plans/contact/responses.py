"""Lead response times and conversion attribution by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from revmill import vocabulary as words
from revmill.functions.dates import MICROS_PER_MINUTE, elapsed_time, month_start
from revmill.functions.values import fill_blank, case_when, safe_divide
from revmill.functions.working_time import working_hours
from revmill.operators.id_matching import explode_mentions
from revmill.operators.joins import lookup
from revmill.operators.medians import median_and_totals
from revmill.operators.temporal import join_first_event_after
from revmill.plans.scoring.inputs import channel
from revmill.plans.staging.table import has_non_test_status
from revmill.settings import ScoringRules, WorkCalendar

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def with_response_hours(
    leads: DataFrame, interactions: DataFrame, calendar: WorkCalendar
) -> DataFrame:
    """Add the working ``hours`` to first contact, dropping leads without a product or entry time.

    Only interactions tagged with the lead's product count; ``hours`` is null if there are none.
    """
    valid_leads = leads.filter("product IS NOT NULL AND date_entered IS NOT NULL")
    tagged = valid_leads.withColumn(
        "products", concat(lit(words.LEAD_TAG_PREFIX), "product")
    )
    with_contact = _with_first_contact(tagged, interactions, ["leadid", "products"])
    hours = working_hours("date_entered", "interaction_at", calendar, clamp=True)
    return with_contact.withColumn("hours", when(isnotnull("interaction_at"), hours))


def summarize_monthly_responses(
    leads: DataFrame, interactions: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Aggregate leads, responses, SLA breaches and median response time per product and month."""
    response_times = with_response_hours(leads, interactions, rules.calendar)
    with_month = response_times.withColumn("entry_month", month_start("date_entered"))
    return median_and_totals(
        with_month,
        ["product", "entry_month"],
        "hours",
        "median_hours",
        leads=count("*"),
        responded=count("hours"),
        breaches=count_if(col("hours") > rules.sla_hours),
    )


def compute_conversion_by_response_time(
    leads: DataFrame, interactions: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Compute conversion rate and lift over the product mean per product and response time bucket."""
    hours = col("hours")
    response_bucket = case_when(
        [
            (hours.isNull(), "never"),
            (hours <= rules.excellent_hours, "prompt"),
            (hours <= rules.sla_hours, "in_time"),
        ],
        "late",
    )
    bucket_counts = (
        with_response_hours(
            leads.filter(has_non_test_status()), interactions, rules.calendar
        )
        .groupBy("product", response_bucket.alias("response"))
        .agg(
            count("*").alias("leads"),
            count_if(col("status") == words.CONVERTED).alias("converted"),
        )
    )
    window = Window.partitionBy("product")
    rate = safe_divide("converted", "leads")
    mean_rate = safe_divide(
        F.sum("converted").over(window), F.sum("leads").over(window)
    )
    return bucket_counts.withColumns(
        {"conversion_rate": rate, "lift": safe_divide(rate, mean_rate)}
    )


def estimate_wait_percentiles(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Estimate percentiles of the minutes to first contact per lead source."""
    lead_sources = leads.select(
        "leadid",
        "date_entered",
        fill_blank("lead_source", words.BLANK).alias("lead_source"),
    )
    contacted_leads = _with_first_contact(
        lead_sources, interactions, ["leadid"]
    ).filter(isnotnull("interaction_at"))
    wait_minutes = elapsed_time("date_entered", "interaction_at", MICROS_PER_MINUTE)
    estimates = percentile_approx(
        wait_minutes, [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return contacted_leads.groupBy("lead_source").agg(
        count("*").alias("responded"),
        *[
            estimates[index].alias(f"p{p}_minutes")
            for index, p in enumerate(PERCENTILES)
        ],
    )


def attribute_conversions(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear conversion attribution per product and channel.

    Touches are pre-aggregated to one row per lead and channel before windowing over each lead.
    """
    converted = leads.filter(col("status") == words.CONVERTED).select(
        "leadid", "product", "date_entered", "date_converted"
    )
    mentions = explode_mentions(interactions, "customer_ids", "leadid")
    touches = (
        lookup(mentions, converted, "leadid", "inner", spread_by=["interaction_id"])
        .filter("interaction_at BETWEEN date_entered AND date_converted")
        .select(
            "leadid",
            "product",
            channel().alias("channel"),
            "interaction_at",
            "interaction_id",
        )
        .distinct()
    )
    sort_key = struct("interaction_at", "interaction_id")
    per_channel = touches.groupBy("leadid", "product", "channel").agg(
        count("*").alias("touches"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    lead_window = Window.partitionBy("leadid")
    attributed = per_channel.withColumns(
        {
            "opens": col("first") == F.min("first").over(lead_window),
            "closes": col("last") == F.max("last").over(lead_window),
            "share": col("touches") / F.sum("touches").over(lead_window),
        }
    )
    return attributed.groupBy("product", "channel").agg(
        F.sum("touches").alias("touches"),
        count_if("opens").alias("first_touch_leads"),
        count_if("closes").alias("last_touch_leads"),
        F.sum("share").alias("equal_credit"),
    )


def _with_first_contact(
    leads: DataFrame, interactions: DataFrame, keys: list[str]
) -> DataFrame:
    mentions = explode_mentions(interactions, "customer_ids", "leadid")
    return join_first_event_after(
        leads, mentions, keys, "date_entered", "interaction_at"
    )
