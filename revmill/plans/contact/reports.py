"""Entry points for contact analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmill.plans.contact import calls, reach, responses
from revmill.settings import ScoringRules
from revmill.sources.lake import read_table, read_tables


def call_answer_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Report outbound call answer rates by department, weekday and hour."""
    return calls.compute_answer_rates(read_table(spark, source, "interactions"))


def missed_call_callbacks(spark: SparkSession, source: str) -> DataFrame:
    """Report the first callback after each missed inbound call."""
    return calls.match_callbacks(read_table(spark, source, "interactions"))


def call_review_sample(
    spark: SparkSession, source: str, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of answered calls per agent and month for quality review."""
    return calls.sample_calls_for_review(
        read_table(spark, source, "interactions"), per_stratum, seed
    )


def response_history_backfill(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Backfill response times and SLA breaches for every product and month."""
    return responses.summarize_monthly_responses(
        *read_tables(spark, source, "leads", "interactions"), rules
    )


def response_speed_conversion(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Report lead conversion rates by product and first response time."""
    tables = read_tables(spark, source, "leads", "interactions")
    return responses.compute_conversion_by_response_time(*tables, rules)


def approx_response_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the time to first contact per lead source."""
    return responses.estimate_wait_percentiles(
        *read_tables(spark, source, "leads", "interactions")
    )


def channel_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Report first-touch, last-touch and linear attribution of conversions to contact channels."""
    return responses.attribute_conversions(
        *read_tables(spark, source, "leads", "interactions")
    )


def approx_rolling_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct leads contacted per department over rolling 1, 7 and 30-day windows."""
    return reach.estimate_rolling_reach(read_table(spark, source, "interactions"))


def approx_heavy_leads(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Report lead ids that appear in at least ``share`` of interactions, such as switchboards."""
    return reach.find_heavy_hitter_leads(
        read_table(spark, source, "interactions"), share
    )
