"""Call analytics: answer rates, missed-call callbacks and quality review sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from revmill import vocabulary as words
from revmill.functions import dates
from revmill.functions.text import phone_key
from revmill.functions.values import ColumnLike, safe_divide
from revmill.operators.ordered import running_min, apply_window_scans
from revmill.operators.ranking import top_n_per_key
from revmill.plans.scoring.handling import counter_conditions


def is_call() -> Column:
    """Return whether an interaction is a phone call."""
    return col("interaction") == words.CALL


def is_answered() -> Column:
    """Return whether an interaction was answered."""
    return col("status") == words.ANSWERED


def contact_counters() -> dict[str, Column]:
    """Return the lead scoring counter conditions, with outcomes restricted to phone calls."""
    conditions = counter_conditions()
    for outcome in ("answered_calls", "unanswered_calls"):
        conditions[outcome] &= is_call()
    return conditions


def is_outbound() -> Column:
    """Return whether an interaction is outbound."""
    return col("direction") == words.OUTBOUND


def is_missed() -> Column:
    """Return whether an interaction is inbound and unanswered."""
    return (col("direction") == words.INBOUND) & (col("status") == words.NOT_ANSWERED)


def select_distinct_calls(
    interactions: DataFrame, condition: Column, *columns: ColumnLike
) -> DataFrame:
    """Select the id and ``columns`` of timestamped calls matching ``condition``, deduplicated.

    Records with the same id are exact duplicates, so ``distinct`` on the projection is enough.
    """
    calls = interactions.filter(is_call() & isnotnull("interaction_at") & condition)
    return calls.select("interaction_id", *columns).distinct()


def compute_answer_rates(interactions: DataFrame) -> DataFrame:
    """Compute outbound call count, answer rate and mean talk time by department, weekday and hour."""
    calls = select_distinct_calls(
        interactions,
        is_outbound(),
        "department",
        dates.day_of_week("interaction_at").alias("day_of_week"),
        hour("interaction_at").alias("hour_of_day"),
        is_answered().alias("answered"),
        when(is_answered() & (col("duration") >= 0), col("duration")).alias(
            "talk_seconds"
        ),
    )
    return calls.groupBy("department", "day_of_week", "hour_of_day").agg(
        count("*").alias("calls"),
        count_if("answered").alias("answered_calls"),
        safe_divide(count_if("answered"), count("*")).alias("answer_rate"),
        avg("talk_seconds").alias("mean_talk_seconds"),
    )


def match_callbacks(interactions: DataFrame) -> DataFrame:
    """Match each missed inbound call to the next outbound call to the same number.

    Each number's calls are scanned newest first with a running minimum over outbound calls.
    Missed calls sort first on timestamp ties, so a callback must be strictly later.
    """
    caller = phone_key("phone_number")
    calls = select_distinct_calls(
        interactions,
        (is_missed() | is_outbound()) & caller.isNotNull(),
        "interaction_at",
        caller.alias("caller"),
        is_outbound().alias("outbound"),
    )
    outbound_call = when(col("outbound"), struct("interaction_at", "interaction_id"))
    newest_first = [-dates.epoch_micros("interaction_at"), "outbound", "interaction_id"]
    with_callbacks = apply_window_scans(
        calls, ["caller"], newest_first, callback=running_min(outbound_call)
    )
    wait_micros = dates.elapsed_micros("interaction_at", "callback.interaction_at")
    return with_callbacks.filter("NOT outbound").select(
        "interaction_id",
        col("interaction_at").alias("missed_at"),
        col("callback.interaction_id").alias("callback_id"),
        col("callback.interaction_at").alias("callback_at"),
        dates.micros_to_whole_units(wait_micros, dates.MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )


def sample_calls_for_review(
    interactions: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample answered calls uniformly, stratified by agent and month, and add sample weights.

    The calls with the smallest seeded id hash are selected, so the sample is deterministic
    regardless of row order or task retries.
    """
    stratum_keys = ["admin_user_name", "call_month"]
    calls = select_distinct_calls(
        interactions,
        is_answered() & isnotnull("admin_user_name"),
        "admin_user_name",
        dates.month_start("interaction_at").alias("call_month"),
    )
    hash_order = [xxhash64(lit(seed), "interaction_id"), "interaction_id"]
    sampled = top_n_per_key(
        calls, stratum_keys, hash_order, per_stratum, place="draw_number"
    )
    stratum_sizes = calls.groupBy(*stratum_keys).agg(count("*").alias("stratum_calls"))
    weight = safe_divide("stratum_calls", least("stratum_calls", lit(per_stratum)))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_number",
        "interaction_id",
        "stratum_calls",
        weight.alias("sample_weight"),
    )
