"""Sessionization of each customer's interactions.

Spark's ``session_window`` needs a watermark to emit results, and sorts all of a customer's rows
in one task. Instead, each batch is pre-aggregated into time slots as long as the session gap, so
rows in the same slot belong to the same session. Even a hot key, such as a switchboard, is reduced
to one row per slot. The slots are then merged with the stored sessions as overlapping intervals.

Stored sessions are split at month boundaries, so a batch rewrites only the monthly partitions it
has rows for. The few sessions that span a boundary are merged on read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from revmill.functions.dates import epoch_micros, month_start
from revmill.plans.contact.calls import is_call
from revmill.sources.tables import warehouse_table
from revmill.streaming.runtime import Feed, LiveTable, deduplicate_interactions


def track_sessions(
    spark: SparkSession, feed: Feed, target: str, gap: timedelta = timedelta(minutes=30)
) -> LiveTable:
    """Maintain the ``contact_sessions`` table.

    Inactivity of ``gap`` or longer ends a session. A late-arriving row can merge two sessions.
    """
    interactions = (
        feed.read(spark, "interactions")
        .filter("interaction_at IS NOT NULL AND customer_ids <> ''")
        .select("interaction_id", "customer_ids", "interaction", "interaction_at")
    )
    table = warehouse_table(spark, target, "contact_sessions", partition_by="month")

    def merge_sessions(existing: DataFrame, slots: DataFrame) -> DataFrame:
        return _merge_intervals(
            existing.unionByName(slots), ["customer_ids", "month"], gap
        )

    def process_batch(batch: DataFrame, **metadata: int) -> None:
        table.merge(_aggregate_time_slots(batch, gap), merge_sessions, **metadata)

    query = feed.apply_to(table, deduplicate_interactions(interactions), process_batch)
    return LiveTable(
        [query], lambda: _merge_sessions_across_months(table.read().drop("month"), gap)
    )


def _aggregate_time_slots(interactions: DataFrame, gap: timedelta) -> DataFrame:
    event_micros = epoch_micros("interaction_at")
    slot_start = event_micros - pmod(
        event_micros, lit(gap // timedelta(microseconds=1))
    )
    return (
        interactions.withColumns(
            {"month": month_start("interaction_at"), "slot": slot_start}
        )
        .groupBy("customer_ids", "month", "slot")
        .agg(
            F.min("interaction_at").alias("session_start"),
            F.max("interaction_at").alias("session_end"),
            count("*").alias("total_interactions"),
            count_if(is_call()).alias("calls"),
        )
        .drop("slot")
    )


def _merge_intervals(
    intervals: DataFrame, keys: list[str], gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("session_start") >= max_previous_end + gap
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("total_interactions").alias("total_interactions"),
            F.sum("calls").alias("calls"),
        )
        .drop("session")
    )


def _merge_sessions_across_months(sessions: DataFrame, gap: timedelta) -> DataFrame:
    is_within_month = month_start(col("session_start") - gap) == month_start(
        col("session_end") + gap
    )
    boundary_sessions = _merge_intervals(
        sessions.filter(~is_within_month), ["customer_ids"], gap
    )
    return sessions.filter(is_within_month).unionByName(boundary_sessions)
