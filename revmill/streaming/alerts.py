"""First-response SLA alerts, from lead and interaction streams that can arrive in any order.

A stream-stream join would keep all interactions for a hot key in one state partition. Instead,
each monitored lead stores only its earliest contact, and only unmatched contacts are buffered
until their lead arrives. Both tables are partitioned by day, and a batch rewrites only the
partitions it changes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    when,
)

from revmill.functions.dates import in_period, month_start, timestamp_ntz_literal
from revmill.functions.values import yes_no_flag
from revmill.functions.working_time import working_hours
from revmill.operators.id_matching import explode_mentions
from revmill.operators.joins import lookup, filter_by_batch_keys
from revmill.operators.temporal import join_first_event_after
from revmill.settings import ScoringRules
from revmill.sources.scratch import staged
from revmill.sources.tables import StoredTable, warehouse_table
from revmill.streaming.runtime import LAST_BATCH, Feed, LiveTable, should_apply_batch

# Columns compared to detect changes to a lead. The alert type can be derived from them.
STATE_COLUMN_TYPES = {
    "date_entered": "timestamp_ntz",
    "earliest_contact_at": "timestamp_ntz",
    "entry_period": "date",
    "first_interaction_at": "timestamp_ntz",
    "waited_hours": "bigint",
    "alert": "boolean",
}
CLOSING_TIME_KEY = "closing"
DEFAULT_PARTITION_DATE = date(1970, 1, 1)


def monitor_lead_responses(
    spark: SparkSession,
    feed: Feed,
    target: str,
    rules: ScoringRules = ScoringRules(),
    today: Callable[[], date] | None = None,
) -> LiveTable:
    """Maintain ``response_watch``: SLA alerts for leads of any product from the as-of month on.

    Wait time is measured up to closing time on the as-of date or, if given, the date that ``today``
    returns for each batch. Reading the result returns only leads with an alert. A late-arriving
    earlier contact corrects or clears the alert, and rows after closing time count once the cutoff
    advances past them. Older leads are also stored, so their contacts do not stay pending.
    """
    start_date = rules.month_start
    leads = feed.read(spark, "leads").select("leadid", "date_entered")
    interactions = feed.read(spark, "interactions").filter(
        in_period("interaction_at", start_date)
    )
    events = leads.unionByName(
        explode_mentions(interactions, "customer_ids", "leadid").select(
            "leadid", "interaction_at"
        ),
        allowMissingColumns=True,
    )
    state_table = warehouse_table(
        spark, target, "response_watch", partition_by="entry_period"
    )
    pending_table = warehouse_table(
        spark, target, "response_watch_parked", partition_by="contact_day"
    )

    def process_batch(batch: DataFrame, **metadata: int) -> None:
        closing_time = datetime.combine(
            today() if today else rules.as_of, rules.calendar.closes
        )
        with staged(
            spark, _get_affected_leads(state_table, batch, closing_time, rules)
        ) as leads:
            new_contacts = _extract_contacts(batch)
            pending_contacts = (
                pending_table.read()
                if pending_table.exists()
                else new_contacts.limit(0)
            )
            if should_apply_batch(state_table, metadata[LAST_BATCH]):
                changed_leads = _get_changed_leads(
                    leads,
                    new_contacts.unionByName(pending_contacts),
                    closing_time,
                    rules,
                )
                with staged(spark, changed_leads) as changes:
                    state_table.upsert(
                        changes,
                        ["leadid"],
                        **metadata,
                        **{CLOSING_TIME_KEY: closing_time.isoformat()},
                    )
            _update_pending_contacts(
                pending_table, leads, new_contacts, pending_contacts, metadata
            )

    def read() -> DataFrame:
        alerts = state_table.read().filter(
            isnotnull("alert") & in_period("date_entered", start_date)
        )
        return alerts.drop("earliest_contact_at", "entry_period")

    return LiveTable([feed.apply_to(pending_table, events, process_batch)], read)


def _extract_leads(batch: DataFrame) -> DataFrame:
    return batch.filter(isnull("interaction_at")).drop("interaction_at")


def _extract_contacts(batch: DataFrame) -> DataFrame:
    contacts = batch.filter(isnotnull("interaction_at")).drop("date_entered")
    return contacts.withColumn("contact_day", to_date("interaction_at"))


def _state_column(name: str) -> Column:
    """Return a ``STATE_COLUMN_TYPES`` column. All are fixed-width to avoid a sort aggregate."""
    return isnotnull(name) if name == "alert" else col(name)


def _get_affected_leads(
    state_table: StoredTable,
    batch: DataFrame,
    closing_time: datetime,
    rules: ScoringRules,
) -> DataFrame:
    """Return one row per lead that the batch or a new closing time may affect.

    The ``stored_`` columns hold the previous state, and ``arrived`` flags leads in this batch.
    """
    null_state = {
        f"stored_{name}": lit(None).cast(data_type)
        for name, data_type in STATE_COLUMN_TYPES.items()
    }
    leads = _extract_leads(batch).withColumns({"arrived": lit(True), **null_state})
    if state_table.exists():
        existing_leads = filter_by_batch_keys(state_table.read(), batch, "leadid")
        if state_table.note(CLOSING_TIME_KEY) != closing_time.isoformat():
            responded_at = col("first_interaction_at")
            is_waiting = responded_at.isNull() | (
                responded_at > timestamp_ntz_literal(closing_time)
            )
            monitored_leads = state_table.read().filter(
                col("entry_period") >= rules.month_start
            )
            existing_leads = existing_leads.union(monitored_leads.filter(is_waiting))
        state_columns = [
            _state_column(name).alias(f"stored_{name}") for name in STATE_COLUMN_TYPES
        ]
        stored_state = existing_leads.select("leadid", "date_entered", *state_columns)
        leads = leads.unionByName(stored_state, allowMissingColumns=True)
    aggregations = [
        F.min(name).alias(name) for name in ("date_entered", "arrived", *null_state)
    ]
    return leads.groupBy("leadid").agg(*aggregations)


def _get_changed_leads(
    leads: DataFrame, contacts: DataFrame, closing_time: datetime, rules: ScoringRules
) -> DataFrame:
    """Recompute the affected leads and return those that differ from their stored state."""
    new_state = struct(
        *[_state_column(name).alias(name) for name in STATE_COLUMN_TYPES]
    )
    stored_state = struct(
        *[col(f"stored_{name}").alias(name) for name in STATE_COLUMN_TYPES]
    )
    evaluated_leads = _with_alerts(leads, contacts, closing_time, rules)
    return evaluated_leads.filter(~new_state.eqNullSafe(stored_state)).select(
        "leadid", *STATE_COLUMN_TYPES
    )


def _with_alerts(
    leads: DataFrame, contacts: DataFrame, closing_time: datetime, rules: ScoringRules
) -> DataFrame:
    """Add the partition, response time and alert columns to each lead.

    A lead stays in its original partition: its entry day if monitored, otherwise its entry month.
    """
    monitored_from = when(
        in_period("date_entered", rules.month_start), col("date_entered")
    )
    entry_period = coalesce(
        "stored_entry_period",
        to_date(monitored_from),
        month_start("date_entered"),
        lit(DEFAULT_PARTITION_DATE),
    )
    leads_with_period = leads.withColumns(
        {"entry_period": entry_period, "watched_from": monitored_from}
    )
    earliest_contact = least("stored_earliest_contact_at", "interaction_at")
    timestamp_columns = {
        "earliest_contact_at": earliest_contact,
        "first_interaction_at": when(
            earliest_contact <= timestamp_ntz_literal(closing_time), earliest_contact
        ),
        "waited_until": least(earliest_contact, timestamp_ntz_literal(closing_time)),
    }
    waited_hours = working_hours(
        "watched_from", "waited_until", rules.calendar, clamp=True
    )
    alert_type = yes_no_flag(
        isnotnull("first_interaction_at"), "late_response", "no_response"
    )
    return (
        join_first_event_after(
            leads_with_period, contacts, ["leadid"], "watched_from", "interaction_at"
        )
        .withColumns(timestamp_columns)
        .withColumn("waited_hours", waited_hours)
        .withColumn("alert", when(col("waited_hours") > rules.sla_hours, alert_type))
    )


def _update_pending_contacts(
    pending_table: StoredTable,
    leads: DataFrame,
    new_contacts: DataFrame,
    pending_contacts: DataFrame,
    metadata: dict[str, int],
) -> None:
    """Buffer unmatched contacts and remove those whose lead has arrived.

    This runs after the state table's commit, so a failure between the two loses no contacts.
    """
    arrived_lead_ids = leads.filter("arrived").select("leadid")
    unmatched_contacts = lookup(
        new_contacts, leads.select("leadid"), "leadid", "left_anti"
    )
    # Placeholder rows with no contact force their day's partition to be rewritten.
    days_to_rewrite = (
        lookup(pending_contacts, arrived_lead_ids, "leadid", "left_semi")
        .select("contact_day")
        .distinct()
    )

    def merge_pending(existing: DataFrame, changes: DataFrame) -> DataFrame:
        still_pending = lookup(existing, arrived_lead_ids, "leadid", "left_anti")
        return still_pending.unionByName(
            changes.filter(isnotnull("interaction_at"))
        ).distinct()

    with staged(
        pending_table.spark,
        unmatched_contacts.unionByName(days_to_rewrite, allowMissingColumns=True),
    ) as changes:
        pending_table.merge(changes, merge_pending, **metadata)
