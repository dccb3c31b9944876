"""Upsert successive task versions and derive stage history from them."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
)

from revmill.functions.dates import MICROS_PER_HOUR, elapsed_time, timestamp_ntz_literal
from revmill.functions.json_values import json_text
from revmill.operators.joins import lookup
from revmill.operators.medians import median_and_totals
from revmill.operators.ordered import (
    next_value,
    position,
    previous_value,
    apply_window_scans,
)
from revmill.operators.ranking import latest_per_key
from revmill.plans.work.flatten import TASK_VERSION_COLUMNS
from revmill.sources.scratch import staged
from revmill.sources.tables import StoredTable

MERGED_BATCHES_KEY = "merged_batches"
CHANGED_RANGES_KEY = "changed_ranges"

ID_RANGE_COLUMN = "id_range"
RANGE_WIDTH_KEY = "ids_per_range"
DEFAULT_IDS_PER_RANGE = 4096
MAX_ID_RANGES = 1024


def id_range(table: StoredTable, ids_per_range: int) -> Column:
    """Return a task's ID range partition. The width must match an existing table's metadata.

    IDs are sequential and old tasks rarely change, so a batch touches few partitions. The modulo
    caps the number of partitions regardless of the ID values.
    """
    if (
        table.exists()
        and (stored_width := table.note(RANGE_WIDTH_KEY)) != ids_per_range
    ):
        raise ValueError(
            f"{table.location} has {stored_width} ids per range, not {ids_per_range}"
        )
    return pmod(expr(f"id DIV {ids_per_range:d}"), lit(MAX_ID_RANGES)).cast("int")


def build_stage_periods(tasks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each task's stage. The current period is open-ended."""
    versions = latest_per_key(tasks, ["id", "updated_at"], ["loaded_at"]).select(
        col("id").alias("task_id"),
        json_text("stage", "name").alias("stage_name"),
        col("updated_at").alias("valid_from"),
    )
    # Wrap the stage in a struct to distinguish a null stage from having no previous version.
    stage = struct("stage_name")
    with_previous = apply_window_scans(
        versions, ["task_id"], ["valid_from"], before=previous_value(stage)
    )
    periods = apply_window_scans(
        with_previous.filter(~col("before").eqNullSafe(stage)).drop("before"),
        ["task_id"],
        ["valid_from"],
        period_number=position(),
        valid_to=next_value("valid_from"),
        next_stage=next_value("stage_name"),
    )
    return periods.select(
        "task_id",
        col("period_number").cast("int"),
        "stage_name",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "next_stage",
    )


def summarize_stage_transitions(periods: DataFrame) -> DataFrame:
    """Compute the transition count and median hours in stage for each (stage, next stage) pair."""
    return median_and_totals(
        periods.filter("NOT is_current"),
        ["stage_name", "next_stage"],
        elapsed_time("valid_from", "valid_to", MICROS_PER_HOUR),
        "median_hours",
        moves=count("*"),
    )


def iter_arrival_batches(boundaries: list[date]) -> Iterator[tuple[str, Column]]:
    """Yield a name and ``loaded_at`` filter for each batch before, between and after the dates."""
    loaded_at = col("loaded_at")
    for start, end in zip([None, *boundaries], [*boundaries, None], strict=True):
        from_start = loaded_at >= timestamp_ntz_literal(start) if start else lit(True)
        before_end = loaded_at < timestamp_ntz_literal(end) if end else lit(True)
        yield f"{start or ''}..{end or ''}", from_start & before_end


def merge_batch(
    table: StoredTable, batch: DataFrame, ids_per_range: int, **metadata: Any
) -> None:
    """Atomically upsert a batch of task versions into the current tasks table.

    Only partitions with changed tasks are rewritten. They are recorded in the table metadata
    under ``CHANGED_RANGES_KEY``.
    """
    incoming = batch.withColumns(
        {
            "first_loaded_at": col("loaded_at"),
            ID_RANGE_COLUMN: id_range(table, ids_per_range),
        }
    )
    if table.exists():
        version = struct(*TASK_VERSION_COLUMNS)
        existing = table.read_partitions(table.partitions_of(incoming)).select(
            "id", version.alias("known"), col("first_loaded_at").alias("known_since")
        )
        is_earlier_load = ~equal_null(least("loaded_at", "known_since"), "known_since")
        needs_upsert = isnull("known") | (version > col("known")) | is_earlier_load
        incoming = (
            lookup(incoming, existing, "id")
            .filter(needs_upsert)
            .select(*incoming.columns)
        )
    with staged(table.spark, incoming) as changes:
        metadata |= {
            RANGE_WIDTH_KEY: ids_per_range,
            CHANGED_RANGES_KEY: table.partitions_of(changes),
        }
        table.merge(
            changes,
            lambda stored, new: newest_versions(stored.unionByName(new)),
            **metadata,
        )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each task's latest version, with the earliest ``first_loaded_at`` across versions."""
    state = struct(versions.drop("id", "first_loaded_at").columns)
    latest = versions.groupBy("id").agg(
        max_by(state, struct(*TASK_VERSION_COLUMNS)).alias("state"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return latest.select("id", "state.*", "first_loaded_at")
