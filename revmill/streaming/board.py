"""Task counts per project and stage, updated incrementally from task changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from revmill.plans.work.flatten import TASK_VERSION_COLUMNS, is_completed, task_labels
from revmill.plans.work.versions import (
    CHANGED_RANGES_KEY,
    DEFAULT_IDS_PER_RANGE,
    ID_RANGE_COLUMN,
    merge_batch,
)
from revmill.sources.tables import warehouse_table
from revmill.streaming.runtime import LAST_BATCH, Feed, LiveTable, should_apply_batch

CELL_KEYS = ("project_id", "stage_name")


def maintain_task_board(
    spark: SparkSession,
    feed: Feed,
    target: str,
    ids_per_range: int = DEFAULT_IDS_PER_RANGE,
) -> LiveTable:
    """Maintain ``task_board`` and its narrow backing table ``task_positions`` (one row per task).

    The latest change time of a cell (project and stage) cannot be retracted when a task leaves it,
    so cells are recomputed, which also removes empty ones. The board stores partial aggregates per
    task ID range and combines them on read, so a batch recomputes only the ranges it changed.
    """
    changes = (
        feed.read(spark, "tasks")
        .withColumns(task_labels())
        .select("id", *TASK_VERSION_COLUMNS, *CELL_KEYS, "completed")
    )
    positions = warehouse_table(
        spark, target, "task_positions", partition_by=ID_RANGE_COLUMN
    )
    board = warehouse_table(spark, target, "task_board", partition_by=ID_RANGE_COLUMN)

    def process_batch(batch: DataFrame, **metadata: int) -> None:
        if should_apply_batch(positions, metadata[LAST_BATCH]):
            merge_batch(positions, batch, ids_per_range, **metadata)
        changed_ranges = positions.note(CHANGED_RANGES_KEY)
        cells = _aggregate_cells(positions.read_partitions(changed_ranges))
        board.replace_partitions(
            cells, lambda value: int(value) in changed_ranges, **metadata
        )

    def read() -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("tasks", "open_tasks")]
        last_change = F.max("last_change_at").alias("last_change_at")
        return board.read().groupBy(*CELL_KEYS).agg(*totals, last_change)

    return LiveTable([feed.apply_to(board, changes, process_batch)], read)


def _aggregate_cells(positions: DataFrame) -> DataFrame:
    return positions.groupBy(ID_RANGE_COLUMN, *CELL_KEYS).agg(
        count("*").alias("tasks"),
        count_if(~is_completed()).alias("open_tasks"),
        F.max("updated_at").alias("last_change_at"),
    )
