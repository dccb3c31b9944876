"""Versioned Parquet output tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each load
is written to its own directory and then committed through a small numbered manifest that lists
the table's data directories. A failed or interrupted load is never visible to readers.

A table supports one writer at a time. A run deletes its own loads once no retained version
references them, which gives active readers time to finish. It never deletes another run's data;
``superseded()`` lists those directories for the storage retention policy.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from revmill.sources.files import Folder
from revmill.sources.schemas import check_schema
from revmill.sources.scratch import scratch_path

LOAD_ID_COLUMN = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITERS_PER_PARTITION = 16

RETAINED_VERSIONS_SETTING = "spark.revmill.keptVersions"
DEFAULT_RETAINED_VERSIONS = 4


@dataclass
class _TrackedLoad:
    """A load written by this run, and the last version that referenced any of its data."""

    remove: Callable[[], object]
    last_listed: int = 0


_tracked_loads: dict[str, dict[str, _TrackedLoad]] = defaultdict(dict)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version: schema, data directories and accumulated commit metadata."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table at ``location``, optionally partitioned by a non-null date or integer column.

    Every write accepts ``metadata`` keyword arguments, such as the batch ID. They are committed
    atomically with the data, so a job can resume with exactly-once semantics. For an
    ``Observation`` of the rows, the metrics collected during the write are stored.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self.partition_by = partition_by
        self._versions = Folder(spark, f"{location}/versions")
        self._seen = TableVersion()

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._current().number > 0

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``key``."""
        return self._current().notes.get(key, default)

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [f"{self.location}/data/{folder}" for folder in self._current().folders]

    def superseded(self) -> list[str]:
        """List load directories that no retained version references. Do not call during a load."""
        latest = self._current().number
        retained = range(max(latest - self._kept_versions(), 0) + 1, latest + 1)
        referenced = {
            _parse_load_id(folder)
            for number in retained
            for folder in self._version(number).folders
        }
        load_ids = (
            Folder(self.spark, f"{self.location}/data").names(f"{LOAD_ID_COLUMN}=")
            if latest
            else []
        )
        return [
            f"{self.location}/data/{load_id}"
            for load_id in load_ids
            if load_id not in referenced
        ]

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the sorted distinct partition values in ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        )

    def read_partitions(self, values: Sequence[Any]) -> DataFrame:
        """Read the given partitions from the current version."""
        return self.read().filter(col(self.partition_by).isin(list(values)))

    def read(self) -> DataFrame:
        """Read the current snapshot, valid while it is retained. Supports partition pruning."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no load has finished at {self.location}")
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.location}/data/{folder}" for folder in version.folders]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/data"
        )
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, rows: DataFrame, **metadata: Any) -> StoredTable:
        """Overwrite the whole table."""
        return self._load(rows, [], metadata)

    def append(self, rows: DataFrame, **metadata: Any) -> StoredTable:
        """Append rows to the table."""
        return self._load(rows, self._current().folders, metadata)

    def replace_partitions(
        self, rows: DataFrame, should_replace: Callable[[str], bool], **metadata: Any
    ) -> StoredTable:
        """Overwrite every partition whose value, as a string, satisfies ``should_replace``.

        A matching partition with no new rows becomes empty. Other partitions' files are left
        untouched, and new rows that belong to one of them raise ``ValueError``.
        """
        retained_folders = [
            folder
            for folder in self._current().folders
            if not should_replace(_parse_partition_value(folder))
        ]
        return self._load(rows, retained_folders, metadata, should_replace)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **metadata: Any,
    ) -> StoredTable:
        """Rewrite only the partitions in ``changes``, using ``merge_fn(existing, changes)``."""
        affected_partitions = self.partitions_of(changes)
        existing = (
            self.read_partitions(affected_partitions)
            if self.exists()
            else changes.limit(0)
        )
        merged = merge_fn(existing, changes)
        partition_values = set(map(str, affected_partitions))
        return self.replace_partitions(
            merged, lambda value: value in partition_values, **metadata
        )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], **metadata: Any
    ) -> StoredTable:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""

        def replace_by_key(existing: DataFrame, updates: DataFrame) -> DataFrame:
            join_conditions = [
                col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
            ]
            return (
                existing.alias("old")
                .join(updates.alias("new"), join_conditions, "left_anti")
                .unionByName(updates)
            )

        return self.merge(changes, replace_by_key, **metadata)

    def _load(
        self,
        rows: DataFrame,
        retained_folders: list[str],
        metadata: dict[str, Any],
        should_replace: Callable[[str], bool] | None = None,
    ) -> StoredTable:
        previous = self._current()
        if retained_folders:
            check_schema(
                self.location, StructType.fromJson(previous.schema), rows.schema
            )
        new_folders = self._write(rows)
        if should_replace and not all(
            should_replace(_parse_partition_value(folder)) for folder in new_folders
        ):
            raise ValueError(
                f"{self.location}: rows lie outside the partitions being replaced"
            )
        resolved_metadata = {
            key: value.get if isinstance(value, Observation) else value
            for key, value in metadata.items()
        }
        new_version = TableVersion(
            previous.number + 1,
            rows.schema.jsonValue(),
            retained_folders + new_folders,
            previous.notes | resolved_metadata,
        )
        self._versions.create_text(
            _manifest_file_name(new_version.number), json.dumps(asdict(new_version))
        )
        self._seen = new_version
        self._expire_own_loads(new_version)
        return self

    def _expire_own_loads(self, current: TableVersion) -> None:
        referenced = set(map(_parse_load_id, current.folders))
        tracked = _tracked_loads[self.location]
        for load_id, load in list(tracked.items()):
            if load_id in referenced:
                load.last_listed = current.number
            elif load.last_listed <= current.number - self._kept_versions():
                tracked.pop(load_id).remove()

    def _kept_versions(self) -> int:
        return max(
            int(
                self.spark.conf.get(
                    RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
                )
            ),
            1,
        )

    def _write(self, rows: DataFrame) -> list[str]:
        load_id = f"{LOAD_ID_COLUMN}={uuid4()}"
        path = f"{self.location}/data/{load_id}"
        cleanup = Folder(self.spark, f"{self.location}/data").claim(load_id)
        _tracked_loads[self.location][load_id] = _TrackedLoad(cleanup)
        if self.partition_by is None:
            rows.write.parquet(path)
            return [load_id]
        _rebalance_for_write(rows, self.partition_by).write.partitionBy(
            self.partition_by
        ).parquet(path)
        partitions = Folder(self.spark, path).names(f"{self.partition_by}=")
        if NULL_PARTITION in map(_parse_partition_value, partitions):
            raise ValueError(f"{self.location}: {self.partition_by} must not be null")
        return [f"{load_id}/{partition}" for partition in partitions]

    def _current(self) -> TableVersion:
        """Find the latest version by exponential search, relying on consecutive version numbers."""
        number, step = self._seen.number, 1
        while step:
            if self._versions.has(_manifest_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = self._version(number)
        return self._seen

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._versions.read_text(_manifest_file_name(number)))
        )


def warehouse_table(
    spark: SparkSession, target: str | None, name: str, partition_by: str | None = None
) -> StoredTable:
    """Return the table ``name`` under ``target``, or a temporary table if there is no target."""
    location = f"{target}/{name}" if target else scratch_path(spark, name)
    return StoredTable(spark, location, partition_by)


def _rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Salt each table partition across a few writers.

    AQE coalesces the resulting shuffle partitions when small and splits them when large.
    """
    salted = rows.withColumn("_writer", spark_partition_id() % WRITERS_PER_PARTITION)
    return salted.hint("rebalance", partition_by, "_writer").drop("_writer")


def _manifest_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.rpartition("=")[2]
