"""Test data lake reads, stored tables and scratch storage."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from revmill.sources import scratch
from revmill.sources.lake import read_table
from revmill.sources.schemas import SchemaMismatch
from revmill.sources.tables import StoredTable
from tests.support import create_df, get_physical_plan, collect_sorted_rows

PARTITIONED_SCHEMA = "key string, part int, x int"


def test_read_fails_on_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "first_name": ["Ann"]}), tmp_path / "people.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="people: id is string, not bigint; last_name is missing"
    ):
        read_table(spark, str(tmp_path), "people")


def test_extra_columns_are_not_read(spark, tmp_path):
    arrow_table = pa.table({"colour": ["red"], "category_name": ["Rollout"], "id": [1]})
    pq.write_table(arrow_table, tmp_path / "categories.parquet")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "categories")) == [
        (1, "Rollout")
    ]


def test_failed_load_preserves_existing_rows(spark, target):
    table = StoredTable(spark, target).replace(spark.range(2), batch=1)
    snapshot_df = table.read()
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"), batch=2)
    reopened_table = StoredTable(spark, target)
    assert (
        collect_sorted_rows(reopened_table.read()),
        reopened_table.note("batch"),
    ) == ([(0,), (1,)], 1)
    assert collect_sorted_rows(reopened_table.replace(spark.range(5, 6)).read()) == [
        (5,)
    ]
    assert collect_sorted_rows(table.read()) == [(5,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_replace_partitions_overwrites_selected_partitions_and_preserves_others(
    spark, target
):
    table = StoredTable(spark, target, "part")
    table.replace(
        create_df(spark, [("a", 1, 1), ("b", 2, 1), ("c", 3, 1)], PARTITIONED_SCHEMA)
    )
    unchanged_partition = table.folders()[0]
    table.replace_partitions(
        create_df(spark, [("d", 3, 2)], PARTITIONED_SCHEMA), lambda part: int(part) >= 2
    )
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("d", 3, 2)]
    assert unchanged_partition in table.folders()
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 3")
    )


@pytest.mark.parametrize("part", [1, None])
def test_rows_outside_selected_partitions_are_rejected(spark, target, part):
    table = StoredTable(spark, target, "part")
    with pytest.raises(ValueError):
        table.replace_partitions(
            create_df(spark, [("a", part, 1)], PARTITIONED_SCHEMA), "2".__eq__
        )
    assert not table.exists()


def test_append_rejects_schema_mismatch(spark, target):
    with pytest.raises(SchemaMismatch):
        StoredTable(spark, target).replace(spark.range(1)).append(
            spark.range(1).toDF("other")
        )


def test_upsert_replaces_by_key_including_null(spark, target):
    table = StoredTable(spark, target, "part")
    table.upsert(
        create_df(spark, [("a", 1, 1), (None, 2, 1), ("b", 2, 1)], PARTITIONED_SCHEMA),
        ["key"],
    )
    table.upsert(
        create_df(spark, [(None, 2, 2), ("c", 3, 2)], PARTITIONED_SCHEMA), ["key"]
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 2, 2),
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 3, 2),
    ]


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_path = Path(scratch.shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_path) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "/shared"}, sparkContext=cluster_context
    )
    assert scratch.shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
