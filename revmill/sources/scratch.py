"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from revmill.functions.values import alias_columns
from revmill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to the warehouse directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str = "step", options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning and accurate size statistics. ``options`` are passed to the writer.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    options: Mapping[str, Any] | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics)), label, options),
        observation.get,
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and yield it in the given session.

    The files are deleted on exit, so they do not accumulate in long-running jobs.
    """
    with Folder(spark, _application_folder(spark)).temporary_child("staged") as path:
        rows.write.mode("append").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        shared_dir = Folder(spark, shared_folder(spark))
        _application_folders[app_id] = shared_dir.child_until_exit("revmill")
    return _application_folders[app_id]
