"""Helpers for running NumPy code on bounded batches in Spark tasks and materializing the results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count
from pyspark.sql.pandas.types import from_arrow_schema

from revmill.llm.arrays import slice_by_size
from revmill.session import session_settings
from revmill.sources.files import Folder
from revmill.sources.scratch import materialize_with_metrics, scratch_path

# Bytes of text a task processes at a time. Its working arrays take about 20x as much memory.
SLICE_BYTES = 4 << 20
# The executor and its Python worker each hold two copies of a batch, which should fit in one slice.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_applications: set[str] = set()


class TaskSchema:
    """A task's output schema, in both Arrow and Spark form."""

    def __init__(self, **types: pa.DataType) -> None:
        self.types = types
        self.arrow = pa.schema(types)
        self.spark = from_arrow_schema(self.arrow)

    def batch(self, **columns: Any) -> pa.RecordBatch:
        """Build a record batch from one list, NumPy array or Arrow array per column."""
        return pa.record_batch(
            [columns[name] for name in self.types], schema=self.arrow
        )

    def table(self, **columns: Any) -> pa.Table:
        """Like ``batch``, but return a table, which is empty if no columns are given."""
        return pa.Table.from_batches(
            [self.batch(**columns)] if columns else [], self.arrow
        )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system.

    Workers are reused, so each of the two allocators would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, ``slice_bytes`` of ``text`` at a time; an oversized text gets its own slice."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), slice_bytes):
            yield batch[chunk]
    release_memory()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema: TaskSchema,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF and return a struct column.

    ``func`` receives whole texts, ``slice_bytes`` at a time, and must return one column per
    field of ``schema``.
    """
    prepare_workers(spark)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), slice_bytes
        ):
            yield schema.batch(**func(batch["text"])).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    return arrow_udf(evaluate, schema.spark).asNondeterministic()(
        col("text").cast("string")
    )


def store(
    df: DataFrame,
    label: str,
    options: Mapping[str, Any] | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Returns the materialized DataFrame and the requested metrics, plus the row count as ``rows``.
    """
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(df, label, options, rows=count("*"), **metrics)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already set."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    app_id = spark.sparkContext.applicationId
    if app_id in _prepared_applications:
        return
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_module_sources(files(package), package):
            zip_file.writestr(name, source)
    folder = scratch_path(spark, "code")
    name = f"{package}-{app_id}.zip"
    Folder(spark, folder).create(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
    _prepared_applications.add(app_id)


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
