"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revmill.operators.skew import ROWS_PER_KEY_SETTING
from revmill.session import build_session
from revmill.sources import schemas
from revmill.sources.tables import StoredTable

PARSERS = {
    schemas.TIME: datetime.fromisoformat,
    schemas.DATE: date.fromisoformat,
    schemas.DECIMAL: Decimal,
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Force small test inputs through the skew-handling code paths used for very large groups.
FORCE_SPLIT_CONFIG = {
    ROWS_PER_KEY_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_test_session() -> SparkSession:
    """Start a local SparkSession tuned for many short queries."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("revmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_folder(scale: str) -> str:
    """Return the path to the generated dataset for a scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{root}/{scale}"


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table from partial rows. Timestamps, dates and decimals may be strings."""
    schema = schemas.SCHEMAS[name]

    def cast_value(column: str, value):
        parse = PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_lake(lake_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data lake and return its path. All other tables are empty."""
    lake_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), lake_dir / f"{name}.parquet"
        )
    return str(lake_dir)


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in the data lake."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS:
        path = Path(source, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query(source: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the data lake in DuckDB and return all rows."""
    return connect(source).execute(statement).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a DataFrame as a dict from a unique key to one column's value or a tuple of values."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, comparing rounded floats so precision errors do not affect order."""

    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, source: str, statement: str) -> int:
    """Assert that a DataFrame's schema and rows match a DuckDB query, and return the row count."""
    expected = connect(source).sql(statement)
    spark_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert_same_rows(collect_sorted_rows(df), expected_rows)
    return len(expected_rows)


def count_rewritten_partitions(table: StoredTable, job: Callable[[], object]) -> int:
    """Run a job and return the number of table partitions it writes."""
    existing_dirs = set(table.folders())
    job()
    return len(set(table.folders()) - existing_dirs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, it shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_executed_plans() -> Iterator[Mapping[SparkSession, list[str]]]:
    """Capture the physical plan of every Parquet write and collect in the block, per session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet
    original_collect = ClassicDataFrame.collect

    def write_spy(writer: DataFrameWriter, *args):
        plans[writer._df.sparkSession].append(get_physical_plan(writer._df))
        return original_write(writer, *args)

    def collect_spy(df: DataFrame):
        plans[df.sparkSession].append(get_physical_plan(df))
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        patch.setattr(ClassicDataFrame, "collect", collect_spy)
        yield plans


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
