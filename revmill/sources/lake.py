"""Data lake access: a directory with one ``<name>.parquet`` file or directory per source table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from revmill.sources.schemas import SCHEMAS, check_schema


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    The stored schema is validated first, because Spark would fill a missing column with nulls and
    detect a type mismatch only in the middle of a job.
    """
    path = f"{source}/{name}.parquet"
    check_schema(name, SCHEMAS[name], spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Return source tables in the given order, listing files and validating schemas in parallel."""
    read = inheritable_thread_target(spark)(partial(read_table, spark, source))
    with ThreadPoolExecutor() as pool:
        return list(pool.map(read, names))


def publish(df: DataFrame, name: str, *, as_function: bool = False) -> DataFrame:
    """Register a DataFrame as the temporary view ``name`` and return that view.

    With ``as_function``, also register it as a table function: ``SELECT * FROM name()``.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    if as_function:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE RETURN TABLE {name}"
        )
    return spark.table(name)
