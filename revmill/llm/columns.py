"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ROW_STRUCT_COL = "whole_row"


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def pack_row() -> Column:
    """Pack all columns into ``ROW_STRUCT_COL`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias(ROW_STRUCT_COL)


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand ``ROW_STRUCT_COL`` into columns, adding or replacing those in ``result_cols``."""
    row_struct = col(ROW_STRUCT_COL)
    for name, value in result_cols.items():
        row_struct = row_struct.withField(name, value)
    return df.select(row_struct.alias(ROW_STRUCT_COL)).select(f"{ROW_STRUCT_COL}.*")


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields, replacing columns of the same name."""
    temp_col = temp_column_name()
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
