"""Column helpers for flags, default values, casts and ratios."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

ColumnLike = Column | str

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def yes_no_flag(
    condition: Column, true_value: str = "Y", false_value: str = "N"
) -> Column:
    """Convert a condition to a non-null string flag, treating null as false."""
    return when(condition, true_value).otherwise(false_value)


def is_yes(flag: ColumnLike) -> Column:
    """Check whether a ``Y``/``N`` flag is set."""
    return column(flag) == "Y"


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first branch whose condition is true, or the default."""
    (condition, value), *remaining = branches
    result = when(condition, value)
    for condition, value in remaining:
        result = result.when(condition, value)
    return result.otherwise(default)


def recode(
    value: ColumnLike, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Translate values through a mapping; null and unmapped values get the default."""
    return case_when(
        [(column(value) == old, new) for old, new in mapping.items()], default
    )


def fill_blank(text: ColumnLike, default: str) -> Column:
    """Replace nulls and empty strings with the default."""
    return when(column(text) != "", column(text)).otherwise(default)


def replace_placeholders(
    text: ColumnLike, placeholders: Iterable[str], default: str
) -> Column:
    """Replace placeholders for unknown values with the default, preserving nulls."""
    return when(column(text).isin(*placeholders), default).otherwise(column(text))


def floor_at_zero(value: ColumnLike) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(column(value) < 0, 0).otherwise(column(value))


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def round_to_integer(value: ColumnLike, integer_type: str = "int") -> Column:
    """Round to the nearest integer, with ties away from zero; null on overflow."""
    return F.round(value).try_cast(integer_type)


def parse_integer(text: ColumnLike) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint; null if invalid."""
    return when(
        column(text).rlike(r"\A *[+-]?[0-9]+ *\z"), column(text).try_cast("bigint")
    )


def parse_whole_number(text: ColumnLike) -> Column:
    """Parse an integer-valued number (``7``, ``7.0``, ``7e0``) as a bigint; null otherwise."""
    number = column(text).try_cast("decimal(38,18)")
    return coalesce(
        column(text).try_cast("bigint"),
        when(number % 1 == 0, number.try_cast("bigint")),
    )


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(count: ColumnLike, total: ColumnLike) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal place.

    Uses decimal arithmetic to avoid floating-point error.
    """
    scaled_count = (column(count) * 100).cast("decimal(20,0)")
    return F.round(try_divide(scaled_count, column(total)), 1).cast("decimal(4,1)")
