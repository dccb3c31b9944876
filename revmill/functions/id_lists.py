"""Functions for parsing comma-separated ID lists.

``pieces`` splits a list into raw tokens, ``entries`` trims and deduplicates them, and
``mentioned_ids`` also drops empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    split,
    trim,
    when,
)

from revmill.functions.values import ColumnLike, column


def pieces(id_list: ColumnLike) -> Column:
    """Split on commas, keeping order, empty tokens and duplicates; null for null or empty input."""
    return when(column(id_list) != "", split(id_list, ","))


def entries(id_list: ColumnLike) -> Column:
    """Return the distinct trimmed tokens, or null for null or empty input."""
    # A regex split is several times slower than a literal split, and few lists need it.
    trimmed = when(column(id_list).contains(" "), split(trim(id_list), " *, *"))
    return array_distinct(trimmed.otherwise(pieces(id_list)))


def mentioned_ids(id_list: ColumnLike) -> Column:
    """Return the distinct non-empty trimmed tokens, or null for null or empty input."""
    return array_remove(entries(id_list), "")


def other_ids(id_list: ColumnLike, excluded_id: ColumnLike) -> Column:
    """Remove tokens equal to ``excluded_id``, returning an empty string if none remain."""
    return array_join(array_remove(pieces(id_list), column(excluded_id)), ",")
