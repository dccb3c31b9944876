"""Functions for cleaning, normalizing and comparing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    right,
    rtrim,
    trim,
    when,
)

from revmill.functions.values import ColumnLike, column

PHONE_DIGITS = 10
# Capture an unclosed tag and the text after it in one match, which the replacement restores.
# This keeps matching linear in the input length.
TAG_OR_UNCLOSED_TAG_PATTERN = r"<[^>]*+>|(<[^>]*+)"


def full_name(
    first: ColumnLike = "first_name", last: ColumnLike = "last_name"
) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def normalized(text: ColumnLike) -> Column:
    """Lowercase and trim free text for use as a key."""
    return trim(lower(text))


def normalize_label(text: ColumnLike) -> Column:
    """Lowercase a label and strip trailing spaces for comparison."""
    return lower(rtrim(text))


def same_label(text: ColumnLike, label: str) -> Column:
    """Check whether the text equals a label, ignoring case and trailing spaces."""
    return normalize_label(text) == label.rstrip(" ").lower()


def contains_ignoring_case(text: ColumnLike, substring: str) -> Column:
    """Check for a case-insensitive substring match, regardless of word boundaries."""
    return lower(text).contains(substring.lower())


def fit_width(text: ColumnLike, width: int) -> Column:
    """Truncate text to ``width`` code points to fit a warehouse column."""
    return F.substring(text, 1, width)


def strip_markup(html: ColumnLike, replacement: str = "") -> Column:
    """Strip HTML tags, including those escaped with ``&lt;`` and ``&gt;``.

    Angle brackets are decoded first, so plain text between an escaped pair is also removed.
    Other entities and script contents are preserved.
    """
    lt_decoded = replace(column(html), lit("&lt;"), lit("<"))
    decoded = replace(lt_decoded, lit("&gt;"), lit(">"))
    return regexp_replace(decoded, TAG_OR_UNCLOSED_TAG_PATTERN, replacement + "$1")


def phone_key(phone: ColumnLike) -> Column:
    """Normalize a phone number in any format to its last ten digits; null if it has fewer."""
    last_digits = right(regexp_replace(phone, "[^0-9]+", ""), lit(PHONE_DIGITS))
    return when(length(last_digits) == PHONE_DIGITS, last_digits)
