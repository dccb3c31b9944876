"""Extract values from JSON string columns. Missing or malformed values yield null, not errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    equal_null,
    format_string,
    from_json,
    get,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from revmill.functions.values import ColumnLike, column, parse_whole_number

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FLOAT_PATTERN = r"-?\d+\.\d+(?:[eE][+-]?\d+)?"


def json_text(document: ColumnLike, key: str) -> Column:
    """Extract a field from a JSON object as an unquoted string.

    Decimal literals are quoted before parsing. Otherwise the parser converts them to doubles,
    which turns ``5000000007.0`` into ``5.000000007E9`` and loses precision on long IDs.
    """
    quoted = regexp_replace(
        document, rf'("\Q{key}\E"\s*:\s*)({FLOAT_PATTERN})', '$1"$2"'
    )
    lossless_json = when(column(document).contains("."), quoted).otherwise(
        column(document)
    )
    return from_json(lossless_json, f"`{key}` string", STRICT_JSON_OPTIONS)[key]


def json_id(document: ColumnLike) -> Column:
    """Extract a JSON object's ``id`` as a bigint, accepting ``7``, ``"7"`` or ``7.0``."""
    return parse_whole_number(json_text(document, "id"))


def parse_json_array(document: ColumnLike) -> Column:
    """Parse a JSON array as strings, preserving order and nulls; null for non-array input."""
    return try_variant_get(try_parse_json(document), "$", "array<string>")


def json_ids(document: ColumnLike) -> Column:
    """Return the distinct integers in a JSON array, or null for non-array input."""
    ids = transform(parse_json_array(document), parse_whole_number)
    return array_distinct(array_compact(ids))


def is_single_json_value(document: ColumnLike) -> Column:
    """Check that a string is exactly one JSON value with no trailing content; never null.

    Spark's parsers stop after the first value. To detect trailing content, wrap the string in an
    array followed by a sentinel, which must parse as the second element. The sentinel is the
    string's own hash, so the input cannot contain it.
    """
    sentinel = xxhash64(document).cast("string")
    elements = from_json(
        format_string("[%s,%s]", document, sentinel),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return equal_null(get(elements, 1), sentinel)


def is_not_array(document: ColumnLike) -> Column:
    """Check whether a value is non-null but not a JSON array."""
    return column(document).isNotNull() & parse_json_array(document).isNull()
