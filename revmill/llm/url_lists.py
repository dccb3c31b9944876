"""Point-in-time matching of captured URLs against the block and allow lists active at fetch time.

Each list's dated entries are converted to validity intervals. Captures and intervals are then
unioned into one timeline per listed pattern, where each capture matches the most recently started
interval. This as-of join never pairs a capture with every interval of a pattern, and skewed
timelines are split into slices. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    equal_null,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from revmill.functions.values import ColumnLike
from revmill.llm.columns import pack_row, unpack_row
from revmill.operators.joins import lookup, size_aware_lookup
from revmill.operators.ordered import WindowScan, next_value, apply_window_scans
from revmill.sources.scratch import materialize_with_metrics

# Entry actions, ordered from least to most strict.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port, and the path.
URL_PARTS_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals ``[valid_from, valid_to)`` in which a list blocks or allows a pattern.

    Entries have ``list_name``, ``pattern``, ``action``, ``effective_at`` and, optionally,
    ``expires_at``. A pattern is a domain with an optional path. An entry is valid until it expires
    or is superseded by a later one for the same list and pattern; ``remove`` only closes the
    previous interval. Ties on ``effective_at`` go to the strictest action, then the latest expiry.

    A null start or end is unbounded. A null list name is treated as a separate list.
    Entries without a host or a known action are ignored.
    """
    effective_at = col("effective_at")
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    normalized = entries.filter(
        col("action").isin(*ACTIONS) & (size(labels) > 0)
    ).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        size(labels).alias("n_labels"),
        size(segments).alias("n_segments"),
        "action",
        effective_at.alias("valid_from"),
        when(lit(False), effective_at).otherwise(expires_at).alias("expires_at"),
    )
    order_by = [
        "valid_from",
        _action_priority("action"),
        isnull("expires_at"),
        "expires_at",
    ]
    with_next = apply_window_scans(
        normalized.distinct(),
        ["list_name", "pattern"],
        order_by,
        next=next_value(struct("valid_from")),
    )
    intervals = with_next.withColumn("valid_to", least("next.valid_from", "expires_at"))
    is_superseded = isnotnull("next") & equal_null("next.valid_from", "valid_from")
    is_nonempty = coalesce(col("valid_from") < col("valid_to"), lit(True))
    valid_intervals = intervals.filter(
        (col("action") != REMOVE) & ~is_superseded & is_nonempty
    )
    return valid_intervals.drop("next", "expires_at")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``listing`` and ``blocked`` to captures with the columns ``url`` and ``fetched_at``.

    A pattern also matches its subdomains (case-insensitively) and subpaths. Among entries active at
    fetch time, precedence is: longest domain, longest path, ``block``, then last list by name.
    ``listing`` is the selected entry's interval (see ``build_validity_intervals``), or null.

    All rows are returned, including duplicates. A capture without a host never matches, and one
    without a fetch time matches only open-ended intervals. Other columns pass through, but existing
    ``listing`` and ``blocked`` columns are overwritten.
    """
    intervals, max_depth = materialize_with_metrics(
        build_validity_intervals(entries),
        "intervals",
        labels=F.max("n_labels"),
        segments=F.max("n_segments"),
    )
    capture_key = struct("url", "fetched_at").alias("moment")
    patterns = _covering_patterns(
        "moment.url", max_depth["labels"] or 1, max_depth["segments"] or 0
    )
    capture_keys = captures.select(capture_key)
    candidates = size_aware_lookup(
        capture_keys.distinct().withColumn("pattern", explode(patterns)),
        intervals.select("pattern", "list_name").distinct(),
        "pattern",
        "inner",
    )
    precedence = struct(
        "n_labels", "n_segments", _action_priority("action"), "list_name"
    )
    listing = struct("list_name", "pattern", "action", "valid_from", "valid_to")
    active_by_capture = _as_of_join(candidates, intervals).groupBy("moment")
    best_matches = active_by_capture.agg(max_by(listing, precedence).alias("listing"))

    joined = lookup(
        captures.select(pack_row(), capture_key),
        best_matches,
        "moment",
        probe=capture_keys,
    )
    is_blocked = equal_null("listing.action", lit(BLOCK))
    return unpack_row(joined, listing=col("listing"), blocked=is_blocked)


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each ``moment`` to the interval of its list and pattern active at fetch time."""
    join_keys = ["pattern", "list_name"]
    other_cols = [name for name in intervals.columns if name != "valid_from"]
    start_events = intervals.select(
        *join_keys,
        col("valid_from").alias("at"),
        struct("valid_from", *other_cols).alias("interval"),
    )
    capture_events = candidates.withColumn("at", col("moment.fetched_at"))
    is_capture = isnotnull("moment")
    preceding_frame = (Window.unboundedPreceding, -1)
    running_frame = (Window.unboundedPreceding, 0)
    latest_interval = WindowScan(
        lambda order_by: F.max("interval"),
        lambda slice_max, slice_window: F.max(slice_max).over(
            slice_window.rowsBetween(*preceding_frame)
        ),
        lambda row_window, carry: greatest(
            carry, F.max("interval").over(row_window.rowsBetween(*running_frame))
        ),
    )
    timeline = apply_window_scans(
        start_events.unionByName(capture_events, allowMissingColumns=True),
        join_keys,
        [is_capture & isnull("at"), "at", "moment"],
        latest=latest_interval,
    )
    is_active = isnull("latest.valid_to") | (col("at") < col("latest.valid_to"))
    return timeline.filter(is_capture & isnotnull("latest") & is_active).select(
        "moment", "latest.*"
    )


def _covering_patterns(url: ColumnLike, max_labels: int, max_segments: int) -> Column:
    """Return all patterns that match a URL, up to the given host label and path segment counts."""

    def build_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        domain_lengths = sequence(lit(1), least(size(labels), lit(max_labels)))
        path_lengths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_domain_patterns(n_labels: Column) -> Column:
            domain = F.slice(labels, -n_labels, n_labels)
            return transform(
                path_lengths, lambda n: _build_pattern(domain, F.slice(segments, 1, n))
            )

        return when(
            size(labels) > 0, flatten(transform(domain_lengths, build_domain_patterns))
        )

    # Pass the parts through a lambda so Spark parses the URL once instead of once per pattern.
    parsed_url = struct(
        _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
    )
    return flatten(transform(array(parsed_url), build_patterns))


def _host_labels(url: ColumnLike) -> Column:
    return array_remove(
        split(lower(regexp_extract(url, URL_PARTS_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: ColumnLike) -> Column:
    return array_remove(split(regexp_extract(url, URL_PARTS_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_priority(action_col: str) -> Column:
    return array_position(lit(list(ACTIONS)), col(action_col))
