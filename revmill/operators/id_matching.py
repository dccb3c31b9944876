"""Match ids against comma-separated id lists using equi-joins.

Comparing every list with every id requires a nested loop join. Instead, each distinct list is
exploded into candidate ids, which are joined to the entity ids. A list shared by many events is
parsed only once.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from revmill.functions.id_lists import entries, mentioned_ids, pieces
from revmill.operators.joins import lookup
from revmill.settings import IdMatch
from revmill.sources.scratch import materialize

LIST_KEY = "list_key"

ListMatch = IdMatch | Literal["entry_or_piece"]


def explode_mentions(events: DataFrame, id_list_col: str, output_col: str) -> DataFrame:
    """Return one row per event and mentioned id, replacing the list column with the id."""
    return events.withColumn(output_col, explode(mentioned_ids(id_list_col))).drop(
        id_list_col
    )


def distinct_lists(events: DataFrame, id_list_col: str) -> DataFrame:
    """Materialize the distinct id lists with their ``LIST_KEY`` hash and ``events`` count."""
    id_lists = events.groupBy(id_list_col).agg(count("*").alias("events"))
    return materialize(_with_list_key(id_lists, id_list_col), "id-lists")


def match_lists(
    id_lists: DataFrame,
    entities: DataFrame,
    id_list_col: str,
    key: str,
    mode: ListMatch = "entry",
) -> DataFrame:
    """Join entities to the ``distinct_lists`` rows that reference them, omitting the list text.

    Entities must be unique by ``key``. In ``entry`` mode an id must equal a whole list entry, in
    ``entry_or_piece`` mode it may also equal an untrimmed fragment, and in ``substring`` mode it
    may appear anywhere in the list. ``is_piece`` flags ids that equal an untrimmed fragment, and
    ``is_mentioned`` is false when that is the only way the id matches.
    """
    candidates = _extract_candidate_ids(
        id_lists, entities, id_list_col, key, mode
    ).select(LIST_KEY, "events", key, "is_mentioned", "is_piece")
    probe = explode_mentions(id_lists, id_list_col, key)
    matches = lookup(
        candidates, entities, key, "inner", probe=probe, spread_by=[LIST_KEY]
    )
    if mode != "substring":
        return matches
    grouped_matches = matches.groupBy(matches.drop("is_piece").columns)
    return grouped_matches.agg(bool_or("is_piece").alias("is_piece"))


def lookup_by_list(
    events: DataFrame,
    id_lists: DataFrame,
    lookup_df: DataFrame,
    id_list_col: str,
    how: str,
) -> DataFrame:
    """Join events to a table on ``LIST_KEY``, detecting hot keys from ``distinct_lists`` counts."""
    keyed = _with_list_key(events, id_list_col)
    return lookup(
        keyed, lookup_df, LIST_KEY, how, probe=id_lists, counted="events"
    ).drop(LIST_KEY)


def id_list_join(
    entities: DataFrame,
    events: DataFrame,
    id_list_col: str,
    key: str,
    mode: IdMatch = "entry",
) -> DataFrame:
    """Left join entities to the events that list their id; unmatched entities appear once."""
    id_lists = distinct_lists(events, id_list_col)
    matches = match_lists(id_lists, entities, id_list_col, key, mode)
    links = materialize(matches.select(LIST_KEY, *entities.columns), "links")
    matched = lookup_by_list(events, id_lists, links, id_list_col, "inner")
    unmatched = entities.join(links.select(key).distinct(), key, "left_anti")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def id_list_semi_join(
    events: DataFrame,
    entities: DataFrame,
    id_list_col: str,
    key: str,
    mode: IdMatch = "entry",
) -> DataFrame:
    """Return events whose list references at least one entity, preserving duplicate events."""
    id_lists = distinct_lists(events, id_list_col)
    list_keys = match_lists(
        id_lists, entities.select(key), id_list_col, key, mode
    ).select(LIST_KEY)
    return lookup_by_list(
        events, id_lists, list_keys.distinct(), id_list_col, "left_semi"
    )


def _with_list_key(df: DataFrame, id_list_col: str) -> DataFrame:
    return df.withColumn(LIST_KEY, unhex(sha2(id_list_col, 256)))


def _extract_candidate_ids(
    id_lists: DataFrame,
    entities: DataFrame,
    id_list_col: str,
    key: str,
    mode: ListMatch,
) -> DataFrame:
    """Return one row per list and candidate id."""
    if mode == "entry":
        return _explode_entries_and_fragments(id_lists, id_list_col, key).filter(
            "is_mentioned"
        )
    if mode == "entry_or_piece":
        return _explode_entries_and_fragments(id_lists, id_list_col, key)
    if mode == "substring":
        return _explode_substrings(id_lists, entities, id_list_col, key)
    raise ValueError(f"unknown way to match ids: {mode!r}")


def _explode_entries_and_fragments(
    id_lists: DataFrame, id_list_col: str, key: str
) -> DataFrame:
    """Explode each list into its distinct entries and untrimmed fragments, flagging each kind.

    Entry-only tokens come first and fragment-only tokens last, so a token can be classified by
    position without searching the list. The two kinds differ only in lists that contain spaces.
    """
    has_spaces = col(id_list_col).contains(" ")
    entry_only_tokens = array_except(entries(id_list_col), pieces(id_list_col))
    ordered_tokens = concat(
        entry_only_tokens, entries(id_list_col), pieces(id_list_col)
    )
    tokens = array_distinct(
        when(has_spaces, ordered_tokens).otherwise(pieces(id_list_col))
    )
    bounds = {
        "_first_piece": when(has_spaces, size(entry_only_tokens)).otherwise(0),
        "_after_entries": when(has_spaces, size(entries(id_list_col))),
    }
    flags = {
        "is_mentioned": isnull("_after_entries")
        | (col("_place") < col("_after_entries")),
        "is_piece": col("_place") >= col("_first_piece"),
    }
    exploded = id_lists.withColumns(bounds).select(
        "*", posexplode(tokens).alias("_place", key)
    )
    return exploded.withColumns(flags)


def _explode_substrings(
    id_lists: DataFrame, entities: DataFrame, id_list_col: str, key: str
) -> DataFrame:
    """Explode each list into the substrings whose length matches that of some id.

    An id without a comma must fall within one fragment, so a clean list of fixed-width ids yields
    only its fragments. There are at most two ``(width, has_comma)`` shapes per id length.
    """
    id_shape = struct(
        length(key).alias("width"), col(key).contains(",").alias("has_comma")
    )
    id_shapes = entities.filter(isnotnull(key)).agg(collect_set(id_shape)).scalar()
    width = col("_shape.width")
    texts = when(col("_shape.has_comma"), array(id_list_col)).otherwise(
        split(id_list_col, ",")
    )
    ngrams = regexp_extract_all("_text", format_string("(?s)(?=(.{%d})).?", width))
    substrings = when(length("_text") == width, array("_text")).otherwise(ngrams)
    is_piece = (
        (length("_text") == width) & ~col("_shape.has_comma") & (col(id_list_col) != "")
    )
    return (
        id_lists.filter(isnotnull(id_list_col))
        .withColumn("_shapes", id_shapes)
        .withColumn("_shape", explode("_shapes"))
        .withColumn("_text", explode(texts))
        .withColumns({"is_mentioned": lit(True), "is_piece": is_piece})
        .withColumn(key, explode(substrings))
    )
