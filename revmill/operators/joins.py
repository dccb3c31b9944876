"""Joins from large, potentially skewed DataFrames to lookup tables with few rows per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    month,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)

from revmill.operators.skew import (
    get_broadcast_threshold,
    detect_hot_keys,
    is_broadcast_candidate,
)
from revmill.sources.scratch import materialize_with_metrics

SALT_COL = "_salt"
NUM_SALT_BUCKETS = 1024


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
    counted: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti join on shared column names.

    If ``lookup_df`` is estimated to be small, Spark is left to broadcast it or split skewed
    partitions. Otherwise, hot keys in ``df`` are detected first. Their rows are salted by input
    partition id and the ``spread_by`` columns, and only their matches in ``lookup_df`` are
    replicated to every salt bucket. If ``df`` is expensive to compute, pass as ``probe`` a cheaper
    DataFrame with the same keys, or one with key frequencies in the ``counted`` column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    lookup_df = lookup_df.filter(keys_not_null)
    if how in ("inner", "left_semi"):
        df = df.filter(keys_not_null)
    if is_broadcast_candidate(lookup_df):
        return null_safe_join(df, lookup_df, keys, how)

    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    hot_keys = detect_hot_keys(df if probe is None else probe, key_hash, counted)
    if not hot_keys:
        return null_safe_join(df, lookup_df, keys, how)
    num_salts = when(key_hash.isin(hot_keys), NUM_SALT_BUCKETS).otherwise(1)
    # Unlike a random salt, this one is stable across task retries.
    salted = df.withColumn(
        SALT_COL, pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
    )
    replicated = lookup_df.withColumn(
        SALT_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, SALT_COL], how).drop(SALT_COL)


def size_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, but run an extra job to avoid shuffling wide rows where possible.

    The lookup table's uncompressed size is measured while it is materialized. It is broadcast if
    that size is within the session's broadcast threshold.
    """
    materialized, metrics = materialize_with_metrics(
        lookup_df.filter(isnotnull(on)),
        "lookup",
        size=F.sum(_estimate_row_bytes(lookup_df)),
    )
    if (metrics["size"] or 0) <= get_broadcast_threshold(df.sparkSession):
        return null_safe_join(df, broadcast(materialized), [on], how)
    return lookup(df, materialized.hint("merge"), on, how, probe=probe)


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Filter a large table to the keys in ``batch``, without shuffling the table if possible.

    A range filter on the batch's keys enables file skipping. The keys are broadcast if their
    measured size is within the session's broadcast threshold.
    """
    key_values = batch.select(on)
    threshold = get_broadcast_threshold(df.sparkSession)
    keys = key_values.distinct()
    size_estimate = approx_count_distinct(on) * F.min(_estimate_row_bytes(key_values))
    min_key, max_key, min_bytes = key_values.agg(
        F.min(on), F.max(on), size_estimate
    ).first()
    # Measuring requires a shuffle, so skip it when the estimate already exceeds the threshold.
    can_broadcast = (min_bytes or 0) <= threshold and (
        keys.agg(F.sum(_estimate_row_bytes(keys))).first()[0] or 0
    ) <= threshold
    in_range = df.filter(col(on).between(min_key, max_key))
    return in_range.join(broadcast(keys) if can_broadcast else keys, on, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, in a form that AQE skew handling can always split.

    AQE splits a skewed partition only when both sides are shuffled solely for this join. That
    does not hold for a plain equi-join adjacent to an aggregation on the same key.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join unique parents to their children.

    Spark cannot split the right side of a left join, so all children of a hot parent would go to
    one task. Instead, inner join children to their parents and union in the childless parents.
    """
    childless = parents.join(children.select(on).distinct(), on, "left_anti")
    return childless.unionByName(
        lookup(children, parents, on, "inner"), allowMissingColumns=True
    )


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the key exists in ``lookup_df``, without join fan-out."""
    keys = lookup_df.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup(df, keys, on).withColumn(flag_col, isnotnull(flag_col))


def attach_aggregates(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    *aggregates: Column,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates of each parent's children, or nulls if the parent has no children."""
    return lookup(parents, children.groupBy(on).agg(*aggregates), on, probe=probe)


def attach_monthly_rates(
    facts: DataFrame,
    rates: DataFrame,
    on: str,
    time_col: str,
    year_col: str,
    month_col: str,
) -> DataFrame:
    """Left join facts to ``rates`` on the join key and the calendar month of ``time_col``.

    ``year_col`` and ``month_col`` name the columns of ``rates`` that hold the effective period.
    """
    with_period = facts.withColumns(
        {year_col: year(time_col), month_col: month(time_col)}
    )
    return lookup(with_period, rates, [on, year_col, month_col]).drop(
        year_col, month_col
    )


def lookup_role_labels(
    df: DataFrame, labels: DataFrame, roles: Mapping[str, Column]
) -> DataFrame:
    """Resolve each role's id expression to a label, in a column named after the role.

    ``labels`` must have ``id`` and ``label`` columns. Unknown ids resolve to null.
    """
    with_ids = df.withColumns(
        {f"_id_of_{role}": role_id for role, role_id in roles.items()}
    )
    resolved = with_ids.drop(*roles)
    for role in roles:
        key = f"_id_of_{role}"
        role_labels = labels.select("id", "label").toDF(key, role)
        resolved = lookup(resolved, role_labels, key, probe=with_ids).drop(key)
    return resolved


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as its JSON length plus 8 bytes per column and per row."""
    return octet_length(to_json(struct("*"))) + 8 * (len(df.columns) + 1)
