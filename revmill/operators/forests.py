"""Traversal of parent-child hierarchies of any depth by pointer doubling.

Each iteration doubles the distance from a node to its known ancestor, so a depth of a million takes
twenty iterations, and resolved nodes are excluded from later ones. If an iteration resolves no
node, all remaining nodes are in or below a cycle. Nodes have a unique ``id`` column and a
``parent_id`` column. A root is a node whose parent is null or missing from the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from revmill.functions.values import zero_if_null
from revmill.operators.joins import lookup
from revmill.sources.scratch import materialize, materialize_with_metrics

SOUND, ORPHANED, CYCLE = "ok", "orphaned", "cycle"


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root_id``, ``depth`` and the ``link_state`` of its path to the root.

    The state is ``ok``, ``orphaned`` if the root references a missing parent, or ``cycle`` if there
    is no root, in which case root and depth are null.
    """
    state = materialize(
        nodes.select(
            "id",
            col("id").alias("root_id"),
            lit(0).cast("bigint").alias("depth"),
            col("parent_id").alias("above"),
            when(isnull("parent_id"), SOUND).alias("link_state"),
        ),
        "roots",
    )
    is_pending = isnull("link_state")
    resolved = state.filter(~is_pending)
    while True:
        pending = state.filter(is_pending)
        state, metrics = materialize_with_metrics(
            _jump_pointers(pending, resolved.unionByName(pending)),
            "roots",
            open=count_if(is_pending),
            finished=count_if(~is_pending),
        )
        resolved = resolved.unionByName(state.filter(~is_pending))
        if not metrics["open"] or not metrics["finished"]:
            cyclic = state.filter(is_pending).select(
                "id", lit(CYCLE).alias("link_state")
            )
            return resolved.drop("above").unionByName(cyclic, allowMissingColumns=True)


def aggregate_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each node's ``height`` and its ``measures`` summed over itself and all descendants.

    Nodes in or below a cycle are excluded. No transitive closure is built: a node whose totals
    cover ``stride`` levels propagates them to its ancestor ``stride`` levels up, whose totals
    then cover twice as many.
    """
    initial_state = nodes.select(
        "id", col("parent_id").alias("above"), lit(0).alias("height"), *measures
    )
    state = materialize(initial_state, "subtrees")
    finalized = []
    stride = 1
    reached_root = isnull("above")
    while True:
        state, metrics = materialize_with_metrics(
            _propagate_to_ancestors(state, measures, stride),
            "subtrees",
            open=count_if(~reached_root),
            finished=count_if(reached_root & col("gave")),
        )
        if not metrics["open"] or not metrics["finished"]:
            rooted = reduce(
                DataFrame.unionByName, finalized, state.filter(reached_root)
            )
            return rooted.select("id", "height", *measures)
        is_final = reached_root & ~col("received")
        finalized.append(state.filter(is_final))
        state, stride = state.filter(~is_final), stride * 2


def _jump_pointers(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Extend each pending node's path with the full path of the ancestor it points to."""
    paths = all_nodes.select(
        col("id").alias("above"), struct(all_nodes.drop("id").columns).alias("path")
    )
    return lookup(pending, paths, "above", spread_by=["id"]).select(
        "id",
        coalesce("path.root_id", "root_id").alias("root_id"),
        (col("depth") + zero_if_null(col("path.depth") + 1)).alias("depth"),
        "path.above",
        when(isnull("path"), ORPHANED)
        .otherwise(col("path.link_state"))
        .alias("link_state"),
    )


def _propagate_to_ancestors(
    state: DataFrame, measures: Sequence[str], stride: int
) -> DataFrame:
    descendants = state.filter(isnotnull("above"))
    sums = [F.sum(name).alias(name) for name in measures]
    descendant_totals = descendants.groupBy(col("above").alias("id")).agg(
        struct(F.max("height").alias("height"), *sums).alias("below")
    )
    next_hops = descendants.select(
        col("id").alias("above"), col("above").alias("beyond")
    )
    joined = lookup(state, next_hops, "above", spread_by=["id"]).join(
        descendant_totals, "id", "left"
    )
    return joined.select(
        "id",
        col("beyond").alias("above"),
        coalesce(col("below.height") + stride, "height").alias("height"),
        *[(col(name) + zero_if_null(f"below.{name}")).alias(name) for name in measures],
        isnotnull("above").alias("gave"),
        isnotnull("below").alias("received"),
    )
