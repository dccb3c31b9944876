"""Connected components by randomised contraction.

Each iteration replaces every node with whichever of itself and its neighbours has the smallest
hash, then drops the resulting self-loops. A constant fraction of the nodes is expected to be
eliminated regardless of topology, so long chains take O(log n) iterations over a shrinking
graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from revmill.operators.joins import lookup_role_labels
from revmill.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked node's ``id`` and component ``label``, given edges ``(a, b)``.

    The label is the id of one of the component's nodes.
    """
    edges, n_edges = _materialize_edges(edges)
    contractions = []
    while n_edges or not contractions:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        edges, n_edges = _materialize_edges(
            lookup_role_labels(edges, leaders, {"a": col("a"), "b": col("b")})
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved = lookup_role_labels(contraction, labels, {"final": col("label")})
        labels = resolved.select("id", coalesce("final", "label").alias("label"))
    return materialize(labels, "components")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        undirected.distinct(), "edges", edges=count("*")
    )
    return materialized, metrics["edges"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("id"), least(*priorities).alias("draw")
        )
        .groupBy("id")
        .agg(F.min("draw")["node"].alias("label"))
    )
