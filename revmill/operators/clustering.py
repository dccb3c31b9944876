"""Single-fit k-means clustering that rarely converges to a poor local optimum."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from revmill.functions.values import ColumnLike, recode
from revmill.operators.joins import lookup
from revmill.operators.ordered import position, apply_window_scans
from revmill.sources.scratch import materialize_with_metrics

CELLS_PER_CLUSTER = 5
# Seeded sampling depends on how points are partitioned, so the task count has its own setting.
FIT_TASKS_CONF_KEY = "spark.revmill.clusteringTasks"
DEFAULT_FIT_TASKS = 8


def cluster_vectors(
    df: DataFrame,
    vector_col: str,
    weight: ColumnLike,
    n_clusters: int,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add a cluster id column, numbered from 0 in descending order of total weight.

    Spark fits several micro-clusters (cells) per requested cluster on the weighted distinct
    vectors, and the few centroids are then merged using Ward linkage. This is cheaper than
    restarting from many seeds.
    """
    weighted_vectors = df.groupBy(vector_col).agg(F.sum(weight).alias("weight"))
    points, metrics = materialize_with_metrics(
        weighted_vectors, "points", points=count("*")
    )
    if metrics["points"] < 2:
        return df.withColumn(output_col, lit(0))
    n_cells = min(n_clusters * CELLS_PER_CLUSTER, metrics["points"])
    model = KMeans(
        featuresCol=vector_col,
        weightCol="weight",
        predictionCol=output_col,
        k=n_cells,
        initMode="random",
        maxIter=10,
        seed=seed,
    ).fit(_order_deterministically(points, vector_col))
    weights = dict(model.transform(points).groupBy(output_col).sum("weight").collect())
    clusters = _merge_cells(np.array(model.clusterCenters()), weights, n_clusters)
    cell_to_cluster = {
        cell: label for label, cells in enumerate(clusters) for cell in cells
    }
    return model.transform(df).withColumn(
        output_col, recode(output_col, cell_to_cluster)
    )


def add_multi_hot_vectors(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a sparse multi-hot encoding of ``input_col``. Expects distinct rows and non-empty arrays.

    Elements are indexed in a DataFrame, so their cardinality is unbounded. Spark has no function
    that builds a sparse vector, so the vector is parsed from JSON instead.
    """
    keyed = df.withColumn("_set", sha2(to_json(input_col), 256))
    exploded = keyed.select("_set", explode(input_col).alias("member"))
    vocabulary = apply_window_scans(
        exploded.select("member").distinct(), [], ["member"], place=position()
    )
    grouped = lookup(exploded, vocabulary, "member").groupBy("_set")
    indices = grouped.agg(sort_array(collect_set(col("place") - 1)).alias(output_col))
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(vocabulary.count()).alias("size"),
        col(output_col).alias("indices"),
        array_repeat(lit(1.0), size(output_col)).alias("values"),
    )
    parsed = from_json(to_json(array(sparse_struct)), ArrayType(VectorUDT()))
    return keyed.join(indices.withColumn(output_col, parsed[0]), "_set").drop("_set")


def _order_deterministically(points: DataFrame, vector_col: str) -> DataFrame:
    """Partition and sort points by vector hash so that their layout depends only on the values."""
    vector_hash = xxhash64(vector_col)
    n_partitions = int(
        points.sparkSession.conf.get(FIT_TASKS_CONF_KEY, str(DEFAULT_FIT_TASKS))
    )
    return points.repartition(n_partitions, vector_hash).sortWithinPartitions(
        vector_hash
    )


def _merge_cells(
    centroids: np.ndarray, weights: dict[int, float], n_clusters: int
) -> list[list[int]]:
    def total_weight(group: list[int]) -> float:
        return float(sum(weights[cell] for cell in group))

    def centroid(group: list[int]) -> np.ndarray:
        return np.average(
            centroids[group], axis=0, weights=[weights[cell] for cell in group]
        )

    def ward_distance(pair: tuple[list[int], list[int]]) -> float:
        left, right = pair
        return np.square(centroid(left) - centroid(right)).sum() / (
            1 / total_weight(left) + 1 / total_weight(right)
        )

    groups = [[cell] for cell in sorted(weights)]
    while len(groups) > n_clusters:
        left, right = min(combinations(groups, 2), key=ward_distance)
        groups = [group for group in groups if group not in (left, right)] + [
            left + right
        ]
    return sorted(groups, key=total_weight, reverse=True)
