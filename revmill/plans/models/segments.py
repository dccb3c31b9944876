"""Subscription segmentation by feature usage, and segment-based feature recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    size,
    sort_array,
    struct,
)

from revmill.functions.values import safe_divide
from revmill.operators.clustering import cluster_vectors, add_multi_hot_vectors
from revmill.operators.joins import lookup
from revmill.operators.ranking import top_n_per_key
from revmill.plans.revenue.subscriptions import collect_feature_sets
from revmill.sources.scratch import materialize


def collect_subscription_features(lines: DataFrame) -> DataFrame:
    """Collect all ``features`` ever billed to each subscription that has at least one."""
    return materialize(
        collect_feature_sets(lines.filter(isnotnull("feature_name")), "domain_name")
    )


def cluster_feature_sets(subscriptions: DataFrame, num_segments: int) -> DataFrame:
    """Return each distinct set of ``features`` with its ``subscriptions`` count and ``segment``.

    Clustering weighted distinct sets gives the same result as clustering every subscription, on
    far fewer rows.
    """
    set_counts = subscriptions.groupBy("features").agg(
        count("*").alias("subscriptions")
    )
    vectors = materialize(
        add_multi_hot_vectors(materialize(set_counts), "features", "vector"), "mixes"
    )
    return cluster_vectors(
        vectors, "vector", "subscriptions", num_segments, "segment"
    ).drop("vector")


def assign_segments(subscriptions: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Return each subscription's feature count and segment."""
    segmented = lookup(subscriptions, feature_sets, "features")
    return segmented.select(
        "domain_name", size("features").alias("feature_count"), "segment"
    )


def segment_profiles(feature_sets: DataFrame) -> DataFrame:
    """Return each segment's size and the count and share of its subscriptions with each feature."""
    sizes = feature_sets.groupBy("segment").agg(
        F.sum("subscriptions").alias("segment_size")
    )
    profiles = sizes.join(
        _count_feature_subscriptions(feature_sets, "segment"), "segment"
    )
    return profiles.withColumn("feature_share", safe_divide("holders", "segment_size"))


def recommend_features(
    subscriptions: DataFrame, feature_sets: DataFrame, top_n: int
) -> DataFrame:
    """Add ``suggested``: the most popular features in a subscription's segment that it lacks.

    Globally popular features pad the list and also form the ``popular`` baseline.
    Recommendations are computed once per distinct feature set. Rankings are truncated to ``top_n``
    plus the largest set size, since no subscription can exclude more features than that set has.
    """
    max_rank = top_n + (feature_sets.agg(F.max(size("features"))).first()[0] or 0)
    order = [desc("holders"), "feature_name"]
    global_ranking = (
        _count_feature_subscriptions(feature_sets)
        .orderBy(*order)
        .limit(max_rank)
        .agg(_features_by_popularity())
        .scalar()
    )
    top_features = top_n_per_key(
        _count_feature_subscriptions(feature_sets, "segment"),
        ["segment"],
        order,
        max_rank,
    )
    segment_rankings = top_features.groupBy("segment").agg(
        _features_by_popularity().alias("usual")
    )
    candidates = lookup(feature_sets, segment_rankings, "segment").withColumn(
        "overall", global_ranking
    )
    return lookup(
        subscriptions,
        candidates.select(
            "features",
            _top_missing_features(concat("usual", "overall"), top_n).alias("suggested"),
            _top_missing_features(col("overall"), top_n).alias("popular"),
        ),
        "features",
    )


def evaluate_recommendations(
    recommendations: DataFrame, holdout_lines: DataFrame
) -> dict:
    """Compute model and baseline hit rates among subscriptions that later adopted a feature."""
    holdout_features = collect_feature_sets(
        holdout_lines, "domain_name"
    ).withColumnRenamed("features", "later")
    adopted = array_except("later", "features")
    adopters = recommendations.join(holdout_features, "domain_name").filter(
        size(adopted) > 0
    )
    metrics = adopters.agg(
        count("*").alias("adopters"),
        avg(arrays_overlap("suggested", adopted).cast("int")).alias("hit_rate"),
        avg(arrays_overlap("popular", adopted).cast("int")).alias("baseline_hit_rate"),
    )
    return metrics.first().asDict()


def _count_feature_subscriptions(feature_sets: DataFrame, *keys: str) -> DataFrame:
    features = feature_sets.withColumn("feature_name", explode("features"))
    return features.groupBy(*keys, "feature_name").agg(
        F.sum("subscriptions").alias("holders")
    )


def _features_by_popularity() -> Column:
    ranking = sort_array(collect_list(struct(-col("holders"), "feature_name")))
    return ranking["feature_name"]


def _top_missing_features(ranking: Column, top_n: int) -> Column:
    return F.slice(array_except(ranking, "features"), 1, top_n)
