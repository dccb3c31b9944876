"""Approximate maximum inner product search using a k-means tree.

The tree is fitted on a bounded sample and broadcast. Every vector is assigned to a leaf, and rows
are range-partitioned by leaf into equal-sized *shards*, which combines small leaves and splits large
ones. A query is routed only to the shards of the leaves it probes. The number of leaves to probe is
calibrated on a sample of the queries against an exact search of all rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from revmill.llm.arrays import (
    lengths_to_offsets,
    to_ragged_array,
    parent_row_indices,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from revmill.llm.kmeans_tree import KMeansTree
from revmill.llm.tasks import TaskSchema, prepare_workers, store
from revmill.llm.waves import salted_cogroup

QUERIES_AT_ONCE, PAIRS_AT_ONCE = 256, 1 << 13
MIN_LEAF_POINTS = 16
# Well above the rounding error of a matrix product, relative to the norms of its vectors.
ROUNDING_TOLERANCE = 1e-11

MATCH_SCHEMA = TaskSchema(
    query_id=pa.int64(), vec_id=pa.int64(), score=pa.float64(), leaf=pa.int32()
)
ROUTE_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())}))


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching an index.

    The tree is fitted on a sample with at most ``sample_values`` vector components in total. The
    target leaf size is the larger of ``leaf_rows`` and the square root of the row count. The probe
    count grows until ``calibration_queries`` sampled queries exceed ``recall`` by two standard errors.
    """

    branching: int = 32
    leaf_rows: int = 128
    sample_values: int = 1 << 22
    shard_rows: int = 8192
    calibration_queries: int = 400
    recall: float = 0.95


class TreeIndex:
    """A vector index over the columns ``vec_id`` and ``embedding``; other columns are ignored.

    A row is excluded if its id is null, or its vector is null, zero, has a null or non-finite
    component, or is not of the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """

    def __init__(
        self, embeddings: DataFrame, config: IndexConfig = IndexConfig()
    ) -> None:
        self._spark = embeddings.sparkSession
        self._indexing = config
        prepare_workers(self._spark)
        dimension_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        self._dimensions, n_rows = most_common or (0, 0)
        if n_rows:
            self._build(self._distinct(embeddings), n_rows)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k`` matches per query, or fewer only if fewer exist.

        Queries use the same columns and validation as indexed rows, and never match their own id.
        Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the inner product summed
        in double precision in component order. Ties are broken by the smaller id.
        """
        valid_queries, metrics = store(self._distinct(queries), "queries")
        if not metrics["rows"]:
            matches = self._spark.createDataFrame(
                MATCH_SCHEMA.table(), MATCH_SCHEMA.spark
            )
        else:
            sample = _sample_vectors(
                valid_queries,
                metrics["rows"],
                self._indexing.calibration_queries,
                "calibration",
            )
            matches = self._visit(valid_queries, self._calibrate(sample, k), k)
        return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")

    def _distinct(self, embeddings: DataFrame) -> DataFrame:
        valid_vectors = _filter_valid_embeddings(embeddings).filter(
            F.size("vector") == self._dimensions
        )
        return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))

    def _build(self, vectors: DataFrame, n_rows: int) -> None:
        config = self._indexing
        sample = _sample_vectors(
            vectors, n_rows, max(config.sample_values // self._dimensions, 1), "tree"
        )
        leaf_fraction = max(config.leaf_rows, math.sqrt(n_rows)) / n_rows
        leaf_points = max(round(leaf_fraction * len(sample)), MIN_LEAF_POINTS)
        fitted_tree = KMeansTree(
            _to_matrix(sample["vector"]), n_rows, leaf_points, config.branching
        )
        self._tree = tree = self._spark.sparkContext.broadcast(fitted_tree)

        @arrow_udf("int")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.assign(_to_matrix(batch)))

        rows, _ = store(vectors.withColumn("leaf", assign_leaves("vector")), "vectors")
        leaf_counts = rows.groupBy("leaf").count().toArrow()
        sizes = np.zeros(fitted_tree.n_leaves, np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        self._leaf_bounds = lengths_to_offsets(sizes)
        leaf_ranges = {
            "leaf": np.arange(len(sizes)),
            "first": self._leaf_bounds[:-1],
            "size": sizes,
        }
        position = col("first") + pmod(xxhash64("id"), "size")
        shard = floor(position / config.shard_rows).alias("shard")
        joined = rows.join(
            broadcast(self._spark.createDataFrame(pa.table(leaf_ranges))), "leaf"
        )
        self._rows = joined.select(shard, "leaf", "id", "vector")

    def _calibrate(self, sample: pa.Table, k: int) -> int:
        """Return the number of leaves to probe for the sampled queries to reach the target recall."""
        broadcast_sample = self._spark.sparkContext.broadcast(sample)
        shard_rows = self._indexing.shard_rows

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in _split_into_chunks(batch, shard_rows):
                    for queries in _split_into_chunks(
                        broadcast_sample.value, QUERIES_AT_ONCE
                    ):
                        all_pairs = (np.arange(len(queries)), slice(0, len(rows)))
                        yield _find_top_k_matches(queries, rows, [all_pairs], k)

        ground_truth = _rank_top_k(
            self._rows.mapInArrow(brute_force_search, MATCH_SCHEMA.spark), k
        )
        leaf_counts: dict[int, Counter[int]] = defaultdict(Counter)
        for query_id, leaf in ground_truth.select("query_id", "leaf").collect():
            leaf_counts[query_id][leaf] += 1
        vectors = dict(
            zip(sample["id"].to_pylist(), _to_matrix(sample["vector"]), strict=True)
        )
        traversals = [
            (self._tree.value.best_bins(vectors[key]), leaf_counts[key])
            for key in sorted(leaf_counts)
        ]
        n_expected = np.array([counts.total() for _, counts in traversals])
        n_probes, n_found = 0, np.zeros(len(traversals))
        while traversals and _recall_lower_bound(n_found / n_expected) < min(
            self._indexing.recall, 1
        ):
            step = max(n_probes // 16, 1)
            n_found += [
                sum(counts[leaf] for leaf in islice(leaves, step))
                for leaves, counts in traversals
            ]
            n_probes += step
        return n_probes

    def _visit(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        tree = self._tree
        offsets = self._leaf_bounds.tolist()
        shard_rows = self._indexing.shard_rows

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_shard = defaultdict(list)
            n_candidates = 0
            for n_visited, leaf in enumerate(tree.value.best_bins(query)):
                if n_visited >= n_probes and n_candidates > k:
                    break
                start, stop = offsets[leaf : leaf + 2]
                n_candidates += stop - start
                for shard in range(start // shard_rows, (stop - 1) // shard_rows + 1):
                    leaves_by_shard[shard].append(leaf)
            return list(leaves_by_shard.items())

        @arrow_udf("array<struct<shard: long, leaves: array<int>>>")
        def route_queries(batch: pa.Array) -> pa.Array:
            return pa.array(map(route_query, _to_matrix(batch)), ROUTE_TYPE)

        def search_shard(rows: pa.Table, shard_queries: pa.Table) -> pa.Table:
            sorted_rows = rows.sort_by("leaf")
            matches = [
                _find_top_k_matches(
                    chunk, sorted_rows, _group_queries_by_leaf(chunk, sorted_rows), k
                )
                for chunk in _split_into_chunks(shard_queries, QUERIES_AT_ONCE)
                if len(rows)
            ]
            return pa.Table.from_batches(matches, MATCH_SCHEMA.arrow)

        routed, _ = store(
            queries.withColumn("route", route_queries("vector")), "routes"
        )
        shard_queries = routed.select("id", "vector", inline("route"))
        cogrouped = salted_cogroup(
            self._rows, shard_queries, "shard", "id", lit(1 / shard_rows)
        )
        return cogrouped.applyInArrow(search_shard, MATCH_SCHEMA.spark)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", isnull)
    return rows.filter(
        isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, max_samples: int, salt: str
) -> pa.Table:
    """Sample between 1 and ``max_samples`` vectors, ordered by a salted hash of their ids.

    Samples with different salts are independent. Calibration relies on this, because points used to
    fit the tree find their neighbours in fewer probes than other queries do.
    """
    uniform = shiftrightunsigned(xxhash64(lit(salt), "id"), 11) / float(1 << 53)
    sample = (
        vectors.filter(uniform < 2 * max_samples / n_rows)
        .orderBy(uniform, "id")
        .limit(max_samples)
        .toArrow()
    )
    return (
        sample
        if len(sample)
        else vectors.orderBy(uniform, "id").limit(max_samples).toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_ragged_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _split_into_chunks(
    rows: pa.Table | pa.RecordBatch, size: int
) -> list[pa.Table | pa.RecordBatch]:
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


def _recall_lower_bound(recalls: np.ndarray) -> float:
    return recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))


def _group_queries_by_leaf(
    queries: pa.Table, sorted_rows: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each leaf in ``sorted_rows``, yield the indices of queries probing it and its row slice."""
    probed_leaves, offsets = to_ragged_array(queries["leaves"])
    query_indices = parent_row_indices(np.diff(offsets))
    leaves = sorted_rows["leaf"].to_numpy()
    for start, length in zip(
        *run_starts_and_lengths(run_start_mask(leaves)), strict=True
    ):
        yield query_indices[probed_leaves == leaves[start]], slice(
            start, start + length
        )


def _find_top_k_matches(
    queries: pa.Table,
    rows: pa.Table,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among the rows it probes.

    A matrix product can round the same pair differently depending on its position, so it is only
    used to select candidates. These are rescored in a fixed order so identical vectors tie exactly.
    """
    query_matrix = _to_matrix(queries["vector"])
    row_matrix = _to_matrix(rows["vector"])
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )
    top_scores = np.full((len(query_matrix), k), -np.inf)
    candidates = []
    for query_group, row_slice in probes:
        scores = query_matrix[query_group] @ row_matrix[row_slice].T
        ids_differ = query_ids[query_group, None] != row_ids[row_slice]
        scores[~ids_differ] = -np.inf
        top_scores[query_group] = np.partition(
            np.hstack([top_scores[query_group], scores]), -k
        )[:, -k:]
        thresholds = top_scores[query_group].min(axis=1) - tolerance[query_group]
        query_idx, row_idx = np.nonzero(ids_differ & (scores >= thresholds[:, None]))
        candidates.append(
            (
                query_group[query_idx],
                row_slice.start + row_idx,
                scores[query_idx, row_idx],
            )
        )
    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
    keep_mask = scores >= (top_scores.min(axis=1) - tolerance)[query_idx]
    query_idx = query_idx[keep_mask]
    row_idx = row_idx[keep_mask]
    scores = scores[keep_mask]
    for start in range(0, len(scores), PAIRS_AT_ONCE):
        chunk = slice(start, start + PAIRS_AT_ONCE)
        scores[chunk] = np.cumsum(
            query_matrix[query_idx[chunk]] * row_matrix[row_idx[chunk]], axis=1
        )[:, -1]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    starts, counts = run_starts_and_lengths(run_start_mask(query_idx[order]))
    top_k = order[concat_ranges(starts, np.minimum(counts, k))]
    return MATCH_SCHEMA.batch(
        query_id=query_ids[query_idx[top_k]],
        vec_id=row_ids[row_idx[top_k]],
        score=scores[top_k],
        leaf=rows["leaf"].to_numpy()[row_idx[top_k]],
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
