"""An exact Jaccard self-join of documents on word shingles, using count-vector R-trees.

Distinct shingle sets are partitioned into *tiles* of bounded size, each indexed by one tree
(``count_tree``). Similar pairs are found by searching a tree and verifying the unpruned candidates.
A set probes its own tile, and probes another only if the two share a *prefix* token: with tokens
ordered by corpus frequency, similar sets must share one of their few rarest tokens. Most documents
have only unique tokens in their prefix and are never assigned to a tile.

When computing connected components, sets that are already connected are never compared. Each tile
first finds its local components, then one representative per component probes other tiles, so the
cost of a near-duplicate cluster is linear in its size. Shingles are compared by 64-bit hashes and
whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from revmill.llm.arrays import lengths_to_offsets, to_ragged_array, to_list_array
from revmill.llm.blocks import DocumentBlocks, HashFrequencies
from revmill.llm.columns import unpack_row
from revmill.llm.count_tree import CountTree
from revmill.llm.tasks import SLICE_BYTES, TaskSchema, store
from revmill.llm.waves import salted_cogroup
from revmill.llm.words import WHITESPACE, build_shingle_sets, split_words
from revmill.operators.components import connected_components
from revmill.operators.joins import lookup
from revmill.operators.ordered import running_sum, apply_window_scans

TOKEN_LIST_TYPE = pa.list_(pa.int64())

# ``key`` identifies a shingle set. Only sets that could have a match get a key and tokens.
PROFILE_SCHEMA = TaskSchema(
    block=pa.int64(),
    row=pa.int64(),
    doc_id=pa.int64(),
    size=pa.int64(),
    key=pa.binary(),
    n_shared=pa.int64(),
    least_shared=pa.int64(),
    shared=TOKEN_LIST_TYPE,
    prefix=TOKEN_LIST_TYPE,
)
TILE_SCHEMA = TaskSchema(
    tile=pa.int64(),
    key=pa.binary(),
    label=pa.binary(),
    load=pa.float64(),
    size=pa.int64(),
    shared=TOKEN_LIST_TYPE,
    prefix=TOKEN_LIST_TYPE,
)
EDGE_SCHEMA = TaskSchema(a=pa.binary(), b=pa.binary(), similarity=pa.float64())
KEEP_FLAG_SCHEMA = TaskSchema(stays=pa.bool_())


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two documents match if their Jaccard similarity is at least ``percent`` / 100.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. The other fields control partitioning and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    groups: int = 256
    tile_tokens: int = 1 << 19
    block_bytes: int = SLICE_BYTES
    bucket_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )


class JaccardJoin:
    """A similarity self-join over documents with the columns ``doc_id`` and ``text``.

    A text that is null or has no words matches nothing. Rows are identified by position rather than
    id, so duplicate rows match each other, and a null id is treated like any other.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._similarity = similarity
        self._blocks = DocumentBlocks(documents, similarity.block_bytes)
        self._profiles = _build_profiles(self._blocks, similarity)

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id)."""
        component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._grouped().select(
            "doc_id", col("size").alias("n_shingles"), component_id
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id in each component."""

        def build_keep_flags(
            rows: pa.RecordBatch, dropped: pa.Table
        ) -> dict[str, np.ndarray]:
            keep_mask = np.ones(len(rows), bool)
            keep_mask[dropped["row"].to_numpy()] = False
            return {"stays": keep_mask}

        duplicates = self._grouped().filter("first.block <> block OR first.row <> row")
        flagged = self._blocks.annotate(
            duplicates.select("block", "row"), build_keep_flags, KEEP_FLAG_SCHEMA
        )
        return unpack_row(flagged.filter("stays"))

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id`` (smallest id with the same shingle set)."""
        members = lookup(
            self._profiles.select("doc_id", "key"), self._class_ids(), "key"
        )
        return members.select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of ``classes`` as ``class_a``, ``class_b`` and ``similarity``."""
        similarity = self._similarity

        def self_join_tile(tile: pa.Table) -> pa.Table:
            return _find_similar_pairs(tile, None, similarity, merge=False)[0]

        tiles, _ = store(_assign_tiles(self._profiles, similarity), "tiles")
        edges = tiles.groupBy("tile").applyInArrow(self_join_tile, EDGE_SCHEMA.spark)
        if (
            cross_tile_edges := _visit(
                tiles, _build_exhaustive_probes(tiles), similarity, merge=False
            )
        ) is not None:
            edges = edges.union(cross_tile_edges)
        edges = edges.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        ).distinct()
        edges, _ = store(edges, "links")
        for endpoint in "ab":
            class_ids = self._class_ids().toDF(endpoint, f"id_{endpoint}")
            edges = lookup(edges, class_ids, endpoint, spread_by=["a", "b"])
        return edges.select(
            least("id_a", "id_b").alias("class_a"),
            greatest("id_a", "id_b").alias("class_b"),
            "similarity",
        )

    def _class_ids(self) -> DataFrame:
        return self._profiles.groupBy("key").agg(F.min("doc_id").alias("class_id"))

    def _grouped(self) -> DataFrame:
        """Return each row with the ``first`` row of its component (null for rows without a key)."""
        rows = self._profiles.select("block", "row", "doc_id", "size", "key")
        keyed = rows.filter(isnotnull("key"))
        labels = _label_components(
            _assign_tiles(self._profiles, self._similarity), self._similarity
        )
        labelled, _ = store(
            lookup(keyed, labels, "key", spread_by=["block", "row"]), "members"
        )
        sort_key = struct(isnull("doc_id"), "doc_id", "block", "row")
        first_rows = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
        joined = lookup(labelled, first_rows, "label", spread_by=["block", "row"])
        return joined.unionByName(rows.filter(isnull("key")), allowMissingColumns=True)


def _build_profiles(blocks: DocumentBlocks, similarity: SimilarityConfig) -> DataFrame:
    buckets = blocks.buckets(similarity.bucket_bytes)

    def extract_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            split_words(rows["text"], WHITESPACE), similarity.shingle_words
        )

    def profile_block(
        block: int, rows: pa.RecordBatch, hash_counts: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        hashes, offsets = extract_shingles(rows)
        frequencies = HashFrequencies(hash_counts, buckets).counts(hashes)
        yield PROFILE_SCHEMA.batch(
            block=np.full(len(rows), block),
            row=np.arange(len(rows)),
            doc_id=rows["doc_id"],
            **_build_set_columns(
                hashes.view(np.int64), offsets, frequencies, similarity.percent
            ),
        )

    hash_counts = blocks.count_repeats(lambda rows: extract_shingles(rows)[0], buckets)
    return store(
        blocks.deliver(hash_counts, profile_block, PROFILE_SCHEMA), "profiles"
    )[0]


def _build_set_columns(
    tokens: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict[str, object]:
    """Build the set columns of ``PROFILE_SCHEMA``. Only a set's first occurrence stores tokens."""
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    n_shared = np.diff(lengths_to_offsets(is_shared)[offsets])
    min_overlap = -(-sizes * percent // 100)
    keys = [None] * len(sizes)
    min_hashes = np.zeros(len(sizes), np.int64)
    shared = [tokens[:0]] * len(sizes)
    prefixes = [tokens[:0]] * len(sizes)
    seen_keys = set()
    for row in np.flatnonzero((sizes > 0) & (n_shared >= min_overlap)):
        span = slice(offsets[row], offsets[row + 1])
        keys[row] = xxh3_128_digest(tokens[span])
        shared_tokens = tokens[span][is_shared[span]]
        counts = frequencies[span][is_shared[span]]
        min_hashes[row] = shared_tokens.min()
        if keys[row] not in seen_keys:
            seen_keys.add(keys[row])
            shared[row] = np.sort(shared_tokens)
            prefixes[row] = shared_tokens[
                np.lexsort((shared_tokens, counts))[
                    : n_shared[row] - min_overlap[row] + 1
                ]
            ]
    columns = {
        "size": sizes,
        "key": keys,
        "n_shared": n_shared,
        "least_shared": min_hashes,
    }
    for name, token_lists in (("shared", shared), ("prefix", prefixes)):
        columns[name] = to_list_array(
            np.concatenate(token_lists), lengths_to_offsets(list(map(len, token_lists)))
        )
    return columns


def _assign_tiles(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Partition distinct sets into tiles, ordered by minimum shared hash to colocate similar sets."""
    keyed = profiles.filter(isnotnull("key"))
    weight = col("n_shared") + similarity.groups
    set_weights = keyed.select("key", "least_shared", weight.alias("weight")).distinct()
    running_totals = apply_window_scans(
        set_weights, [], ["least_shared", "weight", "key"], end=running_sum("weight")
    )
    tiles = running_totals.select(
        "key",
        col("key").alias("label"),
        floor((col("end") - 1) / similarity.tile_tokens).alias("tile"),
        (col("weight") / similarity.tile_tokens).alias("load"),
    )
    sets = keyed.filter(size("prefix") > 0).select("key", "size", "shared", "prefix")
    return sets.dropDuplicates(["key"]).join(tiles, "key")


def _label_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's ``key`` and the ``label`` of its connected component."""

    def label_local_components(tile: pa.Table) -> pa.Table:
        _, labels = _find_similar_pairs(tile, None, similarity, merge=True)
        labelled = tile.drop_columns("label").append_column("label", labels)
        return labelled.select(TILE_SCHEMA.arrow.names).cast(TILE_SCHEMA.arrow)

    tiles, _ = store(
        sets.groupBy("tile").applyInArrow(label_local_components, TILE_SCHEMA.spark),
        "tiles",
    )
    tiles = _merge_component_labels(
        tiles, _visit(tiles, _build_initial_probes(tiles), similarity, merge=True)
    )
    edges = _visit(tiles, _build_exhaustive_probes(tiles), similarity, merge=True)
    return _merge_component_labels(tiles.select("key", "label"), edges)


def _merge_component_labels(sets: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Relabel the sets so that components connected by ``edges`` share one ``label``."""
    if edges is None:
        return sets
    label_mapping = connected_components(edges).toDF("label", "merged")
    joined = lookup(sets, label_mapping, "label", spread_by=["key"])
    relabelled = joined.withColumn("label", coalesce("merged", "label")).drop("merged")
    return store(relabelled, "relabelled")[0]


def _build_postings(tiles: DataFrame, *extra_cols: str) -> DataFrame:
    return tiles.select(
        explode("prefix").alias("token"), "key", "tile", "label", *extra_cols
    )


def _build_initial_probes(tiles: DataFrame) -> DataFrame:
    """Per prefix token, route component representatives to the tile of the largest such component."""
    component_sizes = tiles.groupBy(col("label").alias("key")).count()
    representative_postings = _build_postings(
        tiles.join(component_sizes, "key"), "count"
    )
    tokens = representative_postings.groupBy("token").agg(
        F.max(struct("count", "tile"))["tile"].alias("target"),
        (F.min("tile") < F.max("tile")).alias("is_spread"),
    )
    routed = lookup(
        representative_postings,
        tokens.filter("is_spread"),
        "token",
        "inner",
        spread_by=["key"],
    )
    return routed.filter("target <> tile").select("key", "target").distinct()


def _build_exhaustive_probes(tiles: DataFrame) -> DataFrame:
    """Build cross-tile probes covering every pair of unconnected sets that share a prefix token.

    For each token, the label with the highest count in any one tile is the ``host``, and its sets
    do not probe. Other sets probe the tiles where the host has the token, and earlier tiles with it.
    """
    postings = _build_postings(tiles)
    posting_counts, _ = store(
        postings.groupBy("token", "tile", "label").count(), "holders"
    )
    spans_tiles_and_labels = (F.min("tile") < F.max("tile")) & (
        F.min("label") < F.max("label")
    )
    tokens = posting_counts.groupBy("token").agg(
        spans_tiles_and_labels.alias("is_contested"),
        F.max(struct("count", "label"))["label"].alias("host"),
    )
    candidate_tokens, _ = store(
        tokens.filter("is_contested").select("token", "host"), "contested"
    )
    targets = (
        lookup(
            posting_counts,
            candidate_tokens,
            "token",
            "inner",
            spread_by=["label", "tile"],
        )
        .groupBy("token", col("tile").alias("target"))
        .agg(
            bool_or(col("label") == col("host")).alias("has_host"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("sole_label"),
        )
    )
    probe_postings = lookup(
        postings, candidate_tokens, "token", "inner", spread_by=["key"]
    ).filter("label <> host")
    routed = lookup(
        probe_postings, targets, "token", "inner", probe=postings, spread_by=["key"]
    )
    probe_condition = (
        "target <> tile AND (has_host OR target < tile) AND NOT label <=> sole_label"
    )
    return routed.filter(probe_condition).select("key", "target").distinct()


def _visit(
    tiles: DataFrame, visits: DataFrame, similarity: SimilarityConfig, *, merge: bool
) -> DataFrame | None:
    """Run the probes in ``visits`` and return the materialized edges, or None if there are none."""

    def probe_tile(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        return _find_similar_pairs(build_side, probe_side, similarity, merge=merge)[0]

    sets = tiles.drop("prefix")
    routed_sets = lookup(visits, sets.drop("tile"), "key", "inner", probe=tiles)
    probe_sets, metrics = store(
        routed_sets.withColumnRenamed("target", "tile"), "guests"
    )
    if not metrics["rows"]:
        return None
    cogrouped = salted_cogroup(sets, probe_sets, "tile", "key", col("load"))
    edges, metrics = store(
        cogrouped.applyInArrow(probe_tile, EDGE_SCHEMA.spark), "links"
    )
    return edges if metrics["rows"] else None


def _find_similar_pairs(
    build_side: pa.Table,
    probe_side: pa.Table | None,
    similarity: SimilarityConfig,
    *,
    merge: bool,
) -> tuple[pa.Table, pa.Array]:
    """Index ``build_side`` and probe it with ``probe_side``, or self-join if that is None.

    Returns the edges, as pairs of labels, and the final label of every set. With ``merge``, each
    edge merges two components, so the edges form a spanning forest.
    """
    sides = [build_side] if probe_side is None else [build_side, probe_side]
    sets = pa.concat_tables(
        [side.select(["label", "size", "shared"]) for side in sides],
        promote_options="permissive",
    )
    sizes = sets["size"].to_numpy()
    tree = CountTree(
        *to_ragged_array(sets["shared"]),
        sizes,
        len(build_side),
        similarity.percent,
        similarity.groups,
    )
    encoded_labels = sets["label"].combine_chunks().dictionary_encode()
    labels = encoded_labels.indices.to_numpy().copy()
    probes = np.arange(0 if probe_side is None else len(build_side), len(sets))
    matches = []
    for probe, member, overlap in tree.links(probes, labels):
        matches.append(
            (labels[probe], labels[member], overlap, sizes[probe] + sizes[member])
        )
        if merge:
            labels[labels == labels[probe]] = labels[member]
    a, b, overlaps, size_sums = np.array(matches, np.int64).reshape(-1, 4).T
    edges = EDGE_SCHEMA.table(
        a=encoded_labels.dictionary.take(a),
        b=encoded_labels.dictionary.take(b),
        similarity=overlaps / (size_sums - overlaps),
    )
    return edges, encoded_labels.dictionary.take(labels)
