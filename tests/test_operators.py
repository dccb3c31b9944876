"""Test DataFrame operators against brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    unhex,
    zeroifnull,
)

from revmill.operators import forests, id_matching, joins, ordered, temporal
from revmill.operators.components import connected_components
from revmill.operators.medians import median_and_totals
from revmill.operators.ranking import top_n_per_key
from revmill.operators.similarity import find_single_edit_pairs
from revmill.session import session_settings
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

KEYS = ["hot"] * 12 + [None] * 3 + [f"k{number}" for number in range(60)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_scans_across_partitions_match_native_windows(splitting, keys):
    choose = Random(1).choice
    rows = [
        (choose(KEYS), choose([None, 1, 2]), n, choose([None, None, -1, 1, 2]))
        for n in range(150)
    ]
    df = create_df(splitting, rows, "key string, day int, id int, x int")
    window = Window.partitionBy(*keys).orderBy("day", "id")
    scan_cases = {
        "position": (ordered.position(), row_number().over(window)),
        "sum": (ordered.running_sum("x"), zeroifnull(F.sum("x").over(window))),
        "min": (ordered.running_min("x"), F.min("x").over(window)),
        "all": (ordered.group_sum("x"), F.sum("x").over(Window.partitionBy(*keys))),
        "first": (ordered.first_value("x"), first("x").over(window)),
        "previous": (ordered.previous_value("x"), lag("x").over(window)),
        "next": (ordered.next_value("x"), lead("x").over(window)),
    }
    with session_settings(splitting, {"spark.sql.shuffle.partitions": "16"}):
        result_df = ordered.apply_window_scans(
            df,
            keys,
            ["day", "id"],
            **{name: pair[0] for name, pair in scan_cases.items()},
        )
    assert "_carry_" in get_physical_plan(result_df)
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(
            df.withColumns({name: pair[1] for name, pair in scan_cases.items()})
        ),
    )


def test_ties_share_rank_across_partitions(splitting):
    df = splitting.range(40).withColumn("score", col("id") % 7)
    ranked_df = ordered.apply_window_scans(df, [], ["score"], place=ordered.rank())
    expected = {n: 1 + sum(other % 7 < n % 7 for other in range(40)) for n in range(40)}
    assert collect_by_key(ranked_df, "id", "place") == expected


def test_skewed_group_is_split_across_partitions(splitting):
    df = splitting.range(3000).withColumn("key", expr("IF(id % 3 = 0, -1, id)"))
    with session_settings(splitting, {"spark.sql.shuffle.partitions": "16"}):
        result_df = ordered.apply_window_scans(
            df, ["key"], ["id"], place=ordered.position()
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in result_df.select(
                spark_partition_id(), "place"
            ).collect()
        )
    assert max(partition_sizes.values()) < 500


def test_medians_are_exact(splitting):
    choose = Random(2).choice
    rows = [
        (choose(KEYS), choose([None, -2.5, 0.0, 1.0, 1.0, 7.25, 90.0]))
        for _ in range(200)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key] += [] if value is None else [value]
    df = create_df(splitting, rows, "key string, x double")
    result_df = median_and_totals(df, ["key"], "x", "middle", known=count("x"))
    expected = {
        key: (median(values) if values else None, len(values))
        for key, values in values_by_key.items()
    }
    assert collect_by_key(result_df, "key", "middle", "known") == expected


def test_counts_events_in_overlapping_open_ended_and_empty_intervals(splitting):
    choose = Random(3).choice
    times, keys = [None, *range(12)], KEYS[:20]
    intervals = [(n, choose(keys), choose(times), choose(times)) for n in range(60)]
    events = [(choose(keys), choose(times)) for _ in range(400)]
    counts_df = temporal.count_in_intervals(
        create_df(splitting, intervals, "id int, key string, opens int, closes int"),
        create_df(splitting, events, "key string, at int"),
        *("key", "opens", "closes", "at"),
        {"events": lit(True)},
    )

    def count_events(key, start, end) -> int:
        event_times = [
            ts
            for event_key, ts in events
            if event_key == key and None not in (key, start, ts)
        ]
        return sum(start <= ts and (end is None or ts < end) for ts in event_times)

    assert collect_by_key(counts_df, "id", "events") == {
        n: count_events(*interval) for n, *interval in intervals
    }


@pytest.mark.parametrize("match", ["entry", "substring"])
def test_id_list_joins_match_nested_loop_join(spark, match):
    ids = ["12", "112", "7", "2,7", "%", "a", "?a", "🔧a", "absent"]
    id_lists = [
        "112,7",
        " 12 ,12",
        "12;7",
        "A",
        "%,",
        "",
        None,
        "112,7",
        "x\n" * 50_000 + "🔧a",
    ]

    def contains_id(id_list: str, entity_id: str) -> bool:
        return entity_id in (
            id_list if match == "substring" else map(str.strip, id_list.split(","))
        )

    entities_df = create_df(spark, [(entity_id,) for entity_id in ids], "id string")
    events_df = create_df(spark, [(id_list,) for id_list in id_lists], "ids string")
    expected_pairs = [
        (i, matched)
        for i in ids
        for matched in [x for x in id_lists if x and contains_id(x, i)] or [None]
    ]
    expected_events = [
        (x,) for x in id_lists if x and any(contains_id(x, i) for i in ids)
    ]
    assert_same_rows(
        collect_sorted_rows(
            id_matching.id_list_join(entities_df, events_df, "ids", "id", match)
        ),
        expected_pairs,
    )
    assert_same_rows(
        collect_sorted_rows(
            id_matching.id_list_semi_join(events_df, entities_df, "ids", "id", match)
        ),
        expected_events,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(splitting, how):
    key_expr = "int(CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END) AS key"
    skewed_df = splitting.range(0, 400, 1, 8).selectExpr(key_expr, "id")
    lookup_df = create_df(
        splitting, [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "key bigint, x string"
    )
    salted_df = joins.lookup(skewed_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_and_preserves_column_pruning(splitting, tmp_path):
    skewed_df = splitting.range(0, 3000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "'' AS unread"
    )
    skewed_df.write.parquet(str(tmp_path / "rows"))
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
    }
    with session_settings(splitting, partition_conf):
        parquet_df = splitting.read.parquet(str(tmp_path / "rows"))
        joined_df = joins.lookup(
            parquet_df, splitting.range(3000).toDF("key"), "key", "inner"
        )
        partition_ids_df = joined_df.select(spark_partition_id())
        assert max(Counter(partition_ids_df.collect()).values()) < 500
    assert "unread" not in get_physical_plan(partition_ids_df)


def test_aqe_optimizes_skewed_join_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS pad"
    )
    counts_df = spark.range(5_000).groupBy((col("id") % 2_500).alias("key")).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        result_df = (
            joins.null_safe_join(skewed_df, counts_df, ["key"], "left")
            .groupBy("key")
            .agg(F.sum("count"), count(unhex("pad")))
        )
        assert (0, 60_000, 30_000) in result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", col("id") % 2)
    top_df = top_n_per_key(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_by_key(top_df, "id", "place") == {99: 1, 97: 2, 98: 1, 96: 2}


def test_connected_components_on_long_path_star_and_cycle_graphs(spark):
    path_nodes = Random(4).sample(range(100), 100)
    subgraphs = [
        list(zip(path_nodes, path_nodes[1:], strict=False)),
        [(200, leaf) for leaf in range(201, 260)] * 2,
        [(300, 301), (301, 302), (302, 300), (300, 300)],
    ]
    edges_df = create_df(
        spark, [edge for subgraph in subgraphs for edge in subgraph], "a int, b int"
    )
    components = defaultdict(set)
    for node, label in collect_by_key(
        connected_components(edges_df), "id", "label"
    ).items():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {n for edge in subgraph for n in edge} for subgraph in subgraphs
    ]


def test_forest_operators_handle_deep_trees_orphans_and_cycles(spark):
    parents = (
        {0: None} | {n: n - 1 for n in range(1, 40)} | {n: 7 for n in range(40, 70)}
    )
    parents |= {70: 999} | {n: n - 1 for n in range(71, 80)}
    parents |= {80: 80, 81: 82, 82: 83, 83: 81, 84: 81, 85: 84, 86: None}

    def find_path_to_root(node: int) -> list[int] | None:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path if len(path) <= len(parents) else None

    paths = {node: path for node in parents if (path := find_path_to_root(node))}
    nodes_df = create_df(spark, parents.items(), "id bigint, parent_id bigint")
    expected_roots = dict.fromkeys(parents, (None, None, "cycle")) | {
        node: (path[-1], len(path) - 1, "orphaned" if parents[path[-1]] else "ok")
        for node, path in paths.items()
    }
    assert (
        collect_by_key(
            forests.resolve_roots(nodes_df), "id", "root_id", "depth", "link_state"
        )
        == expected_roots
    )

    subtrees = {
        node: [path for path in paths.values() if node in path] for node in paths
    }
    totals_df = forests.aggregate_subtrees(
        nodes_df.withColumn("weight", col("id")), ["weight"]
    )
    assert collect_by_key(totals_df, "id", "weight", "height") == {
        node: (
            sum(path[0] for path in subtree_paths),
            max(path.index(node) for path in subtree_paths),
        )
        for node, subtree_paths in subtrees.items()
    }


def test_single_edit_pairs_match_brute_force(spark):
    rng = Random(5)
    texts = sorted(
        {"".join(rng.choices("ab🔧", k=rng.randrange(6))) for _ in range(150)}
    )

    def has_edit_distance_one(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs_df = find_single_edit_pairs(
        create_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(texts, 2) if has_edit_distance_one(*pair)
    ]
