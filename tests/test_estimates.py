"""Test sketches and sampling against exact results computed in Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import ceil, floor

import pytest
from pyspark.sql.functions import array_join, col, concat_ws, lit, sequence, when

from revmill.plans.contact import calls, reach, reports
from revmill.sources.lake import read_table
from revmill.sql_definitions import with_dependencies
from tests.odd_data import EdgeCaseRowGenerator
from tests.support import get_data_folder, query, collect_sorted_rows


@pytest.fixture(params=["generated", "odd"])
def source(request, lake) -> str:
    return (
        get_data_folder("sf0.01")
        if request.param == "generated"
        else lake(**EdgeCaseRowGenerator(seed=2).tables())
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    sql = """-- uses: mentions
        SELECT lead_source, min(interaction_at) - date_entered
        FROM leads JOIN mentions USING (leadid) WHERE interaction_at >= date_entered
        GROUP BY leadid, lead_source, date_entered ORDER BY 2"""
    response_minutes = defaultdict(list)
    for lead_source, response_time in query(source, with_dependencies(sql)):
        response_minutes[lead_source or "Blank"].append(
            response_time / timedelta(minutes=1)
        )
    actual = reports.approx_response_percentiles(spark, source).collect()
    assert {row.lead_source: row.responded for row in actual} == {
        k: len(v) for k, v in response_minutes.items()
    }
    for lead_source, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                response_minutes[lead_source][min_rank - 1]
                <= estimate
                <= response_minutes[lead_source][max_rank - 1]
            )


def test_reach_is_exact_at_low_cardinality(spark, source):
    sql = """-- uses: mentions
        SELECT department, interaction_at::DATE, list(leadid) FROM mentions
        WHERE interaction_at IS NOT NULL GROUP BY ALL"""
    daily_lead_ids = {
        (department, day): ids
        for department, day, ids in query(source, with_dependencies(sql))
    }

    def count_distinct_leads(department, day, window_days) -> int:
        return len(
            {
                i
                for offset in range(window_days)
                for i in daily_lead_ids.get((department, day - timedelta(offset)), [])
            }
        )

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_rolling_reach(spark, source))
    }
    assert actual == {
        key: tuple(
            count_distinct_leads(*key, window_days) for window_days in (1, 7, 30)
        )
        for key in daily_lead_ids
    }


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    contacts_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "string(id % 50000) AS customer_ids",
        "'Sales' AS department",
        "make_timestamp_ntz(2026, 1, 1 + 4 * int(id / 30000), 9, 0, 0) AS interaction_at",
    )
    estimates = collect_sorted_rows(reach.estimate_rolling_reach(contacts_df))
    exact_counts = [
        (30_000, 30_000, 30_000),
        (30_000, 50_000, 50_000),
        (30_000, 50_000, 50_000),
    ]
    assert [row[2:] for row in estimates] == [
        pytest.approx(counts, rel=0.05) for counts in exact_counts
    ]
    assert (
        collect_sorted_rows(
            reach.estimate_rolling_reach(contacts_df.union(contacts_df).repartition(5))
        )
        == estimates
    )


@pytest.mark.parametrize("ids_per_list", [1, 40])
def test_finds_heavy_hitters_among_many_infrequent_leads(spark, ids_per_list):
    infrequent_ids = array_join(
        sequence(col("id") * 100 + 1, col("id") * 100 + ids_per_list), ","
    )
    frequent_ids = when(col("id") % 500 == 0, "just").when(
        col("id") % 3 == 0, "hub, hub"
    )
    contacts_df = spark.range(0, 5000, 1, 4).select(
        concat_ws(",", infrequent_ids, frequent_ids).alias("customer_ids")
    )
    assert collect_sorted_rows(reach.find_heavy_hitter_leads(contacts_df, 0.002)) == [
        ("hub", 1663, 5000),
        ("just", 10, 5000),
    ]


def test_stratified_sample_fills_every_stratum_and_is_deterministic_per_seed(
    spark, source
):
    sql = """
        SELECT admin_user_name, date_trunc('month', interaction_at)::DATE, list(interaction_id)
        FROM interactions WHERE interaction = 'call' AND status = 'answered'
          AND admin_user_name IS NOT NULL AND interaction_at IS NOT NULL GROUP BY ALL"""
    strata = {(agent, month): set(ids) for agent, month, ids in query(source, sql)}
    sample = collect_sorted_rows(
        reports.call_review_sample(spark, source, per_stratum=3, seed=7)
    )
    sampled_calls = defaultdict(dict)
    for agent, month, rank, call_id, stratum_size, weight in sample:
        sampled_calls[agent, month][call_id] = rank
        assert call_id in strata[agent, month]
        assert (stratum_size, weight) == (
            len(strata[agent, month]),
            stratum_size / min(stratum_size, 3),
        )
    ranks_by_stratum = {
        stratum: list(call_ranks.values())
        for stratum, call_ranks in sampled_calls.items()
    }
    assert ranks_by_stratum == {
        stratum: [1, 2, 3][: len(ids)] for stratum, ids in strata.items()
    }

    interactions_df = read_table(spark, source, "interactions")
    duplicated_df = interactions_df.union(interactions_df).repartition(5)
    assert (
        collect_sorted_rows(calls.sample_calls_for_review(duplicated_df, 3, 7))
        == sample
    )
    assert (
        collect_sorted_rows(calls.sample_calls_for_review(interactions_df, 3, 8))
        != sample
    )


def test_sampling_is_uniform_within_strata(spark):
    constant_columns = {
        "interaction": "call",
        "status": "answered",
        "interaction_at": datetime(2026, 1, 5),
    }
    strata_df = spark.range(20_000).selectExpr(
        "id AS interaction_id", "id DIV 10 AS admin_user_name"
    )
    answered_calls_df = strata_df.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    sample_counts = Counter(
        row.interaction_id % 10
        for row in calls.sample_calls_for_review(answered_calls_df, 5, 0).collect()
    )
    assert list(sample_counts.values()) == pytest.approx([1000] * 10, rel=0.08)
