"""Test job resource usage: table scans, broadcasts, shuffles and storage retention."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, repeat

from revmill.catalog import REPORTS
from revmill.operators.joins import lookup, size_aware_lookup, filter_by_batch_keys
from revmill.session import session_settings
from revmill.sources.scratch import materialize
from revmill.sources.tables import DEFAULT_RETAINED_VERSIONS, warehouse_table
from tests.odd_data import EdgeCaseRowGenerator
from tests.support import capture_executed_plans, get_physical_plan, collect_sorted_rows

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def count_scans(spark, source: str, report: str, table: str) -> int:
    with capture_executed_plans() as plans:
        REPORTS[report](spark, source).collect()
    return len(re.findall(f"FileScan.*/{table}.parquet", "".join(plans[spark])))


@pytest.mark.parametrize(
    ("report", "table", "scans"),
    [
        ("lead_scores", "interactions", 2),
        ("matched_interactions", "interactions", 2),
        ("approx_heavy_leads", "interactions", 1),
        ("lead_staging", "leads", 2),
    ],
)
def test_main_table_has_expected_scan_count(splitting, lake, report, table, scans):
    assert (
        count_scans(
            splitting, lake(**EdgeCaseRowGenerator(seed=2).tables()), report, table
        )
        == scans
    )


@pytest.mark.parametrize("table", ["tasks", "projects"])
def test_flattening_scans_source_table_once(spark, lake, table):
    assert (
        count_scans(
            spark, lake(**EdgeCaseRowGenerator(seed=2).tables()), f"{table}_flat", table
        )
        == 1
    )


def test_long_id_list_is_not_duplicated_per_lead(spark, lake):
    lead_ids = [f"lead-{number:031d}" for number in range(20_000)]
    # The person's name is synthetic.
    lead = {"product": "product_a", "first_name": "Ann", "last_name": "Lee"}
    call = {
        "interaction": "call",
        "products": "lead - product_a",
        "customer_ids": ",".join(lead_ids),
    }
    source = lake(
        leads=[
            lead | {"leadid": lead_id, "date_entered": "2026-02-02 09:00"}
            for lead_id in lead_ids
        ],
        interactions=[call | {"interaction_at": "2026-02-02 12:00"}],
    )
    with session_settings(spark, {"spark.sql.maxBroadcastTableSize": "100m"}):
        response_counts_df = (
            REPORTS["first_touch"](spark, source)
            .groupBy("first_response_hours")
            .count()
        )
        assert collect_sorted_rows(response_counts_df) == [(3.0, len(lead_ids))]


def test_company_names_and_deletion_variants_are_not_broadcast(spark, lake):
    # The names are synthetic; any two differ in at least two characters.
    names = [
        f"{number:04d} and {number:04d} {'holding' * 20}" for number in range(2_000)
    ]
    misspelled_name = names[7][:-1]
    source = lake(
        leads=[
            {"company_name": name}
            for name in [*names, misspelled_name, misspelled_name.upper()]
        ]
    )
    broadcast_limit_config = {"spark.sql.maxBroadcastTableSize": "10m"}
    with session_settings(
        spark, broadcast_limit_config
    ), capture_executed_plans() as plans:
        assert collect_sorted_rows(REPORTS["similar_company_names"](spark, source)) == [
            (misspelled_name, names[7], 2, 1)
        ]
    assert "Broadcast" not in "".join(plans[spark])


def test_broadcast_hint_uses_measured_size_not_file_size(spark):
    large_df = spark.range(10**6)
    wide_df = materialize(
        spark.range(0, 50, 1, 1).withColumn("text", repeat(lit("x"), 10_000))
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "50k"}):
        assert (
            "Hint"
            not in lookup(large_df, wide_df, "id")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert "Broadcast" not in get_physical_plan(
            size_aware_lookup(large_df, wide_df, "id")
        )
        assert "Broadcast" in get_physical_plan(
            size_aware_lookup(large_df, wide_df.drop("text"), "id")
        )


def test_batch_key_range_is_pushed_down_to_scan(spark):
    filtered_df = filter_by_batch_keys(
        materialize(spark.range(1000)), spark.range(40, 50, 5), "id"
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,45)" in get_physical_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df) == [(40,), (45,)]


def test_size_check_skips_shuffle_when_keys_clearly_exceed_broadcast_threshold(spark):
    with session_settings(
        spark, {BROADCAST_THRESHOLD_SETTING: "1k"}
    ), capture_executed_plans() as plans:
        filtered_df = filter_by_batch_keys(
            spark.range(2000), materialize(spark.range(0, 2000, 2)), "id"
        )
    assert "hashpartitioning" not in "".join(plans[spark])
    assert collect_sorted_rows(filtered_df) == [
        (number,) for number in range(0, 2000, 2)
    ]


def test_retention_bounds_storage_and_keeps_recent_versions_readable(spark, target):
    other_run_dir = Path(target, "numbers", "data", "load_id=of-another-run")
    other_run_dir.mkdir(parents=True)
    version_dfs = [
        warehouse_table(spark, target, "numbers").replace(spark.range(row_count)).read()
        for row_count in range(10)
    ]
    assert len(list(other_run_dir.parent.iterdir())) == DEFAULT_RETAINED_VERSIONS + 1
    assert (
        version_dfs[-DEFAULT_RETAINED_VERSIONS].count()
        == 10 - DEFAULT_RETAINED_VERSIONS
    )
    assert warehouse_table(spark, target, "numbers").superseded() == [
        str(other_run_dir)
    ]


def test_load_is_retained_while_any_partition_is_current(spark, target):
    table = warehouse_table(spark, target, "parts", partition_by="part")
    df = spark.range(2).withColumn("part", col("id"))
    table.replace(df)
    for _ in range(DEFAULT_RETAINED_VERSIONS + 1):
        table.upsert(df.filter("part = 1"), ["id"])
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1)]
