"""Test the command-line interface."""

from __future__ import annotations

import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from revmill.cli import main
from revmill.sources.lake import read_table
from revmill.sources.tables import warehouse_table
from tests.support import create_arrow_table, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(shlex.split(command))


def test_list_prints_report_descriptions(capsys):
    run("list")
    assert "Tasks and estimated open work per assignee." in capsys.readouterr().out


def test_daily_runs_only_selected_jobs(lake, target, capsys):
    source = lake(projects=[{"id": 1}])
    run(
        f"daily --source {source} --target {target} --jobs projects_flat --as-of 2026-03-01"
    )
    assert "|projects_flat|2026-03-01|        1|      1|" in capsys.readouterr().out
    assert {path.name for path in Path(target).iterdir()} == {
        "projects_flat",
        "run_log",
    }


def test_daily_requires_as_of_date(lake, target, capsys):
    with pytest.raises(SystemExit):
        run(f"daily --source {lake()} --target {target}")
    assert "--as-of" in capsys.readouterr().err.splitlines()[-1]


def test_report_forwards_as_of_date(lake, target):
    days = ("2020-01-01", "2021-01-01")
    source = lake(
        leads=[{"leadid": day, "date_entered": day, "status": "New"} for day in days]
    )
    run(f"report product_sales --source {source} --as-of 2021-03-01 --output {target}")
    assert pq.read_table(target)["leadid"].to_pylist() == ["2021-01-01"]


def test_sql_registers_tables_reports_and_business_hours_function(lake, target):
    lead = {"leadid": "a", "date_entered": "2026-02-01", "date_modified": "2026-02-08"}
    statement = """SELECT business_hours(date_entered, date_modified) AS hours, lead_origins.media
                   FROM leads JOIN lead_origins USING (leadid)"""
    source = lake(leads=[lead])
    run(
        f"sql '{statement}' --using leads lead_origins --source {source} --output {target}"
    )
    assert pq.read_table(target).to_pylist() == [{"hours": 45, "media": "NoMedia"}]


def test_stream_processes_pending_landing_files(spark, lake, target, tmp_path):
    line = {"invoice_id": 1, "invoice_date": "2026-01-15", "customer_type": "pbx"}
    landing_dir = tmp_path / "landing" / "billing_lines"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table("billing_lines", [line | {"is_deleted": False}]),
        landing_dir / "a.parquet",
    )
    command = f"stream billing_totals --landing {landing_dir.parent} --target {target}"
    with pytest.raises(SystemExit, match="give --source"):
        run(command)
    run(f"{command} --source {lake(invoices=[{'invoice_id': 1, 'is_deleted': False}])}")
    assert collect_sorted_rows(
        warehouse_table(spark, target, "billing_totals").read(), "line_count"
    ) == [(1,)]
