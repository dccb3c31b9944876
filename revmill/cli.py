"""Run reports, the daily warehouse refresh and the live tables from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from revmill.catalog import REPORTS
from revmill.functions.working_time import register_working_hours
from revmill.plans.billing.reports import billing_remote_extract
from revmill.plans.warehouse import JOBS, refresh_warehouse
from revmill.session import build_session
from revmill.settings import BillingRules
from revmill.sources.jdbc import Database
from revmill.sources.lake import publish, read_table
from revmill.sources.schemas import SCHEMAS
from revmill.streaming import alerts, board, ingest, sessions, totals
from revmill.streaming.runtime import Feed

STREAMS = {
    "interactions": ingest.ingest_interactions,
    "projects_raw": ingest.ingest_projects,
    "tasks_raw": ingest.ingest_tasks,
    "lead_contact_counters": totals.count_lead_contacts,
    "hourly_traffic": totals.count_hourly_traffic,
    "billing_totals": totals.aggregate_billing_totals,
    "contact_sessions": sessions.track_sessions,
    "response_watch": alerts.monitor_lead_responses,
    "task_board": board.maintain_task_board,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:32}{inspect.getdoc(report).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revmill").setLevel(logging.INFO)
    options.run(build_session(f"revmill {options.command}"), options)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(_build_report(options.name, spark, options), options)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    refresh_warehouse(
        spark, options.source, options.target, options.as_of, options.jobs
    ).show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMS[options.name]
    feed = Feed(options.landing, options.files_per_batch, options.interval)
    job(spark, feed, **_build_job_kwargs(job, spark, options)).wait()


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_working_hours(spark)
    for name in options.using:
        if name in SCHEMAS:
            publish(read_table(spark, options.source, name), name)
        else:
            publish(_build_report(name, spark, options), name)
    _write_or_show(spark.sql(options.statement), options)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    report_df = _build_report(options.name, spark, options)
    _create_database_client(spark, options).replace_rows(
        options.table or options.name, report_df
    )


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = BillingRules(options.as_of)
    billing_remote_extract(
        spark, _create_database_client(spark, options), options.target, rules
    )


def _build_report(
    name: str, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    report = REPORTS[name]
    return report(spark, options.source, **_build_job_kwargs(report, spark, options))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _create_database_client(
    spark: SparkSession, options: argparse.Namespace
) -> Database:
    """Create a JDBC client. Credentials come from a file to keep them out of the process list."""
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    return Database(spark, options.url, jdbc_options)


def _build_job_kwargs(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> dict:
    """Build the keyword arguments the job accepts: target, as-of date, rules and static tables."""

    def get_as_of_date() -> date:
        return options.as_of or date.today()

    common_kwargs = {
        "target": options.target,
        "as_of": get_as_of_date(),
        "today": get_as_of_date,
    }
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in common_kwargs:
            kwargs[name] = common_kwargs[name]
        elif name == "rules":
            kwargs[name] = replace(parameter.default, as_of=get_as_of_date())
        elif name in SCHEMAS:
            if options.source is None:
                raise SystemExit(
                    f"{options.name} reads the table {name}: give --source"
                )
            kwargs[name] = read_table(spark, options.source, name)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the reports")

    def add_command(
        name: str, handler: Callable, summary: str, required: set[str]
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--source",
            required="source" in required,
            help="folder of the source tables",
        )
        sub.add_argument(
            "--target",
            required="target" in required,
            help="folder of the stored tables",
        )
        sub.add_argument(
            "--as-of",
            required="as_of" in required,
            type=date.fromisoformat,
            metavar="DATE",
            help="the day to report on; where it is optional, the clock is followed without it",
        )
        return sub

    report = add_command("report", _run_report, "run one report", {"source"})
    report.add_argument("name", choices=REPORTS, metavar="NAME")

    daily = add_command(
        "daily", _run_daily, "refresh the warehouse", {"source", "target", "as_of"}
    )
    daily.add_argument("--jobs", nargs="+", choices=JOBS, default=list(JOBS))

    stream = add_command(
        "stream", _run_stream, "keep a table current as files arrive", {"target"}
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and end'
    )

    sql = add_command(
        "sql", _run_sql, "query source tables and reports with SQL", {"source"}
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--using",
        nargs="+",
        choices=[*SCHEMAS, *REPORTS],
        default=[],
        metavar="TABLE_OR_REPORT",
    )

    export = add_command(
        "export", _run_export, "load a report into a database table", {"source"}
    )
    export.add_argument("name", choices=REPORTS, metavar="NAME")
    export.add_argument("--table", help="by default the report's name")

    extract = add_command(
        "extract", _run_extract, "copy bills from a database", {"target", "as_of"}
    )

    for sub in (report, sql):
        sub.add_argument(
            "--output", help="new Parquet folder for the result, instead of a preview"
        )
    for sub in (export, extract):
        sub.add_argument("--url", required=True, help="JDBC address of the database")
        sub.add_argument(
            "--jdbc-options", type=Path, help="JSON file with user, password and more"
        )
    return parser
