"""Daily refresh of all report tables, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from revmill.plans.billing import reports as billing
from revmill.plans.billing.dashboard import summarize_months
from revmill.plans.scoring import reports as scoring
from revmill.plans.staging import reports as staging
from revmill.plans.work import reports as work
from revmill.settings import DEFAULT_AS_OF, BillingRules, ScoringRules, StagingRules
from revmill.sources.lake import publish, read_tables
from revmill.sources.tables import StoredTable, warehouse_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A ``store(spark, source, target, as_of)`` function with its source and upstream tables."""

    sources: tuple[str, ...]
    store: Callable[[SparkSession, str, str, date], object]
    builds_on: tuple[str, ...] = ()


def _store_scores(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    scores = scoring.lead_scores(spark, source, ScoringRules(as_of))
    warehouse_table(spark, target, "lead_scores").replace(scores)


def _store_staging(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    staging.lead_staging(spark, source, target, StagingRules(as_of))


def _store_detail(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    billing.billing_detail(spark, source, target, BillingRules(as_of))


def _store_summary(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    summary = summarize_months(billing.detail_table(spark, target).read())
    warehouse_table(spark, target, "billing_summary").replace(
        summary.orderBy("invoice_date")
    )


def _store_projects(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    work.projects_flat(spark, source, target)


def _store_tasks(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    work.tasks_flat(spark, source, target)


# Jobs keyed by output table, in execution order.
JOBS = {
    "lead_scores": Job(scoring.SCORING_SOURCES, _store_scores),
    "lead_staging": Job(staging.STAGING_SOURCES, _store_staging),
    "billing_detail": Job(billing.BILLING_SOURCES, _store_detail),
    "billing_summary": Job((), _store_summary, builds_on=("billing_detail",)),
    "projects_flat": Job(work.PROJECT_SOURCES, _store_projects),
    "tasks_flat": Job(work.TASK_SOURCES, _store_tasks),
}


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date = DEFAULT_AS_OF,
    jobs: Collection[str] = tuple(JOBS),
    on_stored: Callable[[str], object] | None = None,
) -> DataFrame:
    """Refresh and publish the report tables in ``target`` and return the run log for ``as_of``.

    Tables already logged as complete for that date are skipped. Writes are idempotent and logged
    only after they succeed, so a run can safely be interrupted at any point. ``on_stored`` is
    called with the name of each table completed in this attempt.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown))}")
    run_log = warehouse_table(spark, target, "run_log")
    completed = _get_completed_runs(run_log, as_of)
    attempt = max(completed.values(), default=0) + 1
    pending = {
        name: job
        for name, job in JOBS.items()
        if name in jobs and name not in completed
    }
    _validate_inputs(spark, source, pending, completed)

    for name in completed.keys() & jobs:
        publish(warehouse_table(spark, target, name).read(), name)
    for name, job in pending.items():
        job.store(spark, source, target, as_of)
        published = publish(warehouse_table(spark, target, name).read(), name)
        log_entry = published.agg(count("*").alias("row_count")).select(
            lit(name).alias("target"),
            lit(as_of).alias("as_of_date"),
            "row_count",
            lit(attempt).alias("attempt"),
        )
        run_log.append(log_entry)
        log.info("%s is up to date for %s", name, as_of)
        if on_stored:
            on_stored(name)
    return run_log.read().filter(col("as_of_date") == as_of)


def _validate_inputs(
    spark: SparkSession,
    source: str,
    pending: dict[str, Job],
    completed: Collection[str],
) -> None:
    """Raise if a source table is invalid or a job would read a stale upstream table."""
    for name, job in pending.items():
        if stale := set(job.builds_on) - {*pending, *completed}:
            raise ValueError(
                f"{name} needs {', '.join(sorted(stale))} for the same date"
            )
    read_tables(
        spark,
        source,
        *sorted({name for job in pending.values() for name in job.sources}),
    )


def _get_completed_runs(run_log: StoredTable, as_of: date) -> dict[str, int]:
    """Map each table completed for ``as_of`` to its attempt number (at most one entry per job)."""
    if not run_log.exists():
        return {}
    entries = run_log.read().filter(col("as_of_date") == as_of)
    return dict(entries.select("target", "attempt").collect())
