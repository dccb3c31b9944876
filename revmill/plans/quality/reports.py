"""Entry points for the data quality checks."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from revmill.functions.aggregates import conditional_counts
from revmill.plans.quality import billing, leads, links
from revmill.settings import DEFAULT_AS_OF, BillingRules
from revmill.sources.lake import read_table, read_tables
from revmill.sources.tables import warehouse_table

log = logging.getLogger(__name__)


def lead_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Split raw leads into the tables ``leads_accepted`` and ``leads_quarantine``.

    Returns the quarantined ids with their reasons. Violation counts per rule are logged and
    stored in the quarantine table's metadata as the ``per_rule`` note.
    """
    valid_df, invalid_df = leads.split_by_validity(
        read_table(spark, source, "leads"), as_of
    )
    rule_metrics = Observation()
    observed_df = invalid_df.observe(
        rule_metrics, *conditional_counts(leads.violation_conditions(as_of))
    )
    quarantine = warehouse_table(spark, target, "leads_quarantine")
    quarantine.replace(observed_df, per_rule=rule_metrics)
    warehouse_table(spark, target, "leads_accepted").replace(valid_df)
    log.info("leads quarantined per rule: %s", quarantine.note("per_rule"))
    return quarantine.read().select("leadid", "reasons", "reason_count")


def substring_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare substring and exact-entry matching of id lists for each lead."""
    return leads.compare_id_matching(
        *read_tables(spark, source, "leads", "interactions")
    )


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count orphans per foreign key, which report joins would silently fail to match."""
    return links.count_orphans(
        {name: read_table(spark, source, name) for name in links.FOREIGN_KEY_TABLES}
    )


def invoice_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices with mismatches between the header and line tables."""
    return billing.reconcile_invoices(
        *read_tables(spark, source, "invoices", "billing_lines")
    )


def late_billing_restatement(
    spark: SparkSession, source: str, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Restate monthly totals for late-arriving lines, flagging those the rolling refresh misses."""
    return billing.compute_restatements(
        read_table(spark, source, "billing_lines"), rules
    )
