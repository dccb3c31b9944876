"""Referential integrity checks that count orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, isnotnull, isnull, lit, when

from revmill.functions.values import zero_if_null


class ForeignKey(NamedTuple):
    """A foreign key column and the target column it references."""

    table: str
    column: str
    target_table: str
    target_column: str


FOREIGN_KEYS = {
    "opportunity_lead": ForeignKey("opportunities", "leadid", "leads", "leadid"),
    "lead_account": ForeignKey("leads", "accountid", "customers", "accountid"),
    "lead_campaign": ForeignKey("leads", "campaignnum", "campaign_costs", "campaignid"),
    "line_invoice": ForeignKey("billing_lines", "invoice_id", "invoices", "invoice_id"),
    "task_parent": ForeignKey("tasks", "parent_id", "tasks", "id"),
    "task_completer": ForeignKey("tasks", "completed_by", "people", "id"),
}
FOREIGN_KEY_TABLES = sorted(
    {name for fk in FOREIGN_KEYS.values() for name in (fk.table, fk.target_table)}
)


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null-key rows, orphan rows and distinct orphan values per foreign key."""
    counts = [
        _count(tables, fk).select(lit(name).alias("link"), "*")
        for name, fk in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _count(tables: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    """Count orphans for one foreign key, using a union and aggregation to avoid a skewed join."""
    child_keys = tables[fk.table].select(
        col(fk.column).alias("key"), lit(True).alias("is_use")
    )
    parent_keys = tables[fk.target_table].select(fk.target_column, lit(False))
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("key")
        .agg(count_if("is_use").alias("uses"), every("is_use").alias("is_unmatched"))
    )
    is_orphan = col("is_unmatched") & isnotnull("key")
    return key_counts.agg(
        zero_if_null(F.sum("uses")).alias("total_rows"),
        zero_if_null(F.sum(when(isnull("key"), col("uses")))).alias("null_rows"),
        zero_if_null(F.sum(when(is_orphan, col("uses")))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )
