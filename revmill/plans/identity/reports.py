"""Entry points for finding duplicate and returning leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmill.plans.identity import matching
from revmill.sources.lake import read_table, read_tables


def duplicate_leads(spark: SparkSession, source: str) -> DataFrame:
    """Find leads with the same normalized phone number as an earlier lead."""
    return matching.find_duplicates_by_phone(read_table(spark, source, "leads"))


def lead_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping id lists into identity clusters to detect more returning leads."""
    return matching.cluster_leads(*read_tables(spark, source, "leads", "interactions"))


def similar_company_names(
    spark: SparkSession, source: str, min_length: int = 8
) -> DataFrame:
    """Find company names at edit distance 1 so that their leads can be merged."""
    return matching.find_similar_company_names(
        read_table(spark, source, "leads"), min_length
    )
