"""Validation rules for raw leads and a comparison of id matching strategies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, size, split, to_date, when

from revmill import vocabulary as words
from revmill.functions.text import contains_ignoring_case
from revmill.functions.values import zero_if_null
from revmill.operators.id_matching import distinct_lists, explode_mentions, match_lists


def violation_conditions(as_of: date) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    is_test = (
        (col("leadid") == words.TEST_LEAD_ID)
        | (col("status") == words.TEST_STATUS)
        | contains_ignoring_case("first_name", words.TEST_WORD)
        | contains_ignoring_case("last_name", words.TEST_WORD)
    )
    return {
        "no_entry_time": isnull("date_entered"),
        "future_entry": to_date("date_entered") > as_of,
        "no_product": isnull("product"),
        "no_status": isnull("status"),
        "no_name": isnull("first_name") | isnull("last_name"),
        "test_record": is_test,
        "converted_before_entry": col("date_converted") < col("date_entered"),
    }


def split_by_validity(leads: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Return valid leads unchanged, and invalid leads with ``reasons`` and ``reason_count``."""
    violations = [
        when(condition, name) for name, condition in violation_conditions(as_of).items()
    ]
    reasons = concat_ws(",", *violations)
    invalid_df = leads.filter(reasons != "").withColumn("reasons", reasons)
    quarantine_df = invalid_df.withColumn("reason_count", size(split("reasons", ",")))
    return leads.filter(reasons == ""), quarantine_df


def compare_id_matching(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compare each lead's interaction count under substring and exact-entry id matching."""
    lead_ids = leads.select("leadid")
    id_lists = distinct_lists(interactions, "customer_ids")
    substring_counts = (
        match_lists(id_lists, lead_ids, "customer_ids", "leadid", "substring")
        .groupBy("leadid")
        .agg(F.sum("events").alias("substring_matches"))
    )
    entry_counts = (
        explode_mentions(id_lists, "customer_ids", "leadid")
        .groupBy("leadid")
        .agg(F.sum("events").alias("entry_matches"))
    )
    return (
        lead_ids.join(substring_counts, "leadid", "left")
        .join(entry_counts, "leadid", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("substring_matches", "entry_matches")
            }
        )
        .withColumn("differs", col("substring_matches") != col("entry_matches"))
    )
