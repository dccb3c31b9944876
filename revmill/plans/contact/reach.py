"""Contact reach: sketch-based distinct lead counts and heavy-hitter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
)

from revmill.functions.id_lists import mentioned_ids
from revmill.functions.values import safe_divide
from revmill.operators.id_matching import explode_mentions
from revmill.sources.scratch import materialize_with_metrics

REACH_WINDOW_DAYS = (1, 7, 30)
# A sketch keeps the 2^13 smallest hashes: exact below that cardinality, about 1.1% error above.
SKETCH_SIZE_LOG2 = 13


def estimate_rolling_reach(interactions: DataFrame) -> DataFrame:
    """Estimate distinct lead ids contacted per department over rolling 1, 7 and 30-day windows.

    Daily sketches are built once and merged, which avoids recounting ids for every window.
    Theta sketches give the same estimate regardless of row order and partitioning.
    """
    daily_sketches = (
        explode_mentions(
            interactions.filter(isnotnull("interaction_at")), "customer_ids", "leadid"
        )
        .groupBy("department", to_date("interaction_at").alias("contact_date"))
        .agg(theta_sketch_agg("leadid", SKETCH_SIZE_LOG2).alias("contacted"))
    )
    window = Window.partitionBy("department").orderBy(unix_date("contact_date"))
    sketch_union = theta_union_agg("contacted", SKETCH_SIZE_LOG2)
    reach_columns = {
        f"reach_{days}d": theta_sketch_estimate(
            sketch_union.over(window.rangeBetween(1 - days, 0))
        )
        for days in REACH_WINDOW_DAYS
    }
    return daily_sketches.withColumns(reach_columns).drop("contacted")


def find_heavy_hitter_leads(interactions: DataFrame, min_share: float) -> DataFrame:
    """Return the lead ids mentioned in at least ``min_share`` of all rows, with their row counts.

    A null sentinel id is appended to every row, so one pass gives exact counts and the row total.
    """
    sentinel = array(lit(None).cast("string"))
    mentions = coalesce(concat(mentioned_ids("customer_ids"), sentinel), sentinel)
    counts, metrics = materialize_with_metrics(
        interactions.select(explode(mentions).alias("leadid"))
        .groupBy("leadid")
        .agg(count("*").alias("estimated_rows")),
        "mentions",
        rows=F.max("estimated_rows"),
    )
    with_total = counts.withColumn("total_rows", lit(metrics["rows"]).cast("bigint"))
    return with_total.filter(
        isnotnull("leadid") & (safe_divide("estimated_rows", "total_rows") >= min_share)
    )
