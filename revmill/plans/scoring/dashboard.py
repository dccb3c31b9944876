"""Lead dashboard metrics, computed from scored leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date, when

from revmill import vocabulary as words
from revmill.functions.aggregates import conditional_counts
from revmill.functions.values import fill_blank, is_yes, percent, safe_divide
from revmill.operators.medians import median_and_totals
from revmill.operators.ordered import group_sum, rank, apply_window_scans
from revmill.plans.scoring.grading import CRITICAL, FLAGS, PROBLEMATIC, is_late
from revmill.settings import ScoringRules

DIMENSIONS = ("status", "quality_tier", "lead_source", "entry_channel")


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Aggregate lead scores into a single row of KPIs."""
    counts = scores.agg(
        count("*").alias("total_leads"),
        count_if(is_yes("sold")).alias("sold_leads"),
        count_if(~is_yes("sold")).alias("unsold_leads"),
        count_if(is_yes("is_returning")).alias("returning_leads"),
        avg("total_score").alias("mean_score"),
    )
    return counts.select(
        "total_leads",
        "sold_leads",
        percent("sold_leads", "total_leads").alias("sold_percent"),
        "unsold_leads",
        percent("unsold_leads", "total_leads").alias("unsold_percent"),
        "returning_leads",
        "mean_score",
    )


def compute_lead_distribution(graded_leads: DataFrame) -> DataFrame:
    """Compute the lead count and percentage for each dimension value in a single pass."""
    labels = graded_leads.select(
        [fill_blank(name, words.BLANK).alias(name) for name in DIMENSIONS]
    )
    counts = (
        labels.unpivot([], list(DIMENSIONS), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(count("*").alias("leads"))
    )
    with_totals = apply_window_scans(
        counts, ["dimension"], ["label"], all_leads=group_sum("leads")
    )
    share = percent("leads", "all_leads").alias("share_percent")
    return with_totals.select("dimension", "label", "leads", share)


def compute_flag_rates(graded_leads: DataFrame) -> DataFrame:
    """Compute the lead count and percentage for each problem flag and the two lowest tiers."""
    conditions = {flag: is_yes(flag) for flag in FLAGS} | {
        "critical": col("quality_tier") == CRITICAL,
        "critical_or_problematic": col("quality_tier").isin(CRITICAL, PROBLEMATIC),
    }
    return (
        graded_leads.agg(count("*").alias("all_leads"), *conditional_counts(conditions))
        .unpivot("all_leads", list(conditions), "flag", "leads")
        .select("flag", "leads", percent("leads", "all_leads").alias("share_percent"))
    )


def summarize_handling(handling_metrics: DataFrame) -> DataFrame:
    """Return one row of summary statistics for response time, lifetime and interaction counts."""
    metric_specs = {
        "median_response_hours": ("first_response_hours", "median"),
        "mean_lifetime_days": ("lifetime_days", "mean"),
        "median_lifetime_days": ("lifetime_days", "median"),
        "mean_interactions": ("total_interactions", "mean"),
        "mean_answered_calls": ("answered_calls", "mean"),
    }
    measures = list(dict.fromkeys(measure for measure, _ in metric_specs.values()))
    unpivoted = handling_metrics.unpivot([], measures, "measure", "value")
    measure_stats = median_and_totals(
        unpivoted,
        ["measure"],
        "value",
        "median",
        total=F.sum("value"),
        count=count("value"),
    ).withColumn("mean", safe_divide("total", "count"))
    return measure_stats.agg(
        *[
            F.max(when(col("measure") == measure, col(statistic))).alias(name)
            for name, (measure, statistic) in metric_specs.items()
        ]
    )


def count_daily_sla_breaches(
    first_touches: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Count SLA breaches per entry channel and day, with daily and month-to-date breach rates."""
    daily_counts = first_touches.groupBy(
        "entry_channel", to_date("date_entered").alias("entry_date")
    ).agg(
        count("*").alias("leads"),
        count("first_interaction_at").alias("responded"),
        count_if(is_late(rules)).alias("breaches"),
    )
    running_window = Window.partitionBy("entry_channel").orderBy("entry_date")
    running_rate = safe_divide(
        F.sum("breaches").over(running_window), F.sum("leads").over(running_window)
    )
    return daily_counts.withColumns(
        {
            "breach_rate": safe_divide("breaches", "leads"),
            "running_breach_rate": running_rate,
        }
    )


def rank_agents(scores: DataFrame) -> DataFrame:
    """Aggregate metrics per agent and rank agents by mean score; ties share a rank."""
    agent_stats = median_and_totals(
        scores,
        ["assign_to"],
        "first_response_hours",
        "median_response_hours",
        leads=count("*"),
        sold_leads=count_if(is_yes("sold")),
        breaches=count_if(is_yes("sla_breach")),
        critical_leads=count_if(col("quality_tier") == CRITICAL),
        points=F.sum("total_score"),
    ).withColumn("mean_score", safe_divide("points", "leads"))
    ranked = apply_window_scans(
        agent_stats.drop("points"), [], [-col("mean_score")], score_rank=rank()
    )
    return ranked.withColumn("score_rank", col("score_rank").cast("int"))
