"""Task themes, found by clustering TF-IDF vectors of titles and descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from revmill.functions.dates import MICROS_PER_HOUR, elapsed_time
from revmill.functions.text import strip_markup
from revmill.functions.values import zero_if_null, safe_divide
from revmill.operators.clustering import cluster_vectors
from revmill.operators.ranking import top_n_per_key
from revmill.plans.work.flatten import estimate_minutes, is_completed
from revmill.sources.scratch import materialize_with_metrics

# Match words of two or more letters, excluding HTML entity names such as "&amp;".
TOKEN_PATTERN = r"(?<![&\p{L}])\p{L}[\p{L}\p{M}]+"
NUM_TEXT_FEATURES = 2**14
# Upweight titles: they identify the work, while descriptions also include places and times.
TITLE_WEIGHT = 2


def tokenize_tasks(latest_tasks: DataFrame) -> DataFrame:
    """Tokenize each task into ``words``, dropping stop words, and add its estimate and duration."""
    hours = elapsed_time("created_at", "completed_at", MICROS_PER_HOUR)
    title_tokens = flatten(array_repeat(_distinct_tokens(col("title")), TITLE_WEIGHT))
    tokens = concat(title_tokens, _distinct_tokens(strip_markup("description", " ")))
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True)
    return remover.transform(latest_tasks.withColumn("tokens", tokens)).select(
        "task_id",
        "title",
        "words",
        is_completed().alias("completed"),
        zero_if_null(estimate_minutes()).alias("estimate_minutes"),
        when(is_completed() & (hours >= 0), hours).alias("hours"),
    )


def assign_themes(latest_tasks: DataFrame, num_themes: int) -> DataFrame:
    """Add a ``theme`` cluster id to the output of ``tokenize_tasks``, null if ``words`` is empty."""
    has_words = size("words") > 0
    tasks, metrics = materialize_with_metrics(
        tokenize_tasks(latest_tasks), "words", worded=count_if(has_words)
    )
    tasks_without_words = tasks.filter(~has_words).withColumn(
        "theme", lit(None).cast("int")
    )
    if not metrics["worded"]:
        return tasks_without_words
    tasks_with_words = tasks.filter(has_words)
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_TEXT_FEATURES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="vector"),
    ]
    vectors = Pipeline(stages=stages).fit(tasks_with_words).transform(tasks_with_words)
    clustered = cluster_vectors(vectors, "vector", lit(1), num_themes, "theme")
    return clustered.select(*tasks_without_words.columns).union(tasks_without_words)


def summarize_themes(themed_tasks: DataFrame, num_terms: int) -> DataFrame:
    """Summarize each theme with its top terms, an example title, and its task and effort shares."""
    totals = themed_tasks.agg(
        count("*").alias("tasks"),
        F.sum(size("words")).alias("words"),
        F.sum("estimate_minutes").alias("minutes"),
    ).first()
    theme_stats = themed_tasks.groupBy("theme").agg(
        min_by("title", when(isnotnull("title"), col("task_id"))).alias(
            "example_title"
        ),
        count("*").alias("tasks"),
        safe_divide(count("*"), lit(totals["tasks"])).alias("task_share"),
        count_if(~col("completed")).alias("open_tasks"),
        (F.sum("estimate_minutes") / 60).alias("estimated_hours"),
        safe_divide(F.sum("estimate_minutes"), lit(totals["minutes"])).alias(
            "effort_share"
        ),
        F.round(avg("hours"), 2).alias("mean_hours_to_complete"),
    )
    return _extract_top_terms(themed_tasks, totals["words"], num_terms).join(
        theme_stats, "theme", "right"
    )


def _distinct_tokens(text: Column) -> Column:
    """Extract lowercase tokens, deduplicated so a long description does not outweigh the title."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(TOKEN_PATTERN), 0))


def _extract_top_terms(
    themed_tasks: DataFrame, total_words: int | None, num_terms: int
) -> DataFrame:
    """Return the terms that are both frequent and overrepresented in each theme.

    The broadcast side of the join has only one row per theme.
    """
    theme_shares = themed_tasks.groupBy("theme").agg(
        safe_divide(F.sum(size("words")), lit(total_words)).alias("share")
    )
    term_counts = (
        themed_tasks.select("theme", explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    expected_count = F.sum("count").over(Window.partitionBy("word")) * col("share")
    scored = term_counts.join(broadcast(theme_shares), "theme").withColumn(
        "score", col("count") * log(col("count") / expected_count)
    )
    top_terms = top_n_per_key(
        scored, ["theme"], [desc("score"), desc("count"), "word"], num_terms
    )
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms, ", ").alias("top_terms")
    )
