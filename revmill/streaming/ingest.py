"""Streaming ingestion of landed files into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from revmill.functions.dates import MICROS_PER_DAY, elapsed_micros, month_start
from revmill.functions.json_values import (
    STRICT_JSON_OPTIONS,
    is_single_json_value,
    parse_json_array,
    json_id,
    json_ids,
    json_text,
)
from revmill.plans.scoring.inputs import normalize_interactions
from revmill.sources.schemas import JSON_COLUMNS, SCHEMAS
from revmill.sources.tables import warehouse_table
from revmill.streaming.runtime import (
    LAST_BATCH,
    Feed,
    LiveTable,
    deduplicate_interactions,
    should_apply_batch,
)

RAW_LINE = "raw_line"
FILE_NAME = "file_name"


def ingest_interactions(spark: SparkSession, feed: Feed, target: str) -> LiveTable:
    """Maintain the ``interactions`` table: deduplicated, normalised and partitioned by month.

    Rows with a null timestamp go to ``interactions_quarantine``. Both tables are append-only, so
    they use Spark's file sink, whose metadata log hides files from uncommitted batches.
    """
    table_path = f"{target}/interactions"
    quarantine_path = f"{target}/interactions_quarantine"
    interactions = feed.read(spark, "interactions")
    has_timestamp = isnotnull("interaction_at")
    valid_df = normalize_interactions(
        deduplicate_interactions(interactions.filter(has_timestamp))
    ).withColumns(
        {
            "interaction_month": month_start("interaction_at"),
            "is_late": elapsed_micros("interaction_at", "loaded_at") > MICROS_PER_DAY,
        }
    )
    table_writer = valid_df.writeStream.format("parquet").partitionBy(
        "interaction_month"
    )
    quarantine_writer = interactions.filter(~has_timestamp).writeStream.format(
        "parquet"
    )
    queries = [
        feed.start(spark, table_writer.option("path", table_path), table_path),
        feed.start(
            spark, quarantine_writer.option("path", quarantine_path), quarantine_path
        ),
    ]

    def read() -> DataFrame:
        return (
            spark.read.schema(valid_df.schema)
            .parquet(table_path)
            .select(*valid_df.columns)
        )

    return LiveTable(queries, read)


def ingest_json(spark: SparkSession, feed: Feed, target: str, name: str) -> LiveTable:
    """Ingest landed API files in JSON Lines format into the typed table ``<name>_raw``.

    A line is valid only if it is exactly one object, with an ``id`` and values of the declared
    types. Invalid lines go to ``<name>_quarantine`` with their raw text and file name, so none are
    lost. Each file is read once, so rerunning on the same directory is idempotent.
    """
    json_columns = JSON_COLUMNS.get(name, ())
    fields = [
        StructField(f.name, VariantType()) if f.name in json_columns else f
        for f in SCHEMAS[name]
    ]
    record = from_json(
        "value",
        StructType(fields).add(RAW_LINE, StringType()),
        {"columnNameOfCorruptRecord": RAW_LINE, **STRICT_JSON_OPTIONS},
    )
    is_valid = isnull(RAW_LINE) & isnotnull("id") & is_single_json_value("value")
    parsed_lines = (
        feed.reader(spark, name)
        .format("text")
        .load()
        .select(
            "value", col("_metadata.file_name").alias(FILE_NAME), record.alias("record")
        )
        .select("record.*", FILE_NAME, "value")
        .withColumn(RAW_LINE, when(~is_valid, col("value")))
        .withColumns(
            {column: nullif(to_json(column), lit("null")) for column in json_columns}
        )
        .drop("value")
    )
    table = warehouse_table(spark, target, f"{name}_raw")
    quarantine = warehouse_table(spark, target, f"{name}_quarantine")

    def process_batch(batch: DataFrame, **metadata: int) -> None:
        is_corrupt = isnotnull(RAW_LINE)
        if should_apply_batch(quarantine, metadata[LAST_BATCH]):
            quarantine.append(
                batch.filter(is_corrupt).select(RAW_LINE, FILE_NAME), **metadata
            )
        table.append(batch.filter(~is_corrupt).drop(RAW_LINE, FILE_NAME), **metadata)

    return LiveTable([feed.apply_to(table, parsed_lines, process_batch)], table.read)


def ingest_projects(spark: SparkSession, feed: Feed, target: str) -> LiveTable:
    """Ingest landed project files into ``projects_raw``, parsing nested IDs as numbers on read."""
    raw = ingest_json(spark, feed, target, "projects")

    def read() -> DataFrame:
        id_columns = {
            f"{column}_id": json_id(column)
            for column in ("category", "creator", "manager")
        }
        projects = raw.read().withColumns(
            {**id_columns, "assigned_ids": json_ids("assigned")}
        )
        return projects.drop(*JSON_COLUMNS["projects"])

    return LiveTable(raw.queries, read)


def ingest_tasks(spark: SparkSession, feed: Feed, target: str) -> LiveTable:
    """Ingest landed task files into ``tasks_raw``, flattening the main nested fields on read."""
    raw = ingest_json(spark, feed, target, "tasks")

    def read() -> DataFrame:
        return raw.read().select(
            "id",
            "updated_at",
            "loaded_at",
            "title",
            "description",
            json_id("project").alias("project_id"),
            json_text("stage", "name").alias("stage_name"),
            array_size(parse_json_array("assigned")).alias("assigned_count"),
            "created_at",
            "start_date",
            "completed",
            "estimated_hours",
        )

    return LiveTable(raw.queries, read)
