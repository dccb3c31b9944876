"""Streaming file sources and exactly-once micro-batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from revmill.session import session_settings
from revmill.sources.schemas import SCHEMAS
from revmill.sources.scratch import staged
from revmill.sources.tables import StoredTable

LAST_BATCH = "last_batch"

# Without a watermark, state outgrows the heap, so store it in RocksDB on the executors' disks.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory with one subdirectory of incoming files per source table.

    Without a trigger ``interval``, such as ``"1 minute"``, a job processes the available files and
    stops. ``state_partitions`` is fixed on the first run and defaults to the number of shuffle
    partitions.
    """

    landing: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession, table: str) -> DataStreamReader:
        """Return a stream reader for a table's files. The caller sets the schema and format."""
        return spark.readStream.options(
            path=f"{self.landing}/{table}", maxFilesPerTrigger=self.files_per_batch
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream a table's incoming Parquet files with its declared schema."""
        return self.reader(spark, table).schema(SCHEMAS[table]).format("parquet").load()

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, location: str
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint under the table's ``location``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{location}/_progress"
            )

    def apply_to(
        self,
        table: StoredTable,
        stream_df: DataFrame,
        process_batch: Callable[..., object],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch, **metadata)`` for each unapplied batch.

        Every batch, even a replayed one, is staged first. This runs its stateful operators exactly
        once and lets ``process_batch`` use AQE skew handling, which streaming sessions disable.
        """

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            with staged(table.spark, batch) as staged_batch:
                if should_apply_batch(table, batch_id):
                    process_batch(staged_batch, **{LAST_BATCH: batch_id})

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_once
        )
        return self.start(table.spark, writer, table.location)


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and a function that reads their output table's current contents."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def should_apply_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch has yet to be applied to a table.

    Spark replays only its last batch. An older batch ID means the checkpoint was lost, so this
    raises an error: skipping that batch would silently drop new rows.
    """
    last_batch_id = table.note(LAST_BATCH, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.location} holds batch {last_batch_id}, but the stream is at {batch_id}"
        )
    return batch_id > last_batch_id


def deduplicate_interactions(interactions: DataFrame) -> DataFrame:
    """Deduplicate interactions by ID, however late duplicates arrive. State holds only the IDs."""
    return interactions.dropDuplicates(["interaction_id"])
