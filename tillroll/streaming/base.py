"""Base class and helpers for checkpointed streaming jobs with idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll import filesystem
from tillroll.session import session_options
from tillroll.sources.logs import KeyedTable
from tillroll.sources.versioned import VersionedTable
from tillroll.workspace import materialize, scratch_scope


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under a directory and its subdirectories as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    On restart, Spark retries the last uncommitted batch with the same batch ID and rows.
    ``write_batch`` uses that ID as the table version, which gives exactly-once semantics.
    """

    output_mode = "append"
    # Set by jobs that read a batch more than once, if computing it is expensive or updates state.
    reuses_batch = False
    # The table that ``write_batch`` writes last.
    output: VersionedTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``transform``'s output."""

    def is_written(self, batch_id: int) -> bool:
        """Return whether a previous attempt completed ``write_batch`` for this batch."""
        return self.output.has(batch_id)

    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
        return self.output.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as "1 minute". If omitted, the query processes all
        available data and stops.
        """
        checkpoint_path = f"{self.folder}/checkpoint"
        if self.is_written(0) and not filesystem.exists(self.spark, checkpoint_path):
            # Batch IDs would restart at 0, so new batches would be skipped as already written.
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with session_options(self.spark, _state_options(self.spark)):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.is_written(batch_id):
            # State is committed as a batch is computed, so a retried batch must still be evaluated.
            df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            # Materialize instead of caching because self-joins miss Spark's cache.
            self.write_batch(
                materialize(df, "batch") if self.reuses_batch else df, batch_id
            )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``, which is constant within a batch and stable across retries."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_first_seen() -> Column:
    """Return an update-mode aggregate that is true if the group first appeared in this batch."""
    return F.min("batch_time") == F.max("batch_time")


def _state_options(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for a new query, omitting options already set on the session."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count for progress metrics costs a lookup on every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # This fixes the number of state stores for the life of the checkpoint.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
