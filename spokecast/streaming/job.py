"""Base class and shared source and sink helpers for checkpointed streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokecast.sources.keyed_table import KeyedTable


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, caching the batch to avoid recomputation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation so the state store is updated even if the handler skips a replay.
            batch_df.count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_batch)


def upsert_into(table: KeyedTable, updates_df: DataFrame) -> DataStreamWriter:
    """Upsert each micro-batch's new and updated rows into a table, exactly once."""
    writer = foreach_batch(
        updates_df, lambda df, batch_id: table.upsert(df, f"batch{batch_id}")
    )
    return writer.outputMode("update")


class StreamingJob(ABC):
    """Base class for jobs that store their tables and checkpoint in one output folder.

    A job restarted on the same folder resumes from its checkpoint without losing or duplicating
    rows. No job sets a watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    @classmethod
    def from_history(cls, history_df: DataFrame, output_dir: str) -> Self:
        """Create the job, initializing it from historical rentals as needed."""
        return cls(history_df.sparkSession, output_dir)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
