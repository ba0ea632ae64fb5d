"""Base class for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couchvote.sources.stored import StoredTable


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables share one folder.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. The tables
    skip batch IDs they have already committed, giving exactly-once output. No job sets a
    watermark, because late rows must be processed regardless of their delay.
    """

    #: The first table that a micro-batch is written to.
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches contain the new and updated rows."""

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch under ``label``."""
        self.table.add(batch_df, label)

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background from its checkpoint, passing ``trigger`` to Spark."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not self.table.exists():
            # No file has arrived yet, so there was no micro-batch to create the tables.
            self.store(
                self.spark.createDataFrame([], self.changes(stream_df).schema), "empty"
            )
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.has(label):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, label)
