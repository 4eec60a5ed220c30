"""Checkpointed streaming jobs that write to tables and can stop and resume at any point."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import default_settings
from tillwise.sources import files
from tillwise.workspace import staged

# Without a watermark, state grows without bound, so it is kept in RocksDB rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The subfolder in which Spark checkpoints a job's offsets and state.
CHECKPOINT_FOLDER = "checkpoint"

# Writes one micro-batch, given its DataFrame and batch ID. Must be idempotent.
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    Attributes:
        folder: Holds the job's tables and its checkpoint, which must be kept together.
        on_resume: Updates the tables to reflect settings that changed while the job was stopped.
    """

    updates: DataFrame
    folder: str
    write_batch: BatchWriter
    result: Callable[[], DataFrame]
    on_resume: Callable[[], None] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Args:
            every: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the job
                processes all available data and then stops.
        """
        spark = self.updates.sparkSession
        checkpoint_path = f"{self.folder}/{CHECKPOINT_FOLDER}"
        if self.on_resume and files.exists(spark, checkpoint_path):
            self.on_resume()
        writer = (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", checkpoint_path)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(spark, STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


def with_batch_staging(spark: SparkSession, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer so that each micro-batch is staged before it is written.

    Use this for writers that read a batch several times, join it, or may skip it on replay.

    Spark commits a batch's state when the batch is evaluated, which must happen exactly once. It
    also disables adaptive query execution for stateful streams. The staged DataFrame belongs to
    the regular session, where size-based broadcast joins and skew join optimization are available.
    """

    def stage_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as staged_df:
            write_batch(staged_df, batch_id)

    return stage_and_write
