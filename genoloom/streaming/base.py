"""Base class and helpers for streaming jobs: checkpointing and idempotent writes.

On restart, Spark replays the last uncommitted micro-batch with the same batch ID. Each table has
one Parquet directory per batch, named by that ID and given a commit marker when complete, and skips
batches that are already committed. No job uses a watermark, so late rows are never dropped. The
resulting state is kept on disk by RocksDB, unless the session configures another state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genoloom import storage
from genoloom.runtime import prepare_session
from genoloom.sources.parts import PartStore


class StreamJob(ABC):
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare_session(spark)
        self.folder = storage.qualify_path(folder)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the job's checkpoint if there is one.

        With a ``trigger_interval`` such as '1 minute', the query runs indefinitely. Otherwise it
        processes the available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> PartStore:
        return PartStore(self.spark, f"{self.folder}/{name}", partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""


def has_batch(table: PartStore, batch_id: int) -> bool:
    return batch_id < table.next_number


def append_once(table: PartStore, df: DataFrame, batch_id: int) -> None:
    if not has_batch(table, batch_id):
        table.write(df.hint("rebalance", *table.partition_by), batch_id)
