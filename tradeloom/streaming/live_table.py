"""Write a stream to a snapshot table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeloom.session import preferring
from tradeloom.sources.snapshots import SnapshotTable

_STREAM_SETTINGS = {
    # Let AQE coalesce small cached batches, regardless of the session's shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Some streams keep every revision ID in state, which is too much to hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A snapshot table that is updated incrementally from a stream.

    `condense` reduces each micro-batch, and `combine` merges the result with the existing rows.
    The checkpoint is stored inside the table's directory to keep the two in sync, so restarting
    the same job on the same root resumes where it stopped.
    """

    table: SnapshotTable
    stream: DataFrame
    condense: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame, DataFrame], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as "5 minutes", or `availableNow` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.foreachBatch(self._apply).trigger(**trigger)
        with preferring(self.stream.sparkSession, _STREAM_SETTINGS):
            return writer.start(
                checkpointLocation=(self.table.location / "_stream").path
            )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.condense(batch_df).persist()
        try:
            self.table.merge(changes_df, self.combine, batch_id)
        finally:
            changes_df.unpersist()
