"""The micro-batch loop that all streaming jobs share."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skygauge.session import materialize
from skygauge.sinks.table import BatchId, StoredTable

BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class LiveTable:
    """A target ``table`` that the ``store`` handler updates with each micro-batch of ``stream``.

    The checkpoint is stored inside the table's folder to keep the two in sync. On restart, Spark
    replays the unfinished batch with the same ID, and any table that has already committed it
    skips it. If ``is_aggregated`` is set, ``store`` receives only the updated groups.
    """

    stream: DataFrame
    store: BatchHandler
    table: StoredTable
    columns: Sequence[str]
    is_aggregated: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(
                "update" if self.is_aggregated else "append"
            )
            .option("checkpointLocation", f"{self.table.path}/_progress")
            .trigger(**trigger)
            .foreachBatch(self._take)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        if not self.table.exists():
            empty_df = self.stream.sparkSession.createDataFrame([], self.stream.schema)
            self.store(empty_df, BatchId("setup"))
        return self.read()

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().select(*self.columns)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so evaluate it exactly once, even on replay.
        self.store(
            materialize(batch_df) if self.is_aggregated else batch_df,
            BatchId("stream", batch_id),
        )
