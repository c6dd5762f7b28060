"""Base class for streaming jobs. Each job stores its tables and checkpoint in its own lake directory."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from varve.lake.lake import Lake
from varve.streaming.tables import StreamLog, StreamTable


class StreamJob(ABC):
    """Calls `process` on each micro-batch of `stream`. A job restarted on the same lake resumes from its checkpoint."""

    name: str

    def __init__(self, lake: Lake, stream: DataFrame):
        self.lake = lake
        self.stream = stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `5 minutes`).

        If `interval` is omitted, process the available files and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.lake.path("streams", self.name, "checkpoint")
        ).start()

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        self.start().awaitTermination()

    def _table(
        self, name: str, schema: StructType, partition_expr: Column | None = None
    ) -> StreamTable:
        return StreamTable(
            self.lake,
            self.lake.path("streams", self.name, name),
            schema,
            partition_expr,
        )

    def _log(self, name: str, schema: StructType) -> StreamLog:
        return StreamLog(self.lake, self.lake.path("streams", self.name, name), schema)
