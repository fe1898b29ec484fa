"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolag.session import cached
from aerolag.sources.tables import AppendLog, KeyedTable
from aerolag.workspace import Workspace

DEFAULT_PERIOD = "10 seconds"

_ID_BUCKETS = 32


class StreamJob(ABC):
    """A streaming job that transforms each micro-batch once and writes it to any number of sinks.

    All sinks share one query, which terminates if any of them fails. The checkpoint and outputs are stored
    in the workspace under the job's ``name``. ``inputs`` lists the input streams in argument order.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self._tables_by_id: list[KeyedTable] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch. The last batch may be replayed after a restart."""

    def start(
        self, *streams: DataFrame, every: str | None = DEFAULT_PERIOD
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger interval, it processes all available data and stops."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        query = self.start(*streams, every=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def compact(self) -> None:
        """Compact each table keyed by request ID to speed up large reads. The job must not be running."""
        for table in self._tables_by_id:
            table.compact()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Unlike fetching a single row, count() evaluates every partition, which stateful queries require.
            if batch_df.count():
                self.write_batch(batch_df, batch_id)

    def path(self, name: str) -> str:
        return self.workspace.path("streams", self.name, name)

    def append_log(self, name: str, schema: str) -> AppendLog:
        return AppendLog(self.workspace.spark, self.path(name), schema)

    def totals_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a small keyed table for aggregates."""
        return KeyedTable(self.workspace.spark, self.path(name), schema, keys)

    def table_by_id(self, name: str, schema: str, version: str) -> KeyedTable:
        """Return a table keyed by request ID. It is bucketed because it grows without bound."""
        table = KeyedTable(
            self.workspace.spark,
            self.path(name),
            schema,
            ["uuid"],
            version,
            buckets=_ID_BUCKETS,
        )
        self._tables_by_id.append(table)
        return table
