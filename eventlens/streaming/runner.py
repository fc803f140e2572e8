"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``name`` is stable across retries and unique across checkpoints."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class Runner:
    """Start queries with a checkpoint location. With ``drain``, they stop after processing all available input."""

    checkpoint: str
    drain: bool = False

    def child(self, name: str) -> "Runner":
        """Return a runner with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, writer: DataStreamWriter, trigger_seconds: int = 0
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def append_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet sink with exactly-once semantics."""
        return self.start(stream.writeStream.format("parquet").option("path", path))

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], object],
        mode: str = "append",
        trigger_seconds: int = 0,
    ) -> StreamingQuery:
        """Call ``handler`` for every micro-batch. After a failure, the last batch is processed again."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            trigger_seconds,
        )


class QueryGroup(ExitStack):
    """Queries that belong to one job. Exiting the ``with`` block stops any that are still running."""

    def __init__(self) -> None:
        super().__init__()
        self._queries: list[StreamingQuery] = []

    def add(self, query: StreamingQuery) -> None:
        self._queries.append(query)
        self.callback(query.stop)

    def wait_for(self, condition: Callable[[Iterable[bool]], bool]) -> None:
        """Block until ``any`` or ``all`` of the queries have terminated. Raise as soon as a query fails."""
        while not condition([query.awaitTermination(0.05) for query in self._queries]):
            pass
