"""Starting a streaming job either to drain what is available or to keep running."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, continuous_every: str | None = None) -> StreamingQuery:
    """Start `writer` with its checkpoint.

    Without `continuous_every` the job processes everything available and
    stops (trigger availableNow); with it, the job runs on that interval.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=continuous_every)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a drain-what-is-available job to finish, however long; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


@dataclass
class StreamingJob:
    """Running (or finished) streaming queries and readers of what they have committed."""

    queries: list[StreamingQuery]
    readers: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """The named output as committed so far."""
        return self.readers[name]()

    def wait(self) -> None:
        """Block until every query has processed what is available now."""
        for query in self.queries:
            if query.isActive:
                query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def launch(
    queries: list[StreamingQuery],
    readers: dict[str, Callable[[], DataFrame]],
    continuous_every: str | None,
) -> StreamingJob:
    """Wrap started queries; in drain mode wait for them to finish first."""
    if continuous_every is None:
        for query in queries:
            drain(query)
    return StreamingJob(queries, readers)
