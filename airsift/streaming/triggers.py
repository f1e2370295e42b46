"""Helpers for starting streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airsift.storage.scratch import scratch_scope


@dataclass(frozen=True)
class Trigger:
    """Identifies one micro-batch of a stream. A retry after a failure has the same ``number`` and ``label``."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """Idempotency key for table writes. Includes the stream ID, so a new stream can write to an existing table."""
        return f"{self.stream_id}_{self.number:09}"


@dataclass(frozen=True)
class Subscription:
    """A ``stream`` paired with a ``fetch`` function that maps each micro-batch to the rows to process."""

    stream: DataFrame
    fetch: Callable[[DataFrame, Trigger], DataFrame] = (
        lambda batch_df, trigger: batch_df
    )

    @staticmethod
    def of(source: "Source") -> "Subscription":
        return source if isinstance(source, Subscription) else Subscription(source)

    def then(self, step: Callable[[DataFrame], DataFrame]) -> "Subscription":
        """Return a new subscription that also applies ``step`` to each micro-batch."""
        return Subscription(
            self.stream, lambda batch_df, trigger: step(self.fetch(batch_df, trigger))
        )


Source = DataFrame | Subscription


@dataclass(frozen=True)
class RunConfig:
    """The checkpoint and state directory and the trigger interval of a streaming query.

    With ``every``, such as ``"30 seconds"``, it runs until stopped. Otherwise it processes available data and exits.
    """

    progress: str
    every: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this run's checkpoint location and trigger."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.progress}/checkpoint"
        )
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )

    def for_each_trigger(
        self, source: Source, handler: Callable[[DataFrame, Trigger], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch and cleans up its scratch space after every call."""
        subscription = Subscription.of(source)

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            trigger = Trigger(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                epoch_id,
            )
            with scratch_scope():
                handler(subscription.fetch(batch_df, trigger), trigger)

        return self.writer(subscription.stream).foreachBatch(process_batch).start()
