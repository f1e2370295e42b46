"""Message topics backed by Kafka or by a shared directory."""

import uuid
from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airsift.functions.times import UTC_NOW
from airsift.operators.ordered import with_surrogate_ids
from airsift.schema import to_dataframe_schema
from airsift.storage.folders import Folder
from airsift.storage.parquet import empty_dataframe, read_partitions
from airsift.streaming.triggers import Subscription, Trigger

Start = Literal["earliest", "latest"]

SEGMENTS_PER_TRIGGER = 16
OFFSETS_PER_TRIGGER = 10_000_000

_OFFSET_BITS = 48
_DELIVERY_BITS = 38

# Spark writes this part file to every output directory, even for an empty DataFrame.
_FIRST_FILE = "part-00000-*c000.*"
_FILE_COLUMNS = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, segment STRING"


class Topic(Protocol):
    """Interface for a topic that the feeder publishes to and streaming queries subscribe to."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages, blocking until all are acknowledged."""

    def subscribe(self, checkpoint_dir: str, start: Start = "latest") -> DataFrame:
        """Return a message stream. ``start`` applies only to the first run; later runs resume from the checkpoint."""

    def subscribe_in_batches(
        self, checkpoint_dir: str, start: Start = "latest"
    ) -> Subscription:
        """Subscribe to complete batches, spreading any backlog over as many triggers as needed."""


class FolderTopic:
    """A directory-backed topic with one numbered segment of Parquet files per delivery.

    Segments are published atomically and consumed in full, so a batch published in one delivery arrives in one trigger.
    Messages retain all columns in ``layout``. The topic populates ``delivery`` (the segment number) and
    ``broker_time`` if they are in ``layout`` but missing from the messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType,
        segments_per_trigger: int = SEGMENTS_PER_TRIGGER,
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.schema = to_dataframe_schema(layout)
        self.segments_per_trigger = segments_per_trigger

    def publish(self, messages: DataFrame) -> None:
        """Write the messages as a new segment."""
        segment_number = self._end()
        input_columns = messages.columns
        default_exprs = {
            "delivery": f"{segment_number}L AS delivery",
            "broker_time": f"{UTC_NOW} AS broker_time",
        }
        select_exprs = [
            name if name in input_columns else default_exprs.get(name, name)
            for name in self.schema.names
        ]
        with self.folder.publishing(
            f"segment={segment_number}_{uuid.uuid4()}"
        ) as staging_dir:
            messages.selectExpr(*select_exprs).write.mode("append").parquet(
                staging_dir.path
            )

    def read(self, segment: str | None = None) -> DataFrame:
        """Read all published messages, or only the given segment."""
        return read_partitions(
            self.folder, self.schema, segment and [f"segment={segment}"]
        )

    def last_segment(self) -> str | None:
        """Return the globally unique name of the latest segment, or None if the topic is empty."""
        return max(
            (name.removeprefix("segment=") for name in self.folder.names()),
            default=None,
        )

    def subscribe(self, checkpoint_dir: str, start: Start = "latest") -> DataFrame:
        """Return a message stream in which each trigger reads all new messages."""
        stream_schema = StructType([*self.schema]).add("segment", "string")
        stream_df = self.spark.readStream.schema(stream_schema).parquet(
            self.folder.path
        )
        return stream_df.filter(
            f"segment >= '{self._first_segment(checkpoint_dir, start)}'"
        ).drop("segment")

    def subscribe_in_batches(
        self, checkpoint_dir: str, start: Start = "latest"
    ) -> Subscription:
        """Subscribe with a limit of ``segments_per_trigger`` segments per trigger.

        The stream tracks one file per segment, and each trigger then reads all files in its segments.
        """
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_COLUMNS)
            .option("pathGlobFilter", _FIRST_FILE)
        )
        segments_df = reader.load(
            self.folder.path, maxFilesPerTrigger=self.segments_per_trigger
        ).select("segment")

        def read_segments(batch_df: DataFrame, _: Trigger) -> DataFrame:
            paths = [
                f"{self.folder.path}/segment={row.segment}"
                for row in batch_df.collect()
            ]
            spark = batch_df.sparkSession
            return (
                spark.read.schema(self.schema).parquet(*paths)
                if paths
                else empty_dataframe(spark, self.schema)
            )

        return Subscription(
            segments_df.filter(
                f"segment >= '{self._first_segment(checkpoint_dir, start)}'"
            ),
            read_segments,
        )

    def _first_segment(self, checkpoint_dir: str, start: Start) -> str:
        """Return the subscriber's starting segment, persisting it in ``checkpoint_dir`` on first subscription."""
        marker_dir = Folder(self.spark, f"{checkpoint_dir}/first-segment")
        if not marker_dir.names():
            (marker_dir / {"earliest": "0", "latest": self._end()}[start]).create()
        return marker_dir.names()[0]

    def _end(self) -> str:
        """Return the next segment number, zero-padded so that segment names sort in numeric order."""
        return f"{int((self.last_segment() or '0').partition('_')[0]) + 1:012}"


class KafkaTopic:
    """A Kafka topic of keyless messages. Requires the ``spark-sql-kafka`` package on the classpath.

    ``options`` are passed to Spark's connector, e.g. ``maxOffsetsPerTrigger``, ``minPartitions`` or security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``payload`` with at-least-once delivery."""
        messages.selectExpr("payload AS value").write.format("kafka").options(
            topic=self.name, **self._options
        ).save()

    def subscribe(self, checkpoint_dir: str, start: Start = "latest") -> DataFrame:
        """Return a message stream without ``batch_id``, rate-limited to ``OFFSETS_PER_TRIGGER`` by default."""
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", OFFSETS_PER_TRIGGER
        )
        return from_kafka_records(
            reader.options(
                subscribe=self.name, startingOffsets=start, **self._options
            ).load()
        )

    def subscribe_in_batches(
        self, checkpoint_dir: str, start: Start = "latest"
    ) -> Subscription:
        """Subscribe to the topic, treating each trigger as one batch."""
        return Subscription(self.subscribe(checkpoint_dir, start), batched_by_trigger)


def batched_by_trigger(messages: DataFrame, trigger: Trigger) -> DataFrame:
    """Add the trigger number as ``batch_id`` if that column is missing."""
    return (
        messages
        if "batch_id" in messages.columns
        else messages.selectExpr("*", f"{trigger.number}L AS batch_id")
    )


def numbered_feed_messages(messages: DataFrame) -> DataFrame:
    """Assign ``msg_offset`` and ``batch_id`` to complete feeder deliveries. Both increase with the delivery number."""
    numbered_df = with_surrogate_ids(messages, ["delivery", "source_id", "row_no"])
    return numbered_df.selectExpr(
        "*", f"shiftleft(delivery, {_DELIVERY_BITS}) + id AS msg_offset"
    ).selectExpr(
        "msg_offset",
        "min(msg_offset) OVER (PARTITION BY delivery, source_id, chunk_start) AS batch_id",
        "broker_time",
        "payload",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing partition and offset into a ``msg_offset`` that sorts by both."""
    return records_df.selectExpr(
        f"shiftleft(bigint(`partition`), {_OFFSET_BITS}) + `offset` AS msg_offset",
        "CAST(`timestamp` AS TIMESTAMP_NTZ) AS broker_time",
        "value AS payload",
    )
