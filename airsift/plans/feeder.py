"""Publish unsent CSV lines as JSON messages and track the committed offset of each file."""

import logging
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.functions.times import UTC_NOW
from airsift.operators.codec import decode_readings, encode_json, header_fields
from airsift.operators.skew import join_lookup
from airsift.schema import FEED_MESSAGE_SCHEMA, FEED_OFFSETS_SCHEMA, READING_COLUMNS
from airsift.sources.csv_files import Feeds, load_stored_feeds
from airsift.sources.tables import read_table, table_path
from airsift.sources.topics import FolderTopic, Topic
from airsift.storage import Table
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import materialize, scratch_scope, create_scratch_dir

log = logging.getLogger(__name__)

CHUNK_SIZE = 100

# Maximum chunks per file in one delivery. A crash causes the whole delivery to be resent, except with a folder topic,
# where the limit only keeps segments small enough for a streaming trigger.
CHUNKS_PER_DELIVERY = 20
CHUNKS_PER_SEGMENT = 100_000

# Bucket source ids into ranges that grow by a factor of 2^(1/4), so the full long domain has at most 505 buckets.
_ID_RANGE = "sign(source_id) * floor(4 * log2(abs(double(source_id)) + 1))"


def with_start_row(files: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``start_row``, each file's next row to send: the highest committed offset, else ``first_row``, else 0."""
    committed_offsets = offsets.groupBy("source_id").agg(
        *aliased_columns(saved="max(last_row)")
    )
    start_expr = (
        "coalesce(saved, first_row, 0)"
        if "first_row" in files.columns
        else "coalesce(saved, 0)"
    )
    return files.join(committed_offsets, "source_id", "left").selectExpr(
        *files.columns, f"{start_expr} AS start_row"
    )


def resume_scan(feeds: Feeds, offsets: DataFrame) -> DataFrame:
    """Return the lines at or after each file's committed offset, with its ``start_row`` and parsed ``header``.

    The minimum offset of each source id range is also pushed down as a scan filter to skip already published data.
    """
    start_rows = with_start_row(feeds.files, offsets)
    start_rows = materialize(
        start_rows.selectExpr(
            "source_id", "start_row", f"{header_fields('header_line')} AS header"
        )
    )
    bounds = aliased_columns(
        first="min(source_id)", last="max(source_id)", start="min(start_row)"
    )
    id_ranges = (
        start_rows.groupBy(*aliased_columns(id_range=_ID_RANGE)).agg(*bounds).collect()
    )
    predicates = [
        f"(source_id >= {row.first}L AND source_id <= {row.last}L AND row_no >= {row.start}L)"
        for row in id_ranges
    ]
    lines = feeds.lines.filter(" OR ".join(predicates) or "false")
    return join_lookup(lines, start_rows, ["source_id"]).filter("row_no >= start_row")


def assign_batches(lines: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Add ``chunk_no`` and the ``chunk_start`` row for chunks of ``chunk_size`` rows from each file's ``start_row``."""
    if chunk_size < 1:
        raise ValueError(f"a chunk must have at least one row, not {chunk_size}")
    chunked = lines.selectExpr(
        "*", f"(row_no - start_row) DIV {chunk_size} AS chunk_no"
    )
    return chunked.selectExpr(
        "*", f"start_row + chunk_no * {chunk_size} AS chunk_start"
    )


def _summarize_progress(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Return each file's line count (``lines``) and exclusive end offset (``last_row``)."""
    return lines.groupBy(*group_keys, "source_id").agg(
        *aliased_columns(lines="count(*)", last_row="max(row_no) + 1")
    )


@dataclass(frozen=True)
class Feeder:
    """Publishes CSV lines to a topic, committing each file's offset only after its lines have been delivered.

    A crash therefore loses no data. A delivery sends at most ``chunks_per_delivery`` chunks per file, in parallel.
    With a folder topic, a restart recovers the offsets from the last segment, so delivery is exactly-once. Other
    topics are at-least-once: the in-flight delivery is resent.
    """

    feeds: Feeds
    topic: Topic
    positions: Table
    chunk_size: int = CHUNK_SIZE
    chunks_per_delivery: int | None = None

    def run(self) -> int:
        """Publish all unsent lines and return the number published."""
        if segment := self._last_segment():
            self.commit_offset(_summarize_progress(self.topic.read(segment)))
        with scratch_scope():
            pending = self.unsent()
            progress = materialize(_summarize_progress(pending, "turn"))
            deliveries = sorted(progress.groupBy("turn").sum("lines").collect())
            if len(deliveries) > 1:
                # Sort before materializing so that each delivery reads only its own row groups.
                pending = materialize(pending.orderBy("turn", "source_id", "row_no"))
            for delivery_no, line_count in deliveries:
                self.publish_messages(pending.filter(f"turn = {delivery_no}L"))
                self.commit_offset(progress.filter(f"turn = {delivery_no}L"))
                log.info("published %d lines", line_count)
        return sum(line_count for _, line_count in deliveries)

    def unsent(self) -> DataFrame:
        """Return the lines not covered by the committed offsets, with their chunk and delivery number (``turn``)."""
        default_limit = (
            CHUNKS_PER_SEGMENT
            if isinstance(self.topic, FolderTopic)
            else CHUNKS_PER_DELIVERY
        )
        chunks = assign_batches(
            resume_scan(self.feeds, self.positions.read()), self.chunk_size
        )
        return chunks.selectExpr(
            "*", f"chunk_no DIV {self.chunks_per_delivery or default_limit} AS turn"
        )

    def publish_messages(self, lines: DataFrame) -> None:
        """Publish one JSON message per line."""
        self.topic.publish(encode_json(lines))

    def commit_offset(self, progress: DataFrame) -> None:
        """Commit each file's ``last_row`` offset for the latest delivery, with a UTC timestamp."""
        self.positions.append(
            progress.selectExpr("*", f"{UTC_NOW} AS updated_at"), self._last_segment()
        )

    def _last_segment(self) -> str | None:
        return (
            self.topic.last_segment() if isinstance(self.topic, FolderTopic) else None
        )


def create_folder_feeder(
    spark: SparkSession, feeds: Feeds, base_dir: str, chunk_size: int = CHUNK_SIZE
) -> Feeder:
    """Create a feeder that stores its topic and offsets in folders under ``base_dir``."""
    topic = FolderTopic(spark, f"{base_dir}/topic", FEED_MESSAGE_SCHEMA)
    return Feeder(
        feeds,
        topic,
        AppendTable(spark, table_path(base_dir, "feed_offsets"), FEED_OFFSETS_SCHEMA),
        chunk_size,
    )


def create_resumed_feeder(spark: SparkSession, data_dir: str, base_dir: str) -> Feeder:
    """Create a feeder with :func:`create_folder_feeder`, using the feeds in ``data_dir`` and a copy of its offsets."""
    feeder = create_folder_feeder(spark, load_stored_feeds(spark, data_dir), base_dir)
    feeder.positions.append(
        read_table(spark, data_dir, "feed_offsets"), label="initial"
    )
    return feeder


def publish_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every feed's unsent lines and return the topic's messages with their decoded readings."""
    feeder = create_resumed_feeder(spark, data_dir, create_scratch_dir(spark, "feeder"))
    feeder.run()
    published = feeder.topic.read().selectExpr("*", "string(payload) AS json")
    return decode_readings(published).selectExpr(
        "source_id", "row_no", "chunk_no", "json AS payload", *READING_COLUMNS
    )


class _SimulatedCrash(Exception):
    """Raised to simulate a crash of the feeder process."""


class _CrashingFeeder(Feeder):
    """Publishes each file's last chunk in a final delivery, then crashes before committing the offsets."""

    FINAL_TURN = 2**62

    def unsent(self) -> DataFrame:
        lines = super().unsent()
        last_chunks = materialize(
            lines.groupBy("source_id").agg(*aliased_columns(last_chunk="max(chunk_no)"))
        )
        delivery_expr = f"IF(chunk_no = last_chunk, {self.FINAL_TURN}L, turn) AS turn"
        return join_lookup(lines, last_chunks, ["source_id"]).selectExpr(
            "* EXCEPT (turn, last_chunk)", delivery_expr
        )

    def commit_offset(self, progress: DataFrame) -> None:
        if not progress.filter(f"turn = {self.FINAL_TURN}L").isEmpty():
            raise _SimulatedCrash
        super().commit_offset(progress)


def publish_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between publishing each file's last chunk and committing its offset, then restart.

    Return one row per file: the offsets before, between and after the two runs, and the topic's distinct row and
    total message counts.
    """
    base_dir = create_scratch_dir(spark, "feeder")
    original = create_resumed_feeder(spark, data_dir, base_dir)
    files = original.feeds.files.select("source_id")
    initial_offsets = with_start_row(files, original.positions.read())

    with suppress(_SimulatedCrash):
        _CrashingFeeder(original.feeds, original.topic, original.positions).run()

    restarted = create_folder_feeder(
        spark, load_stored_feeds(spark, data_dir), base_dir
    )
    resume_offsets = with_start_row(files, restarted.positions.read()).toDF(
        "source_id", "resume_row"
    )
    restarted.run()
    final_offsets = with_start_row(files, restarted.positions.read()).toDF(
        "source_id", "final_row"
    )

    topic_counts = (
        restarted.topic.read()
        .groupBy("source_id")
        .agg(*aliased_columns(lines="count(DISTINCT row_no)", sent="count(*)"))
    )
    return (
        initial_offsets.join(resume_offsets, "source_id")
        .join(final_offsets, "source_id")
        .join(topic_counts, "source_id", "left")
        .selectExpr(
            "* EXCEPT (lines, sent)",
            "coalesce(lines, 0) AS rows_delivered",
            "coalesce(sent, 0) AS messages",
        )
    )
