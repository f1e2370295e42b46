"""Streaming consumer that ingests JSON messages into raw, curated and quarantine tables."""

import logging
import time
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from airsift.functions import aliased_columns
from airsift.plans.curation import Curation, curate, from_messages
from airsift.schema import (
    CURATED,
    MEASURES,
    NAME_KEY,
    PAYLOAD_SCHEMA,
    RAW,
    REJECT_SCHEMA,
    TOPIC_ENVELOPE,
    Envelope,
)
from airsift.sources.tables import read_table, stream_table, table_path
from airsift.sources.topics import batched_by_trigger
from airsift.storage import Table
from airsift.storage.database import Database, DatabaseTable
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import create_scratch_dir
from airsift.streaming.triggers import RunConfig, Source, Trigger

log = logging.getLogger(__name__)


class InvalidReadingError(ValueError):
    """Raised when a consumer with ``on_invalid="fail"`` receives a message that a target table would reject."""


@dataclass(frozen=True)
class Targets:
    """The consumer's output tables.

    Without a ``metrics`` table, throughput is only logged. ``fills`` stores each batch's imputation values, which are
    needed to reprocess quarantined messages later.
    """

    raw: Table
    curated: Table
    rejects: Table
    metrics: Table | None = None
    fills: Table | None = None


def metrics_schema(envelope: Envelope) -> StructType:
    """Return the schema of the metrics table, which has one row per batch."""
    long_fields = [
        StructField(name, LongType(), False)
        for name in (*envelope.batch, "received", "kept")
    ]
    return StructType(
        [
            *long_fields,
            *(
                StructField(name, DoubleType())
                for name in ("seconds_taken", "records_per_second")
            ),
        ]
    )


def fills_schema(envelope: Envelope) -> StructType:
    """Return the schema of the table of per-batch imputation values."""
    batch_fields = [StructField(name, LongType(), False) for name in envelope.batch]
    return StructType(
        [
            *batch_fields,
            *(StructField(f"{name}_fill", DoubleType()) for name in MEASURES),
        ]
    )


def create_folder_targets(
    spark: SparkSession,
    data_dir: str,
    envelope: Envelope = TOPIC_ENVELOPE,
    metrics: bool = False,
    fills: bool = False,
) -> Targets:
    """Create Parquet targets under ``data_dir``. Rows retain envelope columns that identify their source message."""

    def create_table(name: str, schema: StructType) -> Table:
        return AppendTable(spark, table_path(data_dir, name), schema)

    return Targets(
        raw=create_table("raw_store", envelope.around(RAW)),
        curated=create_table("curated_store", envelope.around(CURATED)),
        rejects=create_table("rejects", envelope.around(REJECT_SCHEMA, PAYLOAD_SCHEMA)),
        metrics=(
            create_table("batch_metrics", metrics_schema(envelope)) if metrics else None
        ),
        fills=create_table("batch_fills", fills_schema(envelope)) if fills else None,
    )


def create_database_targets(
    spark: SparkSession,
    database: Database,
    envelope: Envelope = TOPIC_ENVELOPE,
    existing_tables: tuple[str, str] | None = None,
) -> Targets:
    """Create database targets keyed by the envelope, so replays do not insert duplicates.

    ``existing_tables`` names a raw and a curated table to write to instead. They do not need envelope columns, the raw
    table uses the wire-format keys as column names, and appends to them are at-least-once.
    """

    def create_table(name: str, *schemas: StructType) -> Table:
        return DatabaseTable(
            spark, database, name, envelope.around(*schemas), key=envelope.key
        )

    if existing_tables:
        raw = DatabaseTable(
            spark,
            database,
            existing_tables[0],
            RAW,
            stored_as={"station_name": NAME_KEY},
        )
        curated = DatabaseTable(spark, database, existing_tables[1], CURATED)
    else:
        raw = create_table("raw_store", RAW)
        curated = create_table("curated_store", CURATED)
    metrics = DatabaseTable(spark, database, "batch_metrics", metrics_schema(envelope))
    fills = DatabaseTable(spark, database, "batch_fills", fills_schema(envelope))
    return Targets(
        raw,
        curated,
        create_table("rejects", REJECT_SCHEMA, PAYLOAD_SCHEMA),
        metrics,
        fills,
    )


def compute_batch_counts(
    received: DataFrame, deduplicated: DataFrame, envelope: Envelope
) -> DataFrame:
    """Count each batch's readings before (``received``) and after (``kept``) deduplication."""
    before_dedup = received.selectExpr(*envelope.batch, "false AS is_kept")
    combined = before_dedup.unionByName(
        deduplicated.selectExpr(*envelope.batch, "true AS is_kept")
    )
    return combined.groupBy(*envelope.batch).agg(
        *aliased_columns(received="count_if(NOT is_kept)", kept="count_if(is_kept)")
    )


def batch_metrics(counts: DataFrame, seconds: float) -> DataFrame:
    """Add trigger duration and throughput (readings kept per second) to the output of :func:`compute_batch_counts`."""
    throughput_expr = f"zeroifnull(try_divide(kept, {seconds}D))"
    return counts.selectExpr(
        "*", f"{seconds}D AS seconds_taken", f"{throughput_expr} AS records_per_second"
    )


class Consumer:
    """Writes each micro-batch to the raw, curated and quarantine tables, in that order.

    The writes do not share a transaction. Instead, each table skips writes it has already committed, so a trigger
    replayed after a failure adds only the missing data. The consumer assigns raw IDs and must be the raw table's only
    writer while it runs.

    A trigger may contain multiple complete batches, which stay separate. If messages have no ``batch_id``, each trigger
    is one batch. ``on_invalid="fail"`` raises on the first trigger with an invalid message, before writing any of it.
    """

    def __init__(
        self,
        targets: Targets,
        envelope: Envelope = TOPIC_ENVELOPE,
        on_invalid: Literal["quarantine", "fail"] = "quarantine",
        preview_rows: int = 0,
    ):
        if on_invalid not in ("quarantine", "fail"):
            raise ValueError(
                f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}"
            )
        self.targets = targets
        self.envelope = envelope
        self.on_invalid = on_invalid
        self.preview_rows = preview_rows
        self._last_id = 0

    def start(self, messages: Source, run: RunConfig) -> StreamingQuery:
        """Start consuming a message stream, resuming from the run's checkpoint."""
        self._last_id = self.targets.raw.highest("id")
        return run.for_each_trigger(messages, self._handle)

    def _handle(self, messages: DataFrame, trigger: Trigger) -> None:
        start_time = time.monotonic()
        messages = batched_by_trigger(messages, trigger).select(
            *self.envelope.columns, "payload"
        )
        with curate(from_messages(messages), self.envelope) as curation:
            num_distinct, num_accepted = curation.counts()
            if not num_distinct:
                return
            self._fan_out(messages, curation, trigger.label)
            self._last_id += num_accepted
            seconds = time.monotonic() - start_time
            log.info(
                "trigger %d: %d distinct readings, %d stored, in %.2f s",
                trigger.number,
                num_distinct,
                num_accepted,
                seconds,
            )
            if self.targets.metrics:
                counts = compute_batch_counts(messages, curation.kept, self.envelope)
                self.targets.metrics.append(
                    batch_metrics(counts, seconds), trigger.label
                )
            if self.preview_rows:
                curation.curated_rows().show(self.preview_rows, truncate=False)

    def _fan_out(self, messages: DataFrame, curation: Curation, label: str) -> None:
        rejects = curation.rejects(messages)
        if self.on_invalid == "fail":
            invalid = rejects.filter("reason != 'duplicate'").drop("payload", "in_raw")
            if first_invalid := invalid.orderBy(
                *self.envelope.batch, self.envelope.arrival
            ).first():
                raise InvalidReadingError(f"invalid message: {first_invalid.asDict()}")
        self.targets.raw.append(curation.raw_rows(self._last_id), label)
        self.targets.curated.append(curation.curated_rows(), label)
        if self.targets.fills:
            self.targets.fills.append(curation.fills, label)
        self.targets.rejects.append(rejects, label)


def consume_table(spark: SparkSession, data_dir: str, targets: Targets) -> Targets:
    """Run the consumer until all available messages in ``data_dir`` have been processed."""
    run = RunConfig(create_scratch_dir(spark, "progress"))
    Consumer(targets).start(
        stream_table(spark, data_dir, "topic_messages"), run
    ).awaitTermination()
    return targets


def consume_topic_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into empty tables and return the cleaned, imputed and scored curated rows."""
    return consume_table(
        spark,
        data_dir,
        create_folder_targets(spark, create_scratch_dir(spark, "consumer")),
    ).curated.read()


def consume_topic_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a copy of the stored raw table and return the appended rows with their new IDs."""
    targets = create_folder_targets(spark, create_scratch_dir(spark, "consumer"))
    null_envelope = (f"bigint(NULL) AS {column}" for column in TOPIC_ENVELOPE.columns)
    targets.raw.append(
        read_table(spark, data_dir, "raw_store").selectExpr("*", *null_envelope),
        label="initial",
    )
    return (
        consume_table(spark, data_dir, targets)
        .raw.read()
        .filter("msg_offset IS NOT NULL")
    )


def consume_topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return every message excluded from the curated table, with its rejection reason."""
    targets = consume_table(
        spark,
        data_dir,
        create_folder_targets(spark, create_scratch_dir(spark, "consumer")),
    )
    return targets.rejects.read().drop("payload")


def consume_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each batch's message counts, processing time and throughput."""
    targets = create_folder_targets(
        spark, create_scratch_dir(spark, "consumer"), metrics=True
    )
    return consume_table(spark, data_dir, targets).metrics.read()
