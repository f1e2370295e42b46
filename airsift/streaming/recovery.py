"""Recovery scenarios that show on real data that restarts and failures neither lose nor duplicate readings."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift.functions import aliased_columns
from airsift.operators.cleaning import with_reading_time
from airsift.operators.codec import decode_readings
from airsift.operators.skew import join_lookup
from airsift.schema import PAYLOAD_SCHEMA, TOPIC_ENVELOPE
from airsift.sources.tables import read_table, stream_table
from airsift.sources.topics import FolderTopic, Start, Topic
from airsift.storage import Table
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import materialize, create_scratch_dir
from airsift.streaming.consumer import Consumer, Targets, create_folder_targets
from airsift.streaming.replay import split_range_predicates
from airsift.streaming.triggers import RunConfig

FIRST_SUBSCRIPTION_TIME = "2024-03-03 00:00:00"

_OUTAGE_MESSAGE = "rehearsed outage of the curated table"


class UnreachableTable:
    """Table stub that simulates an outage by failing every read and write."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        raise ConnectionError(_OUTAGE_MESSAGE)

    def read(self) -> DataFrame:
        raise ConnectionError(_OUTAGE_MESSAGE)


def summarize_stored_batches(targets: Targets) -> DataFrame:
    """Summarize the raw and curated tables per batch: row counts, offset range and air index sum."""
    raw = targets.raw.read().selectExpr("batch_id", "msg_offset AS raw_offset")
    curated = targets.curated.read().selectExpr(
        "batch_id", "msg_offset AS curated_offset", "air_index"
    )
    return (
        raw.unionByName(curated, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                raw_rows="count(raw_offset)",
                curated_rows="count(curated_offset)",
                first_offset="min(raw_offset)",
                last_offset="max(raw_offset)",
                index_sum="coalesce(sum(air_index), 0)",
            )
        )
    )


def consume_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the consumer between its raw and curated writes, restart it twice, and summarize the stored batches.

    The first restart completes the interrupted trigger; the second finds no new input and writes nothing.
    """
    scratch_dir = create_scratch_dir(spark, "consumer")
    targets = create_folder_targets(spark, scratch_dir)
    run_config = RunConfig(f"{scratch_dir}/progress")

    def run_consumer(target_tables: Targets) -> None:
        Consumer(target_tables).start(
            stream_table(spark, data_dir, "topic_messages"), run_config
        ).awaitTermination()

    try:
        run_consumer(replace(targets, curated=UnreachableTable()))
    except StreamingQueryException as exc:
        if _OUTAGE_MESSAGE not in str(exc):
            raise
    run_consumer(targets)
    run_consumer(targets)
    return summarize_stored_batches(targets)


def record_readings(
    topic: Topic, table: Table, run_config: RunConfig, start: Start = "latest"
) -> StreamingQuery:
    """Append each decoded reading to ``table`` without cleaning, adding the parsed timestamp as ``reading_time``."""
    readings = with_reading_time(
        decode_readings(topic.subscribe(run_config.progress, start))
    )
    return run_config.for_each_trigger(
        readings, lambda batch_df, trigger: table.append(batch_df, trigger.label)
    )


def consume_from_topic_end(
    spark: SparkSession, data_dir: str, subscribed_at: str = FIRST_SUBSCRIPTION_TIME
) -> DataFrame:
    """Subscribe from the latest offset, stop, restart, and return each received message's station and reading time.

    Batches that began before ``subscribed_at`` are the backlog and are skipped. Of the others, half arrive while the
    subscriber runs and half while it is stopped.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    backlog_predicate = f"min(broker_time) < TIMESTAMP_NTZ '{subscribed_at}'"
    batches = materialize(
        messages.groupBy("batch_id").agg(*aliased_columns(in_backlog=backlog_predicate))
    )
    messages = join_lookup(messages, batches, ["batch_id"])
    new_messages = messages.filter("NOT in_backlog")
    sent_while_running, sent_while_stopped = map(
        new_messages.where, split_range_predicates(batches.filter("NOT in_backlog"))
    )

    scratch_dir = create_scratch_dir(spark, "subscriber")
    topic = FolderTopic(
        spark, f"{scratch_dir}/topic", TOPIC_ENVELOPE.around(PAYLOAD_SCHEMA)
    )
    schema = "msg_offset BIGINT, batch_id BIGINT, station_name STRING, reading_time TIMESTAMP_NTZ"
    table = AppendTable(spark, f"{scratch_dir}/readings", schema)

    topic.publish(messages.filter("in_backlog"))
    query = record_readings(
        topic, table, RunConfig(f"{scratch_dir}/progress", every="0 seconds")
    )
    try:
        topic.publish(sent_while_running)
        query.processAllAvailable()
    finally:
        query.stop()
    topic.publish(sent_while_stopped)
    record_readings(
        topic, table, RunConfig(f"{scratch_dir}/progress")
    ).awaitTermination()
    return table.read()
