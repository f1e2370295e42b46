"""Topic traffic metrics per 15-minute window, to detect a stalled feeder or a spike in bad messages in real time."""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.functions.times import day_of, epoch_hour, hour_start
from airsift.operators.codec import decode_readings
from airsift.streaming.live_tables import LiveTable, make_additive_merge
from airsift.streaming.replay import stream_table_in_halves

WINDOW_MINUTES = 15


def traffic_windows(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and decode failures per tumbling window of ``broker_time``."""
    minute_offset = f"int(minute(broker_time) DIV {WINDOW_MINUTES} * {WINDOW_MINUTES})"
    window_start = f"{hour_start(epoch_hour('broker_time'))} + make_dt_interval(0, 0, {minute_offset})"
    return (
        decode_readings(
            messages.selectExpr(
                f"{window_start} AS window_start", "length(payload) AS size", "payload"
            )
        )
        .groupBy("window_start")
        .agg(
            *aliased_columns(
                messages="count(*)",
                payload_bytes="sum(zeroifnull(size))",
                unreadable="count_if(parse_status = 'unreadable')",
                mistyped="count_if(parse_status = 'mistyped')",
            )
        )
    )


# One topic partition may lag days behind the others, so windows are never finalized.
TRAFFIC = LiveTable(
    source="topic_messages",
    layout="window_start TIMESTAMP_NTZ, messages BIGINT, payload_bytes BIGINT, unreadable BIGINT, mistyped BIGINT",
    summarise=traffic_windows,
    merge=make_additive_merge("window_start"),
    partition_by=day_of("window_start"),
)


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message, byte and decode failure counts per 15-minute window."""
    return TRAFFIC.replayed(
        spark,
        stream_table_in_halves(
            spark, data_dir, "topic_messages", "pmod(xxhash64(batch_id), 2)"
        ),
    )
