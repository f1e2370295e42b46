"""Data quality checks on the incoming CSV files and topic messages."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import sql_string_list, aliased_columns
from airsift.functions.cells import is_blank, is_decimal_number, split_cells
from airsift.functions.times import parse_event_time, seconds_between
from airsift.operators.cleaning import with_reading_time
from airsift.operators.codec import decode_payload, decode_readings, json_keys
from airsift.operators.ordered import (
    RunningAggregate,
    number_blocks,
    with_running_aggregates,
)
from airsift.operators.quantiles import percentile, value_counts, with_ranks
from airsift.operators.skew import join_lookup
from airsift.schema import (
    NAME_KEY,
    MAX_NAME_LENGTH,
    READING_COLUMNS,
    TIME_KEY,
    WIRE_KEYS,
)
from airsift.sources.csv_files import Feeds, load_stored_feeds
from airsift.sources.tables import read_for_parsing, read_table
from airsift.storage.scratch import materialize

_WIRE_KEYS = f"array({sql_string_list(WIRE_KEYS)})"


def audit_feeds(feeds: Feeds) -> DataFrame:
    """Return validation counts per file and wire key.

    Reports whether the key is in the header, its blank, invalid and valid cell counts, and the number of lines
    whose cell count differs from the header's.
    """
    key_positions = (
        f"transform({_WIRE_KEYS}, key -> int(array_position(names, key)) - 1)"
    )
    headers = feeds.files.selectExpr(
        "source_id", f"{split_cells('header_line')} AS names"
    ).selectExpr("source_id", "size(names) AS width", f"{key_positions} AS places")
    key_index = {key: index for index, key in enumerate(WIRE_KEYS)}
    is_valid = f"""
        CASE
            WHEN {is_blank('cell')} THEN NULL
            WHEN key_no = {key_index[NAME_KEY]} THEN length(cell) <= {MAX_NAME_LENGTH}
            WHEN key_no = {key_index[TIME_KEY]} THEN {parse_event_time('cell')} IS NOT NULL
            ELSE {is_decimal_number('cell')}
        END"""
    count_exprs = {
        "blank_cells": "count_if(is_valid IS NULL)",
        "invalid_cells": "count_if(NOT is_valid)",
        "valid_cells": "count_if(is_valid)",
        "ragged_lines": "count_if(is_ragged)",
    }
    cell_counts = (
        join_lookup(feeds.lines, headers, ["source_id"])
        .selectExpr(
            "source_id", "width", "places", f"{split_cells('line_text')} AS cells"
        )
        .selectExpr(
            "source_id",
            "cells",
            "size(cells) != width AS is_ragged",
            "posexplode(places) AS (key_no, place)",
        )
        .selectExpr("source_id", "key_no", "is_ragged", "get(cells, place) AS cell")
        .selectExpr("source_id", "key_no", "is_ragged", f"{is_valid} AS is_valid")
        .groupBy("source_id", "key_no")
        .agg(*aliased_columns(**count_exprs))
    )
    return (
        headers.selectExpr("source_id", "posexplode(places) AS (key_no, place)")
        .join(cell_counts, ["source_id", "key_no"], "left")
        .selectExpr(
            "source_id",
            f"{_WIRE_KEYS}[key_no] AS wire_key",
            "place >= 0 AS in_header",
            *(f"zeroifnull({name}) AS {name}" for name in count_exprs),
        )
    )


def csv_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV files against the reading schema before they are published."""
    return audit_feeds(load_stored_feeds(spark, data_dir))


def with_parse_status(messages: DataFrame) -> DataFrame:
    """Return each message's reading and parsed timestamp, with a ``parse_status`` of empty, unreadable, mistyped or ok."""
    decoded = decode_readings(
        messages.selectExpr("*", "zeroifnull(length(payload)) = 0 AS is_empty")
    )
    return with_reading_time(decoded).selectExpr(
        "msg_offset",
        "IF(is_empty, 'empty', parse_status) AS parse_status",
        "reading_time",
        *READING_COLUMNS,
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into typed readings with a parse status, keeping every message."""
    return with_parse_status(read_for_parsing(spark, data_dir, "topic_messages"))


def count_payload_keys(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON key, flag known wire keys, and suggest case-insensitive matches for the rest."""
    # Lowercase ASCII only: Unicode lowercasing would also match characters such as the Kelvin sign.
    lowercase_key = f"translate(json_key, '{ascii_uppercase}', '{ascii_lowercase}')"
    wire_key_lookup = f"map({sql_string_list(item for key in WIRE_KEYS for item in (key.lower(), key))})"
    return (
        decode_payload(messages)
        .groupBy(*aliased_columns(shape=json_keys("text")))
        .agg(
            *aliased_columns(
                messages="count(*)",
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
            )
        )
        .selectExpr("*", "explode(shape) AS json_key")
        .groupBy("json_key")
        .agg(
            *aliased_columns(
                messages="sum(messages)",
                first_offset="min(first_offset)",
                last_offset="max(last_offset)",
            )
        )
        .selectExpr("*", f"array_contains({_WIRE_KEYS}, json_key) AS is_known")
        .selectExpr(
            "*", f"IF(is_known, NULL, {wire_key_lookup}[{lowercase_key}]) AS likely_key"
        )
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing incoming JSON keys and flagging those that decoding silently drops."""
    return count_payload_keys(read_for_parsing(spark, data_dir, "topic_messages"))


def find_resent_runs(messages: DataFrame) -> DataFrame:
    """Find runs of consecutive messages whose payloads duplicate earlier ones, compared by SHA-256."""
    digest_expr = "IF(length(payload) > 0, unhex(sha2(payload, 256)), NULL)"
    digests = materialize(
        messages.selectExpr("msg_offset", "batch_id", f"{digest_expr} AS digest")
    )
    originals = (
        digests.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                copies="count(*)",
                original="min(msg_offset)",
                original_batch="min_by(batch_id, msg_offset)",
            )
        )
        .filter("copies > 1")
    )
    flagged = join_lookup(
        digests, materialize(originals.drop("copies")), ["digest"], "left"
    ).selectExpr(
        "msg_offset",
        "original",
        "(msg_offset > original) IS TRUE AS is_resend",
        "batch_id != original_batch AS crossed",
    )
    last_new_offset = RunningAggregate("max", "IF(is_resend, NULL, msg_offset)")
    return (
        with_running_aggregates(
            flagged,
            {"last_new": last_new_offset},
            [],
            ["msg_offset"],
            number_blocks("msg_offset"),
        )
        .filter("is_resend")
        .groupBy("last_new")
        .agg(
            *aliased_columns(
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
                messages="count(*)",
                original_offset="min_by(original, msg_offset)",
                cross_batch="count_if(crossed)",
            )
        )
        .drop("last_new")
    )


def resent_message_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that producers resent after a crash, and count those that per-batch deduplication misses."""
    return find_resent_runs(read_table(spark, data_dir, "topic_messages"))


def compute_delivery_lags(messages: DataFrame) -> DataFrame:
    """Compute exact per-station percentiles of the lag from event time to broker time, in whole seconds."""
    lag_expr = f"bigint(floor({seconds_between('reading_time', 'broker_time')}))"
    lags = (
        with_reading_time(decode_readings(messages))
        .selectExpr("station_name", f"{lag_expr} AS lag")
        .dropna()
    )
    lag_counts = materialize(value_counts(lags, ["station_name"], "lag"))
    return (
        with_ranks(lag_counts, ["station_name"], "lag", band="shiftright(lag, 16)")
        .groupBy("station_name")
        .agg(
            *aliased_columns(
                messages="sum(frequency)",
                early_count="sum(IF(lag < 0, frequency, 0))",
                over_hour_count="sum(IF(lag > 3600, frequency, 0))",
                p50_seconds=percentile("lag", 50),
                p95_seconds=percentile("lag", 95),
                max_seconds="max(lag)",
            )
        )
    )


def delivery_lag_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long readings take to reach the topic, to detect slow links and clock skew."""
    return compute_delivery_lags(read_for_parsing(spark, data_dir, "topic_messages"))
