"""Intermediate output of each pipeline stage for a data folder, used to trace where a value went wrong.

The functions are listed in pipeline order: feeder stages first, then consumer stages.
"""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import RANGE_SENSOR, is_observation, range_midpoint
from airsift.operators import cleaning, codec, constraints
from airsift.operators.ordered import with_surrogate_ids
from airsift.plans import feeder
from airsift.plans.curation import (
    dedup_and_validate_readings,
    load_archived_readings,
    curate,
)
from airsift.plans.loads import load_raw
from airsift.reports.stores import preview, table_count
from airsift.schema import ARCHIVE_ENVELOPE, CURATED, MEASURES, RAW, RAW_READING_SCHEMA
from airsift.sources.csv_files import load_stored_feeds
from airsift.sources.tables import SCHEMAS, read_for_parsing, read_table, stream_table
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import materialize, scratch_scope, create_scratch_dir
from airsift.streaming.consumer import (
    compute_batch_counts,
    consume_table,
    create_folder_targets,
)
from airsift.streaming.recovery import summarize_stored_batches
from airsift.streaming.triggers import RunConfig

_ENVELOPE_COLUMNS = ARCHIVE_ENVELOPE.columns


def _load_unsent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeder.resume_scan(
        load_stored_feeds(spark, data_dir), read_table(spark, data_dir, "feed_offsets")
    )


def unsent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines at or after their file's committed offset."""
    return _load_unsent_lines(spark, data_dir).select(
        "source_id", "row_no", "line_text"
    )


def unsent_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk number assigned to each unsent line."""
    return feeder.assign_batches(_load_unsent_lines(spark, data_dir)).select(
        "source_id", "row_no", "chunk_no"
    )


def encoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload of each unsent line."""
    return codec.encode_json(_load_unsent_lines(spark, data_dir)).selectExpr(
        "source_id", "row_no", "string(payload) AS payload"
    )


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feeder against a new topic and return the published messages."""
    producer = feeder.create_resumed_feeder(
        spark, data_dir, create_scratch_dir(spark, "feeder")
    )
    producer.run()
    return producer.topic.read().selectExpr(
        "source_id", "row_no", "chunk_no", "string(payload) AS payload"
    )


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feeder and return each file's committed offset."""
    producer = feeder.create_resumed_feeder(
        spark, data_dir, create_scratch_dir(spark, "feeder")
    )
    producer.run()
    offsets = feeder.with_start_row(producer.feeds.files, producer.positions.read())
    return offsets.selectExpr("source_id", "start_row AS last_row")


def received_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages as received by a streaming subscriber."""
    base_dir = create_scratch_dir(spark, "subscriber")
    messages = stream_table(spark, data_dir, "topic_messages")
    RunConfig(f"{base_dir}/progress").writer(messages).format("parquet").start(
        f"{base_dir}/received"
    ).awaitTermination()
    return spark.read.schema(SCHEMAS["topic_messages"]).parquet(f"{base_dir}/received")


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload as text, or null if it is not valid UTF-8."""
    return codec.decode_payload(
        read_table(spark, data_dir, "topic_messages").select("msg_offset", "payload")
    )


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's JSON parsed into a nested record."""
    messages = read_for_parsing(spark, data_dir, "topic_messages").select(
        "msg_offset", "payload"
    )
    return codec.parse_json(codec.decode_payload(messages))


def flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's record flattened into columns."""
    return codec.flatten_record(parsed_records(spark, data_dir))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and parsed timestamp of each archived reading."""
    archive = read_table(spark, data_dir, "wire_readings")
    return cleaning.with_reading_time(archive.select("row_id", "lastupdatedatetime"))


def readings_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings with NaN replaced by null."""
    return cleaning.nan_to_null(read_table(spark, data_dir, "wire_readings"))


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch, keeping the first reading per time and station."""
    return cleaning.dedup_readings(
        load_archived_readings(spark, data_dir), "row_id", ["batch_id"]
    )


def arrivals_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's reading count before and after deduplication."""
    return compute_batch_counts(
        read_table(spark, data_dir, "wire_readings"),
        first_arrivals(spark, data_dir),
        ARCHIVE_ENVELOPE,
    )


def raw_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of deduplicated readings that violate the raw table's constraints."""
    return constraints.check_constraints(
        first_arrivals(spark, data_dir), RAW_READING_SCHEMA, ["row_id"]
    )


def _load_accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_and_validate_readings(
        load_archived_readings(spark, data_dir), ARCHIVE_ENVELOPE
    )


def readings_in_stored_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted readings, rounded and cast to the raw table's types."""
    return constraints.cast_to_schema(
        _load_accepted_readings(spark, data_dir),
        ARCHIVE_ENVELOPE.around(RAW_READING_SCHEMA),
    )


def numbered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate id that each accepted reading would get in an empty raw table."""
    return with_surrogate_ids(
        materialize(
            _load_accepted_readings(spark, data_dir).select(*_ENVELOPE_COLUMNS)
        ),
        ["batch_id", "row_id"],
    )


def written_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted readings to a new raw table and read them back."""
    table = AppendTable(spark, create_scratch_dir(spark, "raw"), RAW)
    load_raw(load_archived_readings(spark, data_dir), table)
    return table.read()


def range_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoints of each accepted reading's six sensor ranges."""
    midpoints = {name: range_midpoint(sensor) for name, sensor in RANGE_SENSOR.items()}
    return _load_accepted_readings(spark, data_dir).select(
        "row_id", *aliased_columns(**midpoints)
    )


def unfilled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted readings projected to the curated columns, before imputation."""
    return cleaning.select_curated_columns(
        _load_accepted_readings(spark, data_dir), _ENVELOPE_COLUMNS
    )


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-missing, non-zero values used to compute the batch means."""
    unpivot_expr = stack_expr(
        "measure_name", "value", {name: name for name in MEASURES}
    )
    return (
        unfilled_measures(spark, data_dir)
        .selectExpr(*_ENVELOPE_COLUMNS, unpivot_expr)
        .filter(is_observation("value"))
    )


def batch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's eight measure means, used as fill values."""
    return cleaning.compute_nonzero_means(
        unfilled_measures(spark, data_dir), ["batch_id"]
    )


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted readings after mean imputation, before rounding."""
    return cleaning.impute_means(
        materialize(unfilled_measures(spark, data_dir)), ["batch_id"]
    )


def scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted reading's air index and the imputed measures it is computed from."""
    return cleaning.with_air_index(filled_measures(spark, data_dir))


def written_curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid scored readings to a new curated table and read them back."""
    table = AppendTable(spark, create_scratch_dir(spark, "curated"), CURATED)
    with scratch_scope(), curate(
        load_archived_readings(spark, data_dir), ARCHIVE_ENVELOPE
    ) as curation:
        table.append(curation.curated_rows())
    return table.read()


def rows_in_both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and summarize the rows written to the raw and curated tables per batch."""
    return summarize_stored_batches(
        consume_table(
            spark,
            data_dir,
            create_folder_targets(spark, create_scratch_dir(spark, "consumer")),
        )
    )


def stored_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the curated table."""
    return table_count(read_table(spark, data_dir, "curated_store"), "curated_store")


def newest_five_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the curated table."""
    return preview(read_table(spark, data_dir, "curated_store"), 5)
