"""Curation pipeline shared by the streaming and batch jobs, producing raw rows, curated rows and rejects.

Each batch goes through these steps in order:

1. deduplicate by timestamp and station, keeping the first reading;
2. reject readings that violate the raw table's constraints; the rest become the raw rows;
3. reduce ranges to midpoints, impute nulls with the batch's non-zero means and compute the air index;
4. reject rows that violate the curated table's constraints; these still contribute to the means.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from airsift.functions import aliased_columns
from airsift.operators.cleaning import (
    select_curated_columns,
    dedup_readings,
    fill_null_measures,
    nan_to_null,
    compute_nonzero_means,
    parse_times,
    with_air_index,
)
from airsift.operators.codec import decode_readings, is_valid_json_object
from airsift.operators.constraints import (
    OVERFLOW,
    TOO_LONG,
    cast_to_schema,
    filter_valid_rows,
    violates,
)
from airsift.operators.ordered import with_surrogate_ids
from airsift.operators.skew import selective_join
from airsift.schema import CURATED, MEASURES, RAW, RAW_READING_SCHEMA, Envelope
from airsift.sources.tables import read_table
from airsift.storage.scratch import cached, materialize

RAW_REJECTION_REASON = f"""
    CASE
        WHEN station_name IS NULL THEN 'no_name'
        WHEN {violates(RAW_READING_SCHEMA, TOO_LONG)} THEN 'long_name'
        WHEN {violates(RAW_READING_SCHEMA, OVERFLOW)} THEN 'raw_overflow'
    END"""

CURATED_REJECTION_REASON = f"""
    CASE
        WHEN last_updated_datetime IS NULL THEN 'no_time'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN {violates(CURATED, OVERFLOW)} THEN 'curated_overflow'
    END"""

FILL_OVERFLOWS = violates(
    [StructField(f"{name}_fill", CURATED[name].dataType) for name in MEASURES], OVERFLOW
)


def from_messages(messages_df: DataFrame) -> DataFrame:
    """Decode each message's JSON ``payload`` into a reading with a parsed timestamp and nulls for missing values."""
    return parse_times(decode_readings(messages_df)).drop("parse_status")


def from_archive(archive_df: DataFrame) -> DataFrame:
    """Convert decoded but uncleaned rows into readings with parsed timestamps and nulls for missing values."""
    return parse_times(nan_to_null(archive_df))


def load_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived readings from ``data_dir``."""
    return from_archive(read_table(spark, data_dir, "wire_readings"))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a timestamp and satisfy the raw table's constraints."""
    return filter_valid_rows(readings, RAW_READING_SCHEMA).filter(
        "lastupdatedatetime IS NOT NULL"
    )


def dedup_and_validate_readings(readings: DataFrame, envelope: Envelope) -> DataFrame:
    """Deduplicate, then validate readings (steps 1 and 2). A rejected reading is not replaced by a later duplicate."""
    return filter_valid_rows(
        dedup_readings(readings, envelope.order, envelope.batch), RAW_READING_SCHEMA
    )


class Curation:
    """Curation outputs for a set of complete batches, created by :func:`curate`.

    ``kept`` holds the deduplicated readings, and ``projected_df`` is their :func:`select_curated_columns` projection.
    Both include the envelope columns and a ``reason``, which is set if the reading violates the raw table's constraints.
    """

    def __init__(self, kept: DataFrame, projected_df: DataFrame, envelope: Envelope):
        self.kept = kept
        self.accepted = kept.filter("reason IS NULL").drop("reason")
        self.envelope = envelope
        self._projected = projected_df

    @cached_property
    def fills(self) -> DataFrame:
        """The unrounded values used to impute nulls in each batch."""
        return self._batches.drop("row_count")

    @cached_property
    def _batches(self) -> DataFrame:
        return materialize(
            compute_nonzero_means(
                self._measures, self.envelope.batch, row_count="count(*)"
            )
        )

    @cached_property
    def _measures(self) -> DataFrame:
        return self._projected.filter("reason IS NULL").drop("reason")

    @cached_property
    def _scored(self) -> DataFrame:
        return with_air_index(
            fill_null_measures(
                self._measures, self.fills, self.envelope.batch, counts=self._batches
            )
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        """Validation results per deduplicated reading: envelope columns, rejection ``reason`` (if any) and ``in_raw``."""
        measures_df = self._projected
        # In-range fill values cannot change the validation result, so only overflowing ones need to be joined.
        overflow_fills_df = self.fills.filter(FILL_OVERFLOWS)
        if not overflow_fills_df.isEmpty():
            measures_df = fill_null_measures(
                measures_df, overflow_fills_df, self.envelope.batch
            )
        reason_expr = f"coalesce(reason, {CURATED_REJECTION_REASON})"
        return measures_df.selectExpr(
            *self.envelope.columns,
            f"{reason_expr} AS reason",
            "reason IS NULL AS in_raw",
        )

    def counts(self) -> tuple[int, int]:
        """Return the number of deduplicated readings and how many of them are valid for the raw table."""
        return tuple(
            self.kept.selectExpr("count(*)", "count_if(reason IS NULL)").collect()[0]
        )

    def raw_rows(self, after_id: int | None = None) -> DataFrame:
        """Return raw rows with their envelope. IDs start at ``after_id + 1``, or default to the arrival number."""
        if after_id is None:
            numbered_df = self.accepted.selectExpr(
                "*", f"{self.envelope.arrival} AS id"
            )
        else:
            numbered_df = with_surrogate_ids(
                self.accepted, [*self.envelope.batch, self.envelope.arrival], after_id
            )
        return cast_to_schema(numbered_df, self.envelope.around(RAW))

    def curated_rows(self) -> DataFrame:
        """Return curated rows with their envelope."""
        return cast_to_schema(
            filter_valid_rows(self._scored, CURATED), self.envelope.around(CURATED)
        )

    def rejects(self, source_df: DataFrame) -> DataFrame:
        """Return the full source rows that produce no curated row, with the first applicable ``reason`` and ``in_raw``.

        ``source_df`` holds the input messages or readings, in any schema that includes the envelope. Rejects are
        identified by their envelope columns alone, which avoids shuffling the payloads of accepted rows.
        """
        join_keys = self.envelope.columns
        results_df = self._verdicts.unionByName(
            source_df.select(*join_keys), allowMissingColumns=True
        )
        results_df = results_df.groupBy(*join_keys).agg(
            *aliased_columns(reason="max(reason)", in_raw="max(in_raw)")
        )
        rejected_df = results_df.filter("in_raw IS NULL OR reason IS NOT NULL")
        reason_expr = "IF(in_raw IS NULL, 'duplicate', reason)"
        if "payload" in source_df.columns:
            reason_expr = f"IF(in_raw OR {is_valid_json_object('payload')}, {reason_expr}, 'unreadable')"
        if set(source_df.columns) != set(join_keys):
            rejected_df = selective_join(source_df, materialize(rejected_df), join_keys)
        return rejected_df.selectExpr(
            *source_df.columns, f"{reason_expr} AS reason", "in_raw IS TRUE AS in_raw"
        )


@contextmanager
def curate(
    readings: DataFrame,
    envelope: Envelope,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    with_raw: bool = True,
) -> Iterator[Curation]:
    """Curate complete batches. Decoding, deduplication and ``arrange`` run once for all outputs written in the context.

    Set ``with_raw=False`` if raw rows are not needed. All fields are then validated on read, and only the measures are
    shuffled and cached.
    """
    reason_expr = f"{RAW_REJECTION_REASON} AS reason"
    if with_raw:
        deduped_df = dedup_readings(readings, envelope.order, envelope.batch)
        deduped_df = deduped_df.selectExpr(
            *envelope.columns, *RAW_READING_SCHEMA.names, reason_expr
        )
    else:
        measures_df = select_curated_columns(
            readings, [*envelope.columns, "lastupdatedatetime", reason_expr]
        )
        deduped_df = dedup_readings(
            measures_df.drop("last_updated_datetime"), envelope.order, envelope.batch
        )
        deduped_df = deduped_df.withColumnRenamed(
            "lastupdatedatetime", "last_updated_datetime"
        )
    with cached(arrange(deduped_df)) as cached_df:
        projected_df = (
            select_curated_columns(cached_df, [*envelope.columns, "reason"])
            if with_raw
            else cached_df
        )
        yield Curation(cached_df, projected_df, envelope)
