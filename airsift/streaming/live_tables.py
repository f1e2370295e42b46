"""Incrementally maintained tables: hourly means, sliding exposure, latest values, daily totals and uptime.

Readings can arrive days late and must still be counted, which rules out a watermark. Without one, Spark's state store
would retain a second copy of the entire result indefinitely, so the result table serves as the state instead. It stores
partial aggregates, and each trigger merges its own aggregates into only the affected partitions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import decimal_sum, observation_count, score
from airsift.functions.times import day_of, epoch_hour, hour_start
from airsift.operators.cleaning import select_curated_columns
from airsift.operators.skew import first_per_key
from airsift.plans.curation import (
    curate,
    from_archive,
    from_messages,
    filter_valid_readings,
)
from airsift.schema import ARCHIVE_ENVELOPE, CURATED_KEY, MEASURES, POLLUTANTS
from airsift.sources.tables import read_table
from airsift.storage.parquet import UNPARTITIONED, SnapshotTable
from airsift.storage.scratch import cached, materialize, create_scratch_dir
from airsift.streaming.replay import replay, stream_table_in_halves
from airsift.streaming.triggers import RunConfig, Source, Trigger

WINDOW_HOURS = 8
SLIDE_HOURS = 2
SESSION_GAP_HOURS = 2
SESSION_PERIOD_DAYS = 30

# Number of hash partitions for per-station state. A trigger rewrites only the partitions containing its stations.
STATION_BUCKETS = 8
STATION_BUCKET = f"pmod(xxhash64(station_name), {STATION_BUCKETS})"

_HOUR = epoch_hour("last_updated_datetime")
_SESSION_PERIOD = f"floor(unix_date({day_of('session_start')}) / {SESSION_PERIOD_DAYS})"

# Replays split curated rows across two triggers by hash, so half of the rows arrive late.
_ANY_ORDER = "pmod(xxhash64(last_updated_datetime, station_name, air_index), 2)"


@dataclass(frozen=True)
class LiveTable:
    """Definition of an incrementally maintained aggregate table.

    ``summarise`` aggregates a micro-batch with the ``source`` table's schema into rows with the ``layout`` schema.
    ``merge`` combines overlapping partial aggregates, and ``present`` converts them into the final output for
    readers.
    """

    source: str
    layout: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: str = UNPARTITIONED

    def at(self, spark: SparkSession, path: str) -> SnapshotTable:
        """Return the snapshot table that stores these aggregates at ``path``."""
        return SnapshotTable(spark, path, self.layout, self.partition_by)

    def follow(
        self, stream: Source, table: SnapshotTable, run: RunConfig
    ) -> StreamingQuery:
        """Start merging a stream into the table, skipping triggers that are already committed."""

        def merge_batch(batch: DataFrame, trigger: Trigger) -> None:
            if table.holds(trigger.label):
                return
            with cached(self.summarise(batch)) as updates:
                if partitions := table.partitions_of(updates):
                    merged = self.merge(updates.unionByName(table.read(partitions))).to(
                        table.schema
                    )
                    table.replace(table.clustered(merged), partitions, trigger.label)

        return run.for_each_trigger(stream, merge_batch)

    def replayed(
        self,
        spark: SparkSession,
        streams: Iterable[DataFrame],
        initial: DataFrame | None = None,
    ) -> DataFrame:
        """Replay ``streams`` into a new table, optionally seeded with ``initial``, and return the final output."""
        table = self.at(spark, create_scratch_dir(spark, "live-table"))
        if initial is not None:
            table.replace(table.clustered(initial))
        replay(spark, streams, lambda stream, run: self.follow(stream, table, run))
        return self.present(table.read())


def make_additive_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that groups by ``keys``, sums counts and totals, and takes the maximum ``index_max``."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = (column for column in rows.columns if column not in keys)
        agg_exprs = {
            column: f"max({column})" if column == "index_max" else f"sum({column})"
            for column in value_columns
        }
        return rows.groupBy(*keys).agg(*aliased_columns(**agg_exprs))

    return merge


def _compute_hourly_totals(messages: DataFrame) -> DataFrame:
    totals = {f"{name}_total": decimal_sum(name) for name in POLLUTANTS}
    counts = {f"{name}_count": observation_count(name) for name in POLLUTANTS}
    return (
        select_curated_columns(filter_valid_readings(from_messages(messages)))
        .groupBy("station_name", *aliased_columns(hour_start=hour_start(_HOUR)))
        .agg(*aliased_columns(readings="count(*)", **totals, **counts))
    )


def _compute_hourly_means(totals: DataFrame) -> DataFrame:
    """Compute the means of non-zero pollutant values and the unrounded score of those means."""
    mean_exprs = (
        f"try_divide(double({name}_total), {name}_count) AS {name}"
        for name in POLLUTANTS
    )
    hourly_means = totals.selectExpr(
        "station_name", "hour_start", "readings", *mean_exprs
    )
    return hourly_means.selectExpr("*", f"{score()} AS hourly_score")


HOURLY_MEANS = LiveTable(
    source="topic_messages",
    layout="station_name STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, "
    + ", ".join(
        f"{name}_total DECIMAL(18, 2), {name}_count BIGINT" for name in POLLUTANTS
    ),
    summarise=_compute_hourly_totals,
    merge=make_additive_merge("station_name", "hour_start"),
    present=_compute_hourly_means,
    partition_by=day_of("hour_start"),
)


def stream_hourly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each station's hourly pollutant means and score from the message stream."""
    return HOURLY_MEANS.replayed(
        spark, stream_table_in_halves(spark, data_dir, "topic_messages")
    )


def _compute_exposure_totals(curated: DataFrame) -> DataFrame:
    """Pre-aggregate rows per slide interval, so only partial aggregates are exploded into the overlapping windows."""
    window_start_hours = (
        f"sequence(slide - {WINDOW_HOURS - SLIDE_HOURS}, slide, {SLIDE_HOURS})"
    )
    return (
        curated.groupBy(
            "station_name",
            *aliased_columns(slide=f"{_HOUR} - pmod({_HOUR}, {SLIDE_HOURS})"),
        )
        .agg(
            *aliased_columns(
                readings="count(*)",
                co_total="sum(co)",
                co_count="count(co)",
                index_total="sum(air_index)",
                index_count="count(air_index)",
                index_max="max(air_index)",
            )
        )
        .selectExpr("*", f"explode({window_start_hours}) AS first_hour")
        .selectExpr(
            "* EXCEPT (slide, first_hour)",
            f"{hour_start('first_hour')} AS window_start",
        )
    )


def _compute_exposure_means(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "station_name",
        "window_start",
        f"window_start + INTERVAL {WINDOW_HOURS} HOURS AS window_end",
        "readings",
        "try_divide(double(co_total), co_count) AS co_mean",
        "try_divide(index_total, index_count) AS index_mean",
        "index_max",
    )


SLIDING_EXPOSURE = LiveTable(
    source="curated_store",
    layout="station_name STRING, window_start TIMESTAMP_NTZ, readings BIGINT, co_total DECIMAL(18, 2), "
    "co_count BIGINT, index_total BIGINT, index_count BIGINT, index_max INT",
    summarise=_compute_exposure_totals,
    merge=make_additive_merge("station_name", "window_start"),
    present=_compute_exposure_means,
    partition_by=day_of("window_start"),
)


def stream_sliding_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each station's exposure from curated rows, over 8-hour windows sliding every 2 hours."""
    streams = stream_table_in_halves(
        spark, data_dir, "curated_store", _ANY_ORDER, [*CURATED_KEY, "co", "air_index"]
    )
    return SLIDING_EXPOSURE.replayed(spark, streams)


def _get_latest_values(archive: DataFrame) -> DataFrame:
    # Take the latest timestamp, breaking ties by lowest row_id. The bitwise complement reverses row_id's sort order.
    sort_keys = "last_updated_datetime AS time, ~row_id AS rank"
    agg_exprs = {
        name: f"max(struct({sort_keys}, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)"
        for name in MEASURES
    }
    return (
        select_curated_columns(filter_valid_readings(from_archive(archive)), ["row_id"])
        .groupBy("station_name")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(
            "station_name",
            stack_expr("measure_name", "newest", {name: name for name in MEASURES}),
        )
        .filter("newest IS NOT NULL")
        .selectExpr(
            "station_name",
            "measure_name",
            "newest.value AS latest_value",
            "newest.time AS reading_time",
            "~newest.rank AS row_id",
        )
    )


LATEST_VALUES = LiveTable(
    source="wire_readings",
    layout="station_name STRING, measure_name STRING, latest_value DOUBLE, reading_time TIMESTAMP_NTZ, row_id BIGINT",
    summarise=_get_latest_values,
    merge=lambda rows: first_per_key(
        rows, ["station_name", "measure_name"], "reading_time DESC, row_id"
    ),
    partition_by=STATION_BUCKET,
)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per station and measure. Nulls and late-arriving older readings never overwrite it."""
    return LATEST_VALUES.replayed(
        spark, stream_table_in_halves(spark, data_dir, "wire_readings")
    )


def daily_totals(curated: DataFrame, streamed: bool) -> DataFrame:
    """Aggregate curated rows into ``DAILY_TOTALS`` rows, counting them as either streamed or already stored."""
    count_col, zero_col = (
        ("streamed_rows", "stored_rows")
        if streamed
        else ("stored_rows", "streamed_rows")
    )
    return (
        curated.filter("air_index IS NOT NULL")
        .groupBy(
            "station_name",
            *aliased_columns(reading_day=day_of("last_updated_datetime")),
        )
        .agg(
            *aliased_columns(
                **{count_col: "count(*)", zero_col: "0L"},
                index_sum="sum(air_index)",
                index_max="max(air_index)",
            )
        )
    )


def _compute_streamed_daily_totals(archive: DataFrame) -> DataFrame:
    with curate(from_archive(archive), ARCHIVE_ENVELOPE) as curation:
        return materialize(daily_totals(curation.curated_rows(), streamed=True))


DAILY_TOTALS = LiveTable(
    source="wire_readings",
    layout="station_name STRING, reading_day DATE, stored_rows BIGINT, streamed_rows BIGINT, index_sum BIGINT, "
    "index_max INT",
    summarise=_compute_streamed_daily_totals,
    merge=make_additive_merge("station_name", "reading_day"),
    partition_by="reading_day",
)


def stream_daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a daily index summary from the curated table and merge newly scored readings into it by day."""
    stored_totals = daily_totals(
        read_table(spark, data_dir, "curated_store"), streamed=False
    )
    return DAILY_TOTALS.replayed(
        spark,
        stream_table_in_halves(spark, data_dir, "wire_readings"),
        initial=stored_totals,
    )


def _build_partial_sessions(curated: DataFrame) -> DataFrame:
    """Aggregate rows into one partial session per station and time slot, at most twelve per station per day.

    Each slot is as long as the session gap threshold, so all of a station's rows in it belong to the same session.
    """
    return (
        curated.groupBy(
            "station_name",
            *aliased_columns(slot=f"floor({_HOUR} / {SESSION_GAP_HOURS})"),
        )
        .agg(
            *aliased_columns(
                session_start="min(last_updated_datetime)",
                session_end="max(last_updated_datetime)",
                readings="count(*)",
                index_max="max(air_index)",
            )
        )
        .drop("slot")
    )


def _merge_sessions(pieces: DataFrame, period: str = "0") -> DataFrame:
    """Merge partial sessions that are at most ``SESSION_GAP_HOURS`` apart, within each station and ``period``."""
    pieces = pieces.selectExpr("*", f"{period} AS period")
    window_spec = "PARTITION BY station_name, period ORDER BY session_start"
    previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        pieces.selectExpr(
            "*",
            f"session_start - {previous_end} > INTERVAL {SESSION_GAP_HOURS} HOURS AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
        .groupBy("station_name", "period", "session")
        .agg(
            *aliased_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                readings="sum(readings)",
                index_max="max(index_max)",
            )
        )
        .drop("period", "session")
    )


# Stored sessions are split at period boundaries, so a trigger only merges history from the affected periods.
UPTIME_SESSIONS = LiveTable(
    source="curated_store",
    layout="station_name STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, readings BIGINT, "
    "index_max INT",
    summarise=_build_partial_sessions,
    merge=lambda pieces: _merge_sessions(pieces, _SESSION_PERIOD),
    present=_merge_sessions,
    partition_by=f"{_SESSION_PERIOD} * {STATION_BUCKETS} + {STATION_BUCKET}",
)


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, splitting on gaps over 2 hours. A late row can merge two sessions."""
    streams = stream_table_in_halves(
        spark, data_dir, "curated_store", _ANY_ORDER, [*CURATED_KEY, "air_index"]
    )
    return UPTIME_SESSIONS.replayed(spark, streams)
