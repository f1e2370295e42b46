"""Stateful streaming monitors with append-only output: late readings, alerts and running-mean imputation.

Batches must arrive complete and in ascending ``batch_id`` order. The output is then independent of trigger boundaries.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift.functions import aliased_columns
from airsift.functions.measures import decimal_sum, fill_value, observation_count
from airsift.operators.cleaning import (
    select_curated_columns,
    fill_null_measures,
    with_air_index,
    with_reading_time,
)
from airsift.operators.ordered import (
    RunningAggregate,
    number_blocks,
    with_running_aggregates,
)
from airsift.operators.skew import join_lookup
from airsift.plans.curation import (
    dedup_and_validate_readings,
    from_archive,
    filter_valid_readings,
)
from airsift.schema import ARCHIVE_ENVELOPE, POLLUTANTS
from airsift.storage import Table
from airsift.storage.parquet import UNPARTITIONED, AppendTable, SnapshotTable
from airsift.storage.scratch import cached, materialize, create_scratch_dir
from airsift.streaming.live_tables import STATION_BUCKET
from airsift.streaming.replay import replay, stream_table_in_halves
from airsift.streaming.triggers import RunConfig, Source, Subscription, Trigger

LATE_AFTER_MINUTES = 60
ALERT_RAISE_THRESHOLD = 120
ALERT_CLEAR_THRESHOLD = 100

# In running aggregates, the saved state is treated as a batch that sorts before all others.
_SENTINEL_BATCH_ID = f"{-(2**63)}L AS batch_id"
_BATCH_BLOCKS = number_blocks("batch_id")[-1:]


@dataclass(frozen=True)
class Monitor:
    """Defines how to derive findings from a stream and from state persisted between triggers.

    ``prepare`` preprocesses a micro-batch, whose rows match those of the ``source`` table. Given the prepared rows and
    the current state, ``find`` returns the rows to append and ``advance`` returns the next state. All are DataFrame
    transformations, so a hot station is distributed across tasks like any other. Each trigger reads and overwrites
    only the state partitions that ``partition_by`` yields for its prepared rows.
    """

    findings: str
    state: str
    prepare: Callable[[DataFrame], DataFrame]
    find: Callable[[DataFrame, DataFrame], DataFrame]
    advance: Callable[[DataFrame, DataFrame], DataFrame]
    source: str = "wire_readings"
    partition_by: str = STATION_BUCKET

    def at(self, spark: SparkSession, path: str) -> AppendTable:
        """Return the findings table at ``path``."""
        return AppendTable(spark, path, self.findings)

    def follow(
        self, stream: Source, table: Table, run_config: RunConfig
    ) -> StreamingQuery:
        """Start a query that appends findings to ``table``. State is stored under the run's progress directory."""
        spark = Subscription.of(stream).stream.sparkSession
        state_table = SnapshotTable(
            spark, f"{run_config.progress}/state", self.state, self.partition_by
        )

        def process_batch(batch_df: DataFrame, trigger: Trigger) -> None:
            if state_table.holds(trigger.label):
                return
            with cached(self.prepare(batch_df)) as prepared:
                if partitions := state_table.partitions_of(prepared):
                    current_state = state_table.read(partitions)
                    # Commit the state last, so a trigger that fails midway is retried against the same state.
                    table.append(self.find(prepared, current_state), trigger.label)
                    next_state = self.advance(prepared, current_state).to(
                        state_table.schema
                    )
                    state_table.replace(
                        state_table.clustered(next_state), partitions, trigger.label
                    )

        return run_config.for_each_trigger(stream, process_batch)

    def replayed(self, spark: SparkSession, streams: Iterable[DataFrame]) -> DataFrame:
        """Replay ``streams`` through the monitor and return its findings."""
        table = self.at(spark, create_scratch_dir(spark, "findings"))
        replay(
            spark,
            streams,
            lambda stream, run_config: self.follow(stream, table, run_config),
        )
        return table.read()


def _select_reading_times(archive: DataFrame) -> DataFrame:
    return (
        with_reading_time(archive)
        .select("row_id", "batch_id", "station_name", "reading_time")
        .dropna()
    )


def _find_late_readings(arrivals: DataFrame, newest: DataFrame) -> DataFrame:
    allowed_lateness = f"INTERVAL {LATE_AFTER_MINUTES} MINUTES"
    batch_time_ranges = (
        arrivals.unionByName(
            newest.selectExpr("*", _SENTINEL_BATCH_ID), allowMissingColumns=True
        )
        .groupBy("station_name", "batch_id")
        .agg(*aliased_columns(oldest="min(reading_time)", newest="max(reading_time)"))
    )
    running_max = {"newest_seen": RunningAggregate("max", "newest")}
    high_watermarks = with_running_aggregates(
        batch_time_ranges, running_max, ["station_name"], ["batch_id"], _BATCH_BLOCKS
    )
    late_batches = high_watermarks.filter(
        f"newest_seen - oldest > {allowed_lateness}"
    ).select("station_name", "batch_id", "newest_seen")
    return (
        join_lookup(arrivals, materialize(late_batches), ["station_name", "batch_id"])
        .filter(f"newest_seen - reading_time > {allowed_lateness}")
        .selectExpr(
            "*", "(newest_seen - reading_time) DIV INTERVAL 1 MINUTE AS minutes_behind"
        )
    )


def _update_max_reading_times(arrivals: DataFrame, newest: DataFrame) -> DataFrame:
    reading_times = arrivals.select(*newest.columns).unionByName(newest)
    return reading_times.groupBy("station_name").agg(
        *aliased_columns(reading_time="max(reading_time)")
    )


LATE_READINGS = Monitor(
    findings="row_id BIGINT, batch_id BIGINT, station_name STRING, reading_time TIMESTAMP_NTZ, "
    "newest_seen TIMESTAMP_NTZ, minutes_behind BIGINT",
    state="station_name STRING, reading_time TIMESTAMP_NTZ",
    prepare=_select_reading_times,
    find=_find_late_readings,
    advance=_update_max_reading_times,
)


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are more than an hour older than their station's latest reading from earlier batches."""
    columns = ["row_id", "batch_id", "station_name", "lastupdatedatetime"]
    return LATE_READINGS.replayed(
        spark, stream_table_in_halves(spark, data_dir, "wire_readings", columns=columns)
    )


def _select_accepted_pollutants(archive: DataFrame) -> DataFrame:
    accepted = dedup_and_validate_readings(from_archive(archive), ARCHIVE_ENVELOPE)
    return select_curated_columns(accepted, ARCHIVE_ENVELOPE.columns).select(
        *ARCHIVE_ENVELOPE.columns, *POLLUTANTS
    )


def _aggregate_sums_and_counts(pollutants: DataFrame, *keys: str) -> DataFrame:
    totals = {
        f"{name}_total": f"zeroifnull({decimal_sum(name)})" for name in POLLUTANTS
    }
    counts = {f"{name}_count": observation_count(name) for name in POLLUTANTS}
    return pollutants.groupBy(*keys).agg(*aliased_columns(**totals, **counts))


def _fill_with_running_means(pollutants: DataFrame, carried: DataFrame) -> DataFrame:
    batch_totals = _aggregate_sums_and_counts(pollutants, "batch_id").unionByName(
        carried.selectExpr("*", _SENTINEL_BATCH_ID)
    )
    running_sums = {
        f"earlier_{column}": RunningAggregate("sum", column)
        for column in carried.columns
    }
    fill_exprs = {
        f"{name}_fill": fill_value(
            f"earlier_{name}_total + {name}_total",
            f"earlier_{name}_count + {name}_count",
        )
        for name in POLLUTANTS
    }
    means = with_running_aggregates(
        batch_totals, running_sums, [], ["batch_id"], _BATCH_BLOCKS
    ).select("batch_id", *aliased_columns(**fill_exprs))
    return with_air_index(
        fill_null_measures(pollutants, materialize(means), ["batch_id"], POLLUTANTS)
    )


def _update_running_totals(pollutants: DataFrame, carried: DataFrame) -> DataFrame:
    return (
        _aggregate_sums_and_counts(pollutants)
        .unionByName(carried)
        .selectExpr(*(f"sum({name}) AS {name}" for name in carried.columns))
    )


RUNNING_MEAN_FILL = Monitor(
    findings=f"row_id BIGINT, batch_id BIGINT, {', '.join(f'{name} DOUBLE' for name in POLLUTANTS)}, "
    "filled_count INT, air_index INT",
    state=", ".join(
        f"{name}_total DECIMAL(26, 2), {name}_count BIGINT" for name in POLLUTANTS
    ),
    prepare=_select_accepted_pollutants,
    find=_fill_with_running_means,
    advance=_update_running_totals,
    partition_by=UNPARTITIONED,
)


def stream_running_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings after imputing nulls with running means over all batches, so a tiny batch does not score 0."""
    return RUNNING_MEAN_FILL.replayed(
        spark, stream_table_in_halves(spark, data_dir, "wire_readings")
    )


def _first_index_per_minute(archive: DataFrame) -> DataFrame:
    """Deduplicate scored readings to the first per station and minute, since only that one can change an alert."""
    measures = select_curated_columns(
        filter_valid_readings(from_archive(archive)), ARCHIVE_ENVELOPE.columns
    )
    return (
        with_air_index(measures.dropna(subset=POLLUTANTS))
        .groupBy("station_name", *aliased_columns(reading_time="last_updated_datetime"))
        .agg(*aliased_columns(first="min(struct(batch_id, row_id, air_index))"))
        .select("station_name", "reading_time", "first.*")
    )


def _build_alert_history(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the saved state plus each reading that advances its station's event time, with the resulting alert state.

    A station's window partition is bounded by the minutes the trigger covers, however many rows the station sent.
    """
    verdict_expr = f"CASE WHEN air_index >= {ALERT_RAISE_THRESHOLD} THEN true WHEN air_index < {ALERT_CLEAR_THRESHOLD} THEN false END"
    saved_state = alerts.selectExpr(
        "station_name",
        "reading_time",
        "raised AS verdict",
        "alert_no AS earlier_alerts",
    )
    window_prefix = "PARTITION BY station_name ORDER BY batch_id NULLS FIRST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    return (
        readings.selectExpr("*", f"{verdict_expr} AS verdict")
        .unionByName(saved_state, allowMissingColumns=True)
        .selectExpr("*", f"max(reading_time) {preceding_window} AS clock")
        .filter("clock IS NULL OR reading_time > clock")
        .selectExpr(
            "*", f"(last(verdict, true) {preceding_window}) IS TRUE AS was_raised"
        )
        .selectExpr("*", "coalesce(verdict, was_raised) AS raised")
        .selectExpr(
            "*",
            f"sum(coalesce(earlier_alerts, int(raised AND NOT was_raised))) {running_window} AS alert_no",
        )
    )


def _find_alert_transitions(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    transitions = _build_alert_history(readings, alerts).filter(
        "row_id IS NOT NULL AND raised != was_raised"
    )
    return transitions.selectExpr("*", "IF(raised, 'raised', 'cleared') AS transition")


def _update_alert_state(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    state_aggs = aliased_columns(
        reading_time="max(reading_time)",
        raised="max_by(raised, reading_time)",
        alert_no="max(alert_no)",
    )
    return (
        _build_alert_history(readings, alerts).groupBy("station_name").agg(*state_aggs)
    )


INDEX_ALERTS = Monitor(
    findings="row_id BIGINT, station_name STRING, alert_no BIGINT, transition STRING, reading_time TIMESTAMP_NTZ, "
    "air_index INT",
    state="station_name STRING, reading_time TIMESTAMP_NTZ, raised BOOLEAN, alert_no BIGINT",
    prepare=_first_index_per_minute,
    find=_find_alert_transitions,
    advance=_update_alert_state,
)


def stream_index_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised at an index of 120 and cleared below 100, ignoring duplicate and late readings."""
    return INDEX_ALERTS.replayed(
        spark, stream_table_in_halves(spark, data_dir, "wire_readings")
    )
