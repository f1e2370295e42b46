"""Sensor fault detection on the raw table: outages, stuck values and spikes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import is_observation
from airsift.functions.times import seconds_between
from airsift.operators.cleaning import dedup_raw_readings
from airsift.operators.ordered import (
    RunningAggregate,
    day_blocks,
    find_constant_runs,
    with_running_aggregates,
)
from airsift.operators.quantiles import percentile, value_counts, with_ranks
from airsift.operators.skew import join_lookup
from airsift.schema import POLLUTANTS, RAW, SENSOR_RANGE_COLUMNS
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize


def find_outages(raw: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps between a station's consecutive timestamps that exceed ``factor`` times its median interval."""
    timestamps = (
        raw.selectExpr("station_name", "lastupdatedatetime AS gap_end")
        .dropna()
        .distinct()
    )
    previous_time = {"gap_start": RunningAggregate("max", "gap_end")}
    intervals = materialize(
        with_running_aggregates(
            timestamps,
            previous_time,
            ["station_name"],
            ["gap_end"],
            day_blocks("gap_end"),
        )
        .selectExpr("station_name", "gap_start", "gap_end")
        .selectExpr(
            "*",
            f"bigint(ceil({seconds_between('gap_start', 'gap_end')})) AS gap_seconds",
        )
    )
    # A station's intervals sum to its lifetime, so even decades of data yield only on the order of 10,000 distinct lengths.
    ranked = with_ranks(
        value_counts(intervals, ["station_name"], "gap_seconds"),
        ["station_name"],
        "gap_seconds",
    )
    medians = materialize(
        ranked.groupBy("station_name").agg(
            *aliased_columns(usual_seconds=percentile("gap_seconds", 50))
        )
    )
    return (
        join_lookup(intervals, medians, ["station_name"])
        .filter(f"gap_seconds > {factor} * usual_seconds")
        .selectExpr("*", "gap_seconds DIV usual_seconds - 1 AS missed_readings")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's outages, measured against its median reporting interval."""
    return find_outages(read_table(spark, data_dir, "raw_store"))


def find_stuck_runs(
    raw: DataFrame, min_length: int = 6, sensors: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings in which a sensor's range does not change."""
    range_template = (
        "struct(CAST({} AS {kind}) AS stuck_max, CAST({} AS {kind}) AS stuck_min)"
    )
    range_columns = {name: SENSOR_RANGE_COLUMNS[name] for name in sensors}
    widest_type = max(
        (RAW[max_col].dataType for max_col, _ in range_columns.values()),
        key=lambda t: t.precision,
    ).simpleString()
    range_exprs = {
        name: range_template.format(*columns, kind=widest_type)
        for name, columns in range_columns.items()
    }
    runs = find_constant_runs(
        dedup_raw_readings(raw),
        ["station_name"],
        "reading_time",
        range_exprs,
        min_length,
    )
    return runs.selectExpr(
        "station_name",
        "series AS pollutant",
        "first_time AS start_time",
        "last_time AS end_time",
        "length AS readings",
        "value.*",
    ).dropna()


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollutant sensors that repeatedly report the same range."""
    return find_stuck_runs(read_table(spark, data_dir, "raw_store"))


def _compute_median_and_mad(observations: DataFrame) -> DataFrame:
    """Build a per-station map ``usual`` from pollutant to median (``centre``) and median absolute deviation (``spread``)."""
    keys = ["station_name", "pollutant"]
    deviations = (
        with_ranks(value_counts(observations, keys, "steps"), keys, "steps")
        .selectExpr(
            "*",
            f"{percentile('steps', 50)} OVER (PARTITION BY {', '.join(keys)}) AS centre",
        )
        .selectExpr(*keys, "frequency", "centre", "abs(steps - centre) AS deviation")
    )
    return (
        with_ranks(deviations, keys, "deviation")
        .groupBy(*keys, "centre")
        .agg(*aliased_columns(spread=percentile("deviation", 50)))
        .groupBy("station_name")
        .agg(
            *aliased_columns(
                usual="map_from_entries(collect_list(struct(pollutant, struct(centre, spread))))"
            )
        )
    )


def detect_spikes(raw: DataFrame, factor: int = 10) -> DataFrame:
    """Find non-zero midpoints more than ``factor`` median absolute deviations from their station's median."""
    # Every midpoint is a multiple of 0.005, so scale to integers, which are cheap to count and sort.
    scaled = raw.select(
        "id",
        "station_name",
        *aliased_columns(**{p: f"int(({p}_max + {p}_min) * 100)" for p in POLLUTANTS}),
    )

    def unpivot_observations(df: DataFrame) -> DataFrame:
        unpivot_expr = stack_expr(
            "pollutant", "steps", {name: name for name in POLLUTANTS}
        )
        return df.selectExpr("*", unpivot_expr).filter(is_observation("steps"))

    baselines = materialize(_compute_median_and_mad(unpivot_observations(scaled)))
    scaled_columns = {
        "midpoint": "steps",
        "median_value": "centre",
        "median_deviation": "spread",
    }
    return (
        unpivot_observations(join_lookup(scaled, baselines, ["station_name"]))
        .selectExpr(
            "*",
            "usual[pollutant].centre AS centre",
            "usual[pollutant].spread AS spread",
        )
        .filter(f"spread > 0 AND abs(steps - centre) > {factor}L * spread")
        .selectExpr(
            "id",
            "pollutant",
            "station_name",
            *(
                f"CAST({column} * 0.005BD AS DECIMAL(10, 3)) AS {alias}"
                for alias, column in scaled_columns.items()
            ),
        )
    )


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each station's pollutant outliers, which distort batch means and the index."""
    return detect_spikes(read_table(spark, data_dir, "raw_store"))
