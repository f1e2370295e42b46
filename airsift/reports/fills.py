"""Imputation reports: statistics behind the batch means, and two batch-independent imputation methods."""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import (
    decimal_sum,
    fill_value,
    is_observation,
    observation_count,
    range_midpoint_unrounded,
)
from airsift.functions.times import seconds_between
from airsift.operators.cleaning import (
    select_curated_columns,
    dedup_readings,
    dedup_raw_readings,
    impute_means,
    cast_decimals_to_double,
    with_air_index,
)
from airsift.operators.ordered import (
    RunningAggregate,
    day_blocks,
    with_running_aggregates,
)
from airsift.plans.curation import (
    dedup_and_validate_readings,
    load_archived_readings,
    filter_valid_readings,
)
from airsift.schema import ARCHIVE_ENVELOPE, MEASURES, POLLUTANTS
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize

MAX_INTERPOLATION_HOURS = 6


def summarize_imputation(readings: DataFrame) -> DataFrame:
    """Return the fill value and the missing, zero and usable counts of accepted readings, per batch and measure."""
    summary_exprs = {
        name: f"""struct(
            count_if({name} IS NULL) AS missing_count,
            count_if({name} = 0) AS zero_count,
            {observation_count(name)} AS used_count,
            {fill_value(decimal_sum(name), observation_count(name))} AS fill_value)"""
        for name in MEASURES
    }
    return (
        select_curated_columns(
            dedup_and_validate_readings(readings, ARCHIVE_ENVELOPE), ["batch_id"]
        )
        .groupBy("batch_id")
        .agg(*aliased_columns(**summary_exprs))
        .selectExpr(
            "batch_id",
            stack_expr("measure_name", "summary", {name: name for name in MEASURES}),
        )
        .select("batch_id", "measure_name", "summary.*")
    )


def batch_fill_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean used for imputation and its observation count, per batch and measure."""
    return summarize_imputation(load_archived_readings(spark, data_dir))


def score_per_station(readings: DataFrame) -> DataFrame:
    """Impute with each station's mean of non-zero values and add the air index.

    Only the first valid reading per timestamp and station is kept.
    """
    deduped = select_curated_columns(
        dedup_readings(filter_valid_readings(readings), "row_id"), ["row_id"]
    )
    measures = deduped.selectExpr(
        "row_id", "station_name", "last_updated_datetime AS reading_time", *MEASURES
    )
    return with_air_index(impute_means(materialize(measures), ["station_name"]))


def score_with_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and score the archive per station, so the result is independent of batch boundaries."""
    return score_per_station(load_archived_readings(spark, data_dir))


def interpolate_pollutants(
    raw: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Linearly interpolate each missing pollutant value between the station's previous and next observations.

    ``filled_value`` is null unless both exist and are at most ``max_gap_hours`` apart.
    """
    readings = cast_decimals_to_double(dedup_raw_readings(raw)).selectExpr(
        "id",
        "station_name",
        "reading_time",
        *(f"{range_midpoint_unrounded(name)} AS {name}" for name in POLLUTANTS),
    )
    neighbours = {}
    for name in POLLUTANTS:
        observation = f"IF({is_observation(name)}, struct(reading_time AS time, {name} AS value), NULL)"
        neighbours[f"{name}_before"] = RunningAggregate("max", observation, "before")
        neighbours[f"{name}_after"] = RunningAggregate("min", observation, "after")
    unpivot_columns = {
        name: f"{name}, {name}_before, {name}_after" for name in POLLUTANTS
    }
    elapsed = seconds_between("before.time", "reading_time")
    gap = seconds_between("before.time", "after.time")
    interpolation_expr = f"before.value + (after.value - before.value) * double({elapsed}) / double({gap})"
    return (
        with_running_aggregates(
            materialize(readings),
            neighbours,
            ["station_name"],
            ["reading_time"],
            day_blocks("reading_time"),
        )
        .selectExpr(
            "id",
            "station_name",
            "reading_time",
            stack_expr("pollutant", "value, before, after", unpivot_columns),
        )
        .filter("value IS NULL")
        .selectExpr(
            "id",
            "pollutant",
            "station_name",
            "reading_time",
            "before.time AS before_time",
            "after.time AS after_time",
            f"IF({gap} <= {max_gap_hours * 3600}, {interpolation_expr}, NULL) AS filled_value",
        )
    )


def interpolate_missing_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the raw table's missing pollutant values within each station's time series."""
    return interpolate_pollutants(read_table(spark, data_dir, "raw_store"))
