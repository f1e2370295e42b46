"""Data lake exports for long-term storage: curated rows partitioned by day, and daily ranges of all sensors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.times import day_of
from airsift.operators.cleaning import dedup_raw_readings
from airsift.schema import CURATED, SENSOR_RANGE_COLUMNS
from airsift.sources.tables import read_table
from airsift.storage.parquet import DayTable, SnapshotTable
from airsift.storage.scratch import create_scratch_dir


def open_export_table(spark: SparkSession, path: str) -> DayTable:
    """Open the day-partitioned export of curated rows at ``path``."""
    return DayTable(spark, path, CURATED, "last_updated_datetime")


def export_day(curated: DataFrame, export_table: DayTable, day: date) -> None:
    """Overwrite one day's export partition. Filtering on a timestamp range lets the scan skip other days' files."""
    day_range = f"BETWEEN TIMESTAMP_NTZ '{day} 00:00:00' AND TIMESTAMP_NTZ '{day} 23:59:59.999999'"
    export_table.replace_days(curated.filter(f"last_updated_datetime {day_range}"))


def build_export_manifest(exported: DataFrame) -> DataFrame:
    """Compute daily counts and exact sums for reconciliation against the source table."""
    return exported.groupBy(
        *aliased_columns(reading_day=day_of("last_updated_datetime"))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            stations="count(DISTINCT station_name)",
            first_time="min(last_updated_datetime)",
            last_time="max(last_updated_datetime)",
            index_sum="sum(air_index)",
            pm2_sum="sum(CAST(pm2 AS DECIMAL(18, 2)))",
        )
    )


def export_curated_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated table by day, refresh the latest day, and return the manifest of the written files."""
    curated = read_table(spark, data_dir, "curated_store")
    export_table = open_export_table(spark, create_scratch_dir(spark, "export"))
    export_table.replace_days(curated)
    latest_day = curated.selectExpr(day_of("max(last_updated_datetime)")).first()[0]
    if latest_day is not None:
        export_day(curated, export_table, latest_day)
    return build_export_manifest(export_table.read())


def daily_ranges(raw: DataFrame) -> DataFrame:
    """Compute the reading count, minimum, maximum and mean of each of the 14 sensors, per station and day.

    A range is included only if both bounds are non-null; they may be swapped. A single value is used as both bounds.
    """
    agg_exprs = {}
    for sensor, (max_col, min_col) in SENSOR_RANGE_COLUMNS.items():
        not_null_filter = (
            f"FILTER (WHERE {max_col} IS NOT NULL AND {min_col} IS NOT NULL)"
        )
        agg_exprs[f"{sensor}_count"] = f"count(*) {not_null_filter}"
        agg_exprs[f"{sensor}_lowest"] = (
            f"CAST(min(least({max_col}, {min_col})) {not_null_filter} AS DECIMAL(10, 2))"
        )
        agg_exprs[f"{sensor}_highest"] = (
            f"CAST(max(greatest({max_col}, {min_col})) {not_null_filter} AS DECIMAL(10, 2))"
        )
        agg_exprs[f"{sensor}_mean"] = (
            f"try_divide(double(sum({max_col} + {min_col})) / 2, count(*) {not_null_filter})"
        )
    columns_by_sensor = {
        name: f"{name}_count, {name}_lowest, {name}_highest, {name}_mean"
        for name in SENSOR_RANGE_COLUMNS
    }
    unpivot_expr = stack_expr(
        "sensor", "readings, lowest, highest, mean_value", columns_by_sensor
    )
    return (
        dedup_raw_readings(raw)
        .groupBy("station_name", *aliased_columns(reading_day=day_of("reading_time")))
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("station_name", "reading_day", unpivot_expr)
        .filter("readings > 0")
    )


def downsample_raw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the raw table to daily ranges of all sensors, write them, and return the written table."""
    ranges = daily_ranges(read_table(spark, data_dir, "raw_store"))
    table = SnapshotTable(
        spark, create_scratch_dir(spark, "daily-ranges"), ranges.schema
    )
    table.replace(ranges)
    return table.read()
