"""Transformations that clean, deduplicate, impute and score decoded readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from airsift.functions import aliased_columns
from airsift.functions.measures import (
    INDEX_WEIGHTS,
    air_index,
    decimal_sum,
    fill_value,
    measure,
    observation_count,
)
from airsift.functions.times import parse_event_time
from airsift.operators.skew import first_per_key, join_lookup
from airsift.schema import MEASURES, RAW_KEY
from airsift.storage.scratch import materialize


def _convert_by_type(df: DataFrame, conversions: Mapping[type, str]) -> DataFrame:
    """Convert each column using the SQL template for its data type, if there is one."""
    templates = {
        f"`{field.name}`": conversions.get(type(field.dataType), "{}")
        for field in df.schema
    }
    return df.selectExpr(
        *(f"{template.format(name)} AS {name}" for name, template in templates.items())
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Infinite values are preserved."""
    return _convert_by_type(
        df, {DoubleType: "nanvl({}, double(NULL))", FloatType: "nanvl({}, float(NULL))"}
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast stored decimal columns back to double, the type used to compute measures."""
    return _convert_by_type(df, {DecimalType: "double({})"})


def parse_times(readings: DataFrame) -> DataFrame:
    """Turn the text in ``lastupdatedatetime`` into a timestamp, null where it is not a valid time."""
    return readings.withColumn(
        "lastupdatedatetime", expr(parse_event_time("lastupdatedatetime"))
    )


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add the parsed timestamp as ``reading_time``, keeping the original string column."""
    return readings.selectExpr(
        "*", f"{parse_event_time('lastupdatedatetime')} AS reading_time"
    )


def dedup_readings(
    readings: DataFrame, arrival_order: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first reading to arrive per timestamp, station and any ``group_keys``. Null keys compare equal."""
    return first_per_key(readings, [*RAW_KEY, *group_keys], arrival_order)


def dedup_raw_readings(raw: DataFrame) -> DataFrame:
    """Keep the first stored raw row per station and non-null timestamp, renaming the timestamp to ``reading_time``."""
    deduplicated = dedup_readings(raw.filter("lastupdatedatetime IS NOT NULL"), "id")
    return deduplicated.withColumnRenamed("lastupdatedatetime", "reading_time")


def select_curated_columns(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the timestamp, station name, coordinates and eight measures, using the curated table's column names."""
    return readings.selectExpr(
        *extra_columns,
        "lastupdatedatetime AS last_updated_datetime",
        "station_name",
        "lattitude AS latitude",
        "longitude",
        *(f"{measure(name)} AS {name}" for name in MEASURES),
    )


def compute_nonzero_means(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per group with ``<measure>_fill``: the mean of the non-zero values, or 0 if there are none.

    ``extra_aggs`` maps column names to additional SQL aggregates to compute in the same pass.
    """
    fill_exprs = {
        f"{name}_fill": fill_value(decimal_sum(name), observation_count(name))
        for name in measures
    }
    return df.groupBy(*group_keys).agg(*aliased_columns(**fill_exprs, **extra_aggs))


def fill_null_measures(
    df: DataFrame,
    fill_values: DataFrame,
    join_keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Fill null measures with their group's materialized ``<measure>_fill`` and add ``filled_count``. Zeros are kept.

    ``counts`` is passed to :func:`join_lookup`.
    """
    other_columns = [column for column in df.columns if column not in measures]
    return join_lookup(df, fill_values, join_keys, "left", counts).selectExpr(
        *other_columns,
        *(f"coalesce({name}, {name}_fill) AS {name}" for name in measures),
        " + ".join(f"int({name} IS NULL)" for name in measures) + " AS filled_count",
    )


def impute_means(
    df: DataFrame, group_keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Impute nulls using :func:`compute_nonzero_means` on ``df``, per group or globally if ``group_keys`` is empty."""
    if not group_keys:
        return impute_means(df.selectExpr("*", "0 AS _all"), ["_all"], measures).drop(
            "_all"
        )
    return fill_null_measures(
        df,
        materialize(compute_nonzero_means(df, group_keys, measures)),
        group_keys,
        measures,
    )


def with_air_index(
    df: DataFrame, weights: Mapping[str, float] = INDEX_WEIGHTS
) -> DataFrame:
    """Add ``air_index``, computed from the weighted pollutant columns."""
    return df.selectExpr("*", f"{air_index(weights)} AS air_index")
