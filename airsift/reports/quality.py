"""Data quality checks on an archive of decoded readings, before it is cleaned and loaded."""

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from airsift.functions import sql_string_list, aliased_columns
from airsift.functions.geo import is_usable
from airsift.functions.times import day_of
from airsift.operators.cleaning import (
    select_curated_columns,
    nan_to_null,
    with_reading_time,
)
from airsift.operators.constraints import check_constraints
from airsift.operators.quantiles import median, with_ranks
from airsift.operators.skew import join_lookup
from airsift.plans.curation import from_archive
from airsift.schema import (
    CURATED,
    NUMBER_COLUMNS,
    PAIRED_SENSORS,
    POLLUTANTS,
    RAW_READING_SCHEMA,
    READING_COLUMNS,
)
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize


def find_constraint_violations(archive: DataFrame) -> DataFrame:
    """Return one row per reading, store and column that violates a constraint. Measures are checked before imputation."""
    readings = from_archive(archive)
    # The midpoint of +Infinity and -Infinity introduces a new NaN.
    measures = nan_to_null(select_curated_columns(readings, ["row_id"]))
    raw_violations = check_constraints(readings, RAW_READING_SCHEMA, ["row_id"])
    curated_violations = check_constraints(
        measures, [field for field in CURATED if field.name != "air_index"], ["row_id"]
    )
    return raw_violations.selectExpr(
        "row_id", "'raw' AS store_name", "column_name", "problem"
    ).union(
        curated_violations.selectExpr(
            "row_id", "'curated' AS store_name", "column_name", "problem"
        )
    )


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that the raw or curated table would reject on load, with the reason."""
    return find_constraint_violations(read_table(spark, data_dir, "wire_readings"))


def dedup_with_duplicate_stats(archive: DataFrame) -> DataFrame:
    """Deduplicate by timestamp and station, keeping the first row.

    Adds each key's counts of rows (``copies``), distinct ``batches`` and distinct numeric value arrays (``variants``).
    """
    readings = with_reading_time(nan_to_null(archive))
    # Shuffle a 128-bit digest instead of the 26 numeric columns. Hash functions skip nulls, so encode them as NaN.
    numeric_values_sql = ", ".join(
        f"coalesce({column}, double('NaN'))" for column in NUMBER_COLUMNS
    )
    duplicate_stats = (
        readings.selectExpr(
            "reading_time",
            "station_name",
            "row_id",
            "batch_id",
            f"array({numeric_values_sql}) AS numbers",
        )
        .groupBy("reading_time", "station_name")
        .agg(
            *aliased_columns(
                row_id="min(row_id)",
                copies="count(*)",
                batches="count(DISTINCT batch_id)",
                variants="count(DISTINCT xxhash64(0, numbers), xxhash64(1, numbers))",
            )
        )
        .drop("reading_time", "station_name")
    )
    return readings.join(duplicate_stats, "row_id").select(
        "row_id",
        "batch_id",
        "reading_time",
        "copies",
        "batches",
        "variants",
        *READING_COLUMNS,
    )


def dedup_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by timestamp and station, reporting duplicates that span batches or conflict."""
    return dedup_with_duplicate_stats(read_table(spark, data_dir, "wire_readings"))


def profile_fields(archive: DataFrame) -> DataFrame:
    """Profile each numeric column with row counts by value category and exact statistics of its finite values."""
    histogram = materialize(
        archive.selectExpr(
            f"posexplode(array({', '.join(NUMBER_COLUMNS)})) AS (field, value)"
        )
        .groupBy("field", "value")
        .agg(*aliased_columns(frequency="count(*)"))
    )
    is_finite = "abs(value) < double('Infinity')"
    categories = {
        "null_count": "value IS NULL",
        "nan_count": "isnan(value)",
        "infinite_count": "abs(value) = double('Infinity')",
        "zero_count": "value = 0",
        "negative_count": f"value < 0 AND {is_finite}",
        "positive_count": f"value > 0 AND {is_finite}",
    }
    category_counts = histogram.groupBy("field").agg(
        *aliased_columns(
            **{
                name: f"sum(frequency) FILTER (WHERE {condition})"
                for name, condition in categories.items()
            }
        )
    )
    # Use log-scale bands because a column's range is unknown and may span any order of magnitude.
    band_expr = "floor(signum(value) * log1p(abs(value)) * 256)"
    finite_stats = (
        with_ranks(histogram.filter(is_finite), ["field"], "value", band_expr)
        .groupBy("field")
        .agg(
            *aliased_columns(
                min_value="min(value)",
                median_value=median("value"),
                mean_value="sum(value * (frequency / group_size))",
                max_value="max(value)",
            )
        )
    )
    fields = archive.sparkSession.sql(
        f"SELECT posexplode(array({sql_string_list(NUMBER_COLUMNS)})) AS (field, column_name)"
    )
    return (
        fields.join(category_counts, "field", "left")
        .join(finite_stats, "field", "left")
        .fillna(0, subset=list(categories))
        .drop("field")
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 26 numeric fields of the incoming readings: missing values, suspicious values and range."""
    return profile_fields(read_table(spark, data_dir, "wire_readings"))


def compute_daily_health(archive: DataFrame) -> DataFrame:
    """Count total, duplicate and faulty readings per station and day.

    Faults are incomplete or all-zero pollutant ranges, swapped min and max values, and unusable coordinates.
    """
    fault_conditions = {
        "incomplete": " OR ".join(
            f"{sensor}_max IS NULL OR {sensor}_min IS NULL" for sensor in POLLUTANTS
        ),
        "zeroed": " OR ".join(
            f"({sensor}_max = 0 AND {sensor}_min = 0)" for sensor in POLLUTANTS
        ),
        "swapped": " OR ".join(
            f"{sensor}_max < {sensor}_min" for sensor in PAIRED_SENSORS
        ),
        "unlocated": f"NOT {is_usable('lattitude', 'longitude')}",
    }
    return (
        with_reading_time(nan_to_null(archive))
        .dropna(subset=["station_name", "reading_time"])
        .groupBy("station_name", *aliased_columns(reading_day=day_of("reading_time")))
        .agg(
            *aliased_columns(
                readings="count(*)", repeats="count(*) - count(DISTINCT reading_time)"
            ),
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in fault_conditions.items()
                }
            ),
        )
    )


def station_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of each station's faulty readings for maintenance crews."""
    return compute_daily_health(read_table(spark, data_dir, "wire_readings"))


def normal_name(name: str) -> str:
    """Normalize a name to lowercase Unicode NFC, collapsing and trimming spaces and tabs. Accents are preserved."""
    return re.sub("[ \t]+", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def find_name_variants(readings: DataFrame) -> DataFrame:
    """Find station names with the same :func:`normal_name` and map each to the most frequent spelling."""
    # Spark has no Unicode normalization, so run a Python UDF once per distinct name.
    normalize_udf = udf(normal_name, "string", useArrow=True)
    name_counts = materialize(
        readings.filter("station_name IS NOT NULL")
        .groupBy("station_name")
        .agg(*aliased_columns(row_count="count(*)"))
        .withColumn("normal_name", normalize_udf("station_name"))
    )
    preferred_names = (
        name_counts.filter("normal_name != ''")
        .groupBy("normal_name")
        .agg(
            *aliased_columns(
                preferred_name="min_by(station_name, struct(-row_count, station_name))",
                spellings="count(*)",
            )
        )
        .filter("spellings > 1")
    )
    return join_lookup(
        name_counts, materialize(preferred_names), ["normal_name"]
    ).select("station_name", "normal_name", "preferred_name", "row_count", "spellings")


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, spacing or Unicode form, and map them to one spelling."""
    return find_name_variants(read_table(spark, data_dir, "wire_readings"))
