"""Approximate summaries of very large tables: bounded-size sketches and a sample for manual inspection."""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.times import day_of, period_labels
from airsift.operators.cleaning import with_reading_time
from airsift.operators.skew import first_per_key
from airsift.schema import POLLUTANTS, READING_COLUMNS
from airsift.sources.tables import read_table
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import create_scratch_dir

QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14
MAX_TRACKED_NAMES = 3000

DAILY_SKETCHES_SCHEMA = (
    "reading_day DATE, row_count BIGINT, stations BINARY, readings BINARY"
)


def estimate_daily_quantiles(curated: DataFrame) -> DataFrame:
    """Estimate the daily p50, p95 and p99 of each pollutant and the index, with a rank error of at most 0.1%."""
    measures = (*POLLUTANTS, "air_index")
    count_exprs = {f"{name}_count": f"count({name})" for name in measures}
    quantile_exprs = {
        name: f"percentile_approx(double({name}), array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
        for name in measures
    }
    unpivot_expr = stack_expr(
        "measure_name",
        "readings, p",
        {name: f"{name}_count, {name}" for name in measures},
    )
    return (
        curated.groupBy(*aliased_columns(reading_day=day_of("last_updated_datetime")))
        .agg(*aliased_columns(**count_exprs, **quantile_exprs))
        .selectExpr("reading_day", unpivot_expr)
        .filter("readings > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide daily medians and upper percentiles of each pollutant and the index, cheaply at scale."""
    return estimate_daily_quantiles(read_table(spark, data_dir, "curated_store"))


def build_daily_sketches(archive: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of station names and (timestamp, station) pairs.

    The result matches ``DAILY_SKETCHES_SCHEMA``.
    """

    def build_sketch_expr(columns: str) -> str:
        return f"hll_sketch_agg(xxhash64({columns}), {DISTINCT_SKETCH_BITS})"

    return (
        with_reading_time(archive)
        .dropna(subset=["station_name", "reading_time"])
        .groupBy(*aliased_columns(reading_day=day_of("reading_time")))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                stations=build_sketch_expr("station_name"),
                readings=build_sketch_expr("reading_time, station_name"),
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall from :func:`build_daily_sketches` output.

    The input may contain multiple rows per day.
    """

    def estimate(column: str) -> str:
        # An unmerged sketch's estimate depends on insertion order, so union it with itself to force a merge.
        return f"hll_sketch_estimate(hll_union(hll_union_agg({column}), hll_union_agg({column})))"

    return (
        sketches.selectExpr("*", period_labels("reading_day"))
        .groupBy("period_label")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                stations=estimate("stations"),
                distinct_readings=estimate("readings"),
            )
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a scratch table, then estimate active stations and distinct readings per period."""
    table = AppendTable(
        spark, create_scratch_dir(spark, "sketches"), DAILY_SKETCHES_SCHEMA
    )
    table.append(build_daily_sketches(read_table(spark, data_dir, "wire_readings")))
    return estimate_distinct_counts(table.read())


def find_frequent_names(readings: DataFrame, share: float = 0.015) -> DataFrame:
    """Find station names that account for approximately ``share`` or more of the rows with a non-null name.

    Uses a frequent-items sketch with an error below 0.1%.
    """
    top_k_expr = f"approx_top_k(station_name, {round(2 / share)}, {MAX_TRACKED_NAMES})"
    return (
        readings.filter("station_name IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS frequent", "count(*) AS total_rows")
        .selectExpr("inline(frequent) AS (station_name, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {share} * total_rows")
    )


def approx_dominant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter station names, such as a factory default shared by many devices, using bounded memory."""
    return find_frequent_names(read_table(spark, data_dir, "wire_readings"))


def sample_per_station(
    raw: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``sample_size`` rows per station, taking the lowest ID hashes for reproducibility."""
    station_counts = raw.groupBy("station_name").agg(
        *aliased_columns(station_rows="count(*)")
    )
    sampled = first_per_key(
        raw, ["station_name"], f"xxhash64({seed}, id), id", sample_size
    )
    return sampled.join(station_counts, "station_name").select(
        "id", "station_rows", *READING_COLUMNS
    )


def sample_readings_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 raw readings per station for manual inspection, regardless of skew across stations."""
    return sample_per_station(read_table(spark, data_dir, "raw_store"))
