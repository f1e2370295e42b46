"""Statistical reports: measure correlations, principal components and per-station air index trends."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from airsift.functions import aliased_columns
from airsift.functions.measures import is_observation
from airsift.operators.correlation import compute_pairwise_correlations
from airsift.reports.history import compute_daily_index
from airsift.schema import MEASURES
from airsift.sources.tables import read_table
from airsift.storage.parquet import empty_dataframe

_SLOPE_BATCH_SIZE = 1 << 20
_LOADING_TIE_TOLERANCE = 1e-12
_COMPONENTS_SCHEMA = "component_no INT, measure_name STRING, loading DOUBLE, eigenvalue DOUBLE, explained_share DOUBLE"


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 pairwise correlations among the pollutant and weather measures for each station."""
    return compute_pairwise_correlations(
        read_table(spark, data_dir, "curated_store"),
        ["station_name"],
        MEASURES,
        min_rows=3,
    )


def compute_principal_components(curated_df: DataFrame) -> DataFrame:
    """Run PCA on the measures' correlation matrix, using only rows where all eight measures are observed.

    Spark aggregates the rows to 28 correlations, which are decomposed on the driver. Each component's sign is chosen so
    that its largest-magnitude loading is positive. The result is empty if the matrix is undefined.
    """
    complete_df = curated_df.where(" AND ".join(map(is_observation, MEASURES)))
    corr_rows = compute_pairwise_correlations(
        complete_df, [], MEASURES, min_rows=2
    ).collect()
    num_measures = len(MEASURES)
    corr_matrix = np.eye(num_measures)
    for row in corr_rows:
        corr_matrix[MEASURES.index(row.measure_a), MEASURES.index(row.measure_b)] = (
            row.correlation
        )
    if not corr_rows or np.isnan(corr_matrix).any():
        return empty_dataframe(curated_df.sparkSession, _COMPONENTS_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="U")
    eigenvalues = eigenvalues[::-1]
    components = eigenvectors.T[::-1]
    max_loading_idx = np.argmax(
        abs(components)
        >= abs(components).max(axis=1, keepdims=True) - _LOADING_TIE_TOLERANCE,
        axis=1,
    )
    signs = np.sign(components[np.arange(num_measures), max_loading_idx])
    columns = {
        "component_no": np.arange(1, num_measures + 1).repeat(num_measures),
        "measure_name": MEASURES * num_measures,
        "loading": (components * signs[:, None]).ravel(),
        "eigenvalue": eigenvalues.repeat(num_measures),
        "explained_share": eigenvalues.repeat(num_measures) / num_measures,
    }
    return curated_df.sparkSession.createDataFrame(
        pa.table(columns), _COMPONENTS_SCHEMA
    )


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the pollutant and weather measures, to sanity-check the index weights."""
    return compute_principal_components(read_table(spark, data_dir, "curated_store"))


def _iter_slope_batches(days: np.ndarray, means: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pairwise slopes in batches of bounded size. ``days`` must be in ascending order."""
    step = max(_SLOPE_BATCH_SIZE // len(days), 1)
    for start in range(0, len(days), step):
        day_diffs = days[start:] - days[start : start + step, None]
        yield (means[start:] - means[start : start + step, None])[
            day_diffs > 0
        ] / day_diffs[day_diffs > 0]


def _select_positive_slope(days: np.ndarray, means: np.ndarray, rank: int) -> float:
    """Return the slope at zero-based ``rank`` among the positive slopes, using radix selection.

    Positive doubles sort in the same order as their bit patterns, so each pass determines one more byte of the result.
    """
    prefix = 0
    for shift in range(56, -8, -8):
        counts = np.zeros(256, np.int64)
        for slopes in _iter_slope_batches(days, means):
            high_bits = slopes[slopes > 0].view(np.int64) >> shift
            counts += np.bincount(
                high_bits[high_bits >> 8 == prefix] & 255, minlength=256
            )
        byte = int(np.searchsorted(counts.cumsum(), rank, "right"))
        prefix = prefix << 8 | byte
        rank = rank - counts[:byte].sum()
    return float(np.int64(prefix).view(np.float64))


def theil_sen(days: np.ndarray, means: np.ndarray) -> tuple[float, int, int]:
    """Return the exact median pairwise slope and the counts of positive and negative slopes.

    ``days`` must be in ascending order.
    """
    num_positive, num_negative = sum(
        np.array([(slopes > 0).sum(), (slopes < 0).sum()])
        for slopes in _iter_slope_batches(days, means)
    )
    num_pairs = len(days) * (len(days) - 1) // 2

    def select_slope(rank: int) -> float:
        if rank < num_negative:
            return -_select_positive_slope(days, -means, num_negative - 1 - rank)
        return (
            _select_positive_slope(days, means, rank - (num_pairs - num_positive))
            if rank >= num_pairs - num_positive
            else 0.0
        )

    return (
        float(
            np.mean(
                [select_slope(rank) for rank in {(num_pairs - 1) // 2, num_pairs // 2}]
            )
        ),
        int(num_positive),
        int(num_negative),
    )


def _fit_trends(days: pd.Series, means: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(theil_sen, days, means),
        columns=["slope_per_day", "rising_pairs", "falling_pairs"],
    )


def compute_index_trends(curated_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the :func:`theil_sen` slope of each station's daily mean index.

    Readings are pre-aggregated, so the pandas UDF receives only one value per station and day.
    """
    trend_udf = pandas_udf(
        _fit_trends, "slope_per_day DOUBLE, rising_pairs BIGINT, falling_pairs BIGINT"
    )
    series_expr = (
        "sort_array(collect_list(struct(unix_date(reading_day) AS day, index_mean)))"
    )
    return (
        compute_daily_index(curated_df)
        .groupBy("station_name")
        .agg(*aliased_columns(day_count="count(*)", series=series_expr))
        .where(f"day_count >= {min_days}")
        .withColumn("trend", trend_udf("series.day", "series.index_mean"))
        .select("station_name", "day_count", "trend.*")
    )


def station_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's air quality trend with a method that is robust to outliers and incorrect timestamps."""
    return compute_index_trends(read_table(spark, data_dir, "curated_store"))
