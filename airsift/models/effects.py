"""Decompose the hourly index into station fixed effects and network-wide hour fixed effects."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.functions.times import hour_start
from airsift.operators.skew import join_lookup
from airsift.reports.history import compute_hourly_index
from airsift.sources.tables import read_table
from airsift.storage.scratch import cached, materialize

MEAN_RESIDUAL_TOLERANCE = 1e-4


def two_way_effects(curated: DataFrame) -> DataFrame:
    """Fit ``index_mean = station_effect + hour_effect + residual`` by least squares; station effects average 0.

    A station's effect is its mean after subtracting the hour effects, so only the hour effects are solved for. That
    gives 8,760 coefficients per year of history regardless of the number of stations, and each solver iteration is one
    distributed pass over the stations.
    """
    hourly_index = materialize(compute_hourly_index(curated))
    by_hour = (
        hourly_index.selectExpr(
            "hour",
            "index_mean - avg(index_mean) OVER (PARTITION BY station_name) AS centred",
        )
        .groupBy("hour")
        .agg(*aliased_columns(total="sum(centred)", stations="count(*)"))
        .toArrow()
        .sort_by("hour")
    )
    hours, totals, counts = (column.to_numpy() for column in by_hour.columns)
    with cached(
        hourly_index.groupBy("station_name")
        .agg(*aliased_columns(hours="collect_list(hour)"))
        .select("hours")
    ) as stations:
        effects = _conjugate_gradients(
            lambda values: _centred_totals(stations, hours, values), totals, counts
        )

    hour_effects = curated.sparkSession.createDataFrame(
        pa.table({"hour": hours, "level": effects})
    )
    fitted = join_lookup(hourly_index, hour_effects, ["hour"])
    offsets = fitted.groupBy("station_name").agg(
        *aliased_columns(offset="avg(index_mean - level)")
    )
    mean_offset = offsets.selectExpr("zeroifnull(avg(offset))").first()[0]
    return fitted.selectExpr(
        "station_name",
        f"{hour_start('hour')} AS hour_start",
        "index_mean",
        f"avg(index_mean - level) OVER (PARTITION BY station_name) - {mean_offset}D AS station_effect",
        f"level + {mean_offset}D AS hour_effect",
    ).selectExpr("*", "index_mean - station_effect - hour_effect AS residual")


def _centred_totals(
    stations: DataFrame, hours: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Demean ``values`` over each station's observed hours, then sum across stations for each hour."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(hours))
        for batch in batches:
            station_idx = batch["hours"].value_parent_indices().to_numpy()
            hour_idx = hours.searchsorted(batch["hours"].flatten().to_numpy())
            means = np.bincount(station_idx, values[hour_idx]) / np.bincount(
                station_idx
            )
            totals += np.bincount(
                hour_idx, values[hour_idx] - means[station_idx], len(hours)
            )
        yield pa.record_batch({"hour": hours, "total": totals})

    sums = (
        stations.mapInArrow(sum_partition, "hour INT, total DOUBLE")
        .groupBy("hour")
        .agg(*aliased_columns(total="sum(total)"))
    )
    return sums.toArrow().sort_by("hour")["total"].to_numpy()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, preconditioned by ``counts`` so that ``residual / counts`` gives mean residuals.

    Alternating between station and hour means is simpler, but converges slowly when stations overlap little in time.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / counts
    for _ in range(10 * len(rhs) + 1):
        if np.all(np.abs(residual / counts) <= MEAN_RESIDUAL_TOLERANCE):
            return solution
        product = matvec(direction)
        prev_norm_sq = residual @ (residual / counts)
        step_size = prev_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = (
            residual / counts
            + direction * (residual @ (residual / counts)) / prev_norm_sq
        )
    raise ArithmeticError("the hour effects did not converge")


def station_and_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station and hour effects, so that stations with different outages are comparable."""
    return two_way_effects(read_table(spark, data_dir, "curated_store"))
