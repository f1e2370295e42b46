"""Impute a failed fine-particle sensor's value from the other sensors in the same reading.

Each related sensor, scaled by its typical ratio to pm2, provides an estimate. Their median is robust to a missing or
outlying sensor, and a regression then learns a correction from each estimate's deviation from that median.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from airsift.functions import row_median, aliased_columns
from airsift.functions.measures import range_midpoint_unrounded
from airsift.models.training import (
    TRAINING_END,
    clip_log_ratio,
    fit_and_save,
    report_errors,
    with_features,
)
from airsift.sources.tables import read_table
from airsift.storage.scratch import create_scratch_dir

RELATED_SENSORS = ("pm10", "no2", "no", "co", "so2")
PLAUSIBLE_PM2_BELOW = 1000
PLAUSIBLE_OTHERS_BELOW = 2000

_FEATURES = [
    "consensus - usual_level",
    *(clip_log_ratio(f"{sensor}_opinion - consensus") for sensor in RELATED_SENSORS),
]


def _plausible_or_null(sensor: str, limit: int) -> str:
    value = f"double({range_midpoint_unrounded(sensor)})"
    return f"IF({value} > 0 AND {value} < {limit}, {value}, NULL)"


def compute_sensor_levels(raw: DataFrame) -> DataFrame:
    """Return ``actual`` pm2 and the related sensors' log levels per timestamped row. Out-of-range values are null."""
    levels = {
        f"{sensor}_level": f"ln({_plausible_or_null(sensor, PLAUSIBLE_OTHERS_BELOW)})"
        for sensor in RELATED_SENSORS
    }
    timestamped = raw.filter("lastupdatedatetime IS NOT NULL")
    return timestamped.select(
        "id",
        "lastupdatedatetime",
        *aliased_columns(
            actual=_plausible_or_null("pm2", PLAUSIBLE_PM2_BELOW), **levels
        ),
    )


def _with_sensor_estimates(levels: DataFrame, scales: Row) -> DataFrame:
    estimates = {
        f"{sensor}_opinion": f"{sensor}_level + {scales[sensor]}D"
        for sensor in RELATED_SENSORS
    }
    df = levels.select(
        "*", *aliased_columns(**estimates, usual_level=f"{scales.usual_level}D")
    )
    median_estimate = f"coalesce({row_median(list(estimates))}, usual_level)"
    return with_features(
        df.selectExpr("*", f"{median_estimate} AS consensus"), _FEATURES
    )


def _load_scales(spark: SparkSession, path: str) -> Row:
    return spark.read.parquet(f"{path}/scales").first()


def train_soft_sensor(levels: DataFrame, path: str) -> None:
    """Train on :func:`compute_sensor_levels` rows with a non-null ``actual``; save scales and model under ``path``."""
    observed = levels.filter("actual IS NOT NULL")
    log_ratios = {
        sensor: f"zeroifnull(avg(ln(actual) - {sensor}_level))"
        for sensor in RELATED_SENSORS
    }
    means = {
        "usual_level": "zeroifnull(avg(ln(actual)))",
        "mean_actual": "zeroifnull(avg(actual))",
    }
    observed.agg(*aliased_columns(**log_ratios, **means)).write.parquet(
        f"{path}/scales"
    )
    examples = _with_sensor_estimates(observed, _load_scales(levels.sparkSession, path))
    labelled = examples.selectExpr(
        "features", f"{clip_log_ratio('ln(actual) - consensus')} AS label"
    )
    fit_and_save(LinearRegression(solver="normal"), labelled, len(_FEATURES), path)


def estimate_pm2(levels: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted`` pm2, which is positive and finite regardless of the other sensors' values."""
    examples = _with_sensor_estimates(levels, _load_scales(levels.sparkSession, path))
    corrections = LinearRegressionModel.load(f"{path}/model").transform(examples)
    return corrections.selectExpr(
        *levels.columns, f"exp(consensus + {clip_log_ratio('prediction')}) AS predicted"
    )


def backtest_soft_sensor(
    raw: DataFrame, path: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Train on rows before ``training_end``, then predict later rows (``test``) and rows missing pm2 (``fill``)."""
    levels = compute_sensor_levels(raw)
    is_before_cutoff = f"lastupdatedatetime < TIMESTAMP_NTZ '{training_end}'"
    train_soft_sensor(levels.filter(is_before_cutoff), path)
    predictions = estimate_pm2(
        levels.filter(f"actual IS NULL OR NOT {is_before_cutoff}"), path
    ).selectExpr(
        "id", "IF(actual IS NULL, 'fill', 'test') AS row_role", "actual", "predicted"
    )
    mean_fill = f"{_load_scales(raw.sparkSession, path).mean_actual}D"
    report_errors(predictions, {"model": "predicted", "mean_fill": mean_fill}, path)
    return predictions


def learn_missing_pm2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest a model that imputes missing pm2 from the other sensors, to improve on mean imputation."""
    return backtest_soft_sensor(
        read_table(spark, data_dir, "raw_store"),
        create_scratch_dir(spark, "soft-sensor"),
    )
