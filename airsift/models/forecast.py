"""Forecast the next hour's index, and the probability of a high index in three hours, from a station's hourly means.

Both models represent a station only by its recent levels, so they generalize to stations not seen in training.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.functions.times import hour_start
from airsift.models.training import (
    TRAINING_END,
    clip_log_ratio,
    fit_and_save,
    report_errors,
    with_features,
)
from airsift.reports.history import HIGH_INDEX_THRESHOLD, compute_hourly_index
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize, create_scratch_dir

WARNING_HOURS = 3

_TRAILING_HOURS = (2, 6, 24)
_HISTORY_COLUMNS = [
    *(f"level_{span}h" for span in _TRAILING_HOURS),
    "usual_later_level",
]
_TIME_OF_DAY_FEATURES = [
    f"{trig_fn}(pmod(hour, 24) * {harmonic} * pi() / 12)"
    for harmonic in range(1, 5)
    for trig_fn in ("sin", "cos")
]
_SEASONAL_FEATURES = ["usual_change", "weekend_change", *_TIME_OF_DAY_FEATURES]

# The forecast uses past levels relative to the current level; the warning uses all levels relative to the threshold.
_CHANGE_FEATURES = [
    *(clip_log_ratio(f"{column} - level") for column in _HISTORY_COLUMNS),
    *_SEASONAL_FEATURES,
]
_WARNING_FEATURES = [
    *(
        clip_log_ratio(f"{column} - ln({HIGH_INDEX_THRESHOLD})", 1.5)
        for column in ["level", *_HISTORY_COLUMNS]
    ),
    *_SEASONAL_FEATURES,
]


def build_forecast_examples(curated: DataFrame, hours_ahead: int) -> DataFrame:
    """Return station-hours with a ``later_mean`` target ``hours_ahead`` hours later and features as of the hour's end."""

    def range_window(start: str, end: str, extra_partition_keys: str = "") -> str:
        return f"OVER (PARTITION BY station_name {extra_partition_keys} ORDER BY hour RANGE BETWEEN {start} AND {end})"

    def is_weekend(hour: str) -> str:
        return f"double(weekday({hour_start(hour)}) >= 5)"

    target_window = range_window(f"{hours_ahead} FOLLOWING", f"{hours_ahead} FOLLOWING")
    past_week_window = range_window(
        "168 PRECEDING", "24 PRECEDING", extra_partition_keys=", pmod(hour, 24)"
    )
    rolling_means = {
        f"level_{span}h": f"avg(level) {range_window(f'{span - 1} PRECEDING', 'CURRENT ROW')}"
        for span in _TRAILING_HOURS
    }
    return (
        compute_hourly_index(curated)
        .selectExpr("*", "ln(greatest(index_mean, 1D)) AS level")
        .select(
            "*",
            *aliased_columns(
                later_mean=f"max(index_mean) {target_window}", **rolling_means
            ),
        )
        .filter("later_mean IS NOT NULL")
        .selectExpr(
            "*", f"{clip_log_ratio('ln(greatest(later_mean, 1D)) - level')} AS change"
        )
        .selectExpr(
            "*",
            f"zeroifnull(sum(change) {past_week_window}) / (count(change) {past_week_window} + 1) AS usual_change",
            f"coalesce(avg(level + change) {past_week_window}, level) AS usual_later_level",
            f"{is_weekend(f'hour + {hours_ahead}')} - {is_weekend('hour')} AS weekend_change",
            f"{hour_start('hour')} AS own_start",
            f"{hour_start(f'hour + {hours_ahead}')} AS later_start",
        )
    )


def _filter_by_cutoff(examples: DataFrame, cutoff: str) -> DataFrame:
    return examples.filter(f"later_start + INTERVAL 1 HOUR <= TIMESTAMP_NTZ '{cutoff}'")


def train_forecast(examples: DataFrame, path: str) -> None:
    """Fit the log change in the hourly mean on :func:`build_forecast_examples`, and save the model under ``path``."""
    labelled = with_features(examples, _CHANGE_FEATURES).withColumnRenamed(
        "change", "label"
    )
    fit_and_save(
        LinearRegression(solver="normal"), labelled, len(_CHANGE_FEATURES), path
    )


def forecast(examples: DataFrame, path: str) -> DataFrame:
    """Add ``predicted``, the saved model's forecast of the target hour's mean."""
    predictions = LinearRegressionModel.load(f"{path}/model").transform(
        with_features(examples, _CHANGE_FEATURES)
    )
    return predictions.selectExpr(
        *examples.columns,
        f"index_mean * exp({clip_log_ratio('prediction')}) AS predicted",
    )


def backtest_forecast(
    curated: DataFrame, path: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Train on hours before ``training_end``, forecast the rest, and report model and persistence baseline errors."""
    examples = materialize(build_forecast_examples(curated, hours_ahead=1))
    train_forecast(_filter_by_cutoff(examples, training_end), path)
    predictions = forecast(
        examples.filter(f"later_start >= TIMESTAMP_NTZ '{training_end}'"), path
    ).selectExpr(
        "station_name",
        "later_start AS hour_start",
        "index_mean AS previous_mean",
        "later_mean AS actual",
        "predicted",
    )
    report_errors(
        predictions, {"model": "predicted", "no_change": "previous_mean"}, path
    )
    return predictions


def forecast_next_hour_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict each station's air index one hour ahead, and evaluate it on later hours."""
    return backtest_forecast(
        read_table(spark, data_dir, "curated_store"),
        create_scratch_dir(spark, "forecast"),
    )


def train_warning(examples: DataFrame, path: str) -> None:
    """Train a high-index classifier on :func:`build_forecast_examples`, and save it under ``path``."""
    labelled = with_features(examples, _WARNING_FEATURES).selectExpr(
        "features", f"later_mean >= {HIGH_INDEX_THRESHOLD} AS label"
    )
    fit_and_save(
        LogisticRegression(maxIter=25, tol=1e-4), labelled, len(_WARNING_FEATURES), path
    )


def predict_warning_probability(examples: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``probability`` that the target hour's mean reaches the high-index threshold."""
    scored = LogisticRegressionModel.load(f"{path}/model").transform(
        with_features(examples, _WARNING_FEATURES)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def backtest_warning(
    curated: DataFrame, path: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Train on hours before ``training_end``, and return each later hour's predicted probability and actual outcome."""
    examples = materialize(build_forecast_examples(curated, WARNING_HOURS))
    train_warning(_filter_by_cutoff(examples, training_end), path)
    return predict_warning_probability(
        examples.filter(f"own_start >= TIMESTAMP_NTZ '{training_end}'"), path
    ).selectExpr(
        "station_name",
        "own_start AS hour_start",
        "index_mean AS current_mean",
        f"later_mean >= {HIGH_INDEX_THRESHOLD} AS high_later",
        "probability",
    )


def predict_high_index_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest an early-warning model for the probability of a high station air index in three hours."""
    return backtest_warning(
        read_table(spark, data_dir, "curated_store"),
        create_scratch_dir(spark, "warning"),
    )
