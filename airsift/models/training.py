"""Shared helpers for fitting, saving and evaluating linear models."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airsift.functions import aliased_columns
from airsift.storage.scratch import cached

log = logging.getLogger(__name__)

TRAINING_END = "2024-03-01 00:00:00"

# L2 regularization strength, as a number of pseudo-examples: strong for a short history, negligible for a long one.
NUM_PRIOR_EXAMPLES = 30

# Log ratios beyond this limit (about a factor of two) are treated as spikes rather than weather, and are clipped.
LOG_RATIO_LIMIT = 0.7


def clip_log_ratio(value: str, limit: float = LOG_RATIO_LIMIT) -> str:
    """Return SQL that clips a log ratio to ``[-limit, limit]`` and replaces null with 0 (no difference)."""
    return f"least({limit}D, greatest(-{limit}D, coalesce({value}, 0D)))"


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column from SQL expressions, which must not evaluate to null."""
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )


def fit_and_save(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    num_features: int,
    path: str,
) -> None:
    """Fit a ridge model on ``features`` (of length ``num_features``) and ``label``, and save it under ``path``.

    Examples with all-zero features are added, so that an empty or single-class training set still gives a usable model.
    """
    num_labels = 2 if isinstance(estimator, LogisticRegression) else 1
    dummy_examples = with_features(
        examples.sparkSession.range(0, num_labels, 1, 1), ["0D"] * num_features
    )
    df = examples.selectExpr("features", "double(label) AS label").union(
        dummy_examples.selectExpr("features", "double(id)")
    )
    with cached(df) as training:
        estimator.setRegParam(NUM_PRIOR_EXAMPLES / training.count()).fit(training).save(
            f"{path}/model"
        )


def report_errors(
    predictions: DataFrame, estimates: Mapping[str, str], path: str
) -> dict[str, float | None]:
    """Return each named SQL estimate's mean absolute error against ``actual``; also log it and save it under ``path``."""
    errors = {
        name: f"avg(abs({estimate} - actual))" for name, estimate in estimates.items()
    }
    predictions.agg(*aliased_columns(**errors)).write.parquet(f"{path}/errors")
    report = predictions.sparkSession.read.parquet(f"{path}/errors").first().asDict()
    log.info("mean absolute errors of %s: %s", path, report)
    return report
