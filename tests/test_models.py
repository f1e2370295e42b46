"""Tests of model accuracy on held-out data and of the invariants that fitted solutions must satisfy."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from airsift.models import clusters, effects, faults, forecast, soft_sensor
from airsift.reports import statistics
from airsift.schema import MEASURES, SENSOR_RANGE_COLUMNS
from airsift.sources.tables import read_table
from airsift.statements import build_statement
from tests.support import (
    NOON,
    assert_same_rows,
    make_curated_row,
    make_dataframe,
    run_duckdb_query,
)

CUTOFF_TIME = datetime(2024, 3, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def build_hour_pairs(data_dir, hours_ahead) -> pd.DataFrame:
    hourly_pdf = pd.DataFrame(run_duckdb_query(build_statement("hourly"), data_dir))
    shifted_pdf = hourly_pdf.assign(
        hour_start=hourly_pdf.hour_start - timedelta(hours=hours_ahead)
    )
    return hourly_pdf.merge(shifted_pdf.rename(columns={"index_mean": "later_mean"}))


def test_forecast_beats_persistence_baseline_and_writes_mae(
    spark, sample_dir, tmp_path
):
    predictions = to_pandas(
        forecast.backtest_forecast(
            read_table(spark, sample_dir, "curated_store"), str(tmp_path)
        )
    )
    errors = {
        "model": predictions.predicted - predictions.actual,
        "no_change": predictions.previous_mean - predictions.actual,
    }
    errors = {name: error.abs().mean() for name, error in errors.items()}
    assert errors["model"] < errors["no_change"]
    assert spark.read.parquet(
        str(tmp_path / "errors")
    ).first().asDict() == pytest.approx(errors)


def test_forecast_is_finite_for_every_holdout_row(spark, awkward_dir):
    predictions = to_pandas(forecast.forecast_next_hour_index(spark, awkward_dir))
    pairs = build_hour_pairs(awkward_dir, 1)
    pairs = pairs.assign(hour_start=pairs.hour_start + timedelta(hours=1)).set_axis(
        predictions.columns[:-1], axis=1
    )
    assert_same_rows(
        predictions[pairs.columns].to_dict("records"),
        pairs[pairs.hour_start >= CUTOFF_TIME].to_dict("records"),
    )
    assert np.isfinite(predictions.predicted).all()


def test_warning_meets_auc_threshold_and_beats_baseline_brier_score(spark, sample_dir):
    predictions = to_pandas(forecast.predict_high_index_ahead(spark, sample_dir))
    pairs = build_hour_pairs(sample_dir, 3)
    pairs = pairs.assign(later_mean=pairs.later_mean >= 100).set_axis(
        predictions.columns[:-1], axis=1
    )
    assert_same_rows(
        predictions[pairs.columns].to_dict("records"),
        pairs[pairs.hour_start >= CUTOFF_TIME].to_dict("records"),
    )
    positive_scores, negative_scores = (
        predictions.probability[predictions.high_later == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.85
    base_rate = pairs.high_later[
        pairs.hour_start < CUTOFF_TIME - timedelta(hours=3)
    ].mean()
    assert ((predictions.probability - predictions.high_later) ** 2).mean() < (
        (base_rate - predictions.high_later) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("backtest", "estimate", "known"),
    [
        (forecast.backtest_forecast, "predicted", "<="),
        (forecast.backtest_warning, "probability", "<"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, awkward_dir, tmp_path, backtest, estimate, known
):
    curated_df = read_table(spark, awkward_dir, "curated_store")
    noon_literal = f"TIMESTAMP_NTZ '{NOON}'"
    perturbed_df = curated_df.selectExpr(
        "* EXCEPT (air_index)",
        f"IF(last_updated_datetime < {noon_literal}, air_index, 300 - air_index) AS air_index",
    )
    expected_df, actual_df = (
        backtest(df, str(tmp_path / name))
        .where(f"hour_start {known} {noon_literal}")
        .select("station_name", "hour_start", estimate)
        for name, df in {"first": curated_df, "second": perturbed_df}.items()
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_soft_sensor_beats_mean_imputation(spark, sample_dir, tmp_path):
    predictions = to_pandas(
        soft_sensor.backtest_soft_sensor(
            read_table(spark, sample_dir, "raw_store"), str(tmp_path)
        )
    )
    training_sql = """
        SELECT (pm2_max + pm2_min) / 2 AS pm2 FROM raw_store
        WHERE lastupdatedatetime < '2024-03-01' AND pm2 > 0 AND pm2 < 1000"""
    training_mean = pd.DataFrame(run_duckdb_query(training_sql, sample_dir)).pm2.mean()
    estimates = {"model": predictions.predicted, "mean_fill": training_mean}
    errors = {
        name: (estimate - predictions.actual).abs().mean()
        for name, estimate in estimates.items()
    }
    assert errors["model"] <= 0.5 * errors["mean_fill"]
    assert spark.read.parquet(
        str(tmp_path / "errors")
    ).first().asDict() == pytest.approx(errors)


def test_soft_sensor_predicts_every_row_outside_training_set(spark, awkward_dir):
    predictions_df = soft_sensor.learn_missing_pm2(spark, awkward_dir)
    expected_sql = """
        SELECT id, if(pm2 > 0 AND pm2 < 1000, pm2, NULL) AS actual, if(actual IS NULL, 'fill', 'test') AS row_role
        FROM (SELECT *, (pm2_max + pm2_min) / 2 AS pm2 FROM raw_store WHERE lastupdatedatetime IS NOT NULL)
        WHERE actual IS NULL OR lastupdatedatetime >= '2024-03-01'"""
    assert_same_rows(
        predictions_df.drop("predicted"), run_duckdb_query(expected_sql, awkward_dir)
    )
    assert all(0 <= row.predicted < math.inf for row in predictions_df.collect())


def assert_effects_converged(fit):
    assert np.allclose(
        fit.index_mean,
        fit.station_effect + fit.hour_effect + fit.residual,
        rtol=0,
        atol=1e-6,
    )
    for group_col, effect_col in {
        "station_name": "station_effect",
        "hour_start": "hour_effect",
    }.items():
        assert fit.groupby(group_col).residual.mean().abs().max() <= 1e-3
        assert fit.groupby(group_col)[effect_col].nunique().max() == 1
    assert abs(fit.groupby("station_name").station_effect.first().mean()) <= 1e-3


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_effects_converge(spark, data_dirs, kind):
    data_dir = data_dirs[kind]
    fit_df = effects.station_and_hour_effects(spark, data_dir)
    assert_same_rows(
        fit_df.select("station_name", "hour_start", "index_mean"),
        run_duckdb_query(build_statement("hourly"), data_dir),
    )
    assert_effects_converged(to_pandas(fit_df))


def test_effects_converge_with_minimal_station_overlap(spark):
    chained_rows = [
        make_curated_row(
            f"s{i}", NOON + timedelta(hours=i + step), air_index=50 * step + i**2
        )
        for i in range(15)
        for step in (0, 1)
    ]
    isolated_rows = [make_curated_row("alone", NOON - timedelta(days=9), air_index=70)]
    assert_effects_converged(
        to_pandas(
            effects.two_way_effects(
                make_dataframe(spark, "curated_store", chained_rows + isolated_rows)
            )
        )
    )


def assert_converged_clusters(clusters_df, num_clusters):
    clusters_pdf = to_pandas(clusters_df).sort_values("station_name")
    assert list(clusters_pdf.cluster_no.drop_duplicates()) == list(range(num_clusters))
    profiles = np.stack(clusters_pdf.profile)
    labels = clusters_pdf.cluster_no.to_numpy()
    centroids = np.stack(
        [profiles[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        clusters_pdf.centre_distance,
        distances[np.arange(len(labels)), labels],
        rtol=0,
        atol=1e-9,
    )
    assert (clusters_pdf.centre_distance <= distances.min(axis=1) + 1e-9).all()


def test_clusters_converge_and_do_not_depend_on_partitioning(spark, sample_dir):
    curated_df = read_table(spark, sample_dir, "curated_store")
    clusters_df = clusters.station_profile_clusters(spark, sample_dir)
    assert_converged_clusters(clusters_df, 4)
    assert_same_rows(
        clusters.cluster_profiles(clusters.daily_profiles(curated_df).repartition(5)),
        clusters_df,
    )
    curated_pdf = to_pandas(curated_df)
    hourly_means = curated_pdf.pivot_table(
        "air_index", "station_name", curated_pdf.last_updated_datetime.dt.hour
    ).dropna()
    profiles = np.stack(to_pandas(clusters_df).sort_values("station_name").profile)
    assert np.allclose(profiles, hourly_means.div(hourly_means.mean(axis=1), axis=0))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    index_fns = {
        "a": lambda hour: 5,
        "b": lambda hour: hour,
        "c": lambda hour: 9,
        "negative": lambda hour: -1,
    }
    rows = [make_curated_row("only at noon", air_index=5)]
    for name, index_fn in index_fns.items():
        rows += [
            make_curated_row(name, NOON.replace(hour=hour), air_index=index_fn(hour))
            for hour in range(24)
        ]
    clusters_df = clusters.cluster_profiles(
        clusters.daily_profiles(make_dataframe(spark, "curated_store", rows))
    )
    assert dict(clusters_df.select("station_name", "cluster_no").collect()) == {
        "a": 0,
        "b": 1,
        "c": 0,
    }


def test_no_empty_clusters_when_profiles_differ_by_one_ulp(spark):
    levels = [
        1 / 3,
        math.nextafter(1 / 3, 1),
        2 / 3,
        2 / 3,
        math.nextafter(2 / 3, 1),
        math.nextafter(2 / 3, 0),
    ]
    rows = [(f"s{i}", [level] * 24) for i, level in enumerate(levels)]
    profiles_df = spark.createDataFrame(
        rows, "station_name STRING, profile ARRAY<DOUBLE>"
    )
    assert_converged_clusters(clusters.cluster_profiles(profiles_df), 4)


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_pca_reconstructs_correlation_matrix(spark, data_dirs, kind):
    data_dir = data_dirs[kind]
    components_pdf = to_pandas(statistics.measure_principal_components(spark, data_dir))
    eigenvectors = components_pdf.pivot(
        index="component_no", columns="measure_name", values="loading"
    )[list(MEASURES)].to_numpy()
    eigenvalues = components_pdf.groupby("component_no").eigenvalue.first().to_numpy()
    measures_pdf = (
        to_pandas(read_table(spark, data_dir, "curated_store").select(*MEASURES))
        .astype(float)
        .replace(0, np.nan)
    )
    assert np.allclose(
        eigenvectors.T @ np.diag(eigenvalues) @ eigenvectors,
        measures_pdf.dropna().corr(),
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(eigenvectors @ eigenvectors.T, np.eye(8)) and list(
        eigenvalues
    ) == sorted(eigenvalues, reverse=True)
    assert (eigenvectors.max(axis=1) >= -eigenvectors.min(axis=1)).all()


def test_pca_is_empty_when_a_measure_is_constant(spark):
    rows = [
        make_curated_row(**dict.fromkeys(MEASURES, level) | {"air_pressure": 1013.1})
        for level in (1, 2, 4)
    ]
    assert statistics.compute_principal_components(
        make_dataframe(spark, "curated_store", rows)
    ).isEmpty()


@pytest.mark.parametrize("size", [3, 4, 33, 200, 1500])
@pytest.mark.parametrize("trend", [-0.001, 0, 0.001])
def test_theil_sen_equals_median_pairwise_slope(size, trend):
    rng = np.random.default_rng(size)
    days = np.sort(rng.choice(9000, size, replace=False)) + 11_000
    means = rng.integers(0, 40, size) / 3 + trend * days
    earlier, later = np.triu_indices(size, 1)
    slopes = (means[later] - means[earlier]) / (days[later] - days[earlier])
    assert statistics.theil_sen(days, means) == (
        np.median(slopes),
        (slopes > 0).sum(),
        (slopes < 0).sum(),
    )


def test_theil_sen_slope_is_zero_for_constant_series_with_outlier():
    assert statistics.theil_sen(
        np.arange(501), np.where(np.arange(501) == 7, 2e9, 40.0)
    ) == (0.0, 7, 493)


@pytest.mark.alone
def test_clustering_raises_when_centroids_cycle(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_next_centres", lambda profiles, centres, means: centres[::-1]
    )
    profiles_df = spark.range(2).selectExpr(
        "string(id) AS station_name", "array_repeat(double(id), 24) AS profile"
    )
    with pytest.raises(ArithmeticError, match="cycle of 2"):
        clusters.cluster_profiles(profiles_df)


def test_flags_injected_faults_but_not_local_pollution_source(spark):
    injected_faults = {
        ("s1", "pm2"): (
            "drift",
            lambda level, hour, rng: (level * (1 + hour / 150),) * 2,
        ),
        ("s2", "no2"): (
            "stuck",
            lambda level, hour, rng: (40, 40) if 100 < hour < 200 else (level, level),
        ),
        ("s3", "co"): (
            "dead",
            lambda level, hour, rng: (0, 0) if hour > 150 else (level, level),
        ),
        ("s4", "so2"): ("offset", lambda level, hour, rng: (level * 5,) * 2),
        ("s5", "pm10"): (
            "erratic",
            lambda level, hour, rng: (level * rng.lognormvariate(0, 0.8),) * 2,
        ),
        ("s6", "pm2"): (
            "missing",
            lambda level, hour, rng: (level, None if hour % 2 else level),
        ),
        ("s8", "ozone"): (
            "drift",
            lambda level, hour, rng: (level * (1 + hour / 150),) * 2,
        ),
        ("s9", "humidity"): (
            "stuck",
            lambda level, hour, rng: (55, 55) if hour > 100 else (level, level),
        ),
        ("s10", "temprature"): ("offset", lambda level, hour, rng: (level - 45,) * 2),
    }
    rng, rows = random.Random(4), []
    for station_index in range(12):
        for hour in range(24 * 12):
            name = f"s{station_index}"
            baseline = 40 * math.exp(0.4 * math.sin(hour / 40))
            row = {
                "id": len(rows),
                "station_name": name,
                "lastupdatedatetime": CUTOFF_TIME + timedelta(hours=hour),
            }
            row |= (
                {"lattitude": 10 + station_index / 200, "longitude": 20}
                if station_index < 11
                else {}
            )
            for sensor, (max_col, min_col) in SENSOR_RANGE_COLUMNS.items():
                source_factor = (
                    1 + hour / 100
                    if name == "s7" and sensor in faults.EXHAUST_SENSORS
                    else 1
                )
                level = baseline * rng.lognormvariate(0, 0.1) * source_factor
                bounds = (
                    injected_faults[name, sensor][1](level, hour, rng)
                    if (name, sensor) in injected_faults
                    else (level, level)
                )
                row[max_col], row[min_col] = (
                    bound and round(bound, 2) for bound in bounds
                )
            rows.append(row)
    symptoms_df = faults.compute_sensor_symptoms(
        make_dataframe(spark, "raw_store", rows)
    )
    ranked_rows = faults.rank_sensors(symptoms_df).orderBy("fault_rank").collect()
    assert [row.fault_rank for row in ranked_rows] == list(range(1, 12 * 14 + 1))
    detected_faults = {
        (row.station_name, row.sensor): row.main_symptom
        for row in ranked_rows
        if row.fault_score > 4
    }
    assert detected_faults == {
        sensor: symptom for sensor, (symptom, _) in injected_faults.items()
    }


def test_fault_score_is_finite_for_every_sensor_in_edge_case_data(spark, awkward_dir):
    ranked_pdf = to_pandas(
        faults.detect_faulty_sensors(spark, awkward_dir)
    ).sort_values("fault_rank")
    stations_df = (
        read_table(spark, awkward_dir, "raw_store").select("station_name").distinct()
    )
    assert len(ranked_pdf) == 14 * stations_df.count()
    assert (
        np.isfinite(ranked_pdf.fault_score).all()
        and ranked_pdf.fault_score.is_monotonic_decreasing
    )
