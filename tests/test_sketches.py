"""Tests that sketch estimates stay within their error bounds on inputs large enough to force approximation."""

import math
import statistics

import numpy as np
import pytest

from airsift.reports import sketches
from airsift.schema import POLLUTANTS
from airsift.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


def assert_quantiles_within_rank_error(estimates, curated_df):
    measures_pdf = (
        curated_df.selectExpr(
            "date(last_updated_datetime) AS day", *POLLUTANTS, "air_index"
        )
        .toArrow()
        .to_pandas()
    )
    groups = measures_pdf.melt("day").dropna().groupby(["day", "variable"]).value
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = np.sort(
            groups.get_group((row["reading_day"], row["measure_name"])).astype(float)
        )
        size = row["readings"]
        assert size == len(values)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.002) * size))
            max_rank = min(size, math.ceil((quantile + 0.002) * size) + 1)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_daily_quantiles_of_stored_rows(spark, data_dirs, kind):
    data_dir = data_dirs[kind]
    estimates = collect_rows(sketches.approx_measure_quantiles(spark, data_dir))
    assert_quantiles_within_rank_error(
        estimates, read_table(spark, data_dir, "curated_store")
    )


def test_daily_quantiles_merged_across_partitions(spark):
    curated_df = spark.range(0, 200_000, 1, 64).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01 12:00:00' AS last_updated_datetime",
        "int(id) AS air_index",
        *(
            f"CAST(pmod(hash(id, '{name}'), 999999) / 100 AS DECIMAL(6, 2)) AS {name}"
            for name in POLLUTANTS
        ),
    )
    assert_quantiles_within_rank_error(
        collect_rows(sketches.estimate_daily_quantiles(curated_df)), curated_df
    )


def assert_distinct_counts_within_error(estimates, archive_df):
    day_expr = "string(date(try_to_timestamp(lastupdatedatetime, 'dd-MM-yyyy HH:mm')))"
    dated_df = archive_df.selectExpr(
        "station_name", "lastupdatedatetime", f"{day_expr} AS day"
    )
    periods_df = (
        dated_df.dropna()
        .where("day > '0001'")
        .selectExpr("*", "explode(array(day, left(day, 7), 'all')) AS label")
    )
    groups = periods_df.toArrow().to_pandas().groupby("label")
    assert {row["period_label"] for row in estimates} == set(groups.groups)
    for row in estimates:
        period_pdf = groups.get_group(row["period_label"])
        assert row["row_count"] == len(period_pdf)
        assert row["stations"] == pytest.approx(
            period_pdf.station_name.nunique(), rel=0.05, abs=2
        )
        assert row["distinct_readings"] == pytest.approx(
            len(period_pdf.drop_duplicates()), rel=0.05, abs=2
        )


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_distinct_counts_of_archived_rows(spark, data_dirs, kind):
    data_dir = data_dirs[kind]
    estimates = collect_rows(sketches.approx_distinct_counts(spark, data_dir))
    assert_distinct_counts_within_error(
        estimates, read_table(spark, data_dir, "wire_readings")
    )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    archive_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "string(id % 50021) AS station_name",
        "concat('01-0', length(string(id)), '-2024 10:00') AS lastupdatedatetime",
    )
    estimates_df = sketches.estimate_distinct_counts(
        sketches.build_daily_sketches(archive_df)
    )
    assert_distinct_counts_within_error(collect_rows(estimates_df), archive_df)
    recomputed_df = sketches.estimate_distinct_counts(
        sketches.build_daily_sketches(archive_df.union(archive_df).repartition(5))
    )
    assert_same_rows(recomputed_df.drop("row_count"), estimates_df.drop("row_count"))


def test_finds_frequent_names_in_high_cardinality_data(spark):
    name_expr = "CASE WHEN id < 4000 THEN '' WHEN id < 5900 THEN 'minor' WHEN id % 3 = 0 THEN 'flood' ELSE string(id) END"
    readings_df = spark.range(0, 210_000, 1, 6).selectExpr(
        f"IF(id < 200000, {name_expr}, NULL) AS station_name"
    )
    frequent_names = sketches.find_frequent_names(readings_df).collect()
    assert {
        row.station_name: row.estimated_rows for row in frequent_names
    } == pytest.approx({"": 4000, "flood": 64700}, abs=200)
    assert {row.total_rows for row in frequent_names} == {200_000}


def test_dominant_stations_of_archived_rows(spark, awkward_dir):
    counts = dict(
        read_table(spark, awkward_dir, "wire_readings")
        .groupBy("station_name")
        .count()
        .dropna()
        .collect()
    )
    actual = dict(
        sketches.approx_dominant_stations(spark, awkward_dir)
        .drop("total_rows")
        .collect()
    )
    assert actual == {
        name: count
        for name, count in counts.items()
        if count >= 0.015 * sum(counts.values())
    }


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_stratified_sample_is_balanced_unbiased_and_deterministic(
    spark, data_dirs, kind
):
    data_dir = data_dirs[kind]
    raw_df = read_table(spark, data_dir, "raw_store")
    sample_df = sketches.sample_readings_per_station(spark, data_dir)
    assert sample_df.drop("station_rows").exceptAll(raw_df).isEmpty()
    assert_same_rows(sketches.sample_per_station(raw_df.repartition(5)), sample_df)

    samples_by_station = sample_df.toArrow().to_pandas().groupby("station_name")
    percentile_ranks = []
    for name, ids in raw_df.toArrow().to_pandas().groupby("station_name").id:
        station_sample = samples_by_station.get_group(name)
        assert (len(station_sample), set(station_sample.station_rows)) == (
            min(len(ids), 20),
            {len(ids)},
        )
        percentile_ranks += (
            list((np.sort(ids).searchsorted(station_sample.id) + 0.5) / len(ids))
            if len(ids) > 20
            else []
        )
    assert statistics.mean(percentile_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(percentile_ranks))
    )
