"""Tests for cleaning, imputation, scoring and rejection against hand-computed results."""

import math
from decimal import Decimal

import pytest

from airsift.operators.cleaning import dedup_readings, impute_means, nan_to_null
from airsift.operators.constraints import cast_to_schema, filter_valid_rows
from airsift.plans.curation import curate, from_archive
from airsift.schema import ARCHIVE_ENVELOPE, CURATED, MEASURES
from airsift.sources.tables import read_table
from tests.support import assert_same_rows, make_dataframe, make_reading, collect_rows


def collect_curated_and_rejected(archive_df, **options):
    with curate(from_archive(archive_df), ARCHIVE_ENVELOPE, **options) as curation:
        return collect_rows(curation.curated_rows()), collect_rows(
            curation.rejects(archive_df.select(*ARCHIVE_ENVELOPE.columns))
        )


def test_curation_matches_hand_computed_results(spark):
    sensors = ("pm2", "pm10", "no2", "so2", "co", "temprature", "humidity")
    input_rows = [
        (0, "A", (30, 10), (60, 40), (40, 20), (6, 2), (110, 90), (32, 28), 50),
        (0, "A", (99, 99), (99, 99), (99, 99), (99, 99), (99, 99), (99, 99), 99),
        (0, "B", (0, 0), (80, 60), (20, 0), (0, 0), (60, 40), (0, 0), 70),
        (
            0,
            "C",
            (math.nan, 10),
            (None, None),
            (10, 10),
            (None, 2),
            (20, 20),
            (None, None),
            math.nan,
        ),
        (0, "D", (50, 30), (100, 80), (50, 30), (10, 6), (12, 10), (22, 18), 0),
        (1, "A"),
    ]
    readings = [
        make_reading(n, batch_id, name, **dict(zip(sensors, values)))
        for n, (batch_id, name, *values) in enumerate(input_rows)
    ]
    curated, rejects = collect_curated_and_rejected(
        make_dataframe(spark, "wire_readings", readings)
    )
    assert {
        row["row_id"]: [row[name] for name in (*MEASURES, "air_index")]
        for row in curated
    } == {
        0: [20, 50, 30, 4, 100, 30, 50, 0, 79],
        2: [0, 70, 10, 0, 50, 0, 70, 0, 44],
        3: [30, 70, 10, 6, 20, 25, 60, 0, 47],
        4: [40, 90, 40, 8, 11, 20, 0, 0, 58],
        5: [0, 0, 0, 0, 0, 0, 0, 0, 0],
    }
    assert [(row["row_id"], row["reason"]) for row in rejects] == [(1, "duplicate")]


def test_rounding_is_half_away_from_zero_on_doubles(spark):
    ranges = [(1.01, 1.0), (0.01, 0.06), (5, 5), (-5, -5)]
    archive_df = make_dataframe(
        spark,
        "wire_readings",
        [make_reading(n, batch_id=n, pm2=bounds) for n, bounds in enumerate(ranges)],
    )
    curated, _ = collect_curated_and_rejected(archive_df)
    actual = {row["row_id"]: (str(row["pm2"]), row["air_index"]) for row in curated}
    assert actual == {0: ("1.01", 1), 1: ("0.03", 0), 2: ("5.00", 3), 3: ("-5.00", -3)}


def test_rejects_report_first_matching_reason(spark):
    readings = [
        make_reading(0, name=None, humidity=math.inf),
        make_reading(1, name="x" * 101, humidity=1000),
        make_reading(2, name="B", humidity=999.995, lastupdatedatetime="never"),
        make_reading(3, name="B", lastupdatedatetime="also never"),
        make_reading(4, name="C", lastupdatedatetime=None, lattitude=None),
        make_reading(5, name="D", longitude=math.nan),
        make_reading(6, batch_id=1, name="E", pm2=(20000, 20000)),
        make_reading(7, batch_id=1, name="filled with the mean of E"),
        make_reading(8, name="\U0001f333" * 100, humidity=999.994),
    ]
    curated, rejects = collect_curated_and_rejected(
        make_dataframe(spark, "wire_readings", readings)
    )
    assert [(row["row_id"], row["humidity"]) for row in curated] == [
        (8, Decimal("999.99"))
    ]
    assert {row["row_id"]: (row["reason"], row["in_raw"]) for row in rejects} == {
        0: ("no_name", False),
        1: ("long_name", False),
        2: ("raw_overflow", False),
        3: ("duplicate", False),
        4: ("no_time", True),
        5: ("no_position", True),
        6: ("curated_overflow", True),
        7: ("curated_overflow", True),
    }


def test_overflowing_mean_rejects_only_imputed_readings(spark):
    readings = [
        make_reading(0, name="far too low", so2=(-30000, -30000)),
        make_reading(1, name="has its own", so2=(1, 1)),
        make_reading(2, name="has a gap"),
        make_reading(3, name=None),
        make_reading(4, batch_id=1, name="has a gap in another batch"),
        make_reading(5, batch_id=2, name="too high", pm2=(12000, 12000)),
        make_reading(6, batch_id=2, name="lowers the mean", pm2=(2, 2)),
        make_reading(7, batch_id=2, name="gets a mean that fits"),
    ]
    curated, rejects = collect_curated_and_rejected(
        make_dataframe(spark, "wire_readings", readings)
    )
    assert sorted(row["row_id"] for row in curated) == [1, 4, 6, 7]
    assert {row["row_id"]: row["reason"] for row in rejects} == {
        0: "curated_overflow",
        2: "curated_overflow",
        3: "no_name",
        5: "curated_overflow",
    }


def test_duplicate_and_null_envelope_keys_are_classified_once(spark):
    readings = [
        *[make_reading(1), make_reading(2), make_reading(3, name=None)] * 2,
        make_reading(4, name="B"),
        make_reading(4, name=None, minute=1),
        make_reading(5, batch_id=None, pm2=(20000, 20000)),
        make_reading(6, batch_id=None, name="without a batch to be filled from"),
        make_reading(None, name="C", lattitude=None),
    ]
    curated, rejects = collect_curated_and_rejected(
        make_dataframe(spark, "wire_readings", readings)
    )
    assert sorted((row["row_id"], row["pm2"]) for row in curated) == [
        (1, 0),
        (4, 0),
        (6, None),
    ]
    expected = [
        (2, 0, "duplicate", False),
        (3, 0, "no_name", False),
        (4, 0, "no_name", True),
        (5, None, "curated_overflow", True),
        (None, 0, "no_position", True),
    ]
    assert_same_rows(
        rejects,
        [
            dict(zip(("row_id", "batch_id", "reason", "in_raw"), row))
            for row in expected
        ],
    )


@pytest.mark.parametrize(
    ("values", "fill"),
    [
        ([0, 10, 20], 15),
        ([-10, 0, 30], 10),
        ([0, 0], 0),
        ([], 0),
        ([0.1, 0.2, 0.3], 0.6 / 3),
    ],
)
def test_imputes_nulls_with_exact_mean_of_non_zero_values(spark, values, fill):
    df = spark.createDataFrame(
        [(float(v), float(v)) for v in values] + [(None, None)],
        "pm2 DOUBLE, humidity DOUBLE",
    )
    imputed_rows = impute_means(df, [], ["pm2", "humidity"]).collect()
    assert sorted(map(tuple, imputed_rows)) == sorted(
        [(value, value, 0) for value in values] + [(fill, fill, 2)]
    )


def test_range_validation_matches_cast_overflow(spark):
    pm2_schema = CURATED[4:5]
    boundary_values = [
        math.nextafter(9999.995, 0),
        9999.995,
        math.nextafter(9999.995, math.inf),
        1e300,
        math.inf,
    ]
    df = spark.createDataFrame(
        [(sign * value,) for value in boundary_values for sign in (1, -1)], "pm2 DOUBLE"
    )
    assert_same_rows(
        cast_to_schema(filter_valid_rows(df, pm2_schema), pm2_schema),
        cast_to_schema(df, pm2_schema).dropna(),
    )
    assert filter_valid_rows(df, pm2_schema).count() == 2


def test_nan_to_null_only_affects_float_columns_and_preserves_infinity(spark):
    df = spark.createDataFrame(
        [(math.nan, math.nan, math.inf, "NaN")], "a FLOAT, b DOUBLE, c DOUBLE, d STRING"
    )
    assert tuple(nan_to_null(df).first()) == (None, None, math.inf, "NaN")
    assert nan_to_null(df).dtypes == df.dtypes


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = dedup_readings(
        from_archive(read_table(spark, awkward_dir, "wire_readings")), "row_id"
    )
    assert_same_rows(dedup_readings(deduped_df, "row_id"), deduped_df)


def test_disabling_raw_output_does_not_affect_other_outputs(spark, awkward_dir):
    edge_cases = [
        make_reading(
            -1,
            batch_id=-1,
            name="refused for a field that is not curated",
            light=1e300,
            pm2=(9, 9),
        ),
        make_reading(0, batch_id=-1, name="refused for a field that is not curated"),
        make_reading(
            -2,
            batch_id=-1,
            name="no midpoint",
            pm2=(math.inf, -math.inf),
            co=(1e308, 1e308),
        ),
        *[
            make_reading(-3, batch_id=-1),
            make_reading(None, batch_id=None),
            make_reading(-4, name=None, lastupdatedatetime=None),
        ]
        * 2,
    ]
    archive_df = read_table(spark, awkward_dir, "wire_readings").union(
        make_dataframe(spark, "wire_readings", edge_cases)
    )
    for actual, expected in zip(
        collect_curated_and_rejected(archive_df, with_raw=False),
        collect_curated_and_rejected(archive_df),
    ):
        assert_same_rows(actual, expected)


def test_curation_accounts_for_every_reading_and_is_partition_independent(
    spark, awkward_dir
):
    archive_df = read_table(spark, awkward_dir, "wire_readings")
    curated, rejects = collect_curated_and_rejected(archive_df)
    assert sorted(row["row_id"] for row in curated + rejects) == sorted(
        row["row_id"] for row in collect_rows(archive_df)
    )
    assert_same_rows(
        collect_curated_and_rejected(archive_df.repartition(7))[0], curated
    )
