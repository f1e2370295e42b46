"""Tests of boundary conditions and tie-breaking in reports, using hand-computed expected values."""

import math
from datetime import timedelta

import pytest

from airsift.reports import feeds, fills, history, quality, sensors
from tests.support import (
    NOON,
    make_curated_row,
    make_dataframe,
    make_message,
    make_reading,
)


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def raw_rows(spark, pm2_by_minute: dict):
    rows = [
        {
            "id": row_id,
            "station_name": "A",
            "lastupdatedatetime": NOON + timedelta(minutes=minute),
        }
        | {"pm2_max": value, "pm2_min": value}
        for row_id, (minute, value) in enumerate(pm2_by_minute.items())
    ]
    return make_dataframe(spark, "raw_store", rows)


def test_duplicate_variants_normalize_nan_and_signed_zero_but_distinguish_columns(
    spark,
):
    archive_rows = [
        make_reading(1, name="agree", humidity=0.0, light=None),
        make_reading(2, name="agree", humidity=-0.0, light=math.nan, batch_id=1),
        make_reading(3, name="differ", humidity=5.0),
        make_reading(4, name="differ", light=5.0),
    ]
    deduplicated_df = quality.dedup_with_duplicate_stats(
        make_dataframe(spark, "wire_readings", archive_rows)
    )
    assert collect_sorted_tuples(
        deduplicated_df, "row_id", "copies", "batches", "variants"
    ) == [(1, 2, 2, 1), (3, 2, 1, 2)]


def test_profile_does_not_overflow_on_large_doubles(spark):
    values = [1.7e308, 1.6e308, math.inf, math.nan, None]
    archive_df = make_dataframe(
        spark,
        "wire_readings",
        [make_reading(row_id, light=value) for row_id, value in enumerate(values)],
    )
    stats = quality.profile_fields(archive_df).filter("column_name = 'light'").first()
    assert (
        stats.positive_count,
        stats.infinite_count,
        stats.nan_count,
        stats.null_count,
    ) == (2, 1, 1, 1)
    assert (stats.median_value, stats.mean_value) == pytest.approx((1.65e308, 1.65e308))


def test_resent_run_spans_offset_gaps_and_batches_and_ends_at_empty_payload(spark):
    records = [(1, 0, b"a"), (2, 0, b"b"), (3, 0, b"b"), (2**40, 1, b"a")]
    records += [(2**41, 1, b""), (2**42, 1, b""), (2**43, 1, b"a")]
    messages = [
        make_message(offset, batch_id) | {"payload": payload}
        for offset, batch_id, payload in records
    ]
    runs_df = feeds.find_resent_runs(make_dataframe(spark, "topic_messages", messages))
    assert collect_sorted_tuples(runs_df, "*") == [
        (3, 2**40, 2, 2, 1),
        (2**43, 2**43, 1, 1, 1),
    ]


def test_interpolation_skips_zeros_crosses_midnight_and_stops_beyond_six_hours(spark):
    raw_df = raw_rows(
        spark, {600: 10, 660: 0, 840: None, 960: 40, 1000: None, 1321: 50, 1400: None}
    )
    interpolated_df = fills.interpolate_pollutants(raw_df).filter("pollutant = 'pm2'")
    assert collect_sorted_tuples(interpolated_df, "id", "filled_value") == [
        (2, 30.0),
        (4, None),
        (6, None),
    ]


def test_outage_requires_gap_longer_than_three_reporting_intervals(spark):
    outages_df = sensors.find_outages(
        raw_rows(spark, dict.fromkeys([0, 15, 30, 45, 90, 136], 1))
    )
    assert collect_sorted_tuples(
        outages_df, "gap_seconds", "usual_seconds", "missed_readings"
    ) == [(46 * 60, 15 * 60, 2)]


def test_previous_rank_includes_stations_outside_top_n_and_breaks_ties_by_name(spark):
    indexes_by_station = {"a": (9, 1), "b": (5, 1), "c": (5, 8), "new": (None, 9)}
    rows = [
        make_curated_row(name, NOON + timedelta(days=day), air_index=air_index)
        for name, daily_indexes in indexes_by_station.items()
        for day, air_index in enumerate(daily_indexes)
    ]
    ranked_df = history.rank_worst_stations(
        make_dataframe(spark, "curated_store", rows), count=2, min_hours=1
    )
    actual = [
        row[2:]
        for row in collect_sorted_tuples(
            ranked_df, "reading_day", "day_rank", "station_name", "previous_rank"
        )
    ]
    assert actual == [("a", None), ("b", None), ("new", None), ("c", 3)]
