"""Tests for moving expired raw rows to the archive."""

from datetime import timedelta

import pytest

from airsift.plans.retention import (
    ExpiringTable,
    open_archive_table,
    copy_expired,
    move_expired,
)
from airsift.schema import RAW
from airsift.sources.tables import read_table
from airsift.storage.parquet import AppendTable
from tests.support import NOON, assert_same_rows, make_dataframe


def test_partial_and_repeated_runs_preserve_each_row_exactly_once(
    spark, awkward_dir, tmp_path
):
    live_table = ExpiringTable(spark, tmp_path / "live")
    archive_table = open_archive_table(spark, tmp_path / "archive")
    raw_df = read_table(spark, awkward_dir, "raw_store")
    expired_predicate = f"lastupdatedatetime < TIMESTAMP_NTZ '{NOON}'"
    live_table.append(raw_df)
    move_expired(live_table, archive_table, NOON - timedelta(hours=5))
    copy_expired(live_table, archive_table, NOON)
    assert (
        live_table.read().count()
        == raw_df.filter(
            f"({expired_predicate} - INTERVAL 5 HOURS) IS NOT TRUE"
        ).count()
    )
    for _ in range(2):
        move_expired(live_table, archive_table, NOON)
    assert_same_rows(archive_table.read(), raw_df.filter(expired_predicate))
    assert_same_rows(
        live_table.read(), raw_df.filter(f"({expired_predicate}) IS NOT TRUE")
    )


def test_late_row_is_added_to_archived_partition_and_ids_are_not_reused(
    spark, tmp_path
):
    archive_table = open_archive_table(spark, tmp_path / "archive")
    for _ in range(2):
        live_table = ExpiringTable(spark, tmp_path / "live")
        row = {
            "id": live_table.highest("id") + 1,
            "station_name": "A",
            "lastupdatedatetime": NOON,
        }
        live_table.append(make_dataframe(spark, "raw_store", [row]))
        move_expired(live_table, archive_table, NOON + timedelta(days=1))
    assert live_table.read().isEmpty()
    assert sorted(row.id for row in archive_table.read(["2024-03-01"]).collect()) == [
        1,
        2,
    ]


def test_rejects_mixed_table_types_in_one_directory(spark, tmp_path):
    raw_df = make_dataframe(spark, "raw_store", [{"id": 1, "station_name": "A"}])
    AppendTable(spark, tmp_path / "growing", RAW).append(raw_df)
    with pytest.raises(ValueError, match="another kind"):
        ExpiringTable(spark, tmp_path / "growing")
    ExpiringTable(spark, tmp_path / "expiring").append(raw_df)
    with pytest.raises(ValueError, match="versions"):
        AppendTable(spark, tmp_path / "expiring", RAW).append(raw_df)
