"""Tests that table maintenance jobs are idempotent and modify only the intended data."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from airsift.plans import lake, maintenance
from airsift.plans.curation import from_archive
from airsift.schema import CURATED
from airsift.sources.tables import read_table
from airsift.storage.parquet import AppendTable, SnapshotTable
from tests.support import (
    NOON,
    assert_same_rows,
    make_curated_row,
    list_files,
    make_dataframe,
    with_read_counter,
    make_reading,
    collect_rows,
)


def test_upsert_is_rerunnable_and_atomic(spark, tmp_path):
    table = SnapshotTable(
        spark, tmp_path, maintenance.MERGED_SCHEMA, maintenance.CURATED_DAY
    )
    stored_rows = [make_curated_row("A", air_index=1)] * 2 + [
        make_curated_row("B", air_index=2)
    ] * 2
    table.replace(
        make_dataframe(spark, "curated_store", stored_rows).selectExpr(
            "*", "'kept' AS outcome"
        )
    )
    updated_row = make_curated_row("A", air_index=3)
    new_row = make_curated_row("A", NOON + timedelta(days=9), air_index=4)
    incoming_df = make_dataframe(spark, "curated_store", [updated_row, new_row])
    failing_df = incoming_df.selectExpr(
        "* EXCEPT (air_index)", "int(raise_error('made-up failure')) AS air_index"
    )

    def collect_table_rows():
        return sorted(map(tuple, table.read().select("air_index", "outcome").collect()))

    maintenance.upsert(table, incoming_df)
    assert collect_table_rows() == [
        (2, "kept"),
        (2, "kept"),
        (3, "updated"),
        (4, "inserted"),
    ]
    maintenance.upsert(table, incoming_df)
    with pytest.raises(PySparkException):
        maintenance.upsert(table, failing_df)
    assert collect_table_rows() == [
        (2, "kept"),
        (2, "kept"),
        (3, "updated"),
        (4, "updated"),
    ]


def test_upsert_does_not_match_null_keys_and_empty_input_is_noop(spark, tmp_path):
    table = SnapshotTable(
        spark, tmp_path, maintenance.MERGED_SCHEMA, maintenance.CURATED_DAY
    )
    stored_rows = [
        make_curated_row(None, air_index=1),
        make_curated_row("", air_index=2),
    ] * 2
    table.replace(
        make_dataframe(spark, "curated_store", stored_rows).selectExpr(
            "*", "'kept' AS outcome"
        )
    )
    for incoming_rows in (
        [make_curated_row(None, air_index=3), make_curated_row("", air_index=4)],
        [],
    ):
        maintenance.upsert(table, make_dataframe(spark, "curated_store", incoming_rows))
        actual = sorted(
            map(tuple, table.read().select("air_index", "outcome").collect())
        )
        assert actual == [(1, "kept"), (1, "kept"), (3, "inserted"), (4, "updated")]


def test_backfill_assigns_ids_from_one_and_is_idempotent(spark, awkward_dir, tmp_path):
    table = AppendTable(spark, tmp_path, maintenance.BACKFILLED_RAW_SCHEMA)
    readings = from_archive(read_table(spark, awkward_dir, "wire_readings"))
    maintenance.append_new_readings(table, readings)
    first_run_rows = collect_rows(table.read().orderBy("row_id"))
    maintenance.append_new_readings(table, readings)
    assert_same_rows(table.read(), first_run_rows)
    assert [row["id"] for row in first_run_rows] == list(
        range(1, len(first_run_rows) + 1)
    )


def make_raw_table(spark, path, rows):
    table = AppendTable(spark, path, maintenance.BACKFILLED_RAW_SCHEMA)
    stored_df = make_dataframe(
        spark,
        "raw_store",
        [dict(zip(("id", "station_name", "lastupdatedatetime"), row)) for row in rows],
    )
    table.append(stored_df.selectExpr("*", "bigint(NULL) AS row_id"))
    return table


def collect_appended_ids(table):
    return sorted(
        (row.row_id, row.id)
        for row in table.read().filter("row_id IS NOT NULL").collect()
    )


def test_backfill_scans_stored_rows_once(spark, tmp_path):
    table = make_raw_table(spark, tmp_path, [(7, "A", NOON), (3, "B", NOON)])
    stored_df, read_counter = with_read_counter(table.read())
    readings = from_archive(
        make_dataframe(
            spark, "wire_readings", [make_reading(1, minute=720), make_reading(2)]
        )
    )
    maintenance.append_new_readings(
        SimpleNamespace(read=lambda: stored_df, append=table.append), readings
    )
    assert read_counter.value == 2
    assert collect_appended_ids(table) == [(2, 8)]


@pytest.mark.parametrize(
    ("stored", "appended"),
    [
        (
            [(7, "A", NOON), (7, "A", NOON), (50, "A", None), (40, None, NOON)],
            [(2, 51)],
        ),
        ([(50, "A", None)], [(1, 51), (2, 52)]),
        ([(-9, "A", NOON)], [(2, -8)]),
        ([(None, "A", NOON)], [(2, 1)]),
        ([], [(1, 1), (2, 2)]),
    ],
)
def test_backfill_continues_from_max_id_including_rows_with_null_keys(
    spark, tmp_path, stored, appended
):
    table = make_raw_table(spark, tmp_path, stored)
    for archive_rows in (
        [],
        [make_reading(1, minute=720), make_reading(2), make_reading(3, name=None)] * 2,
    ):
        maintenance.append_new_readings(
            table, from_archive(make_dataframe(spark, "wire_readings", archive_rows))
        )
    assert collect_appended_ids(table) == appended


@pytest.mark.alone
def test_backfill_accepts_readings_from_another_session(spark, tmp_path):
    table = make_raw_table(spark, tmp_path, [(7, "A", NOON)])
    maintenance.append_new_readings(
        table,
        from_archive(
            make_dataframe(spark.newSession(), "wire_readings", [make_reading(1)])
        ),
    )
    assert collect_appended_ids(table) == [(1, 8)]


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    table = AppendTable(spark, tmp_path, CURATED)
    raw_df = read_table(spark, awkward_dir, "raw_store")
    maintenance.repair(table, raw_df)
    first_run_rows = collect_rows(table.read())
    maintenance.repair(table, raw_df)
    assert first_run_rows
    assert_same_rows(table.read(), first_run_rows)


def test_compacts_table_in_place(spark, awkward_dir, tmp_path):
    curated_df = read_table(spark, awkward_dir, "curated_store")
    table = SnapshotTable(spark, tmp_path, CURATED)
    table.replace(curated_df)
    maintenance.compact(table.read(), table)
    assert table.read().exceptAll(curated_df).isEmpty()
    assert (
        table.read().count()
        == curated_df.select("last_updated_datetime", "station_name").distinct().count()
    )
    assert maintenance.compact(table.read(), table).filter("copies > 1").isEmpty()


def test_export_day_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    curated_df = read_table(spark, awkward_dir, "curated_store")
    day = NOON.date()
    export_table = lake.open_export_table(spark, tmp_path)
    export_table.replace_days(curated_df)
    files_before = set(list_files(tmp_path))
    lake.export_day(curated_df, export_table, day)
    assert {path.parent.name for path in files_before ^ set(list_files(tmp_path))} == {
        f"reading_day={day}"
    }
    assert_same_rows(export_table.read(), curated_df)
