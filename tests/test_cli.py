"""End-to-end tests for the CLI commands, from CSV ingestion to reporting."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airsift.cli import VIEWS, main
from airsift.schema import CURATED, POLLUTANTS
from airsift.sources.tables import stream_table, table_path
from airsift.storage.parquet import AppendTable
from airsift.streaming.live_tables import UPTIME_SESSIONS
from airsift.streaming.triggers import RunConfig
from tests.support import make_curated_row, make_dataframe, write_tables

pytestmark = pytest.mark.alone

EXPORT_CSV = """NAME,LASTUPDATEDATETIME,Lattitude,Longitude,PM2_MAX,PM2_MIN
"Mill, East",01-03-2024 10:00,10,20,30,10
"Mill, East",01-03-2024 10:00,10,20,99,99
Harbour,01-03-2024 10:00,10,21,NA,10
"""


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV)
    return path


def test_view_streams_from_initially_empty_table(spark, run, tmp_path):
    curated_table = AppendTable(spark, table_path(tmp_path, "curated_store"), CURATED)
    sessions_table = UPTIME_SESSIONS.at(spark, tmp_path / "sessions")
    checkpoint_dir = tmp_path / "progress"
    query = UPTIME_SESSIONS.follow(
        stream_table(spark, tmp_path, "curated_store"),
        sessions_table,
        RunConfig(checkpoint_dir, "1 second"),
    )
    curated_table.append(make_dataframe(spark, "curated_store", [make_curated_row()]))
    query.processAllAvailable()
    query.stop()
    curated_table.append(make_dataframe(spark, "curated_store", [make_curated_row()]))
    run(
        "follow",
        "uptime-sessions",
        "--data",
        tmp_path,
        "--output",
        tmp_path / "sessions",
        "--progress",
        checkpoint_dir,
    )
    assert [session.readings for session in sessions_table.read().collect()] == [2]


def test_backfill_reports_table_row_counts(run, awkward_dir, tmp_path, capsys):
    run("backfill", table_path(awkward_dir, "wire_readings"), "--output", tmp_path)
    counts = {
        name: int(count)
        for name, count, _ in map(str.split, capsys.readouterr().out.splitlines())
    }
    assert counts["curated:"] + counts["rejects:"] == 900
    run("status", "--data", tmp_path)
    assert f"curated_store: {counts['curated:']} rows" in capsys.readouterr().out


def test_jobs_are_listed_with_descriptions(run, capsys):
    run("jobs")
    assert (
        "preview_curated                 Show the ten newest curated rows"
        in capsys.readouterr().out
    )


def test_all_views_and_status_counts_work_after_load(spark, run, tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    data_args = ("--data", tmp_path / "data")
    pollutant_header = ",".join(
        f"{name.upper()}_MAX,{name.upper()}_MIN" for name in POLLUTANTS
    )
    lines = [f"A,01-03-2024 {hour}:00,10,20{',200' * 10}" for hour in (11, 15, 10)]
    csv_path.write_text(
        "\n".join(
            [f"NAME,LASTUPDATEDATETIME,Lattitude,Longitude,{pollutant_header}", *lines]
        )
    )
    run(
        "load",
        csv_path,
        *data_args,
        "--feed-id",
        4,
        "--start-row",
        1,
        "--chunk-size",
        1,
    )
    run("status", csv_path, *data_args, "--feed-id", 4)
    assert (
        "raw_store: 2 rows\ncurated_store: 2 rows\nfeed_4: 3 rows, 0 unsent"
        in capsys.readouterr().out
    )

    def materialize_and_count(name):
        run(
            "follow",
            name,
            *data_args,
            "--output",
            tmp_path / name,
            "--progress",
            tmp_path / f"{name}-progress",
        )
        return VIEWS[name].at(spark, tmp_path / name).read().count()

    with ThreadPoolExecutor(4) as pool:
        counts = dict(zip(VIEWS, pool.map(materialize_and_count, VIEWS)))
    assert (
        all(counts.values()) and counts["late-readings"] == counts["index-alerts"] == 1
    )


def test_replay_archive_and_merge_commands(spark, run, tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    data_args = ("--data", tmp_path / "data")
    csv_path.write_text(
        "NAME,LASTUPDATEDATETIME,Lattitude,Longitude\nA,01-02-2024 10:00,,\nB,01-03-2024 10:00,10,20\n"
    )
    position_fix = {"fix_id": 1, "station_name": "A", "latitude": 1, "longitude": 2}
    run("publish", csv_path, *data_args)
    run(
        "consume",
        *data_args,
        "--progress",
        tmp_path / "progress",
        "--start",
        "earliest",
        "--expiring",
    )
    run(
        "replay",
        *data_args,
        "--fixes",
        write_tables(tmp_path, position_fixes=[position_fix]),
    )
    run("archive", "2024-03-01", *data_args, "--output", tmp_path / "archive")
    run(
        "merge",
        tmp_path / "data/curated_store.parquet",
        "--output",
        tmp_path / "merged",
    )
    run("status", *data_args)
    assert (
        "0 messages stay in quarantine.\nraw_store: 1 rows\ncurated_store: 2 rows"
        in capsys.readouterr().out
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("archive", "merged")
    ] == [1, 2]
