"""Test that live tables and monitors match their reference SQL regardless of micro-batch boundaries or replays."""

from dataclasses import dataclass
from datetime import timedelta

import pytest

from airsift.sources.tables import read_table
from airsift.statements import build_statement
from airsift.storage.parquet import AppendTable, DayTable
from airsift.streaming import filters, live_tables, monitors, traffic
from airsift.streaming.replay import (
    stream_via_temp_topic,
    replay,
    stream_table_in_halves,
)
from airsift.streaming.triggers import RunConfig
from tests.support import (
    NOON,
    assert_same_rows,
    make_curated_row,
    make_dataframe,
    make_message,
    make_reading,
    run_duckdb_query,
)


@dataclass(frozen=True)
class DuplicateTriggerRunConfig(RunConfig):
    """Processes every micro-batch twice to simulate a failure just before each checkpoint commit."""

    def for_each_trigger(self, stream, handler):
        return super().for_each_trigger(
            stream,
            lambda batch_df, trigger: [handler(batch_df, trigger) for _ in range(2)],
        )


def split_by_batch_range(df):
    return [
        df.filter(predicate)
        for predicate in ("batch_id < 3", "batch_id BETWEEN 3 AND 40", "batch_id > 40")
    ]


def split_out_of_order(curated_df):
    return [
        curated_df.filter(f"pmod(hash(last_updated_datetime, pm2), 3) = {bucket}")
        for bucket in range(3)
    ]


def replay_with_duplicate_triggers(micro_batches, start_query, table):
    spark = micro_batches[0].sparkSession
    streams = stream_via_temp_topic(micro_batches)
    replay(
        spark,
        streams,
        lambda stream, config: start_query(
            stream, table, DuplicateTriggerRunConfig(config.progress)
        ),
    )
    return table.read()


def test_table_is_replayed_exactly_once_in_two_triggers_without_splitting_batches(
    spark, sample_dir
):
    batch_ids_by_trigger = {}

    def record_batch_ids(batch_df, trigger):
        batch_ids_by_trigger[trigger.number] = sorted(
            row.batch_id for row in batch_df.select("batch_id").collect()
        )

    streams = stream_table_in_halves(spark, sample_dir, "topic_messages")
    replay(
        spark,
        streams,
        lambda stream, config: config.for_each_trigger(stream, record_batch_ids),
    )
    source_rows = (
        read_table(spark, sample_dir, "topic_messages").select("batch_id").collect()
    )
    assert (
        list(batch_ids_by_trigger) == [0, 1]
        and batch_ids_by_trigger[0][-1] < batch_ids_by_trigger[1][0]
    )
    assert batch_ids_by_trigger[0] + batch_ids_by_trigger[1] == sorted(
        row.batch_id for row in source_rows
    )


def replay_live_table(view, micro_batches, path):
    return view.present(
        replay_with_duplicate_triggers(
            micro_batches, view.follow, view.at(micro_batches[0].sparkSession, path)
        )
    )


def test_hourly_means(spark, awkward_dir, tmp_path):
    micro_batches = split_by_batch_range(
        read_table(spark, awkward_dir, "topic_messages")
    )
    means_df = replay_live_table(live_tables.HOURLY_MEANS, micro_batches, tmp_path)
    assert_same_rows(
        means_df,
        run_duckdb_query(build_statement("stream_hourly_station_means"), awkward_dir),
    )


def test_sliding_exposure_with_rows_out_of_order(spark, awkward_dir, tmp_path):
    micro_batches = split_out_of_order(read_table(spark, awkward_dir, "curated_store"))
    means_df = replay_live_table(live_tables.SLIDING_EXPOSURE, micro_batches, tmp_path)
    assert_same_rows(
        means_df,
        run_duckdb_query(build_statement("stream_sliding_exposure"), awkward_dir),
    )


def test_latest_values_with_batches_in_reverse(spark, awkward_dir, tmp_path):
    micro_batches = split_by_batch_range(
        read_table(spark, awkward_dir, "wire_readings")
    )[::-1]
    latest_df = replay_live_table(live_tables.LATEST_VALUES, micro_batches, tmp_path)
    assert_same_rows(
        latest_df,
        run_duckdb_query(build_statement("stream_latest_status"), awkward_dir),
    )


def test_late_rows_are_merged_into_sessions(spark, awkward_dir, tmp_path):
    micro_batches = split_out_of_order(read_table(spark, awkward_dir, "curated_store"))
    sessions_df = replay_live_table(
        live_tables.UPTIME_SESSIONS, micro_batches, tmp_path
    )
    assert_same_rows(
        sessions_df,
        run_duckdb_query(build_statement("stream_uptime_sessions"), awkward_dir),
    )


@pytest.mark.parametrize(
    ("job", "monitor"),
    [
        ("stream_late_readings", monitors.LATE_READINGS),
        ("stream_running_mean_fill", monitors.RUNNING_MEAN_FILL),
        ("stream_index_alerts", monitors.INDEX_ALERTS),
    ],
    ids=["late", "running_mean", "alerts"],
)
def test_monitor(spark, awkward_dir, tmp_path, job, monitor):
    micro_batches = split_by_batch_range(
        read_table(spark, awkward_dir, "wire_readings")
    )
    actual_df = replay_with_duplicate_triggers(
        micro_batches, monitor.follow, monitor.at(spark, tmp_path)
    )
    assert_same_rows(actual_df, run_duckdb_query(build_statement(job), awkward_dir))


def test_deduplicates_readings_across_batches(spark, awkward_dir, tmp_path):
    micro_batches = split_by_batch_range(
        read_table(spark, awkward_dir, "topic_messages")
    )
    table = DayTable(spark, tmp_path, filters.FIRST_READINGS_SCHEMA, "reading_time")
    deduplicated_df = replay_with_duplicate_triggers(
        micro_batches, filters.pass_first_readings, table
    )
    assert_same_rows(
        deduplicated_df,
        run_duckdb_query(build_statement("stream_dedup_across_batches"), awkward_dir),
    )


def test_daily_summary_is_idempotent_and_rewrites_only_affected_day(spark, tmp_path):
    curated_df = make_dataframe(
        spark,
        "curated_store",
        [
            make_curated_row(time=NOON - timedelta(days=n), air_index=7)
            for n in range(2)
        ],
    )
    table = live_tables.DAILY_TOTALS.at(spark, tmp_path)
    table.replace(live_tables.daily_totals(curated_df, streamed=False))
    files_before = set(table.read().inputFiles())
    incoming_df = make_dataframe(
        spark, "wire_readings", [make_reading(1, pm2=(20, 20))]
    )
    summary_df = replay_with_duplicate_triggers(
        [incoming_df], live_tables.DAILY_TOTALS.follow, table
    )
    assert [row[2:] for row in summary_df.orderBy("reading_day").collect()] == [
        (1, 0, 7, 7),
        (1, 1, 17, 10),
    ]
    assert [
        "2024-02-29" in path for path in files_before & set(summary_df.inputFiles())
    ] == [True]


def test_alert_does_not_flap_and_ignores_stale_readings(spark):
    def make_reading_with_index(row_id, minute, air_index):
        zeroed_pollutants = dict.fromkeys(("pm10", "no2", "so2", "co"), (0, 0))
        return make_reading(
            row_id,
            batch_id=row_id,
            minute=minute,
            pm2=(2 * air_index, 2 * air_index),
            **zeroed_pollutants,
        )

    minutes_and_indexes = [
        (0, 119),
        (1, 120),
        (2, 100),
        (2, 10),
        (1, 10),
        (3, 130),
        (4, 99),
        (5, 110),
        (6, 500),
    ]
    rows = [
        make_reading_with_index(row_id, *values)
        for row_id, values in enumerate(minutes_and_indexes)
    ]
    micro_batches = [
        make_dataframe(spark, "wire_readings", batch_rows)
        for batch_rows in (rows[:3], rows[3:])
    ]
    alerts_df = monitors.INDEX_ALERTS.replayed(
        spark, stream_via_temp_topic(micro_batches)
    )
    transitions = alerts_df.select("row_id", "alert_no", "transition").collect()
    assert sorted(map(tuple, transitions)) == [
        (1, 1, "raised"),
        (6, 1, "cleared"),
        (8, 2, "raised"),
    ]


def test_restart_reuses_initial_baselines(spark, tmp_path):
    history_dfs = (
        make_dataframe(spark, "curated_store", [make_curated_row(pm2=level)] * 20)
        for level in (10, 500)
    )
    micro_batches = [
        make_dataframe(
            spark,
            "topic_messages",
            [make_message(n, pm2=(10, 10)), make_message(n + 1, pm2=(10, 10.02))],
        )
        for n in (0, 2)
    ]
    table = AppendTable(spark, tmp_path, filters.ANOMALIES_SCHEMA)
    streams = stream_via_temp_topic(micro_batches)
    replay(
        spark,
        streams,
        lambda stream, config: filters.flag_anomalies(
            stream, next(history_dfs), table, config
        ),
    )
    assert sorted(row.msg_offset for row in table.read().collect()) == [1, 3]


def test_traffic_counts_messages_regardless_of_lateness(spark):
    broker_times = [NOON + timedelta(days=days) for days in (0, 5, 0.5, 1)]
    micro_batches = [
        make_dataframe(
            spark, "topic_messages", [make_message(n) | {"broker_time": time}]
        )
        for n, time in enumerate(broker_times)
    ]
    windows_df = traffic.TRAFFIC.replayed(spark, stream_via_temp_topic(micro_batches))
    assert dict(
        windows_df.select("window_start", "messages").collect()
    ) == dict.fromkeys(broker_times, 1)


@pytest.mark.parametrize(
    ("view", "state"),
    [
        (live_tables.UPTIME_SESSIONS, "table"),
        (live_tables.LATEST_VALUES, "table"),
        (monitors.LATE_READINGS, "state"),
    ],
    ids=["sessions", "latest", "late"],
)
def test_single_row_micro_batch_rewrites_one_partition(spark, tmp_path, view, state):
    if view.source == "curated_store":
        rows = [
            make_curated_row(name, NOON - timedelta(days=days))
            for name in "ABCDEF"
            for days in (0, 100)
        ]
    else:
        rows = [
            make_reading(n, name=name, humidity=50) for n, name in enumerate("ABCDEF")
        ]
    for stream in stream_via_temp_topic(
        [
            make_dataframe(spark, view.source, batch_rows)
            for batch_rows in (rows, rows[:1])
        ]
    ):
        view.follow(
            stream, view.at(spark, tmp_path / "table"), RunConfig(str(tmp_path))
        ).awaitTermination()
    initial_partition_count, rewritten_partition_count = (
        len(list(version_dir.glob("part=*")))
        for version_dir in sorted((tmp_path / state).glob("v*"))
    )
    assert initial_partition_count > rewritten_partition_count == 1


def test_session_spanning_multiple_periods_is_not_split(spark):
    duration_hours = 24 * live_tables.SESSION_PERIOD_DAYS + 2
    rows = [
        make_curated_row(time=NOON + timedelta(hours=hour))
        for hour in range(0, duration_hours + 1, 2)
    ]
    streams = stream_via_temp_topic([make_dataframe(spark, "curated_store", rows)])
    [session] = live_tables.UPTIME_SESSIONS.replayed(spark, streams).collect()
    assert (session.session_end - session.session_start, session.readings) == (
        timedelta(hours=duration_hours),
        len(rows),
    )
