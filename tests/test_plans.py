"""Tests of the physical plan properties that job performance at scale depends on."""

import re

import pytest

from airsift.operators.cleaning import select_curated_columns
from airsift.plans import maintenance, stages
from airsift.plans.curation import (
    curate,
    from_archive,
    from_messages,
    filter_valid_readings,
)
from airsift.reports import history
from airsift.schema import ARCHIVE_ENVELOPE, TOPIC_ENVELOPE
from airsift.sources.tables import read_table
from airsift.storage.parquet import SnapshotTable
from tests.support import (
    make_curated_row,
    make_dataframe,
    get_physical_plan,
    make_reading,
    session_setting,
    write_tables,
)

pytestmark = pytest.mark.alone


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir):
    readings = from_messages(read_table(spark, sample_dir, "topic_messages"))
    plan = get_physical_plan(select_curated_columns(filter_valid_readings(readings)))
    assert plan.count("from_json(") == 2
    assert "Python" not in plan


def test_partial_deduplication_precedes_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(stages.first_arrivals(spark, sample_dir))
    before_shuffle, _ = re.split(r"\n\(\d+\) Exchange", plan)
    assert "row_number(), 1, Partial" in before_shuffle


@pytest.mark.parametrize("files", [2, 200])
def test_offset_filters_are_pushed_down_to_scan(spark, tmp_path, files):
    ids = [(-3) ** (n % 39) + n for n in range(files)]
    data_dir = write_tables(
        tmp_path,
        feed_files=[
            {"source_id": source_id, "header_line": "NAME"} for source_id in set(ids)
        ],
        feed_lines=[
            {"source_id": source_id, "row_no": n, "line_text": "A"}
            for source_id in set(ids)
            for n in (76, 77, 78)
        ],
        feed_offsets=[
            {"source_id": source_id, "last_row": 77 + source_id % 2}
            for source_id in set(ids)
        ],
    )
    unsent_df = stages.unsent_lines(spark, data_dir)
    assert re.search(
        r"PushedFilters:.*Or\(.*source_id.*GreaterThanOrEqual\(row_no,7[78]\)",
        get_physical_plan(unsent_df),
    )
    assert unsent_df.count() == sum(2 - source_id % 2 for source_id in set(ids))


def test_only_rejected_payloads_are_shuffled(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "topic_messages").drop("broker_time")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with curate(from_messages(messages_df), TOPIC_ENVELOPE) as curation:
            plan = get_physical_plan(curation.rejects(messages_df))
    assert re.search(r"Exchange \(\d+\)\W+BroadcastHashJoin LeftSemi", plan)


def test_rejects_scan_cached_readings_once_without_join(spark):
    archive_df = make_dataframe(
        spark,
        "wire_readings",
        [make_reading(1, pm2=(3, 1)), make_reading(2), make_reading(3, name="B")],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with curate(from_archive(archive_df), ARCHIVE_ENVELOPE) as curation:
            plan = get_physical_plan(
                curation.rejects(archive_df.select(*ARCHIVE_ENVELOPE.columns))
            )
    assert plan.count(") InMemoryTableScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("with_raw", [True, False])
def test_shuffled_imputation_scans_cached_readings_once(spark, with_raw):
    readings = from_archive(
        make_dataframe(
            spark,
            "wire_readings",
            [make_reading(1, pm2=(3, 1)), make_reading(2, name="B")],
        )
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with curate(readings, ARCHIVE_ENVELOPE, with_raw=with_raw) as curation:
            plan = get_physical_plan(curation.curated_rows())
    assert plan.count(") InMemoryTableScan") == 1
    assert bool(re.search(r"\) Exchange\nInput .*(light|pm2_max)#", plan)) == with_raw


def test_upsert_scans_stored_keys_and_rows_once_each(spark, tmp_path):
    table = SnapshotTable(
        spark, tmp_path, maintenance.MERGED_SCHEMA, maintenance.CURATED_DAY
    )
    plans = []
    curated_df = make_dataframe(
        spark, "curated_store", [make_curated_row("A"), make_curated_row("B")]
    )
    table.replace(curated_df.selectExpr("*", "'kept' AS outcome"))
    table.replace = lambda merged, partitions: plans.append(get_physical_plan(merged))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        # Disable AQE: an adaptive plan only shows exchange reuse after execution.
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            maintenance.upsert(table, curated_df)
    assert plans[0].count(") Scan parquet") == 2


def test_reports_prune_unused_columns(spark, sample_dir):
    [columns] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(history.pollution_episodes(spark, sample_dir)),
    )
    assert (
        columns
        == "last_updated_datetime:timestamp_ntz,station_name:string,air_index:int"
    )
