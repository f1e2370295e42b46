"""Tests for reading CSV feeds, publishing their lines and resuming from committed offsets."""

import json
from dataclasses import replace

import pytest

from airsift.plans import stages
from airsift.plans.feeder import (
    CHUNKS_PER_DELIVERY,
    create_folder_feeder,
    publish_csv_feeds,
    publish_restart_after_stop,
)
from airsift.sources.csv_files import (
    FeedFile,
    Feeds,
    scan_csv,
    scan_feeds,
    scan_numbered_feeds,
)
from airsift.statements import build_statement
from tests.support import (
    FailingTable,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    session_setting,
    run_duckdb_query,
)


def make_single_feed(spark, num_lines: int) -> Feeds:
    files_df = make_dataframe(
        spark,
        "feed_files",
        [{"source_id": 1, "file_name": "1.csv", "header_line": "NAME,LIGHT"}],
    )
    rows = [
        {"source_id": 1, "row_no": n, "line_text": f"A,{n}"} for n in range(num_lines)
    ]
    return Feeds(files_df, make_dataframe(spark, "feed_lines", rows))


def collect_published_row_numbers(feeder) -> list[int]:
    return sorted(row["row_no"] for row in collect_rows(feeder.topic.read()))


class NonIdempotentTopic:
    """Topic wrapper that, like Kafka, does not deduplicate repeated deliveries."""

    def __init__(self, topic):
        self.read, self._topic = topic.read, topic

    def publish(self, messages_df):
        self._topic.publish(messages_df)


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_published_messages_match_source_lines(spark, data_dirs, kind):
    data_dir = data_dirs[kind]
    published_df = publish_csv_feeds(spark, data_dir)
    assert_same_rows(
        published_df.drop("payload"),
        run_duckdb_query(build_statement("unsent_readings"), data_dir),
    )
    for stage_df in (
        stages.encoded_lines(spark, data_dir),
        stages.published_messages(spark, data_dir),
    ):
        assert_same_rows(stage_df, published_df.select(*stage_df.columns))


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_simulated_restart_loses_no_rows_and_resends_at_most_one_chunk(
    spark, data_dirs, kind
):
    data_dir = data_dirs[kind]
    actual = {
        row["source_id"]: row
        for row in collect_rows(publish_restart_after_stop(spark, data_dir))
    }
    expected = {
        row["source_id"]: row
        for row in run_duckdb_query(build_statement("positions_around_stop"), data_dir)
    }
    for source_id, row in actual.items():
        assert (
            0
            <= row.pop("messages") - row["rows_delivered"]
            <= expected[source_id].pop("last_chunk_rows")
        )
    assert actual == expected


def test_offsets_are_committed_per_delivery_and_rerun_sends_nothing(spark, tmp_path):
    feeder = replace(
        create_folder_feeder(spark, make_single_feed(spark, 250), str(tmp_path)),
        chunks_per_delivery=1,
    )
    feeder.positions.append(
        make_dataframe(spark, "feed_offsets", [{"source_id": 1, "last_row": 30}])
    )
    assert (feeder.run(), feeder.run()) == (220, 0)
    offsets_df = (
        feeder.positions.read().filter("updated_at IS NOT NULL").orderBy("updated_at")
    )
    assert [row["last_row"] for row in collect_rows(offsets_df)] == [130, 230, 250]
    assert dict(feeder.topic.read().groupBy("chunk_no").count().collect()) == {
        0: 100,
        1: 100,
        2: 20,
    }


def test_offset_is_not_committed_if_delivery_fails(spark, tmp_path):
    class FailingTopic:
        def publish(self, messages_df):
            raise ConnectionError

    feeder = replace(
        create_folder_feeder(spark, make_single_feed(spark, 5), str(tmp_path)),
        topic=FailingTopic(),
    )
    with pytest.raises(ConnectionError):
        feeder.run()
    assert feeder.positions.read().isEmpty()


def test_folder_topic_deduplicates_repeated_delivery(spark, tmp_path):
    feeder = create_folder_feeder(spark, make_single_feed(spark, 250), str(tmp_path))
    with pytest.raises(ConnectionError):
        replace(feeder, positions=FailingTable(feeder.positions)).run()
    feeder.run()
    assert collect_published_row_numbers(feeder) == list(range(250))


def test_non_idempotent_topic_gets_at_most_one_duplicate_delivery(spark, tmp_path):
    feeder = create_folder_feeder(spark, make_single_feed(spark, 250), str(tmp_path))
    feeder = replace(
        feeder, topic=NonIdempotentTopic(feeder.topic), chunks_per_delivery=1
    )
    with pytest.raises(ConnectionError):
        replace(feeder, positions=FailingTable(feeder.positions, after=1)).run()
    feeder.run()
    assert collect_published_row_numbers(feeder) == sorted(
        [*range(250), *range(100, 200)]
    )


@pytest.mark.alone
def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    contents = {
        "long.csv": ["NAME,LIGHT", *(f"Dépôt {n},{n}" for n in range(3000))],
        "windows export.csv": ["LIGHT,NAME", '1,"B, C"'],
        "header only.csv": ["NAME"],
    }
    (tmp_path / "long.csv").write_text(
        "\n".join(contents["long.csv"]).replace("0\n", "0\n\n")
    )
    (tmp_path / "windows export.csv").write_text(
        "\r\n".join(contents["windows export.csv"]) + "\r\n", "utf-8-sig"
    )
    (tmp_path / "header only.csv").write_text("NAME\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        files_df, lines_df = scan_csv(spark, str(tmp_path))
    actual = {file.source_id: [file.header_line] for file in files_df.collect()}
    for line in lines_df.orderBy("row_no").collect():
        actual[line.source_id].append(line.line_text)
    assert sorted(actual.values()) == sorted(contents.values())
    assert sorted(row.row_no for row in lines_df.collect()) == sorted([*range(3000), 0])


def test_restart_after_file_append_writes_no_duplicates_to_folder_topic(
    spark, tmp_path
):
    feeder = create_folder_feeder(spark, make_single_feed(spark, 1000), str(tmp_path))
    with pytest.raises(ConnectionError):
        replace(feeder, positions=FailingTable(feeder.positions)).run()
    assert replace(feeder, feeds=make_single_feed(spark, 1001)).run() == 1
    assert collect_published_row_numbers(feeder) == list(range(1001))


def test_redelivery_to_non_idempotent_topic_is_bounded_by_default(spark, tmp_path):
    feeder = create_folder_feeder(
        spark,
        make_single_feed(spark, 2 * CHUNKS_PER_DELIVERY),
        str(tmp_path),
        chunk_size=1,
    )
    feeder = replace(feeder, topic=NonIdempotentTopic(feeder.topic))
    with pytest.raises(ConnectionError):
        replace(feeder, positions=FailingTable(feeder.positions)).run()
    feeder.run()
    assert collect_published_row_numbers(feeder) == sorted(
        [*range(2 * CHUNKS_PER_DELIVERY), *range(CHUNKS_PER_DELIVERY)]
    )


def test_feed_offset_is_preserved_when_file_moves(spark, tmp_path):
    for name, num_lines in (("old place é.csv", 4), ("new.csv", 6)):
        (tmp_path / name).write_text("NAME\n" + "A\n" * num_lines)
        feeds = scan_feeds(
            spark, [FeedFile(str(tmp_path / name), feed_id=7, start_row=2)]
        )
        feeder = create_folder_feeder(spark, feeds, str(tmp_path))
        assert feeder.run() == 2
    assert sorted(feeder.topic.read().select("source_id", "row_no").collect()) == [
        (7, row_no) for row_no in range(2, 6)
    ]


def test_numbered_feeds_support_gaps_and_multiple_part_files(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    for name, text in {
        "parts/a": "row,NAME\n9,B,x\n",
        "parts/b": "row,NAME\n2,\n",
        "one": "n,LIGHT\n5,1\n",
    }.items():
        (tmp_path / name).write_text(text)
    files_df, lines_df = scan_numbered_feeds(
        spark, [FeedFile(f"{tmp_path}/parts", 1), FeedFile(f"{tmp_path}/one", 2)]
    )
    assert dict(files_df.select("source_id", "header_line").collect()) == {
        1: "NAME",
        2: "LIGHT",
    }
    actual = sorted(lines_df.select("source_id", "row_no", "line_text").collect())
    assert actual == [(1, 2, ""), (1, 9, "B,x"), (2, 5, "1")]
