"""Tests for the streaming consumer across triggers, restarts and failures."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from airsift.sources.tables import SCHEMAS, read_table
from airsift.sources.topics import FolderTopic, from_kafka_records
from airsift.statements import build_statement
from airsift.streaming.consumer import (
    Consumer,
    consume_batch_metrics,
    create_folder_targets,
)
from airsift.streaming.replay import (
    stream_via_temp_topic,
    replay,
    stream_table_in_halves,
)
from airsift.streaming.triggers import RunConfig
from tests.support import (
    NOON,
    FailingTable,
    assert_same_rows,
    list_files,
    make_dataframe,
    make_message,
    collect_rows,
    run_duckdb_query,
)


class ConsumerHarness:
    """Test harness that keeps a topic, consumer checkpoints and target tables in one directory."""

    def __init__(self, spark, base_dir):
        self.spark, self.home = spark, base_dir
        self.topic = FolderTopic(spark, base_dir / "topic", SCHEMAS["topic_messages"])
        self.targets = create_folder_targets(spark, base_dir / "data", metrics=True)

    def publish(self, *messages):
        self.topic.publish(make_dataframe(self.spark, "topic_messages", messages))

    def consume(self, targets=None, progress="progress", start="earliest", **options):
        run_config = RunConfig(str(self.home / progress))
        messages_df = self.topic.subscribe(run_config.progress, start)
        Consumer(targets or self.targets, **options).start(
            messages_df, run_config
        ).awaitTermination()

    def offsets_by_id(self):
        return [
            row.msg_offset for row in self.targets.raw.read().orderBy("id").collect()
        ]


def test_output_is_independent_of_triggers_and_restarts(spark, awkward_dir, tmp_path):
    targets = create_folder_targets(spark, tmp_path)
    replay(
        spark,
        stream_table_in_halves(spark, awkward_dir, "topic_messages"),
        Consumer(targets).start,
    )
    assert_same_rows(
        targets.curated.read(),
        run_duckdb_query(build_statement("consume_topic_curated"), awkward_dir),
    )
    assert_same_rows(
        targets.rejects.read().drop("payload"),
        run_duckdb_query(build_statement("consume_topic_rejects"), awkward_dir),
    )
    ids = [
        row.id for row in targets.raw.read().orderBy("batch_id", "msg_offset").collect()
    ]
    assert ids == list(range(1, len(ids) + 1))
    assert read_table(spark, str(tmp_path), "raw_store").count() == len(ids)


@pytest.mark.parametrize("failing", ["raw", "curated", "rejects", "metrics"])
def test_restart_recovers_from_any_write_failure(spark, tmp_path, failing):
    harness = ConsumerHarness(spark, tmp_path)
    harness.publish(
        make_message(1, name="A"), make_message(2, name="A"), make_message(3, name="B")
    )
    with pytest.raises(StreamingQueryException):
        harness.consume(
            replace(
                harness.targets,
                **{failing: FailingTable(getattr(harness.targets, failing))}
            )
        )
    harness.publish(make_message(4, batch_id=1))
    harness.consume()
    assert harness.offsets_by_id() == [1, 3, 4]
    assert harness.targets.raw.read().select("id").distinct().count() == 3
    counts = {
        name: getattr(harness.targets, name).read().count()
        for name in ("curated", "rejects", "metrics")
    }
    assert counts == {"curated": 3, "rejects": 1, "metrics": 2}


def test_empty_trigger_and_restart_without_input_write_nothing(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path)
    harness.publish()
    harness.consume()
    assert list_files(harness.home / "data") == []
    harness.publish(make_message(1))
    harness.consume()
    files_before_restart = list_files(harness.home / "data")
    harness.consume()
    assert list_files(harness.home / "data") == files_before_restart


def test_new_subscription_from_latest_offset_appends_to_existing_tables(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path)
    harness.publish(make_message(1))
    harness.consume()
    harness.publish(make_message(2, batch_id=1))
    harness.consume(progress="fresh", start="latest")
    harness.publish(make_message(3, batch_id=2))
    harness.consume(progress="fresh", start="latest")
    assert harness.offsets_by_id() == [1, 3]


def test_strict_consumer_fails_before_writing_and_quarantine_preserves_payload(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path)
    harness.publish(make_message(1), make_message(2))
    harness.consume(on_invalid="fail")
    invalid_message = make_message(4, batch_id=1, name="B", lattitude=None)
    harness.publish(make_message(3, batch_id=1), invalid_message)
    with pytest.raises(StreamingQueryException, match="no_position"):
        harness.consume(on_invalid="fail")
    assert harness.offsets_by_id() == [1]
    harness.consume()
    assert (
        harness.targets.rejects.read().filter("in_raw").first().payload
        == invalid_message["payload"]
    )


def test_kafka_records_are_batched_by_trigger_and_ordered_by_partition_and_offset(
    spark, tmp_path
):
    def make_kafka_batch(*positions):
        rows = [
            (partition, offset, NOON, make_message(0, humidity=offset)["payload"])
            for partition, offset in positions
        ]
        schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
        return from_kafka_records(spark.createDataFrame(rows, schema))

    targets = create_folder_targets(spark, tmp_path)
    replay(
        spark,
        stream_via_temp_topic(
            [make_kafka_batch((1, 5), (0, 70), (0, 60)), make_kafka_batch((1, 6))]
        ),
        Consumer(targets).start,
    )
    assert dict(targets.curated.read().select("batch_id", "humidity").collect()) == {
        0: 60,
        1: 6,
    }


def test_metrics_record_batch_counts_and_trigger_duration(spark, awkward_dir):
    metrics_df = consume_batch_metrics(spark, awkward_dir)
    counts_df = metrics_df.select("batch_id", "received", "kept")
    assert_same_rows(
        counts_df, run_duckdb_query(build_statement("messages_per_batch"), awkward_dir)
    )
    for row in collect_rows(metrics_df):
        assert row["seconds_taken"] > 0
        assert row["records_per_second"] == pytest.approx(
            row["kept"] / row["seconds_taken"]
        )


def test_backlog_is_processed_in_micro_batches_of_whole_segments(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(
        spark, tmp_path / "topic", SCHEMAS["topic_messages"], segments_per_trigger=2
    )
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    targets = create_folder_targets(spark, tmp_path)
    for batch_filter in (
        "batch_id < 3",
        "false",
        "batch_id BETWEEN 3 AND 40",
        "batch_id > 40",
    ):
        topic.publish(messages_df.filter(batch_filter).repartition(3))
    run_config = RunConfig(str(tmp_path / "progress"))
    Consumer(targets).start(
        topic.subscribe_in_batches(run_config.progress, "earliest"), run_config
    ).awaitTermination()
    assert len(targets.curated.folder.names()) == 2
    assert_same_rows(
        targets.curated.read(),
        run_duckdb_query(build_statement("consume_topic_curated"), awkward_dir),
    )
