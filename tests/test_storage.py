"""Tests for file-based tables, database tables and scratch directories."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from airsift.sources.tables import read_table
from airsift.storage.parquet import AppendTable, SnapshotTable
from airsift.storage.scratch import scratch_scope, shared_root, create_scratch_dir
from tests.support import list_files


def collect_ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 99, id, raise_error('made-up failure')) AS id"
    )


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id BIGINT")
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), "second")
    table.append(spark.range(5, 6), "second")
    assert collect_ids(table) == [0, 1, 5]


def test_snapshot_table_supports_partition_and_full_overwrite(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id BIGINT", "id DIV 10")
    table.replace(spark.range(0, 30, 5))
    table.replace(spark.range(1, 2), table.partitions_of(spark.range(20)))
    assert collect_ids(table) == [1, 20, 25]
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert collect_ids(SnapshotTable(spark, tmp_path, "id BIGINT")) == [1, 20, 25]
    table.replace(spark.range(12, 13))
    assert collect_ids(table) == [12]


def test_snapshot_cleanup_preserves_files_of_previous_runs_and_active_readers(
    spark, tmp_path
):
    SnapshotTable(spark, tmp_path, "id BIGINT").replace(spark.range(1))
    previous_run_files = list_files(tmp_path)
    table = SnapshotTable(spark, tmp_path, "id BIGINT")
    for row_count in range(2, 6):
        previous_snapshot_df = table.read()
        table.replace(spark.range(row_count))
        assert previous_snapshot_df.count() == row_count - 1
    assert set(previous_run_files) < set(list_files(tmp_path))
    assert len(table.folder.names()) == 3


def test_scratch_dir_is_created_under_shared_root_and_removed_on_scope_exit(spark):
    with scratch_scope():
        scratch_dir = Path(urlparse(create_scratch_dir(spark, "test")).path)
        assert scratch_dir.is_dir()
    assert scratch_dir.parent == Path(urlparse(shared_root(spark)).path)
    assert scratch_dir.parent.is_dir() and not scratch_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(fake_spark)


def test_append_remains_idempotent_after_compaction(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "many", "id BIGINT")
    for trigger_number in range(3):
        table.append(
            spark.range(trigger_number, trigger_number + 1), f"trigger-{trigger_number}"
        )
    compacted_table = table.merge_into(tmp_path / "once").merge_into(tmp_path / "twice")
    assert compacted_table.folder.names() == ["load=merged"]
    for trigger_number in (2, 3):
        compacted_table.append(
            spark.range(trigger_number, trigger_number + 1), f"trigger-{trigger_number}"
        )
    assert collect_ids(compacted_table) == [0, 1, 2, 3]


def test_reads_before_and_after_append_are_isolated(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id BIGINT")
    table.append(spark.range(1))
    before_append_df = table.read()
    table.append(spark.range(1, 3))
    assert before_append_df.distinct().union(table.read().distinct()).count() == 4
