"""Test that operators which materialise intermediate results or write files are safe under task retries."""

from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from typing import SupportsIndex

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from airsift.llm.decontamination import measure_contamination
from airsift.llm.language_model import score_documents, train_language_model
from airsift.llm.near_duplicates import group_near_duplicates
from airsift.llm.repeats import remove_repeats
from airsift.llm.warc import list_records, read_chunks, write_archives
from airsift.session import build_session
from tests.llm.support import collect_by_id, collect_column, generate_text, table


def make_corpus(spark: SparkSession) -> DataFrame:
    """Return unrelated texts, followed by exact duplicates of the first three and near-duplicates of the next three."""
    texts = [generate_text(seed, 200) for seed in range(20)]
    return table(
        spark, [*texts, *texts[:3], *(f"{text} and more" for text in texts[3:6])]
    )


def retrying_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    spark = build_session("local[3,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def inject_task_failure_once(df: DataFrame) -> DataFrame:
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def make_fail_once_compression_level() -> SupportsIndex:
    """Return a compression level that fails a task's first attempt when read, after the output file is opened."""

    class FailOnceLevel:
        def __index__(self) -> int:
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this attempt is lost")
            return 1

    return FailOnceLevel()


def archive(docs: DataFrame, folder: Path, level: SupportsIndex) -> dict[str, object]:
    write_archives(
        docs.selectExpr("doc_id AS page_id", "NULL AS url", "text AS html"),
        str(folder),
        level=level,
    )
    return {
        "records": collect_by_id(
            list_records(read_chunks(docs.sparkSession, str(folder))), "page_id"
        ),
        "stray_files": [
            path.name for path in folder.iterdir() if not path.name.endswith(".warc.gz")
        ],
    }


def run_analyses(docs: DataFrame) -> dict[str, object]:
    benchmark = table(
        docs.sparkSession, [generate_text(0, 12), generate_text(9, 30)], key="item_id"
    )
    return {
        "repeats": collect_by_id(remove_repeats(docs, 20)),
        "groups": collect_by_id(group_near_duplicates(docs)),
        "quotes": collect_by_id(measure_contamination(docs, benchmark)),
        "scores": collect_column(
            score_documents(docs, train_language_model(docs, iterations=1)), "score"
        ),
    }


def results_after_retries(folder: Path) -> dict[str, object]:
    with retrying_session() as spark:
        return archive(
            make_corpus(spark), folder, make_fail_once_compression_level()
        ) | run_analyses(inject_task_failure_once(make_corpus(spark)))


def test_task_retries_preserve_results_and_leave_no_orphan_files(spark, tmp_path):
    # Use a subprocess: the shared session does not retry tasks, and a process can have only one SparkContext.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_after_retries, tmp_path / "retried")
        expected = archive(
            make_corpus(spark), tmp_path / "undisturbed", level=1
        ) | run_analyses(make_corpus(spark))
        actual = future.result()
    assert actual.pop("scores") == pytest.approx(expected.pop("scores"))
    assert actual == expected
    assert actual["stray_files"] == []
