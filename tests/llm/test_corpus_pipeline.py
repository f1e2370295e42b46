"""Tests for the corpus pipeline, using a corpus with one test case per stage. The email address is fictitious."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airsift.llm import frames
from airsift.llm.byte_bpe import decode
from airsift.llm.jobs import ENCODING_VOCABULARY
from airsift.llm.text import text_blocks
from airsift.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)

REPORT_TEXT = (
    "The committee met on Tuesday to discuss the proposed changes to the regional transport network, and its members "
    "agreed that further consultation was necessary before any decision could be taken."
)
BENCHMARK_QUESTION = (
    "Which river flows through the old town and reaches the sea after only forty miles?"
)
NOTICE_TEMPLATE = (
    "Please send your comments on the plan to {} before the end of the month."
)


def test_run_applies_all_stages(spark, tmp_path):
    texts = [
        None,
        "Too short.",
        REPORT_TEXT,
        REPORT_TEXT,
        f"{REPORT_TEXT} Thanks.",
        f"Quiz: {BENCHMARK_QUESTION}",
        NOTICE_TEMPLATE.format("a@b.example"),
    ]
    documents = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
    }
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    decoded = collect_by_id(
        decode(
            corpus_pipeline.run(spark, str(tmp_path)),
            vocabulary_path(ENCODING_VOCABULARY),
        )
    )
    assert {doc_id: row["decoded"].decode() for doc_id, row in decoded.items()} == {
        2: REPORT_TEXT,
        6: NOTICE_TEMPLATE.format("[EMAIL]"),
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = table(
        spark,
        [
            REPORT_TEXT,
            REPORT_TEXT,
            REPORT_TEXT,
            *EDGE_CASE_TEXTS[:3],
            generate_text(1, 50_000),
        ],
        [1, 1, None, 2, 3, 4, 5],
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    docs = add_conflicting_columns(docs, "kept place measures spans tokens")
    result = stage(spark, docs, sample_dir)
    expected = {"quality_rules": [1, 1, None], "near_dedup": [1, 2, 3, 4, 5, None]}.get(
        name, [1, 1, 2, 3, 4, 5, None]
    )
    assert sorted((row.doc_id for row in result.collect()), key=str) == expected
    assert result.dtypes == docs.dtypes or name == "byte_bpe"
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_redaction_recomputes_n_chars(spark, sample_dir):
    docs = table(spark, ["to a@b.example"]).selectExpr("*", "14L AS n_chars")
    assert corpus_pipeline.redact_personal_data(spark, docs, sample_dir).collect() == [
        (0, "to [EMAIL]", 10)
    ]


@pytest.mark.alone
@pytest.mark.parametrize(
    "name", ["quality_rules", "near_dedup", "pii_redaction", "byte_bpe"]
)
def test_large_partition_is_fully_processed_in_small_arrow_batches(
    spark, sample_dir, monkeypatch, name
):
    rows_received = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_text_blocks(batch: pa.Array):
        rows_received.add(len(batch))
        oversized_batches.add(int(batch.nbytes > 2 << 20))
        return text_blocks(batch)

    monkeypatch.setattr(frames, "text_blocks", spy_text_blocks)
    session = spark.newSession()
    texts = [generate_text(seed, 4000) for seed in range(200)]
    result = dict(corpus_pipeline.STAGES)[name](
        session, table(session, texts).repartition(1), sample_dir
    )
    result.write.format("noop").mode("append").save()
    assert (rows_received.value, oversized_batches.value) == (len(texts), 0)


def test_run_restores_session_arrow_batch_size(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [0], "text": [REPORT_TEXT]}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "32m")
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.get(conf_key) == "32m"
