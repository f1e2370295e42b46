"""Tests for writing WARC archives and reading them back in chunks. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airsift.llm.warc import list_records, read_chunks, write_archives
from airsift.llm.warc_format import stream_chunks, write_record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:a>\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n"
    b"\r\n\r\nWARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:b>\r\nWARC-Refers-To: <urn:gone>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark: SparkSession, htmls: list, ids: list | None = None) -> DataFrame:
    url = when(col("page_id") > 0, "http://a.test/é \r\nContent-Length: 1")
    return table(spark, htmls, ids).toDF("page_id", "html").withColumn("url", url)


def round_trip_warc(df: DataFrame, folder: object, **options) -> DataFrame:
    write_archives(df, str(folder), **options)
    return list_records(read_chunks(df.sparkSession, str(folder), chunk_bytes=1000))


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_deduplicates_identical_payloads(spark, tmp_path, min_revisit_bytes):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", *EDGE_CASE_TEXTS]
    payloads = [(html or "").encode() for html in htmls]
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "intact": True,
        }
        | {
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": first_id if is_revisit else None,
        }
        for page_id, payload in enumerate(payloads)
        for first_id in [payloads.index(payload)]
        for is_revisit in [first_id < page_id and len(payload) >= min_revisit_bytes]
    ]
    records_df = round_trip_warc(
        pages(spark, htmls),
        tmp_path / "web archivé",
        min_revisit_bytes=min_revisit_bytes,
    )
    assert_same_rows(records_df.select(*expected[0]), expected)


def test_chunks_have_running_digests_and_reassemble_payload(spark, tmp_path):
    payload = ("é" * 2500).encode()
    write_archives(pages(spark, [payload.decode()]), str(tmp_path / "warc"))
    chunks = (
        read_chunks(spark, str(tmp_path / "warc"), chunk_bytes=999)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * 5 + [True]
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    write_archives(pages(spark, ["one", "two"]).coalesce(1), str(tmp_path / "warc"))
    remaining = b"".join(path.read_bytes() for path in (tmp_path / "warc").iterdir())
    records = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert sorted(record[-7:] for record in records) == [b"one\r\n\r\n", b"two\r\n\r\n"]


@pytest.mark.alone
def test_streams_large_record_with_bounded_memory():
    payload, archive = bytes(64 << 20), io.BytesIO()
    write_record(archive, {"WARC-Record-ID": "<urn:a>"}, memoryview(payload), level=1)
    archive.seek(0)
    tracemalloc.start()
    digests = [
        chunk.digest_so_far for chunk in stream_chunks(gzip.open(archive), 1 << 18)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digests[-1] == digest(payload) and peak_bytes < 4 << 20


def test_reads_external_warc_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_WARC)
    records = collect_by_id(
        list_records(read_chunks(spark, str(tmp_path))), "record_id"
    )
    assert {record_id: row["payload_bytes"] for record_id, row in records.items()} == {
        "<urn:a>": 12,
        "<urn:b>": None,
    }


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./in", tmp_path.as_uri()
    )
    assert read_chunks(spark, "viewfs://crawl/in", chunk_bytes=5).count() == 4


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the file inside the first payload.
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC[:85])
    with pytest.raises(PythonException, match="cut.warc: record <urn:a> is cut off"):
        read_chunks(spark, str(tmp_path)).collect()


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(
    spark, tmp_path
):
    pages_df = pages(spark, ["a", "a", "a", "a", "a", "b"], [1, 1, 2, 2, None, None])
    records_df = round_trip_warc(
        add_conflicting_columns(pages_df, "payload content first_id revisited"),
        tmp_path / "odd",
    )
    expected = [(1, None), (1, None), (2, 1), (2, 1), (None, 1), (None, None)]
    assert_same_rows(
        records_df.select("page_id", "refers_to"),
        [{"page_id": a, "refers_to": b} for a, b in expected],
    )
    assert round_trip_warc(pages(spark, []), tmp_path / "empty").collect() == []
