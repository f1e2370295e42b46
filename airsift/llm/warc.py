"""Write pages to WARC files, and read WARC files into a table of payload chunks.

The chunk table is keyed by record id and chunk number, so no task has to load a whole record, however large.
"""

import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, sha2, unhex

from airsift.llm.frames import arrow_schema, to_record_batch, stored
from airsift.llm.warc_format import Chunk, base32, stream_chunks, write_record
from airsift.operators.skew import first_per_key, join_lookup
from airsift.storage.folders import Folder
from airsift.storage.scratch import scratch_scope

CHUNK_BYTES = 1 << 20

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_CHUNK_SCHEMA = """record_id string, chunk_no long, data binary, bytes_so_far long, digest_so_far string, is_last boolean,
    headers map<string, string>, file string"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 1,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    record and the others become revisit records that refer to it. The folder is published atomically, and task retries
    do not create duplicate files. It must be on a filesystem that all executors share and that Arrow supports, such as
    HDFS, S3 or a mounted directory.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids sort last. Rows with
    the same id and payload produce duplicate records. Payloads of any size are compressed incrementally. Empty input
    produces an empty folder. Other columns are ignored.
    """
    payloads = pages.selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "coalesce(CAST(html AS binary), X'') AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    parent, _, name = folder.rstrip("/").rpartition("/")
    with scratch_scope(), Folder(pages.sparkSession, parent or ".").publishing(
        name
    ) as staging_dir:
        revisits = _find_revisits(
            payloads.filter(length("payload") >= min_revisit_bytes)
        )
        is_revisit = expr("page_id <=> revisit_id AND content = revisited")
        records = payloads.join(revisits, is_revisit, "left").select(
            *payloads.columns, "first_id"
        )
        # A lost task cannot clean up its partial output, so files stay in a temporary directory until complete.
        attempts_dir = staging_dir.new_child("_attempts")
        write_partition = partial(
            _write_file,
            folder=staging_dir.uri,
            attempts=attempts_dir.uri,
            date=date,
            level=level,
        )
        records.mapInArrow(write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()
        attempts_dir.remove()


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into a chunk table; see :class:`Chunk` for its columns.

    Files are streamed from any filesystem that Arrow supports. On other filesystems, Spark loads each file's raw bytes
    in full and they are decompressed incrementally. A corrupt file fails the job with an error that names the file.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    content = (
        lit(None).cast("binary")
        if _arrow_can_open(Folder(spark, path).uri)
        else col("content")
    )
    read_partition = partial(
        _read_files, chunk_bytes=chunk_bytes, schema=arrow_schema(_CHUNK_SCHEMA)
    )
    return files.select(
        col("_metadata.file_path").alias("uri"), content.alias("content")
    ).mapInArrow(read_partition, _CHUNK_SCHEMA)


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with the payload length and SHA-1 computed during the read.

    A revisit takes its length and digest from the referenced record, and that record's page id as ``refers_to``; all
    are null if that record is missing. ``intact`` indicates whether the computed digest matches the declared one.
    """
    records = stored(
        chunks.filter("is_last").selectExpr(
            "record_id",
            "try_cast(headers['page-id'] AS long) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS original_id",
            "headers['warc-payload-digest'] AS declared_digest",
            "chunk_no + 1 AS n_chunks",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = first_per_key(
        records.filter(~is_revisit), ["record_id"], "payload_digest"
    ).selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    referenced_originals = stored(
        originals.join(revisits.select("original_id").distinct(), "original_id")
    )
    resolved = join_lookup(revisits, referenced_originals, ["original_id"], "left")
    return resolved.unionByName(
        records.filter(~is_revisit), allowMissingColumns=True
    ).selectExpr(
        *(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "url",
            "n_chunks",
        ),
        "declared_digest = 'sha1:' || payload_digest AS intact",
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id. Only ids and digests are shuffled."""
    digests = stored(payloads.select("page_id", "content"))
    groups = digests.groupBy("content").agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    duplicates = join_lookup(
        digests,
        stored(groups.filter("pages > 1 AND first_id IS NOT NULL")),
        ["content"],
    )
    revisits = duplicates.filter("NOT page_id <=> first_id")
    return stored(
        revisits.selectExpr(
            "page_id AS revisit_id", "content AS revisited", "first_id"
        ).distinct()
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, attempts: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, attempt_path = _resolve_filesystem(f"{attempts}/{uuid.uuid4().hex}")
    _, final_path = _resolve_filesystem(
        f"{folder}/part-{TaskContext.get().partitionId():05}.warc.gz"
    )
    with fs.open_output_stream(
        attempt_path, compression=None, buffer_size=CHUNK_BYTES
    ) as sink:
        for batch in chain([first_batch], batches):
            for page, payload_scalar in zip(
                batch.drop_columns(["payload"]).to_pylist(), batch["payload"]
            ):
                payload = memoryview(payload_scalar.as_buffer())
                body = payload if page["first_id"] is None else b""
                write_record(
                    sink,
                    _build_headers(page, payload, date),
                    _HTTP_HEAD % len(payload),
                    body,
                    level=level,
                )
    fs.move(attempt_path, final_path)
    yield pa.record_batch({"file": [final_path]})


def _build_headers(page: dict, payload: memoryview, date: str) -> dict[str, object]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id).encode() + page['content']).urn}>"

    is_revisit = page["first_id"] is not None
    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base32(hashlib.sha1(payload).digest())}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's filesystem and path. Hadoop leaves non-ASCII characters unescaped, but Arrow needs them escaped."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


def _arrow_can_open(uri: str) -> bool:
    try:
        _resolve_filesystem(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
            try:
                with _open(uri, content) as source:
                    for chunks in _batch_chunks(stream_chunks(source, chunk_bytes)):
                        yield to_record_batch(
                            dict(
                                zip(Chunk._fields, zip(*chunks)),
                                file=[uri] * len(chunks),
                            ),
                            schema,
                        )
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {uri}: {error}") from error


def _open(uri: str, content: pa.Scalar) -> io.BufferedReader:
    compression = "gzip" if uri.endswith(".gz") else None
    if content.is_valid:
        return io.BufferedReader(
            pa.input_stream(content.as_buffer(), compression), CHUNK_BYTES
        )
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_stream(path, compression), CHUNK_BYTES)


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + _ROW_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
