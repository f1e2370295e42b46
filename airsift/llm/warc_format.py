"""Streaming serialization and parsing of WARC 1.1 records (ISO 28500) with bounded memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 16 << 20

_WRITE_BYTES = 1 << 20
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload. The length and digest are cumulative, up to and including this chunk."""

    record_id: str | None
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    headers: dict[str, str] | None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    sink: BinaryIO, headers: dict[str, object], *block: bytes | memoryview, level: int
) -> None:
    """Append a record as a separate gzip member. Headers whose value is None are omitted."""
    fields = {**headers, "Content-Length": sum(map(len, block))}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    for part in (f"WARC/1.1\r\n{lines}\r\n".encode(), *block, b"\r\n\r\n"):
        for start in range(0, len(part), _WRITE_BYTES):
            if compressed := compressor.compress(part[start : start + _WRITE_BYTES]):
                sink.write(compressed)
    sink.write(compressor.flush())


def stream_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's payload as one or more chunks. The last chunk includes the record's headers.

    For HTTP messages, the payload is the message body. Raises ValueError on truncated or non-WARC input.
    """
    while version := source.readline(MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _parse_headers(_read_head(source, MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        length = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            length -= sum(map(len, _read_head(source, min(length, MAX_HEADER_BYTES))))
        yield from _payload_chunks(source, headers, length, chunk_bytes)


def _payload_chunks(
    source: BinaryIO, headers: dict[str, str], length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = source.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {record_id} is cut off")
        digest.update(data)
        is_last = end == length
        yield Chunk(
            record_id,
            chunk_no,
            data,
            end,
            base32(digest.digest()),
            is_last,
            headers if is_last else None,
        )


def _read_head(source: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := source.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. A leading space or tab marks a continuation line."""
    unfolded = (
        b"".join(lines)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }
