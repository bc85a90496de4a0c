"""Parse web archives (WARC, ISO 28500) into one row per record.

Each row has the record's ``record_id``, ``record_type``, ``url``, ``date``, ``profile``,
``refers_to`` and ``payload_digest``, plus a ``truncated`` flag. HTTP response and revisit records
also have the ``status``, the ordered ``headers`` and the body as ``payload``; for other records the
payload is the raw content block. Chunked bodies are decoded and their ``Transfer-Encoding`` header
is removed. Unparseable bytes produce one ``MALFORMED`` row, and parsing resumes at the next
record. Archives may be uncompressed or multi-member gzip.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_to_timestamp

from townledger.llm.batches import CHUNK_BYTES, rows_to_batch
from townledger.llm.tasks import Batches, resolve_filesystem, map_batches

MALFORMED = "malformed"

_Headers = list[tuple[str, str]]

# Maps output columns to WARC header fields.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_MALFORMED_RECORD = (MALFORMED, *[None] * (len(_FIELDS) - 1), True, None, [], b"")
_RECORD_BATCH_SIZE = 4096

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b[^\r\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNKED = ("transfer-encoding", "chunked")
_GZIP_MAGIC = b"\x1f\x8b"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the files matching a path or glob. Each file is streamed by one task."""

    def open_streams(batches: Batches) -> Iterator[BinaryIO]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, fs_path = resolve_filesystem(uri)
            with filesystem.open_input_stream(fs_path, compression=None) as stream:
                yield stream

    files = spark.read.format("binaryFile").load(path).select("path")
    return _extract_records(files, open_streams)


def parse_archives(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse records from the archives in a binary column. Null or empty archives yield no rows."""

    def open_streams(batches: Batches) -> Iterator[BinaryIO]:
        return (io.BytesIO(value.as_py()) for batch in batches for value in batch[0])

    return _extract_records(archives.select(col(column).cast("binary")), open_streams)


def _extract_records(
    df: DataFrame, open_streams: Callable[..., Iterable[BinaryIO]]
) -> DataFrame:
    records = map_batches(
        df, lambda batches: _iter_batches(open_streams(batches)), _SCHEMA
    )
    return records.withColumn("date", try_to_timestamp("date"))


def _iter_batches(streams: Iterable[BinaryIO]) -> Batches:
    rows, payload_bytes = [], 0
    for row in (row for stream in streams for row in _iter_records(stream)):
        rows.append(row)
        payload_bytes += len(row[-1])
        if payload_bytes >= CHUNK_BYTES or len(rows) >= _RECORD_BATCH_SIZE:
            yield rows_to_batch(rows, _SCHEMA)
            rows, payload_bytes = [], 0
    yield rows_to_batch(rows, _SCHEMA)


def _iter_records(raw: BinaryIO) -> Iterator[tuple]:
    stream = io.BufferedReader(raw)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    is_resyncing = False
    try:
        while line := stream.readline(CHUNK_BYTES):
            if line.startswith(b"WARC/") and (record := _record(stream)):
                yield record
                is_resyncing = False
            elif line.strip() and not is_resyncing:
                yield _MALFORMED_RECORD
                is_resyncing = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield _MALFORMED_RECORD


def _record(stream: BinaryIO) -> tuple | None:
    """Parse the record after a version line, or return None if it has no valid Content-Length."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = {name.lower(): value for name, value in _fields(b"".join(lines)) if value}
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        return None
    block = _read_up_to(stream, int(length))
    truncated = "warc-truncated" in fields or len(block) < int(length)
    status, headers = None, []
    if fields.get("warc-type") in ("response", "revisit") and (
        match := _STATUS_LINE.match(block)
    ):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        status = int(match[1])
        headers = _fields(head[match.end() :])
        block = b"".join(body)
        headers, block = _decode_chunked(headers, block)
    return *map(fields.get, _FIELDS.values()), truncated, status, headers, block


def _decode_chunked(headers: _Headers, body: bytes) -> tuple[_Headers, bytes]:
    """Decode chunked transfer encoding, or return the message unchanged if the chunks are invalid.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        offset = size_line.end() + int(size_line[1], 16)
        if offset == size_line.end():
            other_headers = [
                header
                for header in headers
                if tuple(map(str.lower, header)) != _CHUNKED
            ]
            return other_headers, body if other_headers == headers else b"".join(chunks)
        chunks.append(body[size_line.end() : offset])
    return headers, body


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks because a corrupt record may declare any length."""
    chunks = []
    while length and (chunk := stream.read(min(length, CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _fields(raw_headers: bytes) -> _Headers:
    text = raw_headers.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _HEADER_CONTINUATION.sub(" ", text)
    parts = [line.partition(":") for line in text.split("\n")]
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]
