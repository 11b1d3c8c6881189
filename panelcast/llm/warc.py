"""Read web archives (WARC, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_to_timestamp
from pyspark.sql.pandas.types import from_arrow_schema

# Maps output columns to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *_FIELDS], pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 8 * 2**20
_RECORD_BYTES = 2048

_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})[^\r\n]*")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def _parse_http_response(block: bytes) -> dict:
    """Parse an HTTP response into its status, headers and payload. Any other block is returned as the payload."""
    status_line = _STATUS_LINE.match(block)
    if not status_line:
        return {"payload": block}
    header_end = _BLANK_LINE.search(block)
    headers = _parse_headers(
        block[status_line.end() : header_end.start()].decode("latin-1")
    )
    return {
        "status": int(status_line[1]),
        "headers": headers,
        "payload": block[header_end.end() :],
    }


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so that a corrupt Content-Length cannot allocate more memory than the file's content."""
    if not content_length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends within a record")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            header_bytes = b"".join(
                iter(lambda: stream.readline().rstrip(b"\r\n") + b"\n", b"\n")
            )
            fields = {
                name.lower(): value
                for name, value in _parse_headers(header_bytes.decode(errors="replace"))
            }
            block = _read_block(stream, fields.get("content-length", ""))
            yield {
                column: fields.get(name) for column, name in _FIELDS.items()
            } | _parse_http_response(block)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": str(exc)}


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives, given as ``path`` and binary ``content`` columns, into one row per record.

    A record has its ``path``, ``record_id``, ``record_type``, ``target_uri``, ``date``, ``profile``, ``payload_digest``
    and ``truncated``, each null if missing or unparseable. An HTTP response is split into ``status``, ``headers`` and
    the raw ``payload``. A corrupt file yields the records before the corruption, followed by one row with an
    ``error``. A null or empty file yields no records. Each task decompresses one record at a time.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_records(content.as_py() or b""):
                    rows.append(record | {"path": path})
                    buffered_bytes += _RECORD_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    records = files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_SCHEMA)
    )
    return records.withColumn("date", try_to_timestamp("date"))


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under a directory. Spark limits each file to 2 GB."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return parse_warc(reader.load(directory))
