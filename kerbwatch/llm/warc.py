"""Read WARC web archives (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_to_timestamp

from kerbwatch.llm.tasks import Columns, map_partitions

#: ``status``, ``headers`` and ``payload`` come from the record's HTTP response.
WARC_RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, date timestamp, profile string,"
    " truncated string, payload_digest string, status int,"
    " headers array<struct<name: string, value: string>>, payload binary"
)

#: The ``warc_type`` of the placeholder row for the unreadable remainder of a corrupt file.
DAMAGED = "damaged"

# Columns populated from WARC record headers.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
    "payload_digest": "warc-payload-digest",
}
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_BATCH_BYTES = 8 << 20
_RECORD_BYTES = 1024


class CorruptArchiveError(ValueError):
    """Raised when a file is malformed or truncated, so retrying the read cannot help."""


def read_warc(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` as :data:`WARC_RECORD_SCHEMA` rows.

    Tasks stream files through Arrow's file systems, so files can be any size. A record without an
    HTTP response uses its whole block as the payload, and an unparseable date becomes null.

    A malformed or truncated file raises an error. With ``salvage``, it instead yields the records
    before the corruption, followed by a :data:`DAMAGED` row with the file as ``target_uri`` and
    the error message as ``payload``. Storage errors are always raised so that Spark retries.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    raw_schema = WARC_RECORD_SCHEMA.replace("date timestamp", "date string")
    records = map_partitions(
        files.select("path"), partial(_read_files, salvage=salvage), raw_schema
    )
    return records.withColumn("date", try_to_timestamp("date"))


def _read_files(batches: Iterator[pa.RecordBatch], salvage: bool) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for record in _salvage_records(uri) if salvage else _read_file(uri):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + _RECORD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield _records_to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _records_to_columns(buffer)


def _read_file(uri: str) -> Iterator[dict]:
    """Yield the records of one WARC file.

    Decompresses with ``gzip`` because Arrow reports corrupt data and storage errors the same way.
    """
    filesystem, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as raw_stream:
        try:
            yield from _parse_records(
                gzip.open(raw_stream) if path.endswith(".gz") else raw_stream, uri
            )
        except EOFError as error:
            raise CorruptArchiveError(f"{uri} is cut short") from error
        except (gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri} has malformed compression") from error


def _salvage_records(uri: str) -> Iterator[dict]:
    """Yield a file's readable records, followed by a :data:`DAMAGED` row if it is corrupt.

    A compressed record's checksum follows its data, so each record is buffered until it is verified.
    """
    pending = []
    try:
        for record in _read_file(uri):
            yield from pending
            pending = [record]
    except CorruptArchiveError as error:
        if isinstance(error.__cause__, gzip.BadGzipFile):
            pending.clear()
        fields = dict.fromkeys(_COLUMN_TO_HEADER) | {
            "warc_type": DAMAGED,
            "target_uri": uri,
        }
        pending.append(fields | _parse_http_response(str(error).encode()))
    yield from pending


def _records_to_columns(records: list[dict]) -> Columns:
    return {name: [record[name] for record in records] for name in records[0]}


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[dict]:
    for line in stream:
        if not line.strip():
            continue
        headers = {
            name.lower(): value for name, value in _parse_headers(stream, "utf-8")
        }
        length = headers.get("content-length", "")
        if not line.startswith(b"WARC/") or not length.isdecimal():
            raise CorruptArchiveError(f"{uri} has a malformed record")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise CorruptArchiveError(f"{uri} is cut short")
        yield {
            column: headers.get(name) for column, name in _COLUMN_TO_HEADER.items()
        } | _parse_http_response(block)


def _parse_http_response(block: bytes) -> dict:
    stream = io.BytesIO(block)
    status_match = _STATUS_LINE_PATTERN.match(stream.readline())
    if not status_match:
        return {"status": None, "headers": None, "payload": block}
    headers = _parse_headers(stream, "latin-1")
    return {
        "status": int(status_match[1]),
        "headers": headers,
        "payload": stream.read(),
    }


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse headers up to a blank line, unfolding continuation lines that start with whitespace."""
    headers = []
    while line := stream.readline().decode(encoding, errors="replace").rstrip("\r\n"):
        if headers and line[0] in " \t":
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers
