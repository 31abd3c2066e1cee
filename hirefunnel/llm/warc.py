"""Read and write web archives (WARC, ISO 28500) as DataFrames.

Each record is a row with `header` (the raw version line and named fields) and `block` (the content). Files are
streamed, so a task holds one batch of records in memory rather than a whole archive.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, nullif, regexp_extract

from hirefunnel.llm.files import FileSet, attempt_file_name, open_file
from hirefunnel.llm.tasks import map_batches

RECORD_SCHEMA = "header string, block binary"

Fields = list[tuple[str, str]]

_BATCH_BYTES = 8 << 20
_GZIP_LEVEL = 3
_GZIP_FORMAT = 31
_CONTENT_LENGTH = re.compile(
    r"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)


class Record(NamedTuple):
    header: str
    block: bytes


def new_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> Record:
    """Build a record from the non-empty fields, adding the block digest and content length."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields
        if value
    )
    return Record("\r\n".join(["WARC/1.1", *lines]), block)


def record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so that it is stable across task retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content, usedforsecurity=False).digest()).decode()}"


def parse_fields(header: str) -> Fields:
    """Parse the fields after the first line of a WARC or HTTP header, preserving order and joining folded lines."""
    lines = re.sub(r"\n[ \t]+", " ", header.replace("\r\n", "\n")).split("\n")[1:]
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]


def header_field(name: str) -> Column:
    """Extract the first value of a field from the `header` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("header", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_archives(records: DataFrame, folder: str, file_bytes: int = 1 << 30) -> None:
    """Write records to .warc.gz files of up to roughly `file_bytes`, preserving order within each partition.

    Each record is a separate gzip member, as archive tools expect. Rows with a null or blank header are dropped, and
    null blocks are written as empty. A missing or incorrect Content-Length is recomputed.
    """
    files = FileSet.new(records.sparkSession, folder)
    valid_records = records.filter("trim(header) <> ''").select("header", "block")
    schema = "name string, n_records bigint, n_bytes bigint"
    files.commit(
        map_batches(valid_records, partial(_write_files, files, file_bytes), schema)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records committed to `folder` by `write_archives`."""
    files = FileSet.at(spark, folder)
    paths = files.manifest(spark).select(
        concat(lit(f"{files.uri}/"), "name").alias("path")
    )
    return map_batches(paths, _read_files, RECORD_SCHEMA)


def read_crawl(spark: SparkSession, pattern: str) -> DataFrame:
    """Read records from all plain or gzipped WARC files matching a glob pattern. A corrupt file fails the job."""
    return map_batches(
        spark.read.format("binaryFile").load(str(pattern)).select("path"),
        _read_files,
        RECORD_SCHEMA,
    )


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Yield each row as a `Record`, replacing nulls with empty values."""
    for batch in batches:
        for header, block in zip(batch["header"].to_pylist(), batch["block"]):
            yield Record(header or "", block.as_py() or b"")


def batch_records(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += len(record.header) + len(record.block)
        if buffer_size >= _BATCH_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _to_record_batch(records: list[Record]) -> pa.RecordBatch:
    headers, blocks = zip(*records)
    return pa.record_batch(
        {
            "header": pa.array(headers, pa.string()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _write_files(
    files: FileSet, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(_serialize_record(record), _GZIP_LEVEL, _GZIP_FORMAT)
        for record in iter_records(batches)
    )
    for file_idx, first_member in enumerate(members):
        name = f"{attempt_file_name(file_idx)}.warc.gz"
        n_records = 0
        n_bytes = 0
        with files.create(name) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "n_records": n_records, "n_bytes": n_bytes}]
        )


def _serialize_record(record: Record) -> bytes:
    header, length_match = record.header.rstrip("\r\n"), _CONTENT_LENGTH.search(
        record.header
    )
    if not length_match or int(length_match[1]) != len(record.block):
        other_lines = [
            line
            for line in re.split(r"\r?\n", header)
            if not line.lower().startswith("content-length:")
        ]
        header = "\r\n".join([*other_lines, f"Content-Length: {len(record.block)}"])
    return b"".join([header.encode(), b"\r\n\r\n", record.block, b"\r\n\r\n"])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as archive:
            stream = io.BufferedReader(archive, 1 << 20)
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            try:
                yield from batch_records(
                    _parse_records(
                        gzip.GzipFile(fileobj=stream) if is_gzipped else stream
                    )
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    header_lines = []
    for line in iter(stream.readline, b""):
        if not line.isspace():
            header_lines.append(line)
        elif header_lines:
            header = b"".join(header_lines).decode(errors="replace").rstrip("\r\n")
            header_lines = []
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match:
                raise ValueError("a record has no Content-Length")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise EOFError("the last block is cut off")
            yield Record(header, block)
    if header_lines:
        raise EOFError("the last header is cut off")
