"""Read and write WARC 1.1 archives as a table of chunks, so that no record has to fit in memory.

The *chunk table* has one row per ``record_id`` and zero-based ``chunk_no``, with a slice of the payload in ``data``.
Every row repeats the record's WARC ``headers``, its ``http_head`` (empty unless it is an HTTP message) and its total
payload size, ``payload_bytes``. An empty payload is stored as a single empty chunk.

Tasks stream the files through PyArrow filesystems: shared local directories, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.sources.storage import HadoopPath

CHUNK_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
MAX_HEAD_BYTES = 1 << 24
COMPRESSION_LEVEL = 3

CHUNK_COLUMNS = (
    "record_id",
    "chunk_no",
    "headers",
    "http_head",
    "payload_bytes",
    "data",
)
_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "headers": pa.string(),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "running_sha256": pa.string(),
        "is_last": pa.bool_(),
        "intact": pa.bool_(),
        "archive": pa.string(),
    }
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def header(name: str) -> Column:
    """Extract a field's value from ``headers``, or null if it is missing or empty."""
    return nullif(
        regexp_extract("headers", rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def format_headers(fields: dict[str, Column]) -> Column:
    """Serialize fields into a ``headers`` string, skipping nulls. Line breaks in values are percent-encoded."""

    def format_line(name: str, value: Column) -> Column:
        escaped = replace(
            replace(value.cast("string"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )
        return concat(lit(f"{name}: "), escaped, lit("\r\n"))

    return concat_ws("", *(format_line(name, value) for name, value in fields.items()))


def split_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Explode the binary ``payload`` into chunks, replacing it with ``payload_bytes``, ``chunk_no`` and ``data``.

    Other columns are repeated, so input with ``record_id``, ``headers`` and ``http_head`` produces a chunk table.
    """
    payload_size = octet_length("payload").cast("long")
    starts = sequence(
        lit(1), greatest(octet_length("payload"), lit(1)), lit(chunk_bytes)
    )
    chunks = transform(starts, lambda start: substring("payload", start, chunk_bytes))
    chunked = records.drop("chunk_no", "data").withColumns(
        {"payload_bytes": payload_size, "payload": chunks}
    )
    return chunked.select("*", posexplode("payload").alias("chunk_no", "data")).drop(
        "payload"
    )


def write_archives(chunks: DataFrame, output_dir: str, in_order: bool = False) -> int:
    """Write a chunk table to an empty directory, with one file per partition and one gzip member per record.

    Returns the number of records written. Set ``in_order`` to skip the shuffle if each record's chunks are already
    contiguous and sorted, as in the output of :func:`split_payloads`. A missing or duplicate chunk fails the job. Each
    file is written to a temporary path and renamed when complete, so a retried task overwrites its earlier output.
    """
    location = HadoopPath(chunks.sparkSession, output_dir)
    if location.names():
        raise FileExistsError(f"The folder {output_dir} is not empty.")
    location.make()
    uri = location.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        records = (record for _, record in groupby(rows, itemgetter(0)))
        if (first_record := next(records, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        n_records = 1
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            _write_record(file, first_record)
            for n_records, record in enumerate(records, start=2):
                _write_record(file, record)
        fs.move(
            temp_path, f"{path}/archive-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    chunks = chunks.select(*CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return (
        chunks.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory into a chunk table with four extra columns.

    ``running_sha256`` is the digest of the payload through the current chunk, so it covers the full payload where
    ``is_last`` is true. On that chunk, ``intact`` indicates whether the payload matches the record's declared digest;
    it is null for revisit records and when no supported digest is declared. ``archive`` is the source file. A
    malformed or truncated file fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_filesystem(uri)
            with fs.open_input_stream(path, compression=None) as raw_stream:
                file = io.BufferedReader(raw_stream, BATCH_BYTES)
                chunks = _read_chunks(
                    gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file,
                    chunk_bytes,
                )
                try:
                    yield from _to_record_batches((*chunk, uri) for chunk in chunks)
                except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                    raise ValueError(
                        f"The archive {uri} is damaged: {error}"
                    ) from error

    # Spark lists the files and partitions them by size. It does not read them, because the content column is pruned.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("path").mapInArrow(read_files, from_arrow_schema(_READ_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_record(file: BinaryIO, chunks: Iterable[tuple]) -> None:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    bytes_written = 0
    for expected_chunk_no, (
        record_id,
        chunk_no,
        headers,
        http_head,
        payload_bytes,
        data,
    ) in enumerate(chunks):
        if chunk_no != expected_chunk_no:
            raise ValueError(
                f"Record {record_id} has chunk {chunk_no} where chunk {expected_chunk_no} belongs."
            )
        if chunk_no == 0:
            warc_header = f"WARC/1.1\r\n{headers}Content-Length: {len(http_head) + payload_bytes}\r\n\r\n"
            file.write(compressor.compress(warc_header.encode() + http_head))
        file.write(compressor.compress(data))
        bytes_written += len(data)
    if bytes_written != payload_bytes:
        raise ValueError(
            f"The chunks of record {record_id} hold {bytes_written} of {payload_bytes} bytes."
        )
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while first_line := file.readline(MAX_HEAD_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its WARC version")
        headers, fields = _read_headers(file)
        content_length = int(fields.get("content-length", ""))
        if content_length < 0:
            raise ValueError("a record has a negative length")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header_block(file, min(content_length, MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        remaining = payload_bytes = content_length - len(http_head)

        algorithm, _, declared_digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        should_verify = (
            algorithm in ("md5", "sha1", "sha256", "sha512")
            and fields.get("warc-type") != "revisit"
        )
        hashers = {
            name: hashlib.new(name)
            for name in {"sha256", algorithm if should_verify else "sha256"}
        }
        for chunk_no in count():
            data = file.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError("a record is cut off")
            remaining -= len(data)
            for hasher in hashers.values():
                hasher.update(data)
            intact = (
                _digest_matches(declared_digest, hashers[algorithm].digest())
                if should_verify and not remaining
                else None
            )
            metadata = (
                fields.get("warc-record-id"),
                chunk_no,
                headers,
                http_head,
                payload_bytes,
            )
            yield *metadata, data, hashers["sha256"].hexdigest(), not remaining, intact
            if not remaining:
                break


def _read_headers(file: BinaryIO) -> tuple[str, dict[str, str]]:
    """Return the header lines without Content-Length (recomputed on write), and all fields keyed by lowercase name."""
    unfolded = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header_block(file, MAX_HEAD_BYTES).decode(errors="replace"),
    )
    headers, fields = "", {}
    for line in unfolded.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.lower()] = value = value.strip(" \t\r")
            headers += (
                "" if name.lower() == "content-length" else f"{name}: {value}\r\n"
            )
    return headers, fields


def _read_header_block(file: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := file.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _digest_matches(declared: str, digest: bytes) -> bool:
    return declared == digest.hex() or declared.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_READ_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_READ_SCHEMA)
