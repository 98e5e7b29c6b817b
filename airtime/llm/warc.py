"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

A record is a row with its ``header``, the text from the version line to the last field, and its
``block`` of bytes. Keeping the header as text preserves field order and repeated fields.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airtime.sources.files import list_files
from airtime.sources.folders import Folder, create_output_folder
from airtime.sources.sizes import MEGABYTE
from airtime.sources.task_files import open_file, whole_file

ARCHIVE_BYTES = 32 * MEGABYTE

_BATCH_BYTES = 4 * MEGABYTE
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)


def header_field(header: Column, name: str) -> Column:
    """Return a header field's first value by case-insensitive name, or null if missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract(header, pattern, 1)), F.lit(""))


def write_warc(
    records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write records to ``.warc.gz`` files in a new or empty folder, one gzip member per record.

    Returns a manifest with the ``path``, ``records`` and ``bytes`` of each file, which is also
    saved in the folder as ``files.parquet``. Read through the manifest, since failed tasks may
    leave orphan files. Rows with a null header are dropped, and null blocks are written as empty.
    A missing or incorrect ``Content-Length`` is fixed, as readers use it to find the next record.
    """
    folder = create_output_folder(records.sparkSession, path).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_serialize_record(header.encode(), block or b""), 1, mtime=0)
            for batch in batches
            for header, block in zip(batch["header"].tolist(), batch["block"].tolist())
        )
        for index, chunk in enumerate(_groups(members, len, archive_bytes)):
            content = b"".join(chunk)
            name = f"{TaskContext.get().partitionId():05d}-{index:05d}-{zlib.crc32(content):08x}"
            with whole_file(file_path := f"{folder}/{name}.warc.gz") as stream:
                stream.write(content)
            manifest_entry = {
                "path": file_path,
                "records": len(chunk),
                "bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    schema = "path string, records long, bytes long"
    manifest_path = f"{folder}/files.parquet"
    valid_records = records.select("header", "block").dropna(subset="header")
    valid_records.mapInArrow(write_partition, schema).write.parquet(manifest_path)
    return records.sparkSession.read.schema(schema).parquet(manifest_path)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of all ``.warc`` and ``.warc.gz`` files under a folder, of any name."""
    files = list_files(spark, folder, "warc", "warc.gz")
    return files.select(
        F.concat(F.lit(Folder(spark, folder) / ""), "file_path").alias("path")
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read records from the plain or gzipped archives in the ``path`` column of ``files``.

    Returns ``path``, ``position`` in the file, ``header``, ``block`` and ``error``. Files are
    streamed, so they can be any size. A truncated or corrupt file yields the records before the
    failure, followed by a row with an ``error`` and no header or block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].tolist())
        rows = (row for path in paths for row in _iter_archive_rows(path))
        for chunk in _groups(
            rows, lambda row: len(row[2] or "") + len(row[3] or ""), _BATCH_BYTES
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)

    paths = files.select("path").dropna()
    max_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_paths = paths.repartition(max(1, min(paths.count(), max_partitions)))
    return partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _serialize_record(header: bytes, block: bytes) -> bytes:
    header = header.rstrip(b"\r\n")
    length = b"%d" % len(block)
    if length_match := _CONTENT_LENGTH.search(header):
        header = (
            header[: length_match.start(1)] + length + header[length_match.end(1) :]
        )
    else:
        header += b"\r\nContent-Length: " + length
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def _groups(items: Iterator, size_fn: Callable, target_size: int) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + size_fn(item)) >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _iter_archive_rows(path: str) -> Iterator[tuple]:
    position = 0
    with io.BufferedReader(open_file(path), MEGABYTE) as file:
        stream = (
            gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file
        )
        try:
            while record := _read_next_record(stream):
                yield path, position, *record, None
                position += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield path, position, None, None, str(error)


def _read_next_record(stream: io.BufferedIOBase) -> tuple[str, bytes] | None:
    lines = []
    while line := stream.readline():
        if line.strip(b"\r\n"):
            lines.append(line)
            if not lines[0].startswith(b"WARC/"):
                raise ValueError("a record doesn't start with a version line")
        elif lines:
            break
    if not lines:
        return None
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise ValueError("a record has no Content-Length")
    # Read in chunks so that a corrupt Content-Length can't trigger a huge allocation.
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise EOFError("a record is cut off")
    return header.rstrip(b"\r\n").decode(errors="replace"), b"".join(chunks)
