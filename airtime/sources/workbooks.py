"""Validate ratings workbooks against the expected sheet and header, and read cells as strings."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airtime.functions.formats import ISO_DATE, ISO_MINUTE, date_format, time_format
from airtime.sources.schemas import ID, TEXT, TIME, columns
from airtime.sources.xlsx import UNREADABLE, Workbook

SHEET = "Sheet1"

# Maps each ratings workbook header to its output column. The trailing space in the last header is
# intentional.
HEADERS = {
    "id": "id",
    "Territory": "territory",
    "Channel": "channel",
    "Date": "date_text",
    "Time (Minute)": "time_text",
    "Average Audience (000's)": "audience_text",
    "TV Rating (%)": "rating_text",
    "Share (%) ": "share_text",
}
RATING_FIELDS = tuple(HEADERS.values())

_RECORD_SCHEMA = columns(
    file_path=TEXT,
    modified_utc=TIME,
    status=TEXT,
    size_bytes=ID,
    data_rows=ID,
    sheet_row=ID,
    **dict.fromkeys(RATING_FIELDS, TEXT),
)
_ARROW_RECORD_SCHEMA = to_arrow_schema(_RECORD_SCHEMA)
_ARROW_ROW_SCHEMA = pa.schema(
    [_ARROW_RECORD_SCHEMA.field(name) for name in ("sheet_row", *RATING_FIELDS)]
)
_ROWS_PER_BATCH = 8192


def decode_workbooks(
    files_df: DataFrame,
    sheet: str = SHEET,
    date_fmt: str = ISO_DATE,
    time_fmt: str = ISO_MINUTE,
) -> DataFrame:
    """Decode each file once, for :func:`get_workbook_statuses` and :func:`get_workbook_rows`.

    Spark has no XLSX reader, so each task decodes the files in its partition with
    :func:`decode_workbook`. Invalid files get an error status and never fail the job. Numeric
    date and time cells are formatted with ``date_fmt`` and ``time_fmt``.
    """
    date_format(date_fmt)
    time_format(time_fmt)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for path, modified, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for decoded_batch in decode_workbook(
                content.as_py(), sheet, date_fmt, time_fmt
            ):
                buffer.append(
                    _to_record_batch(
                        decoded_batch, file_path=path, modified_utc=modified
                    )
                )
                if (row_count := row_count + len(decoded_batch)) >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return files_df.select("file_path", "modified_utc", "content").mapInArrow(
        decode_partition, _RECORD_SCHEMA
    )


def decode_workbook(
    content: bytes,
    sheet: str = SHEET,
    date_fmt: str = ISO_DATE,
    time_fmt: str = ISO_MINUTE,
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with the workbook's status, followed by its row batches if it is ``ok``.

    A sheet may be corrupt at the very end, in which case no rows may be emitted. Rows are buffered
    in compressed batches until the sheet is fully read, so memory use is a small multiple of the
    file size plus its shared strings, regardless of row count.
    """
    buffer, row_count = pa.BufferOutputStream(), 0
    try:
        status, rows = _read_sheet(Workbook(content, date_fmt, time_fmt), sheet)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(buffer, _ARROW_ROW_SCHEMA, options=options) as stream:
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                stream.write(
                    pa.record_batch(list(zip(*chunk)), schema=_ARROW_ROW_SCHEMA)
                )
                row_count += len(chunk)
    except UNREADABLE:
        status = "unreadable"
    summary = {"status": [status], "size_bytes": [len(content)]}
    if status != "ok":
        yield pa.record_batch(summary)
        return
    yield pa.record_batch(summary | {"data_rows": [row_count]})
    yield from pa.ipc.open_stream(buffer.getvalue())


def get_workbook_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return each workbook's status: ``unreadable``, ``no_sheet``, ``bad_header`` or ``ok``."""
    status_df = decoded_df.where(F.col("status").isNotNull())
    return status_df.select("file_path", "status", "size_bytes", "data_rows")


def get_workbook_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the non-empty data rows of all ``ok`` workbooks, with file path and row number."""
    rows_df = decoded_df.where(F.col("sheet_row").isNotNull())
    return rows_df.select("file_path", "modified_utc", "sheet_row", *RATING_FIELDS)


def _to_record_batch(
    batch: pa.RecordBatch, **file_metadata: pa.Scalar
) -> pa.RecordBatch:
    arrays_by_name = dict(zip(batch.column_names, batch.columns))
    arrays_by_name |= {
        name: pa.repeat(value, len(batch)) for name, value in file_metadata.items()
    }
    arrays = [
        (
            arrays_by_name[field.name]
            if field.name in arrays_by_name
            else pa.nulls(len(batch), field.type)
        )
        for field in _ARROW_RECORD_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_ARROW_RECORD_SCHEMA)


def _read_sheet(workbook: Workbook, sheet: str) -> tuple[str, Iterable[tuple]]:
    """Validate the header; return a provisional status and rows matching ``_ARROW_ROW_SCHEMA``."""
    if sheet not in workbook.sheets:
        return "no_sheet", ()
    rows = workbook.rows(sheet)
    row_number, header = next(rows, (1, {}))
    if row_number != 1:
        # Re-read the sheet instead of buffering the rows stored before the header.
        if header := next((cells for row_number, cells in rows if row_number == 1), {}):
            rows = (row for row in workbook.rows(sheet) if row[0] != 1)
    matched_headers = [
        (text, position) for position, text in header.items() if text in HEADERS
    ]
    if sorted(text for text, _ in matched_headers) != sorted(HEADERS):
        # Read to the end anyway, because "unreadable" takes precedence over "bad_header".
        deque(rows, maxlen=0)
        return "bad_header", ()
    column_positions = list(map(dict(matched_headers).get, HEADERS))
    projected_rows = (
        (row_number, *map(cells.get, column_positions)) for row_number, cells in rows
    )
    return "ok", (row for row in projected_rows if any(row[1:]))
