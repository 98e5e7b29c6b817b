"""Tests for reading ratings workbooks. Workbooks built here, valid or corrupt, are synthetic."""

from __future__ import annotations

import csv
import html
import io
import re
import subprocess
import sys
import zipfile
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtime.plans import queries
from airtime.sources.workbooks import decode_workbook
from tests.spreadsheets import (
    HEADER,
    make_large_workbook,
    make_ratings_workbook,
    make_sheet_xml,
    make_workbook,
)
from tests.tables import BASE_TABLES, at, values, write_tables

ROW = ["1", "GB", "ONE", "2024-01-10", "20:00", "100.0", "1.0", "10.0"]
SHARED_STRINGS_XML = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"


@pytest.fixture
def file_store(tmp_path):
    def write_sources(files: dict[str, bytes], **tables) -> str:
        rows = [(path, at("12:00"), content) for path, content in files.items()]
        return write_tables(tmp_path, BASE_TABLES | tables | {"rating_files": rows})

    return write_sources


def test_sheet_truncated_after_many_batches_yields_no_rows():
    sheet = make_sheet_xml({1: HEADER} | dict.fromkeys(range(2, 20_000), ROW[:1]))
    complete, truncated = (
        list(decode_workbook(make_workbook({"Sheet1": xml})))
        for xml in (sheet, sheet[:-9])
    )
    assert sum(map(len, complete[1:])) == complete[0]["data_rows"][0].as_py() == 19_998
    assert [batch["status"].to_pylist() for batch in truncated] == [["unreadable"]]


_DECODE_PROFILING_SCRIPT = """
import re, sys
from airtime.sources.workbooks import decode_workbook
def decode(path):
    return sum(map(len, decode_workbook(open(path, "rb").read()))) - 1
def kilobytes(name):
    return int(re.search(name + "[^0-9]*([0-9]+)", open("/proc/self/status").read())[1])
decode(sys.argv[1])
before = kilobytes("VmRSS")
print(decode(sys.argv[2]), kilobytes("VmHWM") - before)
"""


@pytest.mark.skipif(
    sys.platform != "linux", reason="memory is read from Linux's process status"
)
def test_million_row_sheet_is_decoded_in_bounded_memory(tmp_path):
    (tmp_path / "small").write_bytes(make_ratings_workbook(ROW))
    (tmp_path / "large").write_bytes(make_large_workbook(1_000_000))
    command = [
        sys.executable,
        "-c",
        _DECODE_PROFILING_SCRIPT,
        tmp_path / "small",
        tmp_path / "large",
    ]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=600
    )
    row_count, rss_increase_kb = map(int, output.split())
    assert row_count == 1_000_000 and rss_increase_kb < 96 * 1024


def test_validation_reports_status_for_each_workbook(spark, file_store):
    valid_workbook = make_ratings_workbook(ROW, [], ROW)
    duplicate_header_sheet = make_sheet_xml({1: [*HEADER, "id"]})
    long_sheet = make_sheet_xml(dict.fromkeys(range(2, 999), ROW))
    unsorted_sheet = make_sheet_xml({1: HEADER, 3: ROW, 2: ROW})
    cases = {
        "input/day=1/a b.XLSX": (valid_workbook, "ok", 2),
        "input/_drafts/.é+%20:[1].xlsx": (valid_workbook, "ok", 2),
        "input/../up.xlsx": (make_ratings_workbook(), "ok", 0),
        "input/cut.xlsx": (valid_workbook[:-30], "unreadable", None),
        "input/empty.xlsx": (b"", "unreadable", None),
        "input/torn.xlsx": (
            make_workbook({"Sheet1": make_sheet_xml({1: HEADER})[:-9]}),
            "unreadable",
            None,
        ),
        "input/other.xlsx": (
            make_workbook({"sheet1": make_sheet_xml({1: HEADER})}),
            "no_sheet",
            None,
        ),
        "input/low.xlsx": (
            make_workbook({"Sheet1": make_sheet_xml({2: HEADER})}),
            "bad_header",
            None,
        ),
        "input/torn low.xlsx": (
            make_workbook({"Sheet1": long_sheet[:-9]}),
            "unreadable",
            None,
        ),
        "input/unsorted.xlsx": (make_workbook({"Sheet1": unsorted_sheet}), "ok", 2),
        "input/twice.xlsx": (
            make_workbook({"Sheet1": duplicate_header_sheet}),
            "bad_header",
            None,
        ),
    }
    files = {path: content for path, (content, _, _) in cases.items()}
    source_dir = file_store(
        files | {"input/notes.txt": b"x", "output/x.xlsx": valid_workbook}
    )
    expected = [
        (path, status, len(files[path]), row_count)
        for path, (_, status, row_count) in cases.items()
    ]
    assert values(queries.validate_workbooks(spark, source_dir)) == sorted(expected)


def test_columns_are_resolved_by_header_name(spark, file_store):
    rows = {
        1: ["Notes", *reversed(HEADER)],
        2: ["only a note"],
        5: ["x", *reversed(ROW[1:]), None],
    }
    content = make_workbook(
        {"Cover": make_sheet_xml({1: HEADER, 2: ROW}), "Sheet1": make_sheet_xml(rows)}
    )
    result_df = queries.read_workbooks(spark, file_store({"input/a.xlsx": content}))
    assert values(result_df) == [("input/a.xlsx", 5, None, *ROW[1:])]


def read_with_regex(content: bytes) -> list[tuple]:
    """Parse a workbook with regexes as a naive reference; supports only the sample layout."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(r'name="Sheet1" sheetId="(\d)"', parts["xl/workbook.xml"])
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    xml = parts[f"xl/worksheets/sheet{sheet_match[1]}.xml"] if sheet_match else ""
    rows = {}
    for column, row, attrs, body in re.findall(
        r'(?s)<c r="(\D+)(\d+)" ?([^>]*)>(.*?)</c>', xml
    ):
        text = re.sub(r"<f>.*</f>|<[^>]*>", "", body)
        text = {
            't="s"': lambda index: re.sub(r"<[^>]*>", "", shared_strings[int(index)]),
            't="b"': lambda flag: ["false", "true"][int(flag)],
            's="1"': lambda days: str(date(1899, 12, 30) + timedelta(int(days))),
            's="2"': lambda days: "{:02}:{:02}".format(
                *divmod(round(float(days) * 1440), 60)
            ),
        }.get(attrs, str)(text)
        rows.setdefault(int(row), {})[column] = html.unescape(text) or None
    columns = {header: column for column, header in rows.pop(1, {}).items()}
    if not set(HEADER) <= set(columns):
        return []
    cells = {
        row_num: [row.get(columns[name]) for name in HEADER]
        for row_num, row in rows.items()
    }
    return [(row_num, *row) for row_num, row in cells.items() if any(row)]


@pytest.mark.parametrize("order", [(1, 5, 2, 3), (5, 3, 2, 1), (2, 1, 3, 5)])
def test_decodes_out_of_order_rows(order):
    rows = {
        row_num: HEADER if row_num == 1 else [str(row_num), *ROW[1:]]
        for row_num in order
    }
    summary, *batches = decode_workbook(make_workbook({"Sheet1": make_sheet_xml(rows)}))
    assert summary.select(["status", "data_rows"]).to_pylist() == [
        {"status": "ok", "data_rows": 3}
    ]
    actual = sorted(
        (row["sheet_row"], row["id"]) for batch in batches for row in batch.to_pylist()
    )
    assert actual == [(2, "2"), (3, "3"), (5, "5")]


@pytest.mark.parametrize("number", [2, 1, 0, -4])
def test_duplicate_or_invalid_row_number_makes_sheet_unreadable(number):
    sheet = make_sheet_xml({1: HEADER, 2: ROW, 3: ROW, 4: ROW}).replace(
        'r="4"', f'r="{number}"'
    )
    (summary,) = decode_workbook(make_workbook({"Sheet1": sheet}))
    assert summary["status"].to_pylist() == ["unreadable"]
