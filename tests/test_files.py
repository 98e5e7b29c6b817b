"""Tests for listing, reading and merging delivered files across file systems. Data is synthetic."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from airtime.functions.parsing import compose_timestamp
from airtime.operators.ratings import parse_rating_lines
from airtime.plans.providers import (
    DELIVERED_FILES,
    QUARANTINE,
    SET_ASIDE,
    Provider,
    load_deliveries,
)
from airtime.plans.workbook_sync import sync_workbooks, with_copied_totals
from airtime.quality.deliveries import (
    list_files_with_digests,
    summarize_folders,
    infer_datetime_formats,
)
from airtime.sources.files import list_files, scan_files
from airtime.sources.folders import UnknownSchemeError
from airtime.sources.task_files import resolve_filesystem
from tests.fates import strictly
from tests.spreadsheets import make_ratings_workbook
from tests.tables import at, make_df, make_rating, values

ROW = ["1", "GB", "ONE", "2024-01-10", "20:00", "100.0", "1.0", "10.0"]


def write_file(path: Path, content: bytes | str, modified_at: str = "12:00") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (0, at(modified_at).replace(tzinfo=timezone.utc).timestamp()))


def make_csv_line(date_str: str, time_str: str, audience: int) -> str:
    return f'"1","GB","ONE","{date_str}","{time_str}","{audience}","1","10"\n'


def test_sync_writes_and_withdraws_copies_via_hadoop_without_collecting_file_names(
    spark, tmp_path, remote, monkeypatch
):
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect
    for i in range(40):
        write_file(
            tmp_path / "in" / f"{i % 4}" / f"{i}.xlsx", make_ratings_workbook(ROW, ROW)
        )
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        sync_workbooks(spark, f"{remote}/in", f"{remote}/out")
        changes_df = sync_workbooks(spark, f"{remote}/in/0", f"{remote}/out")
    assert all(
        isinstance(value, int)
        for result in collected
        for row in result
        for value in row
    )
    totals_df = (
        with_copied_totals(changes_df, f"{remote}/out")
        .groupBy("change_type")
        .sum("records")
    )
    assert values(totals_df) == [("added", 20), ("removed", 0)]
    assert len(list(tmp_path.glob("out/copies/*.txt"))) == 10
    assert len(list(tmp_path.glob("out/.withdrawn-*/*.txt"))) == 40


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="does not exist"):
        list_files(spark, str(tmp_path / "mistyped"), "xlsx")


@pytest.mark.parametrize("uri", ["dbfs:/deliveries", "unheard://host/deliveries"])
def test_rejects_unknown_uri_scheme(make_sources, store, tmp_path, uri):
    with pytest.raises(UnknownSchemeError):
        load_deliveries(
            [Provider(0, str(tmp_path)), Provider(1, uri)], make_sources(), store
        )
    assert not Path(store.path).exists()
    with pytest.raises(UnknownSchemeError):
        resolve_filesystem(uri)


@pytest.mark.parametrize(
    ("date_fmt", "time_fmt", "date_form", "time_form"),
    [
        ("yyyy-MM-dd", "HH:mm", "%Y-%m-%d", "%H:%M"),
        ("yyyyMMdd", "HH:mm:ss", "%Y%m%d", "%H:%M:%S"),
        ("dd/MM/yyyy", "HHmm", "%d/%m/%Y", "%H%M"),
        ("yyyy年MM.dd", "HH.mm", "%Y年%m.%d", "%H.%M"),
    ],
)
def test_parses_datetime_formats_strictly(
    spark, date_fmt, time_fmt, date_form, time_form
):
    def fill_pattern(pattern: str, directives: str, fields: str) -> str:
        for directive, field in zip(directives, fields.split()):
            pattern = pattern.replace(f"%{directive}", field)
        return pattern

    dates = [
        "2024 02 29",
        "2023 02 29",
        "2024 03 10",
        "2024 13 01",
        "0000 01 01",
        "0001 01 01",
    ]
    dates += [
        "9999 12 31",
        "2024 3 09",
        "24 03 09",
        "٢٠٢٤ 03 09",
        "2024 00 10",
        "1582 10 10",
    ]
    dates = [fill_pattern(date_form, "Ymd", fields) for fields in dates]
    dates += [
        f" {dates[0]}  ",
        f"{dates[0]}\n",
        f"{dates[0]}x",
        "2024-03-01",
        "20240301",
        "",
        None,
    ]
    times = [
        "00 00 00",
        "02 30 07",
        "23 59 59",
        "24 00 00",
        "7 05 00",
        "10 60 00",
        "10 00 60",
    ]
    times = [fill_pattern(time_form, "HMS", fields) for fields in times]
    times += [f" {times[1]} ", f"\t{times[1]}", "10:00", "10:00:00", "10x00", "", None]
    raw_df = make_df(spark, list(product(dates, times)), "day string, clock string")
    parsed_df = raw_df.withColumn(
        "minute", compose_timestamp("day", "clock", date_fmt, time_fmt)
    )
    for date, time, actual in (
        parsed_df.toArrow().to_pandas(timestamp_as_object=True).values
    ):
        date, time = (
            value if isinstance(value, str) else None for value in (date, time)
        )
        date, time = strictly(date, date_form), strictly(time, time_form)
        assert actual == (date and time and datetime.combine(date.date(), time.time()))


def test_parses_variable_width_datetime_fields(spark):
    rows = [("9.3.2024", "7:05"), ("09.12.2024", "17:05")]
    raw_df = make_df(spark, rows, "day string, clock string")
    parsed_df = raw_df.select(
        compose_timestamp("day", "clock", "d.M.yyyy", "H:mm").alias("minute")
    )
    assert values(parsed_df) == [
        (datetime(2024, 3, 9, 7, 5),),
        (datetime(2024, 12, 9, 17, 5),),
    ]


@pytest.mark.parametrize(
    "formats",
    [
        ("yy-MM-dd", "HH:mm"),
        ("yyyy-mm-dd", "HH:mm"),
        ("yyyyMd", "HH:mm"),
        ("yyyyMMdd", "hh:mm a"),
    ],
)
def test_rejects_formats_that_cannot_be_parsed_strictly(formats):
    with pytest.raises(ValueError, match="format"):
        Provider(1, "anywhere", *formats)


def test_infers_datetime_formats_and_flags_ambiguous_day_month_order(spark, tmp_path):
    write_file(
        tmp_path / "clear.txt",
        make_csv_line("01/13/2024", "2000", 1)
        + make_csv_line("01/02/2024", "25:00", 1),
    )
    write_file(tmp_path / "junk.txt", "junk")
    write_file(tmp_path / "unclear.txt", make_csv_line("01/02/2024", "20:00:00", 1))
    assert values(
        infer_datetime_formats(
            parse_rating_lines(scan_files(spark, str(tmp_path), "txt"))
        )
    ) == [
        ("clear.txt", 2, "MM/dd/yyyy", 2, 0, "HHmm", 1, 0),
        ("junk.txt", 1, None, 0, 0, None, 0, 0),
        ("unclear.txt", 1, "dd/MM/yyyy", 1, 1, "HH:mm:ss", 1, 0),
    ]


def test_folder_summary_rolls_up_files_and_detects_duplicates(spark, tmp_path, remote):
    files = {
        "a.txt": "one",
        "b/c.XLSX": "two",
        "b/_d/e.txt": "one",
        "b/.f": "",
        "g.log": "",
    }
    for name, content in files.items():
        write_file(tmp_path / name, content)
    assert values(summarize_folders(list_files_with_digests(spark, remote))) == [
        ("", 0, 1, 2, 2, 2, 2, 1, 9),
        ("b", 1, 1, 1, 1, 2, 1, 1, 6),
        ("b/_d", 2, 0, 1, 0, 1, 0, 1, 3),
    ]


def test_load_deliveries_merges_providers_and_reports_outcome_per_record(
    make_sources, store, tmp_path, remote, stop_at
):
    typed_cells = [
        "1",
        "GB",
        "ONE",
        ('s="1"', "<v>45301</v>"),
        ('s="2"', "<v>0.875</v>"),
        "4",
    ]
    rows_with_seconds = [
        ("20240110", "20:00:00", 1),
        ("20240110", "20:00:30", 2),
        ("2024-01-10", "20:00", 0),
    ]
    write_file(
        tmp_path / "one" / "_day" / "a.txt",
        "".join(make_csv_line(*row) for row in rows_with_seconds),
        "12:00",
    )
    write_file(tmp_path / "one" / ".typed.xlsx", make_ratings_workbook(typed_cells))
    write_file(tmp_path / "one" / "cut.xlsx", make_ratings_workbook(ROW)[:-30])
    day_first_csv = (
        make_csv_line("10/01/2024", "20:00", 3)
        + "junk\n"
        + make_csv_line("10/01/2024", "20:00:00", 0)
    )
    write_file(tmp_path / "two" / "_day" / "a.txt", day_first_csv, "13:00")
    write_file(tmp_path / "two" / "empty.txt", "")
    providers = [
        Provider(1, f"{remote}/one", "yyyyMMdd", "HH:mm:ss"),
        Provider(2, str(tmp_path / "two"), "dd/MM/yyyy"),
    ]
    sources = make_sources(
        audience_minutes=[make_rating("20:00", 9), make_rating("+20:00", 8)]
    )
    with stop_at("audience"):
        load_deliveries(providers, sources, store)
    outcomes_df = load_deliveries(providers, sources, store, only_new=True)
    assert values(outcomes_df, "provider", "file_path", "record_no", "fate") == [
        (1, ".typed.xlsx", 2, "inserted"),
        (1, "_day/a.txt", 1, "superseded"),
        (1, "_day/a.txt", 2, "inserted"),
        (1, "_day/a.txt", 3, "bad_date"),
        (2, "_day/a.txt", 1, "updated"),
        (2, "_day/a.txt", 2, "malformed"),
        (2, "_day/a.txt", 3, "bad_time"),
    ]

    load_deliveries(providers[:1], sources, store)
    assert values(store.read("audience"), "event_minute", "average_audience") == [
        (at("20:00"), 3),
        (at("20:00") + timedelta(seconds=30), 2),
        (at("21:00"), 4),
        (at("+20:00"), 8),
    ]
    assert values(store.read(QUARANTINE)) == [
        (1, "_day/a.txt", 3, "bad_date"),
        (2, "_day/a.txt", 2, "malformed"),
        (2, "_day/a.txt", 3, "bad_time"),
    ]
    assert values(store.read(SET_ASIDE), "file_path", "status") == [
        ("cut.xlsx", "unreadable")
    ]
    delivered_files = values(store.read(DELIVERED_FILES))
    assert (
        len(delivered_files) == 5
        and (2, "empty.txt", at("12:00"), 0, "ok") in delivered_files
    )

    write_file(
        tmp_path / "two" / "empty.txt", make_csv_line("12/01/2024", "08:00", 5), "14:00"
    )
    outcomes_df = load_deliveries(providers, sources, store, only_new=True)
    assert values(outcomes_df, "file_path", "fate") == [("empty.txt", "inserted")]
