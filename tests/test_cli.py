"""End-to-end CLI tests, from workbook ingestion to report export."""

from __future__ import annotations

import shutil

import pytest

from airtime.cli import main
from tests.spreadsheets import make_ratings_workbook
from tests.tables import BASE_TABLES, make_hit, values, write_tables

EARLY_HIT = make_hit(1, 10, "20:00:00", "20:00:30")


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(tmp_path, BASE_TABLES | {"hits": [EARLY_HIT]})


def test_copy_merge_load_and_export(spark, folder, store, tmp_path):
    (tmp_path / "in").mkdir()
    row = ["1", "GB", "ONE", "2024-01-10", "20:00", "120", "1", "10"]
    (tmp_path / "in" / "a.xlsx").write_bytes(make_ratings_workbook(row))
    path_args = ["--folder", folder, "--store", store.path]
    main(["copy-workbooks", f"{folder}/in", f"{folder}/text"])
    main(["merge-ratings", *path_args, f"{folder}/text"])
    main(["load", *path_args, "--client", "1", "--channel", "Channel One"])
    main(["export", "--store", store.path, "report_channel", f"{folder}/out"])
    (exported_file,) = (tmp_path / "out" / "current" / "client_id=1").glob("*.txt")
    assert exported_file.read_text() == (
        '"1","Great Britain","Channel One","Prime","LIVE","Medal",'
        '"0.02","120.00","120.0000","2.00","0.02","10.00"\n'
    )


def test_late_hits_and_changed_assets_propagate_to_reports(folder, store, tmp_path):
    path_args = ["--folder", folder, "--store", store.path]
    main(["load", *path_args])
    late_hit = make_hit(2, 20, "20:00:00", "20:00:45", recorded="23:00")
    write_tables(tmp_path, BASE_TABLES | {"hits": [EARLY_HIT, late_hit]})
    main(["merge-assets", *path_args])
    main(["merge-hits", *path_args, "--since", "2024-01-10 22:00"])
    main(["refresh-reports", *path_args])
    assert values(store.read("report_sport"), "client_id", "sport") == [(2, "Judo")]


def test_channel_repair_applies_synced_ratings_after_nightly_load(
    folder, store, tmp_path
):
    write_tables(
        tmp_path,
        BASE_TABLES | {"hits": [make_hit(1, 10, "20:00:00", "20:00:30", feed=2)]},
    )
    (tmp_path / "in").mkdir()
    row = ["1", "GB", "ONE", "2024-01-10", "20:00", "120", "1", "10"]
    (tmp_path / "in" / "_a.xlsx").write_bytes(make_ratings_workbook(row))
    (tmp_path / "repairs.csv").write_text("media,candidate\nTwo,One\n")
    path_args = ["--folder", folder, "--store", store.path]
    main(["sync-workbooks", f"{folder}/in", f"{folder}/text"])
    main(["merge-ratings", *path_args, f"{folder}/text"])
    main(["nightly", *path_args, "--channel", "Channel One"])
    assert store.read("report_channel").isEmpty()
    main(["repair-channels", *path_args, f"{folder}/repairs.csv"])
    assert values(store.read("report_channel"), "channel", "viewer_hours") == [
        ("Channel One", 2)
    ]


def test_check_detects_drift_and_backfill_fixes_it(spark, folder, store, tmp_path):
    path_args = ["--folder", folder, "--store", store.path]
    main(["load", *path_args])
    write_tables(
        tmp_path,
        BASE_TABLES | {"hits": [EARLY_HIT, make_hit(2, 20, "+09:00:00", "+09:00:45")]},
    )
    with pytest.raises(SystemExit, match="drifted"):
        main(["check", *path_args])
    main(["backfill", *path_args, "2024-01-11", "2024-01-11"])
    main(["check", *path_args])
    main(["period-reports", *path_args])
    assert store.read("period_reports").count() == 2 * 4 * 4


def test_provider_ratings_are_queryable_after_bucketed_load(
    spark, folder, store, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        '"1","GB","ONE","10/01/2024","2000","120","1","10"'
    )
    path_args = ["--folder", folder, "--store", store.path]
    provider_args = ["7", f"{folder}/in"]
    main(
        [
            "load-deliveries",
            *path_args,
            "--provider",
            *provider_args,
            "dd/MM/yyyy",
            "HHmm",
        ]
    )
    main(["load", *path_args, "--rating-buckets", "4"])
    query = "SELECT hit_id, viewer_hours FROM minute_fact JOIN report_channel USING (client_id)"
    main(["sql", "--store", store.path, query, "--out", f"{folder}/result"])
    assert values(spark.read.parquet(f"{folder}/result")) == [(1, 2)]


def test_stream_processes_pending_inbox_files(folder, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(tmp_path / "hits.parquet", tmp_path / "inbox")
    main(["stream", "--folder", folder, "--store", store.path, f"{folder}/inbox"])
    assert values(store.read("report_channel"), "client_id", "channel") == [
        (1, "Channel One")
    ]


def test_query_writes_full_result(spark, folder):
    main(["query", "asset_exposure", folder, "--out", f"{folder}/result"])
    assert spark.read.parquet(f"{folder}/result").count() == 5


def test_rejects_non_integer_client_id(folder, capsys):
    with pytest.raises(SystemExit):
        main(["load", "--folder", folder, "--store", folder, "--client", "1; 2"])
    assert "--client" in capsys.readouterr().err
