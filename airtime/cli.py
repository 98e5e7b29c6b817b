"""Run the broadcast airtime and audience jobs from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.clients import client_ids
from airtime.functions.clock import timestamp
from airtime.operators.overlaps import PER_CLIENT_RULE, SHARED_RULE
from airtime.operators.ratings import parse_rating_lines
from airtime.plans import deliveries, incremental
from airtime.plans.air_dates import reload_air_dates
from airtime.plans.drift import check_store
from airtime.plans.load import Load, summarize_load
from airtime.plans.nightly import nightly_load
from airtime.plans.period_reports import update_period_reports
from airtime.plans.providers import SET_ASIDE, Provider, load_deliveries
from airtime.plans.published import register_views, with_store_lookups
from airtime.plans.scope import Scope
from airtime.plans.stale_reports import refresh_stale_reports
from airtime.plans.workbook_sync import sync_workbooks
from airtime.queries import QUERIES
from airtime.scratch import materialize
from airtime.session import start_session
from airtime.sources.catalog import Sources
from airtime.sources.files import scan_files
from airtime.sources.quoted_text import deliver_text
from airtime.sources.store import Store
from airtime.streaming.batches import read_source_stream, drain
from airtime.streaming.load import maintain_channel_report

MAX_DISPLAY_ROWS = 200


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a subcommand; ``--help`` lists the available ones."""
    options = _build_parser().parse_args(arguments)
    options.run(
        SparkSession.getActiveSession() or start_session(options.master), options
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish assets, detections, the minute fact table and the four reports."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    num_buckets = options.rating_buckets
    job = Load(
        sources,
        store,
        options.client,
        overlaps=PER_CLIENT_RULE if options.isolate_clients else SHARED_RULE,
        approved=options.approved_only,
        ratings=num_buckets
        and deliveries.bucketed_audience(sources, store, num_buckets),
        run_id=options.resume,
    )
    print(
        f"If this run stops, repeat the command with --resume {job.run_id}", flush=True
    )
    job.run(options.channel)
    _show(summarize_load(sources, store).orderBy("client_id", "table_name"))


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new hits, assets, ratings and lookup changes, and update all seven tables."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    nightly_load(sources, store, options.as_of, options.channel)
    _show(summarize_load(sources, store).orderBy("client_id", "table_name"))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload a range of air dates for all clients, leaving other dates unchanged."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    summary_df = reload_air_dates(
        sources, store, options.first, options.last, options.channel
    )
    _show(
        summary_df.filter("rows_added + rows_removed > 0").orderBy(
            "client_id", "air_date"
        )
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the seven tables with the sources; fail on drift unless --repair is set."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    overlap_rule = PER_CLIENT_RULE if options.isolate_clients else SHARED_RULE
    scope = Scope(options.client, overlap_rule, options.approved_only)
    summary_df = check_store(sources, store, options.channel, options.repair, scope)
    drift_df = materialize(
        summary_df.filter("missing_rows + surplus_rows > 0"), "drift"
    )
    _show(drift_df.orderBy("client_id", "table_name"))
    if not (options.repair or drift_df.isEmpty()):
        raise SystemExit(
            f"The store has drifted. The rows are in {store.path}/findings."
        )


def _period_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the daily, weekly, monthly and overall reports."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    periods = update_period_reports(store, sources["label_bridges"], options.channel)
    print(f"Periods made anew: {', '.join(periods) or 'none'}")


def _load_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge workbooks and text files from multiple providers into the store's audience table."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    providers = [
        Provider(int(number), *settings) for number, *settings in options.provider
    ]
    outcomes_df = load_deliveries(providers, sources, store, only_new=options.only_new)
    _show(outcomes_df.groupBy("provider", "fate").count().orderBy("provider", "fate"))
    _show(store.read(SET_ASIDE))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement with the seven published tables registered as views."""
    with register_views(Store(spark, options.store)):
        _show_or_write(spark.sql(options.statement), options.out)


def _repair_channels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add accepted entries to the channel map and backfill the minute fact table and reports."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    repairs_df = spark.read.csv(options.repairs, header=True)
    _show(
        incremental.repair_channel_map(sources, store, repairs_df)
        .groupBy("change_type")
        .count()
    )


def _refresh_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish reports for clients whose minutes were displaced by another client's load."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    lost_minutes = refresh_stale_reports(
        store, sources["label_bridges"], options.channel
    )
    print(f"Refreshed clients, with the minutes that each had lost: {lost_minutes}")


def _copy_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a folder of ratings workbooks to quoted text files."""
    result = deliveries.copy_workbook_folder(spark, options.source, options.target)
    print(f"Text is in {result.text_folder}. Set aside:")
    _show(result.set_aside)


def _sync_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy new and modified workbooks, and remove the copies of deleted ones."""
    status_df = sync_workbooks(spark, options.source, options.target)
    _show(
        status_df.filter("change_type <> 'unchanged' OR status <> 'ok'").drop(
            "copy_name"
        )
    )


def _merge_ratings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a folder of ratings text files into the store's audience table."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    lines_df = parse_rating_lines(scan_files(spark, options.text, "txt"))
    _show(
        deliveries.merge_lines(lines_df, sources, store)
        .with_actions()
        .groupBy("action")
        .count()
    )


def _merge_assets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the assets that changed since the last asset merge."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    result = incremental.merge_changed_assets(sources, store, options.since)
    _show(result.with_actions().groupBy("action").count())


def _merge_hits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge hits recorded since a UTC timestamp into the detections and minute fact tables."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    late_hits_df = sources["hits"].filter(
        F.col("recorded_utc") >= timestamp(options.since)
    )
    _show(
        incremental.merge_late_hits(sources, store, late_hits_df)
        .groupBy("change_type")
        .count()
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream hit files from a folder to update the minute fact table and channel report."""
    sources = _load_sources(spark, options)
    store = Store(spark, options.store)
    job = maintain_channel_report(
        read_source_stream(spark, "hits", options.inbox), sources, store
    )
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(job)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a published table as quoted text, partitioned by client_id if present."""
    df = Store(spark, options.store).read(options.table)
    partition_col = "client_id" if "client_id" in df.columns else None
    print(f"Text is in {deliver_text(df, options.target, partition_col)}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a folder of source tables."""
    _show_or_write(QUERIES[options.name](spark, options.folder), options.out)


def _load_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    """Load the sources, using the store's merged ratings and repaired channel map if present."""
    open_sources = Sources.in_database if options.database else Sources.in_folder
    sources = open_sources(spark, options.database or options.folder)
    return with_store_lookups(sources, Store(spark, options.store))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtime", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, with_sources: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if with_sources:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--folder", help="folder of <table>.parquet source tables"
            )
            source_group.add_argument(
                "--database", help="catalog database of source tables"
            )
            subparser.add_argument(
                "--store", required=True, help="folder of published tables"
            )
        return subparser

    load = add_command("load", _load, with_sources=True)
    load.add_argument("--resume", metavar="RUN", help="finish a run that stopped")
    load.add_argument(
        "--rating-buckets", type=int, help="keep the ratings in so many buckets"
    )

    check = add_command("check", _check, with_sources=True)
    check.add_argument(
        "--repair", action="store_true", help="replace the slices that differ"
    )
    for cmd in (load, check):
        cmd.add_argument(
            "--client", action="extend", type=client_ids, help="default: all"
        )
        cmd.add_argument(
            "--isolate-clients", action="store_true", help="none displaces another"
        )
        cmd.add_argument(
            "--approved-only", action="store_true", help="only approved assets"
        )

    backfill = add_command("backfill", _backfill, with_sources=True)
    backfill.add_argument("first", type=date.fromisoformat, help="first air date")
    backfill.add_argument(
        "last", type=date.fromisoformat, help="last air date, included"
    )

    nightly = add_command("nightly", _nightly, with_sources=True)
    nightly.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time to stop before"
    )

    refresh = add_command("refresh-reports", _refresh_reports, with_sources=True)
    periods = add_command("period-reports", _period_reports, with_sources=True)
    for cmd in (load, check, backfill, nightly, refresh, periods):
        cmd.add_argument("--channel", action="append", help="repeatable; default: all")

    repair = add_command("repair-channels", _repair_channels, with_sources=True)
    repair.add_argument("repairs", help="CSV file with the columns media and candidate")

    for name, run in (
        ("copy-workbooks", _copy_workbooks),
        ("sync-workbooks", _sync_workbooks),
    ):
        workbooks = add_command(name, run)
        workbooks.add_argument("source")
        workbooks.add_argument("target")

    add_command("merge-ratings", _merge_ratings, with_sources=True).add_argument("text")

    providers = add_command("load-deliveries", _load_deliveries, with_sources=True)
    providers.add_argument(
        "--only-new", action="store_true", help="skip the files already loaded"
    )
    providers.add_argument(
        "--provider",
        action="append",
        required=True,
        nargs=4,
        metavar=("NUMBER", "URI", "DATE_FORMAT", "TIME_FORMAT"),
    )

    assets = add_command("merge-assets", _merge_assets, with_sources=True)
    assets.add_argument(
        "--since", type=datetime.fromisoformat, help="UTC time to start from"
    )

    hits = add_command("merge-hits", _merge_hits, with_sources=True)
    hits.add_argument("--since", type=datetime.fromisoformat, required=True)

    stream = add_command("stream", _stream, with_sources=True)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help="such as '10 minutes'; default: catch up and stop"
    )

    export = add_command("export", _export)
    export.add_argument("--store", required=True, help="folder of published tables")
    export.add_argument("table")
    export.add_argument("target")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("folder")

    sql = add_command("sql", _sql)
    sql.add_argument("--store", required=True, help="folder of published tables")
    sql.add_argument("statement")
    for query_cmd in (query, sql):
        query_cmd.add_argument(
            "--out", help="new folder for the whole result as Parquet"
        )
    return parser
