"""Load, refresh and report on the freight warehouse. Failed jobs exit with a non-zero status."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from haulhouse.changes.merge import merge_batch
from haulhouse.learning.trips import (
    LateArrivalModel,
    build_booking_features,
    prepare_completed_trips,
)
from haulhouse.model.source import FEED, SHIPMENTS
from haulhouse.model.table import Tables
from haulhouse.operators.combine import row_counts
from haulhouse.plans import archive, monthly_close
from haulhouse.plans import refresh as full_refresh
from haulhouse.plans.bulk_load import append_new_shipments
from haulhouse.plans.late_members import upsert_customers
from haulhouse.plans.options import LoadOptions
from haulhouse.plans.publish import run_full_pipeline, publish
from haulhouse.plans.roll_forward import roll_forward
from haulhouse.plans.source_reload import summarize_load, reload_source
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.reports.shared import ReportOptions
from haulhouse.session import build_session
from haulhouse.sources import csv_exchange
from haulhouse.sources.extract import Extract, with_distinct_links
from haulhouse.sources.store import Store
from haulhouse.streaming import bookings, ingest, live_reports, tracking
from haulhouse.streaming.inbox import Inbox
from haulhouse.warehouse.calendar import FIVE_YEARS_IN_DAYS, Calendar

_QUERY_PACKAGES = "sources audits warehouse plans reports changes streaming analytics network sketches learning lookups".split()

_FEED_ONLY_STREAMS = {
    "ingest": ingest.land_feed,
    "shipment-state": tracking.track_state,
    "overdue-alerts": tracking.raise_overdue_alerts,
    "booking-sessions": bookings.group_into_sessions,
    "booking-departures": bookings.match_departures,
}
_LIVE_REPORTS = {
    "monthly-tolls": live_reports.monthly_tolls,
    "top-routes": live_reports.top_routes,
    "underused-vehicles": live_reports.underused_vehicles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show its summary, if it returns one."""
    options = _build_parser().parse_args(argv)
    summary = options.command(build_session(), options)
    if summary is not None:
        summary.show(50, truncate=False)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"haulhouse.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load an extract, refresh the star schema and publish all twelve reports."""
    extract = Extract(spark, options.input)
    calendar = _build_calendar(options)
    return run_full_pipeline(
        spark,
        extract,
        options.output,
        calendar,
        _build_load_options(options),
        _build_report_options(options),
    )


def _load_source(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the stored source tables with the valid rows of an extract."""
    extract = Extract(spark, options.input)
    source = Store(spark, options.source)
    reload_source(extract, source, LoadOptions(buckets=options.buckets))
    return summarize_load(extract, source)


def _bulk_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a batch's new shipments to the source tables, rejecting those that violate a constraint."""
    source = Store(spark, options.source)
    return (
        append_new_shipments(source, _read_batch(spark, options), source)
        .groupBy("verdict")
        .count()
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of inserts, updates and deletes into the source tables."""
    merge_batch(Store(spark, options.source), _read_batch(spark, options))


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the star schema from the source tables."""
    source = _open_source(spark, options)
    calendar = _build_calendar(options)
    star = full_refresh.refresh(
        spark,
        source,
        options.warehouse,
        calendar,
        _build_load_options(options),
        options.stop_after,
    )
    return row_counts(star, star)


def _resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Resume an incomplete refresh."""
    star = full_refresh.resume(spark, _open_source(spark, options), options.warehouse)
    return row_counts(star, star)


def _roll_forward(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh the star schema to a later date, using changes already merged into the source."""
    roll_forward(
        Store(spark, options.warehouse),
        _open_source(spark, options),
        _read_batch(spark, options),
        _build_calendar(options),
    )


def _close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Close a period using the feed of the extract the star schema was built from, and show the restatement."""
    extract = Extract(spark, options.input)
    star = Store(spark, options.warehouse)
    monthly_close.close_period(
        star, with_distinct_links(extract), extract[FEED.name], options.as_of
    )
    return star[monthly_close.CLOSES].orderBy("as_of", "year_month", ascending=False)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive source shipments that departed before the calendar's start date, along with their link rows."""
    archive.archive_expired(Store(spark, options.source), _build_calendar(options))


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore an archived month to the live tables."""
    archive.restore_month(Store(spark, options.source), options.month)


def _add_customers(spark: SparkSession, options: Namespace) -> None:
    """Upsert the customer dimension: add placeholders for unknown customers and backfill late-arriving ones."""
    source = _open_source(spark, options)
    upsert_customers(Store(spark, options.warehouse), source, source[SHIPMENTS.name])


def _publish_source(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the six reports built on the normalised tables."""
    reports = source_reports.all_reports(_build_report_options(options))
    return publish(reports, _open_source(spark, options), Store(spark, options.output))


def _publish_star(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the six reports built on the star schema."""
    reports = star_reports.all_reports(_build_report_options(options))
    return publish(
        reports, Store(spark, options.warehouse), Store(spark, options.output)
    )


def _deliver(spark: SparkSession, options: Namespace) -> None:
    """Add a batch of feed records to an inbox, in order of receipt."""
    Inbox(spark, options.inbox).deliver(_read_batch(spark, options))


def _advance_clock(spark: SparkSession, options: Namespace) -> None:
    """Signal to an inbox's streaming jobs that all records received before the given time have been delivered."""
    Inbox(spark, options.inbox).advance_clock(options.until)


def _close_feed(spark: SparkSession, options: Namespace) -> None:
    """Permanently close an inbox's feed so that its streaming jobs emit their final results."""
    Inbox(spark, options.inbox).close()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process the records delivered to an inbox since this job's last run, once or continuously."""
    inbox = Inbox(
        spark,
        options.inbox,
        options.state_partitions,
        options.max_batch_bytes,
        options.poll_seconds,
    )
    store = Store(spark, options.output)
    if options.job in _FEED_ONLY_STREAMS:
        _FEED_ONLY_STREAMS[options.job](inbox, store)
    elif not options.source:
        raise SystemExit(f"{options.job} needs --with-source.")
    elif options.job in _LIVE_REPORTS:
        _LIVE_REPORTS[options.job]().follow(_open_source(spark, options), inbox, store)
    else:
        bookings.count_in_windows(
            _open_source(spark, options)["freight_customers"], inbox, store
        )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the trip duration and late arrival models on all completed trips, and save them."""
    source = _open_source(spark, options)
    store = Store(spark, options.model)
    model = LateArrivalModel.fit(prepare_completed_trips(source))
    with store.transaction():
        model.save(store)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save the predicted duration and late arrival probability of planned shipments that have not arrived."""
    source = _open_source(spark, options)
    model = LateArrivalModel.load(Store(spark, options.model))
    scored = model.score(
        build_booking_features(
            source[SHIPMENTS.name].filter("arrived_at IS NULL"), source
        )
    )
    predictions = scored.select(
        "shipment_id", "planned_hours", "predicted_hours", "late_probability"
    )
    return Store(spark, options.output).save("trip_predictions", predictions)


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export the shipments as monthly CSV files and print the output directory."""
    shipments = _open_source(spark, options)[SHIPMENTS.name]
    print(
        csv_exchange.export_monthly(
            Store(spark, options.output), shipments, SHIPMENTS, "departed_at"
        )
    )


def _import_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load shipments from CSV files, quarantining malformed records."""
    store = Store(spark, options.output)
    csv_exchange.import_csv(store, options.input, SHIPMENTS)
    return row_counts(store, [SHIPMENTS.name, csv_exchange.QUARANTINE_TABLE])


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on an extract and show its first rows."""
    result = discover_queries()[options.name](spark, options.input)
    return (
        Store(spark, options.save_to).save(options.name, result)
        if options.save_to
        else result
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a store and show its first rows."""
    for name, df in Store(spark, options.store).items():
        df.createOrReplaceTempView(name)
    return spark.sql(options.statement)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table in a store that was fragmented by appends or upserts into a single directory."""
    store = Store(spark, options.store)
    for name in store:
        with store.transaction():
            store.compact(name)


def _folders(spark: SparkSession, options: Namespace) -> None:
    """Print the directories of each output in a store, followed by any superseded directories."""
    store = Store(spark, options.store)
    for name in store.outputs():
        print(name, *store.folders(name), sep="\t")
    for folder in store.superseded_folders():
        print("(superseded)", folder, sep="\t")


def _open_source(spark: SparkSession, options: Namespace) -> Tables:
    return Store(spark, options.source) or Extract(spark, options.source)


def _read_batch(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(FEED.schema).parquet(options.batch)


def _build_calendar(options: Namespace) -> Calendar:
    return Calendar(options.as_of, options.days)


def _build_load_options(options: Namespace) -> LoadOptions:
    return LoadOptions(options.strict, options.buckets)


def _build_report_options(options: Namespace) -> ReportOptions:
    return ReportOptions(options.role, options.below_days, options.ranks)


def _format_query_catalogue() -> str:
    return "\n".join(
        f"{name:30}{query.__doc__}" for name, query in discover_queries().items()
    )


_ARGUMENTS = {
    "--input": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "store to write"},
    "--source": {
        "required": True,
        "help": "store of the source tables, or an extract if only read",
    },
    "--with-source": {
        "dest": "source",
        "help": "source tables, for the jobs that need master data",
    },
    "--warehouse": {"required": True, "help": "store of the star"},
    "--model": {"required": True, "help": "store of the fitted models"},
    "--batch": {"required": True, "help": "Parquet files of feed records"},
    "--inbox": {"required": True, "help": "folder that feed records are delivered to"},
    "--month": {"required": True, "help": "departure month, as yyyy-MM"},
    "--until": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "wall-clock time of receipt",
    },
    "--poll-seconds": {
        "type": float,
        "help": "keep running, and look for new files this often",
    },
    "--max-batch-bytes": {
        "type": int,
        "default": Inbox.max_batch_bytes,
        "help": "most that a micro-batch takes",
    },
    "--state-partitions": {
        "type": int,
        "help": "state stores of a booking job, fixed by its first run",
    },
    "--save-to": {"help": "store that gets the whole result"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "last calendar day (today)",
    },
    "--days": {
        "type": int,
        "default": FIVE_YEARS_IN_DAYS,
        "help": "length of the calendar (%(default)s)",
    },
    "--stop-after": {
        "choices": full_refresh.STAGES,
        "help": "leave the later stages to resume",
    },
    "--lenient": {
        "dest": "strict",
        "action": "store_false",
        "help": "publish despite broken constraints",
    },
    "--buckets": {
        "type": int,
        "help": "store the large tables in this many buckets, to join without shuffles",
    },
    "--role": {
        "default": ReportOptions.role,
        "help": "crew role whose trips are rated (%(default)s)",
    },
    "--below-days": {
        "type": int,
        "default": ReportOptions.below_days,
        "help": "underuse limit (%(default)s)",
    },
    "--ranks": {
        "type": int,
        "default": ReportOptions.ranks,
        "help": "route ranks to show (%(default)s)",
    },
    "job": {"choices": [*_FEED_ONLY_STREAMS, *_LIVE_REPORTS, "booking-windows"]},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of those below",
    },
    "statement": {"help": "a query that names the store's tables"},
    "store": {"help": "folder of the store"},
}
_CALENDAR_ARGS = ["--as-of", "--days"]
_LOAD_ARGS = ["--lenient", "--buckets"]
_STREAMING_ARGS = ["--poll-seconds", "--max-batch-bytes", "--state-partitions"]
_REPORT_ARGS = ["--role", "--below-days", "--ranks"]

_COMMANDS = {
    "run": (_run, ["--input", "--output", *_CALENDAR_ARGS, *_REPORT_ARGS, *_LOAD_ARGS]),
    "load-source": (_load_source, ["--input", "--source", "--buckets"]),
    "bulk-load": (_bulk_load, ["--batch", "--source"]),
    "merge": (_merge, ["--batch", "--source"]),
    "refresh": (
        _refresh,
        ["--source", "--warehouse", *_CALENDAR_ARGS, "--stop-after", *_LOAD_ARGS],
    ),
    "resume": (_resume, ["--source", "--warehouse"]),
    "roll-forward": (
        _roll_forward,
        ["--source", "--warehouse", "--batch", *_CALENDAR_ARGS],
    ),
    "close": (_close, ["--input", "--warehouse", "--as-of"]),
    "archive": (_archive, ["--source", *_CALENDAR_ARGS]),
    "restore": (_restore, ["--source", "--month"]),
    "add-customers": (_add_customers, ["--source", "--warehouse"]),
    "publish-source": (_publish_source, ["--source", "--output", *_REPORT_ARGS]),
    "publish-star": (_publish_star, ["--warehouse", "--output", *_REPORT_ARGS]),
    "deliver": (_deliver, ["--batch", "--inbox"]),
    "advance-clock": (_advance_clock, ["--inbox", "--until"]),
    "close-feed": (_close_feed, ["--inbox"]),
    "stream": (
        _stream,
        ["job", "--inbox", "--output", "--with-source", *_STREAMING_ARGS],
    ),
    "train": (_train, ["--source", "--model"]),
    "score": (_score, ["--source", "--model", "--output"]),
    "export-csv": (_export_csv, ["--source", "--output"]),
    "import-csv": (_import_csv, ["--input", "--output"]),
    "query": (_query, ["name", "--input", "--save-to"]),
    "sql": (_sql, ["store", "statement"]),
    "compact": (_compact, ["store"]),
    "folders": (_folders, ["store"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="haulhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_catalogue() if command is _query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
