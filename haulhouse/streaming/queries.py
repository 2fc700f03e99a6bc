"""Queries that replay an extract's full feed through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.source import FEED
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import Store, create_scratch_store
from haulhouse.streaming import bookings, ingest, live_reports, tracking
from haulhouse.streaming.inbox import Job, replay


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated counts of accepted, late and quarantined records by received date."""
    return ingest.summarize_daily_ingestion(
        _replay_feed(spark, data_dir, ingest.land_feed)
    )


def stream_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each shipment."""
    return _replay_feed(spark, data_dir, tracking.track_state)[tracking.STATE_TABLE]


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for shipments that were not reported closed within two hours of their planned arrival."""
    return _replay_feed(spark, data_dir, tracking.raise_overdue_alerts)[
        tracking.ALERTS_TABLE
    ]


def stream_monthly_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly tolls by destination type, bootstrapped from the extract and updated from the feed."""
    return _run_live_report(spark, data_dir, live_reports.monthly_tolls())


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five busiest routes, bootstrapped from the extract and updated from the feed."""
    return _run_live_report(spark, data_dir, live_reports.top_routes())


def stream_underused_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with fewer than five departure days in a month, after applying the feed to the extract."""
    return _run_live_report(spark, data_dir, live_reports.underused_vehicles())


def stream_booking_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking counts and booked tonnes by customer type in sliding 24-hour windows."""
    job = partial(
        bookings.count_in_windows, Extract(spark, data_dir)["freight_customers"]
    )
    return _replay_feed(spark, data_dir, job)[bookings.WINDOWS_TABLE]


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's booking sessions, which group bookings that could be planned together."""
    return _replay_feed(spark, data_dir, bookings.group_into_sessions)[
        bookings.SESSIONS_TABLE
    ]


def stream_booking_to_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings joined to their departure events, including bookings with no departure within a week."""
    return _replay_feed(spark, data_dir, bookings.match_departures)[
        bookings.DEPARTURES_TABLE
    ]


def _replay_feed(spark: SparkSession, data_dir: str, job: Job) -> Store:
    """Replay the feed into a scratch store. The state is temporary, so one partition per core is enough."""
    feed = Extract(spark, data_dir)[FEED.name]
    return replay(
        feed,
        job,
        create_scratch_store(spark),
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def _run_live_report(
    spark: SparkSession, data_dir: str, report: live_reports.LiveReport
) -> DataFrame:
    return _replay_feed(
        spark, data_dir, partial(report.follow, Extract(spark, data_dir))
    )[live_reports.REPORT_TABLE]
