"""Event-time analyses of bookings: sliding windows, session windows, and a stream-stream join with departures.

Only on-time records are counted. This bounds how far out of order a record can be,
so a watermark lets Spark emit each result once and then evict its state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.changes.feed import invalid_record_reason
from haulhouse.functions import clock
from haulhouse.functions.amounts import FEED_TONS_TYPE, zero_if_null
from haulhouse.functions.text import is_empty, label
from haulhouse.model.vocabulary import INSERT, UNDER_WAY, UPDATE
from haulhouse.session import create_child_session
from haulhouse.sources.store import Store
from haulhouse.streaming.inbox import CLOCK_COLUMN, Inbox
from haulhouse.streaming.ingest import LATE_AFTER_HOURS

WINDOWS_TABLE = "booking_windows"
SESSIONS_TABLE = "booking_sessions"
DEPARTURES_TABLE = "booking_departures"

_EVENT_TIME_SETTINGS = {
    # Event times represent wall-clock times, so daylight saving time must not affect their arithmetic.
    "spark.sql.session.timeZone": "UTC",
    # Also merge sessions before the shuffle, so a high-volume customer shuffles a few sessions, not every booking.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def count_in_windows(customers: DataFrame, inbox: Inbox, store: Store) -> None:
    """Write booking counts and booked tonnes by customer type for 24-hour windows that slide every 6 hours.

    Bookings are pre-aggregated by customer and 6-hour window. Spark does not split hot keys in a stateful
    stream, so this limits a high-volume customer to a few rows in the join that looks up its type.
    """
    windows = (
        _read_bookings(inbox)
        .groupBy(F.window("event_time", "6 hours"), "customer_id")
        .agg(*_booking_aggregates())
        .join(
            customers.select("customer_id", label("customer_type")),
            "customer_id",
            "left",
        )
        .groupBy(F.window("window", "24 hours", "6 hours"), "customer_type")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("tons").cast(FEED_TONS_TYPE).alias("tons"),
        )
        .select(
            clock.from_event_time("window.start").alias("window_start"),
            "customer_type",
            "bookings",
            "tons",
        )
    )
    inbox.drain(
        windows.filter(F.col("bookings") > 0),
        store,
        lambda batch: store.append(WINDOWS_TABLE, batch),
    )


def group_into_sessions(inbox: Inbox, store: Store, gap_hours: int = 4) -> None:
    """Write each customer's booking sessions. A gap of more than ``gap_hours`` starts a new session."""
    sessions = (
        _read_bookings(inbox)
        .groupBy("customer_id", F.session_window("event_time", f"{gap_hours} hours"))
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            *_booking_aggregates(),
        )
        .drop("session_window")
    )
    inbox.drain(
        sessions.filter(F.col("bookings") > 0),
        store,
        lambda batch: store.append(SESSIONS_TABLE, batch),
    )


def match_departures(inbox: Inbox, store: Store, within_days: int = 7) -> None:
    """Left-join each booking to its departure events in the next ``within_days`` days and write the result.

    The join key includes a time bucket of that length, which spreads a hot shipment's records across state
    partitions over time. A booking has one bucket, and a departure is replicated to its own and the previous one.
    """
    stream = _read_inbox_stream(inbox)

    def build_join_side(prefix: str, condition: Column) -> DataFrame:
        events = _deduplicate_on_time_events(
            stream, condition & ~is_empty("shipment_id"), "shipment_id"
        )
        return events.select(
            F.col("feed_id").alias(f"{prefix}_feed_id"),
            F.col("event_time").alias(f"{prefix}_time"),
            # With a null join key, Spark would drop the heartbeat rows before they advance the watermark.
            F.coalesce("shipment_id", F.lit("")).alias(f"{prefix}_of"),
        )

    booked_at = F.col("booking_time")
    departed_at = F.col("departure_time")
    bucket_seconds = max(within_days, 1) * 24 * clock.SECONDS_PER_HOUR
    booking_bucket, departure_bucket = (
        F.floor(F.unix_seconds(ts) / bucket_seconds) for ts in (booked_at, departed_at)
    )
    candidate_buckets = F.sequence(
        departure_bucket - F.isnotnull("departure_feed_id").cast("int"),
        departure_bucket,
    )
    bookings = build_join_side("booking", F.col("op") == INSERT).withColumn(
        "booked_in", booking_bucket
    )
    is_departure = (F.col("op") == UPDATE) & (F.col("status") == UNDER_WAY)
    departures = build_join_side("departure", is_departure).withColumn(
        "offered_to", F.explode(candidate_buckets)
    )

    key_conditions = [
        F.col("booking_of") == F.col("departure_of"),
        F.col("booked_in") == F.col("offered_to"),
    ]
    join_conditions = [
        *key_conditions,
        departed_at >= booked_at,
        departed_at <= booked_at + clock.hours(24 * within_days),
    ]
    lead_hours = (F.unix_micros(departed_at) - F.unix_micros(booked_at)) / (
        clock.SECONDS_PER_HOUR * 1_000_000
    )
    joined = bookings.join(departures, join_conditions, "left").select(
        "booking_feed_id",
        "departure_feed_id",
        F.col("booking_of").alias("shipment_id"),
        lead_hours.alias("lead_hours"),
    )
    inbox.drain(
        joined,
        store,
        lambda batch: store.append(
            DEPARTURES_TABLE, batch.filter(F.isnotnull("booking_feed_id"))
        ),
    )


def _read_inbox_stream(inbox: Inbox) -> DataFrame:
    """Read the inbox as a stream in a child session configured for event-time processing."""
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(inbox.state_partitions)}
        if inbox.state_partitions
        else {}
    )
    return replace(
        inbox,
        spark=create_child_session(inbox.spark, _EVENT_TIME_SETTINGS | shuffle_conf),
    ).records_and_clock()


def _read_bookings(inbox: Inbox) -> DataFrame:
    is_booking = (F.col("op") == INSERT) & invalid_record_reason().isNull()
    return _deduplicate_on_time_events(
        _read_inbox_stream(inbox),
        is_booking,
        "changed_at",
        "customer_id",
        "weight_tons",
    )


def _booking_aggregates() -> list[Column]:
    return [
        F.count("feed_id").alias("bookings"),
        zero_if_null(F.sum("weight_tons")).cast(FEED_TONS_TYPE).alias("tons"),
    ]


def _deduplicate_on_time_events(
    stream: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return the deduplicated on-time records matching ``condition``, with a watermark on ``event_time``.

    The inbox's heartbeat rows stay in the stream, with a null ``feed_id``, because they advance the watermark.
    """
    changed_at = F.col("changed_at")
    is_on_time = F.col("received_at").between(
        changed_at, changed_at + clock.hours(LATE_AFTER_HOURS)
    )
    return (
        stream.filter((condition & is_on_time) | F.isnotnull(CLOCK_COLUMN))
        .select(
            "feed_id",
            clock.to_event_time(F.coalesce(changed_at, CLOCK_COLUMN)).alias(
                "event_time"
            ),
            *columns,
        )
        # Spark drops events that fall exactly on the watermark, hence the extra second.
        .withWatermark("event_time", f"{LATE_AFTER_HOURS} hours 1 second")
        .dropDuplicates(["feed_id", "event_time"])
    )
