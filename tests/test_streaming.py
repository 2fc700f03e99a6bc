"""Tests for streaming job behavior across micro-batches, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from haulhouse.session import create_child_session
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import Store
from haulhouse.streaming import bookings, ingest, live_reports, sql, tracking
from haulhouse.streaming.inbox import Inbox, Job
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import at, make_feed_record, shipment
from tests.support.failures import stop_after_writing


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"), state_partitions=2)


@pytest.fixture
def run(spark, extract, inbox, store):
    """Return a helper that delivers records and runs a job from persisted state only, simulating a restart."""

    def deliver_and_run(job: Job, *records: dict) -> Store:
        if records:
            inbox.deliver(extract(shipment_feed=records)["shipment_feed"])
        job(inbox, Store(spark, store.root))
        return Store(spark, store.root)

    return deliver_and_run


def delete_last_checkpoint_commit(store: Store) -> None:
    """Delete the last checkpoint commit to simulate a crash after the store commits but before Spark does."""
    commits_dir = Path(store.root, "_checkpoint", "commits")
    batch_id = store.notes["last_batch"]
    for file in commits_dir.iterdir():
        if file.name.strip(".").partition(".")[0] == str(batch_id):
            file.unlink()


def read_state_column(store: Store, column: str, **options) -> list:
    """Read one column from the state store of the stream's last stateful operator."""
    state_df = (
        store.spark.read.format("statestore")
        .options(operatorId=0, **options)
        .load(f"{store.root}/_checkpoint")
    )
    return [value for (value,) in rows(state_df, f"value.{column}")]


def test_ingest_is_exactly_once_across_restarts_and_redeliveries(run):
    on_time = make_feed_record(
        1, "I", "S1", "2025-07-01 08:00", received_at="2025-07-03 08:00"
    )
    late = make_feed_record(
        2, "U", "S1", "2025-07-01 08:00", received_at="2025-07-03 08:00:01"
    )
    invalid = make_feed_record(3, "X", "S1", "2025-07-04 08:00")

    with stop_after_writing(ingest.ACCEPTED_TABLE):
        run(ingest.land_feed, on_time, on_time, late, invalid)
    delete_last_checkpoint_commit(run(ingest.land_feed))
    store = run(
        ingest.land_feed,
        make_feed_record(4, "D", "S1", "2026-07-01 08:00"),
        on_time,
        invalid,
    )

    assert_same_rows(
        store[ingest.ACCEPTED_TABLE].select("feed_id", "is_late"),
        [(1, False), (2, True), (4, False)],
    )
    assert rows(store[ingest.QUARANTINE_TABLE], "feed_id", "reason") == [
        (3, "unknown_op")
    ]
    assert Path(
        store.folders(ingest.ACCEPTED_TABLE)[0], "received_date=2025-07-03"
    ).is_dir()


def test_stream_restart_fails_when_checkpoint_is_missing(run, store):
    store.commit(last_batch=7)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        run(ingest.land_feed, make_feed_record(1, "I", "S1"))


def test_stale_records_do_not_overwrite_newer_updates_or_deletes(run):
    newer_ts = "2025-09-01 08:00"
    run(
        tracking.track_state,
        make_feed_record(1, "U", "S1", newer_ts, status="new"),
        make_feed_record(2, "D", "S2", newer_ts),
    )
    store = run(
        tracking.track_state,
        make_feed_record(3, "U", "S1", status="old"),
        make_feed_record(4, "I", "S2"),
    )
    assert rows(store[tracking.STATE_TABLE], "shipment_id", "status") == [("S1", "new")]


def test_overdue_alert_is_raised_after_deadline_and_cleared_on_delete(run):
    job = tracking.raise_overdue_alerts
    deadline = "2025-07-01 14:00"
    in_transit = {"status": "En Camino", "planned_arrival": "2025-07-01 12:00"}
    departures = [
        make_feed_record(1, "U", "silent", **in_transit),
        make_feed_record(2, "U", "punctual", **in_transit),
    ]

    store = run(
        job,
        *departures,
        make_feed_record(3, "U", "punctual", deadline, status="Entregado"),
    )
    assert rows(store[tracking.ALERTS_TABLE]) == []
    store = run(job, make_feed_record(4, None, None, "2025-07-01 14:01"))
    assert rows(store[tracking.ALERTS_TABLE]) == [("silent", "P1", at(deadline), None)]
    store = run(job, make_feed_record(5, "D", "silent", "2025-07-02 09:00"))
    assert rows(store[tracking.ALERTS_TABLE]) == [
        ("silent", "P1", at(deadline), at("2025-07-02 09:00"))
    ]


def test_live_report_retracts_superseded_amounts_exactly_once(run, extract):
    source = extract(
        shipments=[shipment("S1", toll_cost=100), shipment("S2", toll_cost=None)],
        shipment_routes=[("S1", "T2"), ("S2", "T2")],
    )
    job = partial(live_reports.monthly_tolls().follow, source)
    center_label = "Centro de Distribucion"

    store = run(
        job,
        make_feed_record(
            1,
            "U",
            "S1",
            departed_at="2025-02-01 08:00",
            toll_cost=0,
            route_ids=["T2", "T2"],
        ),
    )
    assert_same_rows(
        store[live_reports.REPORT_TABLE],
        [("2025-01", center_label, None), ("2025-02", center_label, 0)],
    )
    with stop_after_writing(live_reports.TOTALS_TABLE):
        run(job, make_feed_record(2, "D", "S2"))
    assert rows(run(job)[live_reports.REPORT_TABLE]) == [("2025-02", center_label, 0)]


def test_window_is_emitted_after_watermark_passes_its_end(run, extract, inbox):
    job = partial(bookings.count_in_windows, extract()["freight_customers"])
    booking = make_feed_record(1, "I", "S1", "2025-09-07 00:30", weight_tons="1.005")
    assert rows(run(job, booking)[bookings.WINDOWS_TABLE]) == []

    inbox.advance_clock(at("2025-09-09 06:01"))
    store = run(
        job,
        booking,
        make_feed_record(
            2, "I", "S2", "2025-09-07 05:59", received_at="2025-09-09 05:59"
        ),
    )
    assert rows(store[bookings.WINDOWS_TABLE]) == [
        (at("2025-09-06 06:00"), "Shop", 2, Decimal("1.005"))
    ]


def test_booking_at_max_allowed_lateness_merges_two_sessions(run, inbox):
    times = ["2025-07-01 00:00", "2025-07-01 08:00", "2025-07-03 04:00"]
    store = run(
        bookings.group_into_sessions,
        *(make_feed_record(n, "I", f"S{n}", ts) for n, ts in enumerate(times)),
    )
    assert rows(store[bookings.SESSIONS_TABLE]) == []
    delete_last_checkpoint_commit(store)

    inbox.close()
    store = run(
        bookings.group_into_sessions,
        make_feed_record(9, "I", "S9", "2025-07-01 04:00", received_at=times[2]),
    )
    first_ts, second_ts, last_ts = map(at, times)
    assert_same_rows(
        store[bookings.SESSIONS_TABLE],
        [("K1", first_ts, second_ts, 3, 0), ("K1", last_ts, last_ts, 1, 0)],
    )
    assert read_state_column(store, "customer_id") == [
        None
    ], "only the clock row remains"


def test_closed_feed_emits_sessions_for_extreme_timestamps(run, inbox):
    times = ["0001-01-01 00:00", "1970-01-01 00:00", "9999-12-31 23:59"]
    inbox.close()
    store = run(
        bookings.group_into_sessions,
        *(make_feed_record(n, "I", "S1", ts) for n, ts in enumerate(times)),
    )
    assert_same_rows(
        store[bookings.SESSIONS_TABLE].select("first_at"), [(at(ts),) for ts in times]
    )


def test_departure_joins_booking_within_one_week_even_when_out_of_order(run, inbox):
    def make_departure(feed_id: int, shipment_id: str, changed_at: str) -> dict:
        return make_feed_record(
            feed_id, "U", shipment_id, changed_at, status="En Camino"
        )

    run(
        bookings.match_departures,
        make_departure(1, "S1", "2025-09-04 09:00"),
        make_feed_record(2, "I", "S2", "2025-09-04 08:00"),
    )
    inbox.close()
    store = run(
        bookings.match_departures,
        make_feed_record(
            3, "I", "S1", "2025-09-04 08:00", received_at="2025-09-05 08:00"
        ),
        make_departure(4, "S1", "2025-09-11 08:00"),
        make_departure(5, "S2", "2025-09-11 08:00:00.000001"),
    )
    assert_same_rows(
        store[bookings.DEPARTURES_TABLE],
        [(3, 1, "S1", 1.0), (3, 4, "S1", 168.0), (2, None, "S2", None)],
    )
    for side, column in {
        "left": "booking_feed_id",
        "right": "departure_feed_id",
    }.items():
        assert read_state_column(store, column, joinSide=side) == [
            None
        ], "only the clock row remains"


def test_live_underused_report_removes_and_reinserts_vehicle(run, extract):
    shipments = [
        shipment(f"S{day}", f"2025-07-0{day} 08:00") for day in (1, 2, 3, 4)
    ] + [shipment("S0", "2025-07-04 20:00")]
    job = partial(
        live_reports.underused_vehicles().follow, extract(shipments=shipments)
    )
    assert (
        rows(
            run(job, make_feed_record(1, "I", "S5", departed_at="2025-07-05 08:00"))[
                live_reports.REPORT_TABLE
            ]
        )
        == []
    )
    store = run(
        job,
        make_feed_record(2, "U", "S1", departed_at="2025-08-01 08:00"),
        make_feed_record(3, "D", "S4"),
    )
    assert_same_rows(
        store[live_reports.REPORT_TABLE],
        [("P1", "2025-07", "Truck", 4), ("P1", "2025-08", "Truck", 1)],
    )


def test_backlog_processed_one_file_per_batch_matches_reference_sql(
    cluster_like, awkward_dir, inbox, store
):
    four_partition_session = create_child_session(
        cluster_like, {"spark.sql.shuffle.partitions": "4"}
    )
    inbox.deliver(Extract(four_partition_session, awkward_dir)["shipment_feed"])
    inbox.close()
    bookings.match_departures(replace(inbox, max_batch_bytes=1), store)
    assert store.notes["last_batch"] >= 4
    assert_same_rows(
        store[bookings.DEPARTURES_TABLE], sql_rows(awkward_dir, sql.BOOKING_DEPARTURES)
    )


def test_polling_job_ingests_records_delivered_while_running(
    spark, extract, inbox, store
):
    first_df, second_df = (
        extract(shipment_feed=[make_feed_record(n, "I", f"S{n}")])["shipment_feed"]
        for n in (1, 2)
    )

    def wait_for_batch(batch_id: int) -> None:
        while Store(spark, store.root).notes.get("last_batch") != batch_id:
            assert not future.done(), future.exception()
            time.sleep(0.2)

    inbox.deliver(first_df)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tracking.track_state, replace(inbox, poll_seconds=0.2), store
        )
        try:
            wait_for_batch(0)
            inbox.deliver(second_df)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        store[tracking.STATE_TABLE].select("shipment_id"), [("S1",), ("S2",)]
    )
