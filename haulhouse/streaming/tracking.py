"""Per-shipment tracking: current state and overdue alerts.

These jobs accept arbitrarily late records, so their state cannot expire. It is kept in the store's tables,
where it uses no executor memory and can be queried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes.feed import usable
from haulhouse.changes.merge import log_latest_changes
from haulhouse.functions import clock
from haulhouse.functions.text import label
from haulhouse.model.vocabulary import CANCELLED, DELETE, DELIVERED, UNDER_WAY
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store
from haulhouse.streaming.inbox import Inbox

STATE_TABLE = "shipment_state"
WATCHES_TABLE = "watches"
PENDING_WATCHES_TABLE = "pending_watches"
ALERTS_TABLE = "overdue_alerts"

_HEADER_COLUMNS = ["shipment_id", "feed_id", "changed_at", "customer_id", "plate"]


def track_state(inbox: Inbox, store: Store) -> None:
    """Upsert one row per shipment with the status and timestamps of its latest record. A delete removes the row."""
    timestamp_cols = ["departed_at", "arrived_at"]

    def write_batch(batch: DataFrame) -> None:
        latest_changes = log_latest_changes(store, batch)
        upserts = latest_changes.filter(F.col("op") != DELETE)
        state = upserts.select(
            *_HEADER_COLUMNS,
            label("status"),
            *(clock.parse_minute(c).alias(c) for c in timestamp_cols)
        )
        store.upsert(STATE_TABLE, state, latest_changes.select("shipment_id"))

    inbox.drain(
        inbox.records().select(*_HEADER_COLUMNS, "op", "status", *timestamp_cols),
        store,
        write_batch,
    )


def raise_overdue_alerts(inbox: Inbox, store: Store, grace_hours: int = 2) -> None:
    """Write an alert for each in-transit shipment that is not reported closed by its deadline.

    A shipment's watch (its deadline timer) starts with the first in-transit record that has a planned arrival. The
    deadline is ``grace_hours`` after the later of that arrival and the record's ``received_at``. Deadlines use
    feed time, not processing time: an alert is raised once any record is received after the deadline, and its
    ``cleared_at`` is set when a delivery, cancellation or delete is received. Pending watches are also kept
    in a separate small table, so only that table is scanned for expired deadlines.
    """

    def write_batch(batch: DataFrame) -> None:
        prev_feed_time = F.lit(store.notes.get("feed_time")).cast("timestamp_ntz")
        store.notes["feed_time"] = batch.agg(
            F.greatest(F.max("received_at"), prev_feed_time).cast("string")
        ).first()[0]
        feed_time = F.lit(store.notes["feed_time"]).cast("timestamp_ntz")

        watches = _update_watches(store, batch, grace_hours)
        candidates = watches.select(
            "shipment_id", "start.plate", "start.deadline", "cleared_at"
        )
        is_expired = F.col("deadline") < feed_time
        if PENDING_WATCHES_TABLE in store:
            expired_watches = (
                store[PENDING_WATCHES_TABLE]
                .filter(is_expired)
                .join(watches, "shipment_id", "left_anti")
            )
            candidates = materialize(candidates.unionByName(expired_watches))
        not_cleared_on_time = candidates.filter(
            F.isnull("cleared_at") | (F.col("cleared_at") > F.col("deadline"))
        )
        store.upsert(
            ALERTS_TABLE,
            not_cleared_on_time.filter(is_expired),
            candidates.select("shipment_id"),
        )
        store.upsert(
            PENDING_WATCHES_TABLE,
            not_cleared_on_time.filter(~is_expired),
            candidates.select("shipment_id"),
        )

    inbox.drain(
        inbox.records().select(
            *_HEADER_COLUMNS, "op", "status", "received_at", "planned_arrival"
        ),
        store,
        write_batch,
    )


def _update_watches(store: Store, batch: DataFrame, grace_hours: int) -> DataFrame:
    """Upsert each shipment's earliest start and close events, and return the watches affected by the batch."""
    is_delete = F.col("op") == DELETE
    planned_arrival = clock.parse_minute("planned_arrival")
    deadline = (
        F.greatest(planned_arrival, "received_at") + clock.hours(grace_hours)
    ).alias("deadline")
    is_start_event = (
        ~is_delete & (F.col("status") == UNDER_WAY) & planned_arrival.isNotNull()
    )
    is_close_event = is_delete | F.col("status").isin(DELIVERED, CANCELLED)
    events = (
        usable(batch)
        .filter(is_start_event | is_close_event)
        .select(
            "shipment_id",
            F.when(
                is_start_event, F.struct("received_at", "feed_id", "plate", deadline)
            ).alias("start"),
            F.when(is_close_event, F.col("received_at")).alias("cleared_at"),
        )
    )
    if WATCHES_TABLE in store:
        events = events.unionByName(
            store.matching(WATCHES_TABLE, events.select("shipment_id"))
        )
    watches = materialize(
        events.groupBy("shipment_id").agg(
            *(F.min(c).alias(c) for c in ("start", "cleared_at"))
        )
    )
    store.upsert(WATCHES_TABLE, watches, watches.select("shipment_id"))
    return watches
