"""Merge batches of change records into the stored shipment and link tables."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes import feed
from haulhouse.operators.combine import run_in_parallel
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store

APPLIED_CHANGES_TABLE = "applied_changes"
QUARANTINE_TABLE = "unusable_changes"


def merge_batch(store: Store, batch: DataFrame) -> None:
    """Merge a batch into the shipment and link tables present in the store, in a single commit.

    The latest record per shipment takes precedence, so the merge is idempotent and independent of batch order.
    Write volume scales with batch size rather than table size. Invalid records are quarantined.
    """
    target_tables = [table for table in feed.CHANGED_TABLES if table.name in store]
    if not target_tables:
        raise ValueError(f"{store.root} holds no table that the feed changes.")
    with store.batch():
        latest_changes = log_latest_changes(store, batch)
        changed_keys = latest_changes.select("shipment_id")
        upsert_tasks = [
            partial(
                store.upsert,
                table.name,
                feed.extract_table_rows(latest_changes, table),
                changed_keys,
            )
            for table in target_tables
        ]
        run_in_parallel(
            store.spark,
            call,
            [*upsert_tasks, partial(_quarantine_invalid_records, store, batch)],
        )


def _quarantine_invalid_records(store: Store, batch: DataFrame) -> None:
    invalid_records = feed.get_invalid_records(batch)
    if QUARANTINE_TABLE in store:
        invalid_records = invalid_records.join(
            store.matching(QUARANTINE_TABLE, batch.select("feed_id")),
            "feed_id",
            "left_anti",
        )
    store.append(QUARANTINE_TABLE, invalid_records)


def log_latest_changes(store: Store, batch: DataFrame) -> DataFrame:
    """Log and return each shipment's latest record in the batch, skipping stale or already applied versions.

    The log stores the last applied version for each shipment. Deletes are retained as tombstones so that
    a late-arriving older record cannot recreate a deleted shipment.
    """
    latest_changes = feed.get_latest_changes(batch)
    if APPLIED_CHANGES_TABLE in store:
        applied = store.matching(APPLIED_CHANGES_TABLE, batch.select("shipment_id"))
        applied = applied.select(
            F.col("shipment_id").alias("applied_id"),
            feed.version().alias("applied_version"),
        )
        stale_conditions = [
            F.col("shipment_id") == F.col("applied_id"),
            feed.version() <= F.col("applied_version"),
        ]
        latest_changes = latest_changes.join(applied, stale_conditions, "left_anti")
    latest_changes = materialize(latest_changes)
    store.upsert(
        APPLIED_CHANGES_TABLE,
        latest_changes.select("shipment_id", "changed_at", "feed_id"),
        latest_changes.select("shipment_id"),
    )
    return latest_changes
