"""Archive shipments that predate the warehouse calendar, and restore them on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes.feed import CHANGED_TABLES
from haulhouse.functions import clock, alias_columns
from haulhouse.functions.amounts import MONEY_TYPE, total_cost
from haulhouse.model.source import FEED_LISTS, SHIPMENTS
from haulhouse.model.table import Tables
from haulhouse.operators.combine import run_in_parallel
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store
from haulhouse.warehouse.calendar import Calendar

ARCHIVE_TABLE = "archived_shipments"

_MONTH_COLUMN = "departure_month"


def archive_expired(store: Store, calendar: Calendar) -> None:
    """Move shipments that departed before ``calendar`` starts to the archive, partitioned by departure month.

    Each record holds one shipment's columns unchanged and its three arrays of linked ids. The archive is written
    first and the live rows are deleted in the same commit, so a failure or rerun cannot lose or duplicate data.
    """
    with store.batch():
        expired = materialize(
            store[SHIPMENTS.name].filter(F.col("departed_at") < calendar.start)
        )
        expired_ids = expired.select("shipment_id")
        records = _with_linked_ids(
            expired,
            {
                table.name: store.matching(table.name, expired_ids)
                for table in FEED_LISTS
            },
        )
        archive_df = records.withColumn(
            _MONTH_COLUMN, clock.year_month("departed_at")
        ).hint("rebalance", _MONTH_COLUMN)
        store.append(ARCHIVE_TABLE, archive_df, partition_by=[_MONTH_COLUMN])
        run_in_parallel(
            store.spark,
            lambda table: store.delete(table.name, expired_ids),
            CHANGED_TABLES,
        )


def restore_month(store: Store, year_month: str) -> None:
    """Move the archived shipments of a month, given as ``yyyy-MM``, back into the live tables.

    A shipment that was reinserted after archiving keeps its newer live rows, and its record stays in the archive.
    """
    with store.batch():
        archived = store[ARCHIVE_TABLE].filter(F.col(_MONTH_COLUMN) == year_month)
        reinserted = store.matching(SHIPMENTS.name, archived.select("shipment_id"))
        records = materialize(archived.join(reinserted, "shipment_id", "left_anti"))
        restored = {SHIPMENTS.name: records.select(SHIPMENTS.columns)} | {
            table.name: records.select(
                "shipment_id", F.explode(array_col).alias(table.key[1])
            )
            for table, array_col in FEED_LISTS.items()
        }
        run_in_parallel(
            store.spark, lambda name: store.append(name, restored[name]), restored
        )
        store.delete(ARCHIVE_TABLE, records.select("shipment_id"))


def locate_shipments(store: Store) -> DataFrame:
    """Return every live and archived shipment with its location (``stored_in``), total cost and linked ids."""
    live = _with_linked_ids(store[SHIPMENTS.name], store).withColumn(
        "stored_in", F.lit("live")
    )
    archived = (
        store[ARCHIVE_TABLE]
        .drop(_MONTH_COLUMN)
        .withColumn("stored_in", F.lit("archive"))
    )
    delimited_ids = {
        array_col: F.array_join(array_col, ",") for array_col in FEED_LISTS.values()
    }
    return live.unionByName(archived).select(
        "shipment_id",
        "stored_in",
        "departed_at",
        *alias_columns(total_cost=total_cost().cast(MONEY_TYPE), **delimited_ids),
    )


def _with_linked_ids(shipments: DataFrame, link_tables: Tables) -> DataFrame:
    """Add a sorted array of distinct ids from each link table, or null if the shipment has no links there."""
    for table, array_col in FEED_LISTS.items():
        linked_ids = (
            link_tables[table.name]
            .groupBy("shipment_id")
            .agg(F.sort_array(F.collect_set(table.key[1])).alias(array_col))
        )
        shipments = shipments.join(linked_ids, "shipment_id", "left")
    return shipments
