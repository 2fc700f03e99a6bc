"""Entry points for running change feed jobs on an extract. Stored tables last only until the application exits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.changes import feed, history, merge
from haulhouse.defaults import FEED_FIRST_DAY, FEED_LAST_DAY
from haulhouse.model.source import FEED, FEED_LISTS, SHIPMENTS
from haulhouse.model.table import Table
from haulhouse.operators.combine import union_all
from haulhouse.operators.diff import snapshot_diff
from haulhouse.sources.extract import Extract
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store, create_scratch_store
from haulhouse.warehouse.calendar import Calendar


def shipment_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the feed in batches into a stored copy of the shipments table and return the result."""
    return _build_merged_store(spark, data_dir, [SHIPMENTS], num_batches)[
        SHIPMENTS.name
    ]


def shipment_links_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 1
) -> DataFrame:
    """Merge the feed into stored copies of the three link tables and return their union."""
    store = _build_merged_store(spark, data_dir, FEED_LISTS, num_batches)
    return union_all(
        store[table.name]
        .select(F.lit(table.name), *table.key)
        .toDF("link_table", "shipment_id", "linked_id")
        for table in FEED_LISTS
    )


def shipment_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the feed's inserts, updates and deletes on the shipments table."""
    extract = Extract(spark, data_dir)
    latest_changes = materialize(
        feed.get_latest_changes(extract[FEED.name].drop(*FEED_LISTS.values()))
    )
    # Only shipments in the feed can differ between the snapshots, so skip comparing the rest.
    old_snapshot = extract[SHIPMENTS.name].join(
        latest_changes, "shipment_id", "left_semi"
    )
    return snapshot_diff(
        old_snapshot, feed.extract_table_rows(latest_changes, SHIPMENTS), SHIPMENTS.key
    )


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the SCD Type 2 history of shipment statuses, then return the stored table."""
    status_history = history.build_status_history(Extract(spark, data_dir)[FEED.name])
    return create_scratch_store(spark).save("shipment_status_history", status_history)


def shipment_backlog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of booked and in-transit shipments at the end of each day covered by the feed."""
    return history.compute_daily_backlog(
        Extract(spark, data_dir)[FEED.name],
        Calendar.between(FEED_FIRST_DAY, FEED_LAST_DAY),
    )


def _build_merged_store(
    spark: SparkSession, data_dir: str, tables: Iterable[Table], num_batches: int
) -> Store:
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    store.save_copies(extract, [table.name for table in tables])
    for batch in feed.split_by_receipt(extract[FEED.name], num_batches):
        merge.merge_batch(store, batch)
    return store
