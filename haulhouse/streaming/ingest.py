"""Change feed ingestion: deduplicate records, quarantine invalid ones and flag late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes.feed import deduplicate_records, invalid_record_reason
from haulhouse.functions import clock
from haulhouse.operators.combine import run_in_parallel
from haulhouse.sources.store import Store
from haulhouse.streaming.inbox import Inbox

ACCEPTED_TABLE = "accepted_records"
QUARANTINE_TABLE = "quarantined_records"

# A record is late if its received_at is more than this many hours after its changed_at.
LATE_AFTER_HOURS = 48


def land_feed(inbox: Inbox, store: Store) -> None:
    """Append new records to the accepted or quarantine table, both partitioned by ``received_date``.

    A redelivered record keeps its original ``received_at``, so deduplication only checks that date's partition.
    This catches duplicates however late they arrive and needs no streaming state.
    """

    def write_batch(batch: DataFrame) -> None:
        dates = batch.agg(F.collect_set("received_date")).first()[0]
        validated = batch.withColumn("reason", invalid_record_reason())
        is_late = F.col("received_at") > F.col("changed_at") + clock.hours(
            LATE_AFTER_HOURS
        )
        tables = {
            ACCEPTED_TABLE: validated.filter(F.isnull("reason"))
            .drop("reason")
            .withColumn("is_late", is_late),
            QUARANTINE_TABLE: validated.filter(F.isnotnull("reason")),
        }
        run_in_parallel(
            store.spark,
            lambda name: _append_new_records(store, name, tables[name], dates),
            tables,
        )

    inbox.drain(
        inbox.records().withColumn("received_date", clock.to_date("received_at")),
        store,
        write_batch,
    )


def _append_new_records(
    store: Store, name: str, records: DataFrame, dates: list
) -> None:
    if name in store:
        records = records.join(
            store[name].filter(F.col("received_date").isin(dates)),
            "feed_id",
            "left_anti",
        )
    store.append(
        name,
        deduplicate_records(records).hint("rebalance", "received_date"),
        partition_by=["received_date"],
    )


def summarize_daily_ingestion(store: Store) -> DataFrame:
    """Count accepted, late and quarantined records by received date, with the maximum lag of accepted records."""
    lag_hours = clock.elapsed_hours("changed_at", "received_at").alias("lag_hours")
    accepted = store[ACCEPTED_TABLE].select("received_date", "is_late", lag_hours)
    quarantined = store[QUARANTINE_TABLE].select("received_date", "reason")
    return (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(
            F.count("is_late").alias("accepted"),
            F.count_if("is_late").alias("late"),
            F.count("reason").alias("quarantined"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )
