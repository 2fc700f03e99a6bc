"""Validate, deduplicate and apply change feed records."""

from __future__ import annotations

from collections import ChainMap
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.text import is_empty
from haulhouse.model.source import FEED_LISTS, SHIPMENTS
from haulhouse.model.table import Table, Tables
from haulhouse.model.vocabulary import DELETE, INSERT, UPDATE
from haulhouse.operators.conform import conform

# Target tables of the change feed. Each record replaces all rows for its shipment in these tables.
CHANGED_TABLES = (SHIPMENTS, *FEED_LISTS)


def invalid_record_reason() -> Column:
    """Return the reason a record is invalid, or null if it is valid. Deletes require only ``shipment_id``."""
    op = F.col("op")
    return (
        F.when(op.isNull() | ~op.isin(INSERT, UPDATE, DELETE), "unknown_op")
        .when(is_empty("shipment_id"), "no_shipment_id")
        .when(op == DELETE, None)
        .when(is_empty("customer_id"), "no_customer_id")
        .when(is_empty("plate"), "no_plate")
    )


def usable(feed: DataFrame) -> DataFrame:
    """Return the valid records, including redelivered duplicates."""
    return feed.filter(invalid_record_reason().isNull())


def get_invalid_records(feed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with their rejection ``reason``."""
    return deduplicate_records(
        feed.withColumn("reason", invalid_record_reason()).filter(F.isnotnull("reason"))
    )


def deduplicate_records(feed: DataFrame, *ops: str) -> DataFrame:
    """Deduplicate records by ``feed_id``, keeping only the operations in ``ops`` if any are given."""
    return (feed.filter(F.col("op").isin(*ops)) if ops else feed).dropDuplicates(
        ["feed_id"]
    )


def version() -> Column:
    """Return the sort key for a shipment's changes: source event time, with ``feed_id`` as the tiebreaker."""
    return F.struct("changed_at", "feed_id")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid record per shipment. All input columns are shuffled, so drop unused ones first."""
    payload = F.struct(*(column for column in feed.columns if column != "shipment_id"))
    latest_changes = (
        usable(feed)
        .groupBy("shipment_id")
        .agg(F.max_by(payload, version()).alias("record"))
    )
    return latest_changes.select("shipment_id", "record.*")


def explode_links(
    records: DataFrame, link_table: Table, *, distinct: bool = True
) -> DataFrame:
    """Explode the array column for ``link_table`` into one link row per non-empty element."""
    linked_ids = F.col(FEED_LISTS[link_table])
    key_column = link_table.key[1]
    links = records.select(
        "shipment_id",
        F.explode(F.array_distinct(linked_ids) if distinct else linked_ids).alias(
            key_column
        ),
    )
    return links.filter(~is_empty(key_column))


def extract_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Convert valid records into rows for one of the :data:`CHANGED_TABLES`. Deletes produce no rows."""
    upserts = records.filter(F.col("op") != DELETE)
    return (
        conform(upserts, SHIPMENTS)
        if table == SHIPMENTS
        else explode_links(upserts, table)
    )


def apply_changes(source: Tables, latest_changes: DataFrame) -> Tables:
    """Return the source tables with ``latest_changes`` (one record per shipment) applied. Nothing is written."""
    updated_tables = {
        table.name: source[table.name]
        .join(latest_changes, "shipment_id", "left_anti")
        .unionByName(extract_table_rows(latest_changes, table))
        for table in CHANGED_TABLES
    }
    return ChainMap(updated_tables, source)


def split_by_receipt(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an archived feed into at most ``num_batches`` consecutive ``received_at`` ranges of similar row count."""
    if num_batches < 2:
        return [feed]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = feed.agg(
        F.percentile_approx("received_at", fractions).cast("array<string>")
    ).first()[0]
    boundaries = [
        F.lit(quantile).cast("timestamp_ntz")
        for quantile in dict.fromkeys(quantiles or [])
    ]
    before_boundary = [
        F.lit(False),
        *(F.col("received_at") < boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        feed.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_boundary)
    ]
