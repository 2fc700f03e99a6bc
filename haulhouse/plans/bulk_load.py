"""Append a batch of new shipments and their links, quarantining records that violate a constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes import feed
from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.text import label
from haulhouse.model.source import FEED_LISTS, SHIPMENTS
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import INSERT
from haulhouse.operators import conform
from haulhouse.operators.combine import run_in_parallel, matching, union_all
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store

LOAD_RESULTS_TABLE = "load_verdicts"
QUARANTINE_TABLE = "refused_records"

LOADED = "loaded"


def append_new_shipments(
    store: Store, batch: DataFrame, master_data: Tables
) -> DataFrame:
    """Load the batch's insert records into the stored shipment and link tables, in one commit.

    Returns each record's load status (``verdict``) and the number of ``links`` it added. The status is the first
    of ``missing``, ``bad_time``, ``limit``, ``orphan`` (checked against ``master_data``), ``exists`` and
    ``repeated`` that applies, otherwise ``loaded``. Results are persisted, so the load is idempotent: a replayed
    record keeps its original status.
    """
    records = feed.deduplicate_records(batch, INSERT)
    with store.batch():
        pending = materialize(
            records.join(store[LOAD_RESULTS_TABLE], "feed_id", "left_anti")
            if LOAD_RESULTS_TABLE in store
            else records
        )
        load_results = store.append(
            LOAD_RESULTS_TABLE,
            _validate_records(pending, store["shipments"], master_data),
        )
        validated = pending.join(load_results.select("feed_id", "verdict"), "feed_id")
        accepted = validated.filter(F.col("verdict") == LOADED)
        inserts = {
            table.name: feed.extract_table_rows(accepted, table)
            for table in feed.CHANGED_TABLES
        }
        inserts[QUARANTINE_TABLE] = validated.filter(F.col("verdict") != LOADED)
        run_in_parallel(
            store.spark, lambda name: store.append(name, inserts[name]), inserts
        )
    return matching(store[LOAD_RESULTS_TABLE], batch, "feed_id")


def _validate_records(
    records: DataFrame, shipments: DataFrame, master_data: Tables
) -> DataFrame:
    existing_ids = matching(shipments, records, "shipment_id").select(
        "shipment_id", F.lit(True).alias("is_taken")
    )
    rejection_reason = (
        F.when(conform.has_missing_required_value(SHIPMENTS), "missing")
        .when(conform.has_unparsable_time(SHIPMENTS), "bad_time")
        .when(conform.exceeds_any_limit(SHIPMENTS), "limit")
        .when(F.col("is_orphan"), "orphan")
        .when(F.col("is_taken"), "exists")
    )
    link_count = sum(
        zero_if_null(F.array_size(F.array_distinct(column)))
        for column in FEED_LISTS.values()
    )
    validated = materialize(
        records.join(_find_orphaned_records(records, master_data), "feed_id", "left")
        .join(existing_ids, "shipment_id", "left")
        .select(
            "feed_id",
            label("shipment_id"),
            rejection_reason.alias("objection"),
            link_count.alias("entries"),
        )
    )

    first_valid = (
        validated.filter(F.isnull("objection"))
        .groupBy("shipment_id")
        .agg(F.min("feed_id").alias("feed_id"))
    )
    return validated.join(
        first_valid.select("feed_id", F.lit(True).alias("is_first")), "feed_id", "left"
    ).select(
        "feed_id",
        "shipment_id",
        F.coalesce(
            "objection", F.when(F.col("is_first"), LOADED), F.lit("repeated")
        ).alias("verdict"),
        zero_if_null(F.when(F.col("is_first"), F.col("entries"))).alias("links"),
    )


def _find_orphaned_records(records: DataFrame, master_data: Tables) -> DataFrame:
    """Find records that reference an unknown customer, vehicle or linked id. Null array elements count as unknown."""
    foreign_keys = [(F.col(field.name), field.parent) for field in SHIPMENTS.references]
    foreign_keys += [
        (F.explode(column), table[table.key[1]].parent)
        for table, column in FEED_LISTS.items()
    ]
    orphans = union_all(
        records.select("feed_id", foreign_key.alias(parent.key[0]))
        .join(master_data[parent.name], parent.key[0], "left_anti")
        .select("feed_id")
        for foreign_key, parent in foreign_keys
    )
    return orphans.distinct().withColumn("is_orphan", F.lit(True))
