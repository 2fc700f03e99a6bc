"""Reload the eleven source tables from an extract, enforcing their declared constraints."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.audits import constraints
from haulhouse.model.source import LOAD_LEVELS, SOURCE_TABLES
from haulhouse.model.table import Table, Tables
from haulhouse.operators import conform
from haulhouse.operators.combine import run_in_parallel, row_counts, union_all
from haulhouse.plans.options import STRICT, LoadOptions
from haulhouse.session import bounded_memory
from haulhouse.sources.scratch import materialize, releasing_scratch
from haulhouse.sources.store import Store

QUARANTINE_TABLE = "rejected_rows"
REJECTION_REASONS = ("missing", "limit", "orphan", "repeated")


def reload_source(extract: Tables, store: Store, options: LoadOptions = STRICT) -> None:
    """Overwrite all source tables in one commit, converting empty strings to null and quarantining invalid rows.

    A row is rejected if a required value is ``missing``, else if a value exceeds its ``limit``, else if it
    has no loaded parent (``orphan``). Parent tables load first, so rejections cascade to child rows.
    The remaining rows are deduplicated by primary key: the row whose values sort first is stored, and the
    others are rejected as ``repeated``. The stored tables therefore always satisfy their key constraints.
    """
    with bounded_memory(store.spark), releasing_scratch(), store.transaction():
        store.clear()
        rejected = []
        for level in LOAD_LEVELS:
            rejected += run_in_parallel(
                store.spark, partial(_load_table, extract, store, options), level
            )
        store.replace(QUARANTINE_TABLE, union_all(rejected))


def summarize_load(extract: Tables, store: Store) -> DataFrame:
    """Return per-table counts of rows read, rows loaded and rows rejected for each reason."""
    table_names = [table.name for table in SOURCE_TABLES]
    rejection_counts = (
        F.count_if(F.col("reason") == reason).alias(f"rejected_{reason}")
        for reason in REJECTION_REASONS
    )
    return (
        row_counts(extract, table_names)
        .withColumnRenamed("row_count", "rows_read")
        .join(
            row_counts(store, table_names).withColumnRenamed(
                "row_count", "rows_loaded"
            ),
            "table_name",
        )
        .join(
            store[QUARANTINE_TABLE].groupBy("table_name").agg(*rejection_counts),
            "table_name",
            "left",
        )
        .fillna(0)
    )


def _load_table(
    extract: Tables, store: Store, options: LoadOptions, table: Table
) -> DataFrame:
    """Write the valid rows of one table and return the rejected rows in the quarantine schema."""
    reason = (
        F.when(conform.has_missing_required_value(table), "missing")
        .when(conform.exceeds_any_limit(table), "limit")
        .when(
            conform.any_of(
                F.col(f"unknown_{field.name}") for field in table.references
            ),
            "orphan",
        )
    )
    validated = _flag_unknown_references(extract[table.name], store, table).withColumn(
        "reason", reason
    )
    accepted, duplicates = _split_duplicates(
        validated.filter(F.isnull("reason")).select(table.columns), extract, table
    )
    store.replace(
        table.name, conform.conform(accepted, table), buckets=options.buckets_of(table)
    )
    invalid = validated.filter(F.isnotnull("reason")).select(*table.columns, "reason")
    return invalid.unionByName(
        duplicates.withColumn("reason", F.lit("repeated"))
    ).select(
        F.lit(table.name).alias("table_name"),
        "reason",
        F.to_json(F.struct(*table.columns)).alias("record"),
    )


def _split_duplicates(
    df: DataFrame, extract: Tables, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into one row per key and the remaining duplicates. Only keys are shuffled to detect duplicates."""
    key_cols = list(table.key)
    duplicate_keys = materialize(
        extract[table.name]
        .groupBy(key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(key_cols)
    )
    if duplicate_keys.isEmpty():
        return df, df.limit(0)
    duplicate_rows = materialize(
        df.join(duplicate_keys, key_cols, "left_semi").select(table.columns)
    )
    first_rows = (
        duplicate_rows.groupBy(key_cols)
        .agg(F.min(F.struct(*table.columns)).alias("row"))
        .select("row.*")
    )
    return first_rows.unionByName(
        df.join(duplicate_keys, key_cols, "left_anti")
    ), duplicate_rows.exceptAll(first_rows)


def _flag_unknown_references(
    df: DataFrame, parent_tables: Tables, table: Table
) -> DataFrame:
    """Add an ``unknown_<column>`` flag for each foreign key: true if the value is orphaned, otherwise null.

    The rows are joined to the orphaned keys instead of the parent tables. There are usually few orphans, in
    which case Spark broadcasts them and the wide rows are never shuffled.
    """
    if not table.references:
        return df
    orphans = materialize(
        constraints.orphans(ChainMap({table.name: df}, parent_tables), [table])
    )
    for field in table.references:
        field_orphans = orphans.filter(F.col("child_column") == field.name)
        flags = field_orphans.select(
            F.col("missing_value").alias(field.name),
            F.lit(True).alias(f"unknown_{field.name}"),
        )
        df = df.join(flags, field.name, "left")
    return df
