"""Entry points for reading and writing an extract's tables. Stored output is deleted when the application exits."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.changes.feed import deduplicate_records
from haulhouse.model.source import SHIPMENTS, SOURCE_TABLES
from haulhouse.model.vocabulary import INSERT, UPDATE
from haulhouse.operators.combine import row_counts
from haulhouse.operators.conform import conform
from haulhouse.sources.csv_exchange import export_monthly, import_csv
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import create_scratch_store


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "shipments"
) -> DataFrame:
    """Read one table from the extract with its declared schema."""
    return Extract(spark, data_dir)[name]


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the change feed's deduplicated inserts and updates to the shipments schema."""
    records = deduplicate_records(
        Extract(spark, data_dir)["shipment_feed"], INSERT, UPDATE
    )
    return conform(records, SHIPMENTS, keep=["feed_id"])


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipments to a store, converting empty strings to null, and read them back."""
    return create_scratch_store(spark).save(
        SHIPMENTS.name, conform(Extract(spark, data_dir)[SHIPMENTS.name], SHIPMENTS)
    )


def replace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the eleven source tables into a store in one commit, without validation, and return their row counts."""
    store = create_scratch_store(spark)
    store.save_copies(Extract(spark, data_dir), [table.name for table in SOURCE_TABLES])
    return row_counts(store, store)


def shipment_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments after a round trip through monthly CSV files."""
    store = create_scratch_store(spark)
    export_path = export_monthly(
        store, Extract(spark, data_dir)[SHIPMENTS.name], SHIPMENTS, "departed_at"
    )
    return import_csv(store, export_path, SHIPMENTS)
