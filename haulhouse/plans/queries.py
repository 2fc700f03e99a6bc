"""Run the load jobs on an extract, writing to temporary storage that lasts until the application exits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.changes import feed
from haulhouse.defaults import EXTRACT_DAY, FEED_LAST_DAY, FEED_MONTH_ENDS
from haulhouse.model.source import FEED
from haulhouse.model.star import DIM_CUSTOMER, STAR_TABLES
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import INSERT, UPDATE
from haulhouse.operators.combine import row_counts
from haulhouse.plans import archive
from haulhouse.plans.bulk_load import append_new_shipments
from haulhouse.plans.options import STRICT
from haulhouse.plans.publish import run_full_pipeline, publish
from haulhouse.plans.refresh import (
    build_star_from_extract,
    build_partial_star,
    refresh,
    resume,
)
from haulhouse.plans.source_reload import summarize_load, reload_source
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.reports.shared import ReportOptions
from haulhouse.session import bounded_memory
from haulhouse.sources.extract import Extract, with_distinct_links
from haulhouse.sources.scratch import materialize, create_scratch_folder
from haulhouse.sources.store import create_scratch_store
from haulhouse.warehouse.calendar import Calendar
from haulhouse.warehouse.facts import monthly_control_totals


def source_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eleven source tables with constraints enforced and return counts of rows read, loaded and rejected."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    reload_source(extract, store)
    return summarize_load(extract, store)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new shipments to copies of the shipment tables and return each record's load status."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    store.save_copies(extract, [table.name for table in feed.CHANGED_TABLES])
    return append_new_shipments(store, extract[FEED.name], extract)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with integrity checks and return the row counts of the ten star schema tables."""
    star = refresh(
        spark,
        _read_star_source(spark, data_dir),
        create_scratch_folder(spark, "star"),
        Calendar(EXTRACT_DAY),
    )
    return row_counts(star, star)


def refresh_warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the fact stage, resume it and return the monthly control totals."""
    root = create_scratch_folder(spark, "star")
    refresh(
        spark,
        _read_star_source(spark, data_dir),
        root,
        Calendar(EXTRACT_DAY),
        stop_after="fact",
    )
    return monthly_control_totals(
        resume(spark, _read_star_source(spark, data_dir), root)
    ).drop("shipments")


def shipment_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive shipments that predate the warehouse calendar and return every shipment's storage location."""
    store = create_scratch_store(spark)
    store.save_copies(
        Extract(spark, data_dir), [table.name for table in feed.CHANGED_TABLES]
    )
    archive.archive_expired(store, Calendar(EXTRACT_DAY))
    return archive.locate_shipments(store)


def src_reports_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports on the normalised tables and return their row counts."""
    return publish(
        source_reports.all_reports(ReportOptions()),
        Extract(spark, data_dir),
        create_scratch_store(spark),
    )


def star_reports_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema once, publish its six reports and return their row counts."""
    star = build_star_from_extract(spark, data_dir, *STAR_TABLES)
    return publish(
        star_reports.all_reports(ReportOptions()), star, create_scratch_store(spark)
    )


def load_refresh_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from extract to published reports and return the row counts of all 33 outputs."""
    extract = Extract(spark, data_dir)
    root = create_scratch_folder(spark, "run")
    return run_full_pipeline(
        spark, extract, root, Calendar(EXTRACT_DAY), STRICT, ReportOptions()
    )


def _read_star_source(spark: SparkSession, data_dir: str) -> Tables:
    return with_distinct_links(Extract(spark, data_dir))
