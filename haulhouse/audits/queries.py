"""Entry points for running the audits on an extract and its pending change feed."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.audits import plausibility, reconcile, star_losses
from haulhouse.changes.feed import deduplicate_records, explode_links
from haulhouse.defaults import EXTRACT_DAY
from haulhouse.model.source import FEED, FEED_LISTS, SHIPMENTS, SOURCE_TABLES
from haulhouse.model.star import BRIDGE_CARGO, STAR_TABLES
from haulhouse.model.vocabulary import INSERT, UPDATE
from haulhouse.operators.combine import union_all
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.session import bounded_memory
from haulhouse.sources.extract import Extract
from haulhouse.sources.scratch import materialize
from haulhouse.warehouse.calendar import Calendar


def audit_shipment_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with implausible timestamps, amounts or links."""
    return plausibility.find_implausible_shipments(Extract(spark, data_dir))


def audit_route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that fan out in the star schema because centers or customers share a location."""
    return star_losses.find_route_fanout(Extract(spark, data_dir))


def audit_dropped_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments dropped by the warehouse load, with the exclusion reason and total cost."""
    return star_losses.find_dropped_shipments(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY)
    )


def reconcile_cargo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and star tonnage reports, splitting the difference into dropped and duplicated tonnes."""
    return reconcile.compare_cargo_volume_reports(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY)
    )


def reconcile_monthly_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and star toll reports, splitting the difference into negative, dropped and duplicated tolls."""
    return reconcile.compare_toll_reports(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY)
    )


def reconcile_underused_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle-months where dropped shipments make the source and star underuse reports disagree."""
    return reconcile.compare_underuse_reports(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY)
    )


def reconcile_cost_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each center's cost per tonne between the source and star reports."""
    return reconcile.compare_cost_per_ton_reports(
        source_reports.cost_per_ton(Extract(spark, data_dir)),
        star_reports.cost_per_ton(
            build_star_from_extract(spark, data_dir, BRIDGE_CARGO)
        ),
    )
