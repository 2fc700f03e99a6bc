"""Entry points for running the twelve reports on an extract.

Each star schema report first loads the tables it needs into a temporary warehouse. To run several reports,
refresh a warehouse once and pass its store to the functions in ``haulhouse.reports.star``.
"""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.star import BRIDGE_CARGO, BRIDGE_CREW, FACT_SHIPMENT
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.reports import source, star
from haulhouse.sources.extract import Extract


def src_cargo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes by destination region and cargo type, from the normalised tables."""
    return source.cargo_volume(Extract(spark, data_dir))


def src_driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average actual versus planned hours by main driver and route, from the normalised tables."""
    return source.driver_performance(Extract(spark, data_dir))


def src_underused_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that departed on fewer than five days of a month, from the normalised tables."""
    return source.underused_vehicles(Extract(spark, data_dir))


def src_cost_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per tonne by origin center, from the normalised tables."""
    return source.cost_per_ton(Extract(spark, data_dir))


def src_monthly_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tolls by month and destination type, from the normalised tables."""
    return source.monthly_tolls(Extract(spark, data_dir))


def src_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes of each month, from the normalised tables."""
    return source.top_routes(Extract(spark, data_dir))


def star_cargo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes by destination region and cargo type, from the star schema."""
    return star.cargo_volume(build_star_from_extract(spark, data_dir, BRIDGE_CARGO))


def star_driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average actual versus planned hours by main driver and route, from the star schema."""
    return star.driver_performance(
        build_star_from_extract(spark, data_dir, BRIDGE_CREW)
    )


def star_underused_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that departed on fewer than five days of a month, from the star schema."""
    return star.underused_vehicles(
        build_star_from_extract(spark, data_dir, FACT_SHIPMENT)
    )


def star_cost_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per tonne by origin center, from the star schema."""
    return star.cost_per_ton(build_star_from_extract(spark, data_dir, BRIDGE_CARGO))


def star_monthly_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive tolls by month and destination type, from the star schema."""
    return star.monthly_tolls(build_star_from_extract(spark, data_dir, FACT_SHIPMENT))


def star_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes of each month, from the star schema."""
    return star.top_routes(build_star_from_extract(spark, data_dir, FACT_SHIPMENT))
