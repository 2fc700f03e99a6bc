"""Entry points for running the approximate analyses and the audit sample on an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.text import label
from haulhouse.model.source import SOURCE_TABLES
from haulhouse.operators.combine import union_all
from haulhouse.operators.ranking import stratified_sample
from haulhouse.sketches import summaries
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import create_scratch_store


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per destination region by month, year and all time, from stored sketches."""
    sketches = summaries.monthly_customer_sketches(Extract(spark, data_dir))
    return summaries.customer_reach(
        create_scratch_store(spark).save("customer_sketches", sketches)
    )


def approx_trip_hour_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip hours between each pair of regions."""
    return summaries.trip_hour_quantiles(Extract(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with at least 0.05% of all shipment-route links, using bounded memory."""
    return summaries.find_heavy_hitter_routes(
        Extract(spark, data_dir)["shipment_routes"]
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: missing values, maximum string length and approximate distinct count."""
    extract = Extract(spark, data_dir)
    return union_all(
        summaries.profile_columns(extract[table.name], table) for table in SOURCE_TABLES
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a reproducible, weighted sample of shipments for receipt audits, stratified by vehicle type and year."""
    extract = Extract(spark, data_dir)
    population = (
        extract["shipments"]
        .join(extract["vehicles"], "plate", "left")
        .select(
            "shipment_id", label("vehicle_type"), F.year("departed_at").alias("year")
        )
    )
    return stratified_sample(
        population, ["vehicle_type", "year"], "shipment_id", size, seed
    )
