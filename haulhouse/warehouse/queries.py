"""Queries that load individual star schema tables from an extract. Results are read from a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.defaults import EXTRACT_DAY
from haulhouse.functions.clock import to_date
from haulhouse.model import star as model
from haulhouse.model.source import SHIPMENT_CARGO, SHIPMENT_CREW, SHIPMENT_ROUTES
from haulhouse.model.table import Tables
from haulhouse.operators.keys import with_dense_key
from haulhouse.plans.refresh import build_star_from_extract, build_partial_star
from haulhouse.sources.extract import Extract, with_distinct_links
from haulhouse.warehouse import facts
from haulhouse.warehouse.calendar import Calendar, date_dimension


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shipment a gap-free, deterministic surrogate key, ordered by ID."""
    ids = Extract(spark, data_dir)["shipments"].select("shipment_id")
    return with_dense_key(ids, ["shipment_id"], "shipment_key").select(
        "shipment_id", "shipment_key"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension covering all shipments: every day from the first departure to the last."""
    departure_date = to_date("departed_at")
    date_range = Extract(spark, data_dir)["shipments"].agg(
        F.min(departure_date).alias("first"), F.max(departure_date).alias("last")
    )
    offsets = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    )
    return date_dimension(offsets.select(F.date_add("first", "offset").alias("date")))


def dim_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role dimension, with the number of workers in each role."""
    worker_counts = (
        Extract(spark, data_dir)["workers"]
        .groupBy(F.col("crew_role").alias("role"))
        .count()
    )
    roles = build_star_from_extract(spark, data_dir, model.DIM_ROLE)["dim_role"]
    return roles.join(worker_counts, "role", "left").select(
        "role_key", "role", F.coalesce("count", F.lit(0)).alias("workers")
    )


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension."""
    return build_star_from_extract(spark, data_dir, model.DIM_VEHICLE)["dim_vehicle"]


def dim_cargo_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cargo type dimension."""
    return build_star_from_extract(spark, data_dir, model.DIM_CARGO_TYPE)[
        "dim_cargo_type"
    ]


def dim_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker dimension, with full names."""
    return build_star_from_extract(spark, data_dir, model.DIM_WORKER)["dim_worker"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with each customer's city and region."""
    return build_star_from_extract(spark, data_dir, model.DIM_CUSTOMER)["dim_customer"]


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dimension, with origin center, location attributes and destination type."""
    return build_star_from_extract(spark, data_dir, model.DIM_ROUTE)["dim_route"]


def shipment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned and actual hours, tolls and costs for every shipment on each of its routes."""
    return facts.leg_measures(Extract(spark, data_dir))


def fact_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment fact table, with its four dimension keys resolved to natural keys for readability."""
    star = build_star_from_extract(spark, data_dir, model.FACT_SHIPMENT)
    id_columns = [
        "shipment_key",
        "shipment_id",
        "departure_date",
        "customer_id",
        "plate",
        "route_id",
    ]
    return (
        facts.fact_with_date_attributes(star)
        .join(star["dim_customer"], "customer_key")
        .join(star["dim_vehicle"], "vehicle_key")
        .join(star["dim_route"], "route_key")
        .withColumnRenamed("date", "departure_date")
        .select(*id_columns, "origin_center", *facts.MEASURES)
    )


def bridge_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge from fact rows to workers and roles, with natural keys for readability."""
    source = with_distinct_links(
        Extract(spark, data_dir), [SHIPMENT_ROUTES, SHIPMENT_CREW]
    )
    star = build_partial_star(spark, source, Calendar(EXTRACT_DAY), model.BRIDGE_CREW)
    return (
        star["bridge_crew"]
        .join(F.broadcast(star["dim_role"]), "role_key")
        .join(star["dim_worker"], "worker_key")
        .join(_fact_ids(star), "shipment_key")
        .select("shipment_key", "shipment_id", "route_id", "worker_id", "role")
    )


def bridge_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge from fact rows to cargo types, with natural keys for readability."""
    source = with_distinct_links(
        Extract(spark, data_dir), [SHIPMENT_ROUTES, SHIPMENT_CARGO]
    )
    star = build_partial_star(spark, source, Calendar(EXTRACT_DAY), model.BRIDGE_CARGO)
    return (
        star["bridge_cargo"]
        .join(_fact_ids(star), "shipment_key")
        .join(star["dim_cargo_type"], "cargo_type_key")
        .select(
            "shipment_key", "shipment_id", "route_id", "cargo_type_id", "weight_tons"
        )
    )


def _fact_ids(star: Tables) -> DataFrame:
    return (
        star["fact_shipment"]
        .join(star["dim_route"], "route_key")
        .select("shipment_key", "shipment_id", "route_id")
    )
