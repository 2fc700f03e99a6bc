"""Predict dropped shipments and route fan-out in a warehouse load using only the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.amounts import MONEY_TYPE, total_cost
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.warehouse.calendar import Calendar
from haulhouse.warehouse.dimensions import customers_with_location


def count_route_dim_rows(source: Tables) -> DataFrame:
    """Count endpoint centers, customers and route dimension rows (``dim_rows``) per route with known endpoints."""
    origin_centers = (
        source["centers"]
        .groupBy(F.col("location_id").alias("origin_id"))
        .agg(F.count("*").alias("origin_centers"))
    )
    count_columns = ["origin_centers", "destination_centers", "destination_customers"]
    dim_rows = F.greatest("origin_centers", F.lit(1)) * views.destination_multiplicity()
    return (
        views.routes_with_locations(
            source, origin_centers, views.destination_counts(source)
        )
        .select("route_id", *count_columns, dim_rows.alias("dim_rows"))
        .fillna(0, count_columns)
    )


def find_route_fanout(source: Tables) -> DataFrame:
    """Return routes with multiple dimension rows, with counts of their shipment ``links`` and surplus fact rows."""
    link_counts = (
        source["shipment_routes"].groupBy("route_id").agg(F.count("*").alias("links"))
    )
    return (
        count_route_dim_rows(source)
        .filter(F.col("dim_rows") > 1)
        .join(link_counts, "route_id", "left")
        .fillna(0, ["links"])
        .withColumn("surplus_rows", F.col("links") * (F.col("dim_rows") - 1))
    )


def add_exclusion_reason(source: Tables, calendar: Calendar) -> DataFrame:
    """Add the ``reason`` each shipment is excluded from the star schema, or null if none. Routes are not checked."""
    customers = customers_with_location(source).select(
        "customer_id", F.lit(True).alias("has_customer")
    )
    vehicles = source["vehicles"].select("plate", F.lit(True).alias("has_vehicle"))
    departed_at = F.col("departed_at")
    reason = (
        F.when(departed_at.isNull(), "no_departure")
        .when(departed_at < calendar.start, "before_calendar")
        .when(departed_at >= calendar.end, "after_calendar")
        .when(F.isnull("has_customer"), "no_customer")
        .when(F.isnull("has_vehicle"), "no_vehicle")
    )
    shipments = source["shipments"]
    joined = shipments.join(customers, "customer_id", "left").join(
        vehicles, "plate", "left"
    )
    return joined.select(*shipments.columns, reason.alias("reason"))


def find_dropped_shipments(source: Tables, calendar: Calendar) -> DataFrame:
    """Return shipments that produce no fact row, with the first applicable ``reason`` and their ``total_cost``."""
    route_flags = (
        source["shipment_routes"]
        .join(views.routes_with_locations(source), "route_id", "left_semi")
        .groupBy("shipment_id")
        .agg(F.lit(True).alias("has_route"))
    )
    reason = F.coalesce("reason", F.when(F.isnull("has_route"), "no_route"))
    return (
        add_exclusion_reason(source, calendar)
        .join(route_flags, "shipment_id", "left")
        .select(
            "shipment_id",
            reason.alias("reason"),
            total_cost().cast(MONEY_TYPE).alias("total_cost"),
        )
        .filter(F.isnotnull("reason"))
    )
