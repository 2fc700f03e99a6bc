"""Shared views over the source tables, so that each business term has a single definition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.text import label
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import (
    MAIN_DRIVER,
    SOURCE_DESTINATIONS,
    DestinationLabels,
)
from haulhouse.operators.combine import lookup_join


def trips(shipments: DataFrame) -> DataFrame:
    """Return shipments that arrived after they departed, regardless of status."""
    return shipments.filter(F.col("arrived_at") > F.col("departed_at"))


def departures(shipments: DataFrame) -> DataFrame:
    """Return shipments with a non-null ``departed_at``, regardless of status."""
    return shipments.filter(F.isnotnull("departed_at"))


def cargo_names(source: Tables) -> DataFrame:
    """Return a lookup table of ``cargo_type_id`` and ``cargo_name``."""
    return source["cargo_types"].select("cargo_type_id", label("cargo_name"))


def main_driver_links(source: Tables) -> DataFrame:
    """Return the ``shipment_crew`` rows whose worker has the main driver role."""
    drivers = source["workers"].filter(F.col("crew_role") == MAIN_DRIVER)
    return source["shipment_crew"].join(drivers, "worker_id", "left_semi")


def sole_routes(source: Tables) -> DataFrame:
    """Return ``shipment_id`` and ``route_id`` for shipments with exactly one ``shipment_routes`` row."""
    by_shipment = source["shipment_routes"].groupBy("shipment_id")
    route_counts = by_shipment.agg(
        F.count("*").alias("links"), F.min("route_id").alias("route_id")
    )
    return route_counts.filter(F.col("links") == 1).drop("links")


def endpoint_locations(source: Tables, endpoint: str) -> DataFrame:
    """Return locations with their columns aliased for a route ``endpoint`` (origin or destination).

    The columns are ``<endpoint>_id``, ``<endpoint>_city``, ``<endpoint>_zone`` and ``<endpoint>_region``.
    """
    return source["locations"].select(
        F.col("location_id").alias(f"{endpoint}_id"),
        label("city", f"{endpoint}_city"),
        label("zone_name", f"{endpoint}_zone"),
        label("region_name", f"{endpoint}_region"),
    )


def route_destinations(source: Tables) -> DataFrame:
    """Return ``route_id`` and ``destination_region`` for routes whose destination matches a location."""
    matched_routes = source["routes"].join(
        endpoint_locations(source, "destination"), "destination_id"
    )
    return matched_routes.select("route_id", "destination_region")


def routes_with_locations(
    source: Tables,
    origin_attrs: DataFrame | None = None,
    destination_attrs: DataFrame | None = None,
) -> DataFrame:
    """Join routes to the :func:`endpoint_locations` of both endpoints, dropping routes where either is unmatched.

    ``origin_attrs`` and ``destination_attrs`` are optional extra columns, left-joined on ``origin_id`` and
    ``destination_id`` respectively.
    """
    routes = source["routes"].drop("notes")
    for endpoint, attrs in {
        "origin": origin_attrs,
        "destination": destination_attrs,
    }.items():
        locations = endpoint_locations(source, endpoint)
        routes = lookup_join(
            routes,
            (
                locations
                if attrs is None
                else locations.join(attrs, f"{endpoint}_id", "left")
            ),
            [f"{endpoint}_id"],
        )
    return routes


def route_lanes(source: Tables) -> DataFrame:
    """Return ``route_id``, ``origin_region`` and ``destination_region`` for routes with both endpoints matched."""
    return routes_with_locations(source).select(
        "route_id", "origin_region", "destination_region"
    )


def destination_counts(source: Tables) -> DataFrame:
    """Count ``destination_centers`` and ``destination_customers`` for each ``destination_id`` that has any."""
    centers = source["centers"].select("location_id", F.lit(True).alias("is_center"))
    customers = source["freight_customers"].select(
        "location_id", F.lit(False).alias("is_center")
    )
    return (
        centers.unionByName(customers)
        .groupBy(F.col("location_id").alias("destination_id"))
        .agg(
            F.count_if("is_center").alias("destination_centers"),
            F.count_if(~F.col("is_center")).alias("destination_customers"),
        )
    )


def destination_type(labels: DestinationLabels) -> Column:
    """Classify a destination from its :func:`destination_counts`. Customers take precedence over centers."""
    return (
        F.when(F.col("destination_customers") > 0, labels.customer)
        .when(F.col("destination_centers") > 0, labels.center)
        .otherwise(labels.neither)
    )


def destination_multiplicity() -> Column:
    """Return a route's join fan-out: centers times customers at its destination, each counted as at least 1."""
    return F.greatest("destination_centers", F.lit(1)) * F.greatest(
        "destination_customers", F.lit(1)
    )


def route_destination_types(source: Tables) -> DataFrame:
    """Return each ``route_id`` with its source-model ``destination_type`` label and its fan-out as ``copies``."""
    return lookup_join(
        source["routes"], destination_counts(source), ["destination_id"], "left"
    ).select(
        "route_id",
        destination_type(SOURCE_DESTINATIONS).alias("destination_type"),
        destination_multiplicity().alias("copies"),
    )
