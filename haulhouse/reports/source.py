"""The six reports built on the normalised source tables. None of them filters on shipment status."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.functions.amounts import total_cost
from haulhouse.functions.text import full_name, label, format_plain_number
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import MAIN_DRIVER
from haulhouse.operators.combine import with_shuffle_hint
from haulhouse.operators.ranking import top_with_ties
from haulhouse.reports import shared


def cargo_volume(source: Tables) -> DataFrame:
    """Return total tonnes by destination region and cargo name.

    A shipment's full weight is counted once per cargo type and route, so the totals exceed the weight
    actually shipped. Use ``analytics.cargo.allocate_cargo_volume`` to split the weight instead.
    """
    legs = with_shuffle_hint(source["shipment_routes"]).join(
        views.route_destinations(source), "route_id"
    )
    loads = (
        source["shipments"]
        .join(with_shuffle_hint(legs), "shipment_id")
        .join(with_shuffle_hint(source["shipment_cargo"]), "shipment_id")
        .join(views.cargo_names(source), "cargo_type_id")
    )
    return shared.tons_by_region_and_cargo(loads)


def driver_performance(source: Tables, role: str = MAIN_DRIVER) -> DataFrame:
    """Compare unrounded trip hours with the route's planned hours, by worker name and route name."""
    drivers = (
        source["workers"]
        .filter(F.col("crew_role") == role)
        .select("worker_id", full_name().alias("driver"))
    )
    routes = source["routes"].select("route_id", label("route_name"), "planned_hours")
    shipment_drivers = with_shuffle_hint(source["shipment_crew"]).join(
        drivers, "worker_id"
    )
    shipment_routes = with_shuffle_hint(source["shipment_routes"]).join(
        routes, "route_id"
    )
    legs = (
        source["shipments"]
        .select(
            "shipment_id",
            clock.elapsed_seconds("departed_at", "arrived_at").alias("seconds"),
        )
        .join(with_shuffle_hint(shipment_drivers), "shipment_id")
        .join(with_shuffle_hint(shipment_routes), "shipment_id")
    )
    planned_seconds = F.col("planned_hours").cast("long") * clock.SECONDS_PER_HOUR
    return shared.hours_by_driver_and_route(
        legs, planned_seconds, F.col("seconds"), clock.SECONDS_PER_HOUR
    )


def underused_vehicles(
    source: Tables, below_days: int = shared.UNDERUSED_THRESHOLD_DAYS
) -> DataFrame:
    """Return vehicles that departed on fewer than ``below_days`` days in a month, in chronological order.

    Months with no departures are omitted; ``analytics.fleet.compute_monthly_utilization`` includes them.
    """
    underused_months = (
        views.departures(source["shipments"])
        .groupBy("plate", clock.truncate_to_month("departed_at").alias("month"))
        .agg(clock.count_distinct_days("departed_at").alias("active_days"))
        .filter(F.col("active_days") < below_days)
    )
    return (
        underused_months.join(source["vehicles"], "plate")
        .orderBy("month", "active_days")
        .select(
            "plate",
            label("vehicle_type"),
            label("model"),
            clock.format_year("month").alias("year"),
            clock.month_name("month").alias("month_name"),
            "active_days",
        )
    )


def cost_per_ton(source: Tables) -> DataFrame:
    """Return the cost per tonne by origin distribution center name, excluding shipments with a null weight."""
    # Pre-aggregate by route and then by origin, so a high-volume hub is a single row in the join to centers.
    totals_by_origin = (
        source["shipments"]
        .filter(F.isnotnull("weight_tons"))
        .join(with_shuffle_hint(source["shipment_routes"]), "shipment_id")
        .groupBy("route_id")
        .agg(F.sum(total_cost()).alias("cost"), F.sum("weight_tons").alias("tons"))
        .join(source["routes"], "route_id")
        .groupBy(F.col("origin_id").alias("location_id"))
        .agg(F.sum("cost").alias("cost"), F.sum("tons").alias("tons"))
    )
    centers = source["centers"].select("location_id", label("center_name"))
    return shared.cost_per_ton_by_center(totals_by_origin.join(centers, "location_id"))


def monthly_tolls(source: Tables) -> DataFrame:
    """Return total tolls by departure month and destination type, formatted as strings.

    A toll is counted for each route of its shipment, once per center-customer pair at the destination.
    """
    return (
        views.departures(source["shipments"])
        .select(
            "shipment_id",
            clock.truncate_to_month("departed_at").alias("month"),
            "toll_cost",
        )
        .join(with_shuffle_hint(source["shipment_routes"]), "shipment_id")
        .groupBy("route_id", "month")
        .agg(F.sum("toll_cost").cast("decimal(19,0)").alias("tolls"))
        .join(views.route_destination_types(source), "route_id")
        .groupBy("month", "destination_type")
        .agg(F.sum(F.col("tolls") * F.col("copies")).alias("tolls"))
        .orderBy("month", "destination_type")
        .select(
            F.concat_ws(
                "-", clock.format_year("month"), clock.month_name("month")
            ).alias("month_label"),
            "destination_type",
            format_plain_number("tolls").alias("total_tolls"),
        )
    )


def top_routes(source: Tables, ranks: int = shared.TOP_ROUTE_RANKS) -> DataFrame:
    """Return each month's busiest routes, including ties. Routes with unmatched endpoints are ranked, then dropped."""
    shipment_counts = (
        views.departures(source["shipments"])
        .select("shipment_id", clock.truncate_to_month("departed_at").alias("month"))
        .join(with_shuffle_hint(source["shipment_routes"]), "shipment_id")
        .groupBy("month", "route_id")
        .agg(F.count("*").alias("shipments"))
    )
    return (
        top_with_ties(shipment_counts, ["month"], "shipments", ranks, "route_rank")
        .join(source["routes"], "route_id")
        .join(views.endpoint_locations(source, "origin"), "origin_id")
        .join(views.endpoint_locations(source, "destination"), "destination_id")
        .select(
            clock.year_month("month").alias("year_month"),
            "route_rank",
            label("route_name"),
            "origin_city",
            "destination_city",
            "shipments",
        )
        .orderBy("year_month", "route_rank")
    )


def all_reports(
    options: shared.ReportOptions,
) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the six report functions, keyed by published name."""
    return {
        "src_cargo_volume": cargo_volume,
        "src_driver_performance": partial(driver_performance, role=options.role),
        "src_underused_vehicles": partial(
            underused_vehicles, below_days=options.below_days
        ),
        "src_cost_per_ton": cost_per_ton,
        "src_monthly_tolls": monthly_tolls,
        "src_top_routes": partial(top_routes, ranks=options.ranks),
    }
