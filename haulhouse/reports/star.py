"""The six reports built on the star schema. They aggregate by surrogate key before joining dimension attributes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.clock import count_distinct_days
from haulhouse.functions.text import format_plain_number
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import MAIN_DRIVER
from haulhouse.operators.combine import with_shuffle_hint
from haulhouse.operators.ranking import top_with_ties
from haulhouse.reports import shared
from haulhouse.warehouse.facts import fact_with_date_attributes


def cargo_volume(star: Tables) -> DataFrame:
    """Return total tonnes by destination region and cargo name, using the cargo bridge's unallocated weights."""
    regions = star["dim_route"].select("route_key", "destination_region")
    loads = (
        star["fact_shipment"]
        .join(with_shuffle_hint(star["bridge_cargo"]), "shipment_key")
        .groupBy("route_key", "cargo_type_key")
        .agg(F.sum("weight_tons").alias("weight_tons"))
        .join(regions, "route_key")
        .join(star["dim_cargo_type"], "cargo_type_key")
    )
    return shared.tons_by_region_and_cargo(loads)


def driver_performance(star: Tables, role: str = MAIN_DRIVER) -> DataFrame:
    """Compare stored trip hours (rounded to 2 decimals) with planned hours, by worker name and route name."""
    crew_in_role = star["bridge_crew"].join(
        star["dim_role"].filter(F.col("role") == role), "role_key", "left_semi"
    )
    drivers = star["dim_worker"].select(
        "worker_key", F.col("full_name").alias("driver")
    )
    legs = (
        star["fact_shipment"]
        .join(with_shuffle_hint(crew_in_role), "shipment_key")
        .join(drivers, "worker_key")
        .join(star["dim_route"], "route_key")
    )
    return shared.hours_by_driver_and_route(
        legs, F.col("planned_hours"), F.col("actual_hours"), 1
    )


def underused_vehicles(
    star: Tables, below_days: int = shared.UNDERUSED_THRESHOLD_DAYS
) -> DataFrame:
    """Return vehicles that departed on fewer than ``below_days`` days in a month. Months sort alphabetically."""
    return (
        fact_with_date_attributes(star)
        .groupBy("vehicle_key", "year", "month_name")
        .agg(count_distinct_days("date").alias("active_days"))
        .filter(F.col("active_days") < below_days)
        .join(star["dim_vehicle"], "vehicle_key")
        .select("plate", "vehicle_type", "model", "year", "month_name", "active_days")
        .orderBy("year", "month_name", "active_days")
    )


def cost_per_ton(star: Tables) -> DataFrame:
    """Return the cost per tonne by named origin center. A fact row's cost and weight count once per cargo type."""
    centers = star["dim_route"].select(
        "route_key", F.col("origin_center").alias("center_name")
    )
    costs = (
        star["fact_shipment"]
        .join(with_shuffle_hint(star["bridge_cargo"]), "shipment_key")
        .groupBy("route_key")
        .agg(F.sum("total_cost").alias("cost"), F.sum("weight_tons").alias("tons"))
        .join(centers.filter(F.isnotnull("center_name")), "route_key")
    )
    return shared.cost_per_ton_by_center(costs)


def monthly_tolls(star: Tables) -> DataFrame:
    """Sum positive tolls by month and destination type, formatted as strings and ordered by earliest departure."""
    return (
        fact_with_date_attributes(star)
        .filter(F.col("toll_cost") > 0)
        .groupBy("route_key", "year", "month_name")
        .agg(F.sum("toll_cost").alias("tolls"), F.min("date").alias("first_day"))
        .join(star["dim_route"], "route_key")
        .groupBy("year", "month_name", "destination_type")
        .agg(
            format_plain_number(F.sum("tolls")).alias("total_tolls"),
            F.min("first_day").alias("first_day"),
        )
        .orderBy("year", "first_day", "destination_type")
        .drop("first_day")
    )


def top_routes(star: Tables, ranks: int = shared.TOP_ROUTE_RANKS) -> DataFrame:
    """Return each month's busiest routes by ``route_key``, including ties. Months sort alphabetically."""
    shipment_counts = (
        fact_with_date_attributes(star)
        .groupBy("year", "month_name", "route_key")
        .agg(F.count("*").alias("shipments"))
    )
    return (
        top_with_ties(
            shipment_counts, ["year", "month_name"], "shipments", ranks, "route_rank"
        )
        .join(star["dim_route"], "route_key")
        .select(
            "year",
            "month_name",
            "route_rank",
            "route_name",
            "origin_city",
            "destination_city",
            "shipments",
        )
        .orderBy("year", "month_name", "route_rank")
    )


def all_reports(
    options: shared.ReportOptions,
) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the six report functions, keyed by published name."""
    return {
        "star_cargo_volume": cargo_volume,
        "star_driver_performance": partial(driver_performance, role=options.role),
        "star_underused_vehicles": partial(
            underused_vehicles, below_days=options.below_days
        ),
        "star_cost_per_ton": cost_per_ton,
        "star_monthly_tolls": monthly_tolls,
        "star_top_routes": partial(top_routes, ranks=options.ranks),
    }
