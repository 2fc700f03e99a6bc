"""The shipment fact table and its two bridge tables. Surrogate keys are looked up in previously stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.functions.amounts import MONEY_TYPE, strict_cast, total_cost
from haulhouse.model.star import FACT_SHIPMENT
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join, with_shuffle_hint
from haulhouse.warehouse.calendar import Calendar

MEASURES = (
    "planned_hours",
    "actual_hours",
    "planned_toll",
    "toll_cost",
    "fuel_cost",
    "other_cost",
    "total_cost",
)


def _with_duration_seconds(shipments: DataFrame) -> DataFrame:
    """Add the transit duration as ``seconds``, so the two timestamps need not be carried through the joins."""
    return shipments.withColumn(
        "seconds", clock.elapsed_seconds("departed_at", "arrived_at")
    )


def _measure_columns() -> list[Column]:
    """Return the seven measure columns for a shipment leg, which must have a ``seconds`` column.

    A value that overflows its target type fails the job.
    """
    derived = {
        "actual_hours": F.col("seconds") / clock.SECONDS_PER_HOUR,
        "total_cost": total_cost(),
    }
    return [
        strict_cast(derived.get(name, name), FACT_SHIPMENT[name].data_type, name)
        for name in MEASURES
    ]


def _route_plans(source: Tables) -> DataFrame:
    return source["routes"].select("route_id", "planned_hours", "planned_toll")


def leg_measures(source: Tables) -> DataFrame:
    """Compute hours, tolls and costs for every shipment on each of its known routes.

    Planned values come from the route. All others come from the shipment and are repeated in full for each route.
    """
    legs = source["shipment_routes"].join(_route_plans(source), "route_id")
    return (
        _with_duration_seconds(source["shipments"])
        .join(legs, "shipment_id")
        .select("shipment_id", "route_id", *_measure_columns())
    )


def non_placeholder_customers(star: Tables) -> DataFrame:
    """Return customer IDs and keys, excluding placeholders, which have no facts until their master data arrives."""
    customers = star["dim_customer"]
    eligible = (
        customers.filter(~F.col("is_placeholder"))
        if "is_placeholder" in customers.columns
        else customers
    )
    return eligible.select("customer_id", "customer_key")


def fact_rows(source: Tables, star: Tables, calendar: Calendar) -> DataFrame:
    """Build the fact rows, one per shipment and route dimension row, without the fact's surrogate key.

    Shipments that fail any of the four dimension lookups are dropped;
    ``audits.star_losses.find_dropped_shipments`` lists them.
    """
    routes = (
        star["dim_route"]
        .select("route_id", "route_key")
        .join(_route_plans(source), "route_id")
    )
    legs = lookup_join(
        with_shuffle_hint(source["shipment_routes"]), routes, ["route_id"]
    )
    return (
        _with_duration_seconds(source["shipments"])
        .filter(calendar.covers("departed_at"))
        .join(
            F.broadcast(star["dim_date"]), clock.to_date("departed_at") == F.col("date")
        )
        .join(non_placeholder_customers(star), "customer_id")
        .join(star["dim_vehicle"].select("plate", "vehicle_key"), "plate")
        .join(with_shuffle_hint(legs), "shipment_id")
        .select(
            "date_key",
            "customer_key",
            "vehicle_key",
            "route_key",
            "shipment_id",
            *_measure_columns()
        )
    )


def crew_bridge(source: Tables, star: Tables) -> DataFrame:
    """Build the fact-to-worker bridge. The role comes from the worker's record and must exist in ``dim_role``."""
    roles = F.broadcast(star["dim_role"].withColumnRenamed("role", "crew_role"))
    workers = (
        source["workers"].join(roles, "crew_role").join(star["dim_worker"], "worker_id")
    )
    assignments = star["fact_shipment"].join(
        with_shuffle_hint(source["shipment_crew"]), "shipment_id"
    )
    return lookup_join(assignments, workers, ["worker_id"]).select(
        "shipment_key", "worker_key", "role_key"
    )


def cargo_bridge(source: Tables, star: Tables) -> DataFrame:
    """Build the fact-to-cargo-type bridge. Each row holds the shipment's full weight, not an allocated share."""
    shipment_cargo = source["shipment_cargo"].join(
        star["dim_cargo_type"], "cargo_type_id"
    )
    return (
        star["fact_shipment"]
        .join(
            with_shuffle_hint(source["shipments"].select("shipment_id", "weight_tons")),
            "shipment_id",
        )
        .join(with_shuffle_hint(shipment_cargo), "shipment_id")
        .select("shipment_key", "cargo_type_key", "weight_tons")
    )


def fact_with_date_attributes(star: Tables) -> DataFrame:
    """Join fact rows to the attributes of their departure date."""
    return star["fact_shipment"].join(F.broadcast(star["dim_date"]), "date_key")


def monthly_control_totals(star: Tables) -> DataFrame:
    """Aggregate fact rows, shipments, cost and bridge rows by departure month, for reconciling two loads."""
    fact = fact_with_date_attributes(star).withColumn(
        "year_month", clock.year_month("date")
    )
    totals = fact.groupBy("year_month").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("shipment_id").alias("shipments"),
        F.sum("total_cost").cast(MONEY_TYPE).alias("total_cost"),
    )
    # lookup_join matches the partitioning the store uses to drop retired rows, so upserted tables are not reshuffled.
    for count_column, bridge in {
        "crew_links": "bridge_crew",
        "cargo_links": "bridge_cargo",
    }.items():
        links = lookup_join(fact, with_shuffle_hint(star[bridge]), ["shipment_key"])
        totals = totals.join(
            links.groupBy("year_month").agg(F.count("*").alias(count_column)),
            "year_month",
            "left",
        )
    return totals.fillna(0, ["crew_links", "cargo_links"])
