"""Cost analytics: the cost cube and planned versus actual tolls."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.functions.amounts import MONEY_TYPE
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.warehouse.facts import fact_with_date_attributes

_SHIPMENT_DIMENSIONS = ["year", "vehicle_type", "customer_type"]


def cost_cube(star: Tables) -> DataFrame:
    """Build a cube of fact rows, distinct shipments and cost over year, origin region, vehicle type and customer type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which distinguishes
    a subtotal from a true null.

    Only the origin region can vary within a shipment, so shipments are deduplicated at two grains, with and
    without the region, after which their counts are additive. A plain cube with a distinct count would
    shuffle every fact row sixteen times.
    """
    grouping_sets = [
        [*subset, "region"]
        for size in range(4)
        for subset in combinations(_SHIPMENT_DIMENSIONS, size)
    ]
    rollup_mask = (
        8 * F.grouping("year")
        + 2 * F.grouping("vehicle_type")
        + F.grouping("customer_type")
    )
    return (
        _aggregate_base_cuboid(star)
        .groupingSets(grouping_sets, *_SHIPMENT_DIMENSIONS, "region")
        .agg(
            rollup_mask.alias("rolled_up"),
            F.sum("rows").alias("fact_rows"),
            F.sum("shipments").alias("shipments"),
            F.sum("cost").cast(MONEY_TYPE).alias("total_cost"),
        )
        .select(
            (F.col("rolled_up") + 4 * F.col("region.all_regions")).alias("rolled_up"),
            "year",
            "region.origin_region",
            "vehicle_type",
            "customer_type",
            "fact_rows",
            "shipments",
            "total_cost",
        )
    )


def _aggregate_base_cuboid(star: Tables) -> DataFrame:
    """Aggregate by year, vehicle type, customer type and ``region`` (a single origin region or all regions)."""
    shipment_cols = ["shipment_id", *_SHIPMENT_DIMENSIONS]
    return (
        fact_with_date_attributes(star)
        .join(star["dim_route"], "route_key")
        .join(star["dim_vehicle"], "vehicle_key")
        .join(star["dim_customer"], "customer_key")
        .groupingSets(
            [[*shipment_cols, "origin_region"], shipment_cols],
            *shipment_cols,
            "origin_region"
        )
        .agg(
            *alias_columns(
                all_regions=F.grouping("origin_region"),
                rows=F.count("*"),
                cost=F.sum("total_cost"),
            )
        )
        .groupBy(
            *_SHIPMENT_DIMENSIONS,
            F.struct("all_regions", "origin_region").alias("region")
        )
        .agg(
            *alias_columns(
                rows=F.sum("rows"), shipments=F.count("*"), cost=F.sum("cost")
            )
        )
    )


def compute_toll_variance(source: Tables) -> DataFrame:
    """Compare actual and planned tolls by route and departure year.

    Only single-route shipments are included, because a toll cannot be allocated across multiple routes.
    """
    planned_tolls = (
        source["routes"]
        .filter(F.isnotnull("planned_toll"))
        .select("route_id", "planned_toll")
    )
    planned = F.col("planned_total")
    actual = F.col("actual_total")
    return (
        views.departures(source["shipments"])
        .filter(F.isnotnull("toll_cost"))
        .join(views.sole_routes(source), "shipment_id")
        # Tolls have low cardinality per route, so pre-aggregating by value reduces skew in the join to planned tolls.
        .groupBy("route_id", F.year("departed_at").alias("year"), "toll_cost")
        .agg(F.count("*").alias("n"))
        .join(planned_tolls, "route_id")
        .groupBy("route_id", "year")
        .agg(
            F.sum("n").alias("shipments"),
            F.sum(
                F.when(
                    F.col("toll_cost") > F.col("planned_toll"), F.col("n")
                ).otherwise(0)
            ).alias("over_plan"),
            F.sum(F.col("n") * F.col("planned_toll")).alias("planned_total"),
            F.sum(F.col("n") * F.col("toll_cost")).alias("actual_total"),
        )
        .withColumn("variance_ratio", F.when(planned > 0, (actual - planned) / planned))
    )
