"""Route and vehicle features that are available before a shipment departs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.text import label
from haulhouse.model.table import Tables


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` so that a single outlier cannot dominate a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def add_route_and_vehicle_features(
    shipments: DataFrame, source: Tables, *longest_route_columns: str
) -> DataFrame:
    """Left join route and vehicle features onto shipments. Missing features are null and no rows are dropped.

    Adds the route aggregates ``legs``, ``distance_km``, ``route_hours`` and ``planned_toll``, any
    ``longest_route_columns``, and ``vehicle_type``, ``fuel_rate`` and ``load``. ``load`` is tanh(weight / capacity),
    which tracks the ratio for typical loads and saturates at 1 for a mistyped weight.
    """

    def positive_or_null(column: str) -> Column:
        return F.when(F.col(column) > 0, F.col(column))

    routes = (
        source["shipment_routes"]
        .join(source["routes"], "route_id")
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("legs"),
            F.sum(positive_or_null("distance_km")).alias("distance_km"),
            F.sum(positive_or_null("planned_hours")).alias("route_hours"),
            F.sum("planned_toll").alias("planned_toll"),
            *(
                F.max_by(column, F.struct("distance_km", "route_id")).alias(column)
                for column in longest_route_columns
            ),
        )
    )
    vehicles = source["vehicles"].select(
        "plate",
        label("vehicle_type"),
        F.when(F.col("fuel_rate") < math.inf, positive_or_null("fuel_rate")).alias(
            "fuel_rate"
        ),
        positive_or_null("capacity_tons").cast("double").alias("capacity_tons"),
    )
    load = F.tanh(
        positive_or_null("weight_tons").cast("double") / F.col("capacity_tons")
    )
    return (
        shipments.join(vehicles, "plate", "left")
        .join(routes, "shipment_id", "left")
        .withColumn("load", load)
    )
