"""Imputation of missing fuel costs, which the cost reports treat as zero."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.learning.features import clip, add_route_and_vehicle_features
from haulhouse.learning.regression import fit_linear
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.sources.scratch import materialize


def impute_fuel_costs(
    source: Tables, cutoff: date, max_drift_years: float = 20.0
) -> DataFrame:
    """Return ``estimated_cost`` for shipments with no fuel cost and, for validation, those from ``cutoff`` onwards.

    The model regresses log cost per kilometre on distance, fuel economy, load and a linear drift in fuel
    prices. It is trained on shipments before ``cutoff``. Shipments with no departure time or route distance
    are excluded. The time feature is clipped to ``max_drift_years`` on either side of the cutoff, so that
    a mistyped century cannot distort the fit or overflow an estimate.
    """
    years_from_cutoff = (
        F.datediff(clock.to_date("departed_at"), clock.date_literal(cutoff)) / 365.25
    )
    examples = materialize(
        add_route_and_vehicle_features(views.departures(source["shipments"]), source)
        .filter(
            F.isnotnull("distance_km")
            & (F.isnull("fuel_cost") | (F.col("fuel_cost") > 0))
        )
        .select(
            "shipment_id",
            "distance_km",
            "fuel_cost",
            (
                F.isnotnull("fuel_cost")
                & (F.col("departed_at") < clock.start_of_day(cutoff))
            ).alias("is_training"),
            F.log(F.col("fuel_cost") / F.col("distance_km")).alias("log_cost_per_km"),
            F.log("distance_km").alias("log_distance"),
            F.log("fuel_rate").alias("log_fuel_rate"),
            clip(years_from_cutoff, -max_drift_years, max_drift_years).alias("years"),
            "load",
            # Use vehicle type as a proxy for fuel economy when the fuel rate is missing.
            F.when(F.isnull("fuel_rate"), F.col("vehicle_type")).alias("unrated_type"),
        )
    )
    numeric_features = ["log_distance", "log_fuel_rate", "years", "load"]
    model = fit_linear(
        examples.filter("is_training"),
        "log_cost_per_km",
        numeric_features,
        ["unrated_type"],
    )
    estimated_cost = F.col("distance_km") * F.exp("estimate")
    return model.predict(examples.filter(~F.col("is_training")), "estimate").select(
        "shipment_id",
        "distance_km",
        "fuel_cost",
        estimated_cost.alias("estimated_cost"),
    )
