"""Entry points that train and score the models on an extract. Scored rows are always held out from training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.defaults import FORECAST_START, MODEL_CUTOFF, RECOMMENDATION_CUTOFF
from haulhouse.functions.clock import start_of_day
from haulhouse.learning import (
    anomalies,
    effects,
    forecast,
    fuel,
    recommendations,
    segments,
)
from haulhouse.learning.trips import (
    LateArrivalModel,
    TripHoursModel,
    prepare_completed_trips,
)
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import create_scratch_store


def trip_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned, actual and predicted hours for trips planned after the training period."""
    scored_df = _train_store_and_score(spark, data_dir, TripHoursModel)
    return scored_df.select(
        "shipment_id", "planned_hours", "actual_hours", "predicted_hours"
    )


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arrival probability and actual outcome for trips planned after the training period."""
    scored_df = _train_store_and_score(spark, data_dir, LateArrivalModel)
    return scored_df.select("shipment_id", "is_late", "late_probability")


def driver_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each main driver's pace relative to plan, controlling for route and vehicle type."""
    return effects.estimate_driver_pace(Extract(spark, data_dir))


def fuel_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fuel costs, and estimate recent recorded costs for validation."""
    return fuel.impute_fuel_costs(Extract(spark, data_dir), MODEL_CUTOFF)


def regional_tonnage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a twelve-week forecast of weekly inbound tonnage per region, alongside the actuals."""
    return forecast.forecast_regional_tonnage(Extract(spark, data_dir), FORECAST_START)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by shipment frequency, weight and recency."""
    return segments.segment_customers(Extract(spark, data_dir)["shipments"])


def cargo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three cargo types that each customer has not shipped yet."""
    return recommendations.recommend_cargo(
        Extract(spark, data_dir), RECOMMENDATION_CUTOFF
    )


def shipment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each shipment's hours, fuel, tolls and other costs, given its routes and vehicle."""
    return anomalies.compute_anomaly_scores(Extract(spark, data_dir))


def _train_store_and_score(
    spark: SparkSession,
    data_dir: str,
    model_class: type[TripHoursModel | LateArrivalModel],
) -> DataFrame:
    trips_df = prepare_completed_trips(Extract(spark, data_dir))
    store = create_scratch_store(spark)
    is_training = F.col("planned_departure") < start_of_day(MODEL_CUTOFF)
    model = model_class.fit(trips_df.filter(is_training))
    with store.transaction():
        model.save(store)
    return model.score(trips_df.filter(~is_training))
