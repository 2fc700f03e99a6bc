"""Predicts trip duration and late arrival from features available at booking time.

Both models are based on a trip's *pace*, log(actual hours / planned hours). A linear model estimates the
effects of vehicle, load, distance and departure time. Its residuals are aggregated into a table of route
and vehicle group effects (``habits``), so the model scales to millions of routes without holding them in memory.
"""

from __future__ import annotations

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import record
from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.clock import elapsed_hours
from haulhouse.learning.features import clip, add_route_and_vehicle_features
from haulhouse.learning.regression import RegressionModel, fit_linear, fit_logistic
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store

_NUMERIC_FEATURES = [
    "log_planned_hours",
    "log_distance",
    "log_route_hours",
    "shortness",
    "legs",
    "load",
]
_CATEGORICAL_FEATURES = ["vehicle_type", "destination_zone", "hour", "weekday", "month"]
_GROUP_EFFECT_COLUMNS = ["route_id", "plate"]

# Pseudo-count of zero-residual trips per route or vehicle, which shrinks effects based on few trips toward 0.
_PRIOR_TRIPS = 3


def build_booking_features(shipments_df: DataFrame, source: Tables) -> DataFrame:
    """Build model features for shipments with a valid schedule, including outcomes where available."""
    planned_df = shipments_df.filter(
        F.col("planned_arrival") > F.col("planned_departure")
    )
    routes_df = source["routes"].join(
        views.endpoint_locations(source, "destination"), "destination_id", "left"
    )
    enriched_source = ChainMap({"routes": routes_df}, source)
    planned_hours = elapsed_hours("planned_departure", "planned_arrival")
    return add_route_and_vehicle_features(
        planned_df, enriched_source, "route_id", "destination_zone"
    ).select(
        "shipment_id",
        "planned_departure",
        planned_hours.alias("planned_hours"),
        elapsed_hours("departed_at", "arrived_at").alias("actual_hours"),
        (F.col("arrived_at") > F.col("planned_arrival")).alias("is_late"),
        F.log(planned_hours).alias("log_planned_hours"),
        F.log("distance_km").alias("log_distance"),
        F.log("route_hours").alias("log_route_hours"),
        (1 / (1 + planned_hours)).alias("shortness"),
        F.hour("planned_departure").alias("hour"),
        F.weekday("planned_departure").alias("weekday"),
        F.month("planned_departure").alias("month"),
        "legs",
        "load",
        "vehicle_type",
        "destination_zone",
        *_GROUP_EFFECT_COLUMNS,
    )


def prepare_completed_trips(source: Tables, max_pace: float = 1.5) -> DataFrame:
    """Materialize the :func:`build_booking_features` columns and ``pace`` of completed trips for training.

    Pace is clipped to +/- ``max_pace`` (by default a factor of 4.5 from plan), because larger outliers are usually
    mistyped dates. Predictions are not clipped.
    """
    pace = clip(
        F.log(F.col("actual_hours") / F.col("planned_hours")), -max_pace, max_pace
    )
    return materialize(
        build_booking_features(views.trips(source["shipments"]), source).withColumn(
            "pace", pace
        )
    )


@dataclass(frozen=True)
class TripHoursModel:
    """Predicts trip hours from :func:`build_booking_features` output. Outcome columns are used only for training."""

    regression: RegressionModel
    habits: DataFrame

    @classmethod
    def fit(cls, trips_df: DataFrame) -> TripHoursModel:
        """Train on the output of :func:`prepare_completed_trips`."""
        regression = fit_linear(
            trips_df, "pace", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
        )
        effects_df = (
            regression.predict(trips_df, "typical_pace")
            .select(
                F.posexplode(F.array(*_GROUP_EFFECT_COLUMNS)).alias("kind", "id"),
                _pace_residual().alias("surprise"),
            )
            .groupBy("kind", "id")
            .agg(record(surprise=F.sum("surprise"), trips=F.count("*")).alias("habit"))
        )
        return cls(regression, materialize(effects_df))

    @classmethod
    def load(cls, store: Store) -> TripHoursModel:
        return cls(RegressionModel.load(store, "pace_regression"), store["pace_habits"])

    def save(self, store: Store) -> None:
        """Save the model, replacing the stored version on the store's next commit."""
        store.replace("pace_habits", self.habits)
        self.regression.save(store, "pace_regression")

    def score(self, bookings_df: DataFrame) -> DataFrame:
        """Add a ``predicted_hours`` column."""
        predicted_hours = F.col("planned_hours") * F.exp("expected_pace")
        return self.with_expected_pace(bookings_df).withColumn(
            "predicted_hours", predicted_hours
        )

    def with_expected_pace(
        self, bookings_df: DataFrame, *, trained_on: bool = False
    ) -> DataFrame:
        """Add an ``expected_pace`` column. Set ``trained_on`` for training rows to use leave-one-out group effects."""
        df = self.regression.predict(bookings_df, "typical_pace")
        excluded_residual, excluded_trips = (
            (_pace_residual(), 1) if trained_on else (0, 0)
        )
        pace = F.col("typical_pace")
        for group_index, column in enumerate(_GROUP_EFFECT_COLUMNS):
            effects_df = (
                self.habits.filter(F.col("kind") == group_index)
                .select("id", "habit")
                .toDF(column, f"{column}_habit")
            )
            df = df.join(effects_df, column, "left")
            stats = F.col(f"{column}_habit")
            pace += zero_if_null(
                (stats["surprise"] - excluded_residual)
                / (stats["trips"] - excluded_trips + _PRIOR_TRIPS)
            )
        return df.select(*bookings_df.columns, pace.alias("expected_pace"))


@dataclass(frozen=True)
class LateArrivalModel:
    """Predicts late-arrival probability from expected pace and trip length, as short trips have less schedule slack."""

    hours: TripHoursModel
    risk: RegressionModel

    @classmethod
    def fit(cls, trips_df: DataFrame) -> LateArrivalModel:
        """Train on the output of :func:`prepare_completed_trips`."""
        hours_model = TripHoursModel.fit(trips_df)
        feature_cols = ["expected_pace", "shortness"]
        pace_df = hours_model.with_expected_pace(trips_df, trained_on=True)
        training_df = materialize(
            pace_df.select(*feature_cols, F.col("is_late").cast("double"))
        )
        return cls(hours_model, fit_logistic(training_df, "is_late", feature_cols))

    @classmethod
    def load(cls, store: Store) -> LateArrivalModel:
        return cls(TripHoursModel.load(store), RegressionModel.load(store, "late_risk"))

    def save(self, store: Store) -> None:
        """Save the model, replacing the stored version on the store's next commit."""
        self.hours.save(store)
        self.risk.save(store, "late_risk")

    def score(self, bookings_df: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` and ``late_probability`` columns."""
        return self.risk.predict(self.hours.score(bookings_df), "late_probability")


def _pace_residual() -> Column:
    return F.col("pace") - F.col("typical_pace")
