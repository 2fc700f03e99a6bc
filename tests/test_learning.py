"""Tests for model accuracy on holdout data and for leakage of holdout outcomes into predictions."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.defaults import FORECAST_START
from haulhouse.learning import anomalies, forecast, queries
from haulhouse.learning.regression import fit_linear, fit_logistic
from haulhouse.learning.trips import (
    LateArrivalModel,
    build_booking_features,
    prepare_completed_trips,
)
from haulhouse.model import views
from haulhouse.model.sql import CARGO, DELIVERIES, LEGS, TRIPS, hours
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import Store
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import MASTER_DATA, at, shipment, write_extract

HOLDOUT_TRIPS = "FROM trips WHERE planned_arrival > planned_departure AND planned_departure >= '2025-01-01'"


def table(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(rows(df), columns=df.columns)


def all_finite_non_negative(values: pd.Series) -> bool:
    return bool((np.isfinite(values) & (values >= 0)).all())


def test_trip_hours_model_outperforms_planned_hours_baseline(spark, sample_dir):
    trips = table(queries.trip_hours_model(spark, sample_dir))
    durations_sql = f"{hours('planned_departure', 'planned_arrival')}, {hours('departed_at', 'arrived_at')}"
    holdout_rows = sql_rows(
        sample_dir, f"WITH {TRIPS} SELECT shipment_id, {durations_sql} {HOLDOUT_TRIPS}"
    )
    assert_same_rows(trips.iloc[:, :3].values, holdout_rows)
    model_error = (trips.predicted_hours - trips.actual_hours).abs().median()
    plan_error = (trips.planned_hours - trips.actual_hours).abs().median()
    assert all_finite_non_negative(trips.predicted_hours)
    assert model_error < 0.5 * plan_error


def test_late_arrival_model_has_high_auc_and_is_calibrated(spark, sample_dir):
    trips = table(queries.late_arrival_model(spark, sample_dir))
    labels = sql_rows(
        sample_dir,
        f"WITH {TRIPS} SELECT shipment_id, arrived_at > planned_arrival {HOLDOUT_TRIPS}",
    )
    assert_same_rows(trips.iloc[:, :2].values, labels)
    n_late = trips.is_late.sum()
    n_on_time = (~trips.is_late).sum()
    auc = (
        trips.late_probability.rank()[trips.is_late].sum() - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert trips.late_probability.between(0, 1).all()
    assert auc > 0.85
    assert trips.late_probability.mean() == pytest.approx(
        trips.is_late.mean(), abs=0.05
    )


def test_saved_model_scores_unlabeled_bookings(spark, awkward_dir, store):
    source = Extract(spark, awkward_dir)
    trips = views.trips(source["shipments"])
    completed_trips = prepare_completed_trips(source)
    model = LateArrivalModel.fit(completed_trips)
    with store.transaction():
        model.save(store)

    null_ts = F.lit(None).cast("timestamp_ntz")
    bookings = build_booking_features(
        trips.withColumns({"departed_at": null_ts, "arrived_at": null_ts}), source
    )
    columns = ["shipment_id", "predicted_hours", "late_probability"]
    scored = rows(
        LateArrivalModel.load(Store(spark, store.root)).score(bookings), *columns
    )
    assert_same_rows(scored, model.score(completed_trips).select(columns))
    assert all(
        0 < predicted < math.inf and 0 <= probability <= 1
        for _, predicted, probability in scored
    )


def test_driver_effects_solve_the_normal_equations(spark, data_dir):
    pace_sql = f"""WITH {TRIPS}
        SELECT worker_id, route_id, coalesce(vehicle_type, ''), ln({hours("departed_at", "arrived_at")} / planned_hours)
        FROM trips JOIN (FROM shipment_routes QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1) USING (shipment_id)
        JOIN routes USING (route_id) JOIN shipment_crew USING (shipment_id) JOIN workers USING (worker_id)
        LEFT JOIN vehicles USING (plate) WHERE planned_hours > 0 AND crew_role = 'Conductor Principal'"""
    trips = pd.DataFrame(
        sql_rows(data_dir, pace_sql), columns=["worker", "route", "type", "pace"]
    )
    one_hot = pd.get_dummies(trips[["worker", "route", "type"]], dtype=float)
    centered = trips.pace - trips.pace.mean()
    coefficients = np.linalg.solve(
        one_hot.T @ one_hot + 10 * np.eye(one_hot.shape[1]), one_hot.T @ centered
    )
    factors = dict(zip(one_hot.columns, np.exp(coefficients)))
    counts = sorted(Counter(trips.worker).items())
    expected = [
        (w, n, pytest.approx(factors[f"worker_{w}"], rel=5e-4)) for w, n in counts
    ]
    assert sorted(rows(queries.driver_adjusted_pace(spark, data_dir))) == expected


def test_fuel_estimates_are_close_to_recorded_costs(spark, sample_dir):
    result = queries.fuel_cost_imputation(spark, sample_dir)
    expected_sql = f"""WITH {LEGS} SELECT shipment_id, sum(distance_km), fuel_cost FROM legs
        WHERE distance_km > 0 AND departed_at NOTNULL
          AND (fuel_cost ISNULL OR fuel_cost > 0 AND year(departed_at) >= 2025)
        GROUP BY ALL"""
    assert_same_rows(result.drop("estimated_cost"), sql_rows(sample_dir, expected_sql))
    costs = table(result)
    assert all_finite_non_negative(costs.estimated_cost)
    assert (costs.estimated_cost / costs.fuel_cost - 1).abs().median() < 0.1


def test_forecast_outperforms_last_year_baseline(spark, sample_dir):
    weeks = table(queries.regional_tonnage_forecast(spark, sample_dir))
    expected_sql = f"""WITH {LEGS}, {DELIVERIES}
        SELECT destination_region, date_trunc('week', departed_at)::DATE, sum(weight_tons)
        FROM (SELECT DISTINCT shipment_id, destination_region, departed_at, weight_tons FROM deliveries)
        WHERE weight_tons > 0 AND destination_region NOTNULL AND departed_at NOTNULL GROUP BY ALL"""
    tons = Counter(
        {
            (region, week_start): total
            for region, week_start, total in sql_rows(sample_dir, expected_sql)
        }
    )
    week_starts = [at("2025-04-07").date() + timedelta(weeks=n) for n in range(12)]
    regions = {region for region, week_start in tons if week_start < week_starts[0]}
    assert_same_rows(
        weeks.iloc[:, :4].values,
        [
            (r, day, tons[r, day], tons[r, day - timedelta(weeks=52)])
            for r in regions
            for day in week_starts
        ],
    )
    actual = weeks.actual_tons.astype(float)
    last_year = weeks.last_year_tons.astype(float)
    assert all_finite_non_negative(weeks.forecast_tons)
    assert (weeks.forecast_tons - actual).abs().sum() < 0.9 * (
        last_year - actual
    ).abs().sum()


@pytest.mark.parametrize("history_weeks", [1, 29, 52, 56, 66, 77, 78, 104])
def test_forecast_outperforms_last_year_baseline_across_history_lengths(
    spark, large_sample_dir, history_weeks
):
    source = Extract(spark, large_sample_dir)
    recent = source["shipments"].filter(
        f"departed_at >= '{FORECAST_START - timedelta(weeks=history_weeks)}'"
    )
    weeks = table(
        forecast.forecast_regional_tonnage(
            {**source, "shipments": recent}, FORECAST_START
        )
    )
    actual = weeks.actual_tons.astype(float)
    last_year = weeks.last_year_tons.astype(float)
    assert (weeks.forecast_tons - actual).abs().sum() < 0.8 * (
        last_year - actual
    ).abs().sum()


@pytest.mark.parametrize("size", [2, 29])
def test_regression_fits_small_training_sets(spark, size):
    train_df = spark.range(size, numPartitions=1).selectExpr(
        "double(id) AS x", f"double(id >= {size // 2}) AS y"
    )
    for model in (fit_linear(train_df, "y", ["x"]), fit_logistic(train_df, "y", ["x"])):
        (first,), *_, (last,) = rows(model.predict(train_df, "predicted"), "predicted")
        assert first < 0.5 < last


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    customers = table(queries.customer_segments(spark, sample_dir))
    expected_sql = """
        SELECT customer_id, count(*), avg(weight_tons), max(max(departed_at::DATE)) OVER () - max(departed_at::DATE)
        FROM shipments WHERE departed_at NOTNULL AND weight_tons > 0 GROUP BY customer_id"""
    assert_same_rows(customers.iloc[:, :4].values, sql_rows(sample_dir, expected_sql))

    log_features = np.log(
        np.column_stack(
            [customers.shipments, customers.mean_tons, customers.idle_days + 1]
        )
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[customers.segment]) ** 2).sum() < 0.45 * (
        points**2
    ).sum()
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.98


def cargo_by_customer(folder: str, date_condition: str) -> dict[str, set[str]]:
    cargo_sql = f"""WITH {CARGO} SELECT customer_id, list(cargo_type_id)
        FROM shipments JOIN cargo USING (shipment_id) WHERE departed_at {date_condition} GROUP BY ALL"""
    return {customer: set(types) for customer, types in sql_rows(folder, cargo_sql)}


def candidates_by_popularity(folder: str) -> dict[str, list[str]]:
    history = cargo_by_customer(folder, "< '2024-07-01'")
    customer_counts = Counter(cargo for types in history.values() for cargo in types)
    ranked = sorted(customer_counts, key=lambda cargo: (-customer_counts[cargo], cargo))
    return {
        customer: [cargo for cargo in ranked if cargo not in shipped]
        for customer, shipped in history.items()
    }


def test_recommends_up_to_three_new_cargo_types_per_customer(spark, data_dir):
    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(
        rows(queries.cargo_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(recommendation)
    for customer, candidates in candidates_by_popularity(data_dir).items():
        customer_recommendations = recommendations.pop(customer, [])
        ranks, types, scores = (
            [recommendation[n] for recommendation in customer_recommendations]
            for n in range(3)
        )
        assert ranks == [1, 2, 3][: len(candidates)]
        assert len(set(types) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    assert not recommendations


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    holdout = defaultdict(set, cargo_by_customer(sample_dir, ">= '2024-07-01'"))
    recommended = rows(
        queries.cargo_recommendations(spark, sample_dir), "customer_id", "cargo_type_id"
    )
    baseline = [
        (customer, t)
        for customer, types in candidates_by_popularity(sample_dir).items()
        for t in types[:3]
    ]
    hits, baseline_hits = (
        sum(t in holdout[customer] for customer, t in pairs)
        for pairs in (recommended, baseline)
    )
    assert hits > 1.2 * baseline_hits


def test_injected_anomalies_get_the_highest_scores(extract):
    rng = Random(1)

    def trip(shipment_id: str, plate: str, **overrides) -> dict:
        defaults = {
            "arrived_at": at("2025-01-10 08:00")
            + timedelta(minutes=rng.randint(110, 130)),
            "fuel_used": (
                rng.randint(45, 55) if plate == "truck" else rng.randint(9, 11)
            ),
            "toll_cost": rng.choice([480, 500, 520]),
            "other_cost": rng.randint(900, 1100),
        }
        return shipment(shipment_id, plate=plate, **defaults | overrides)

    injected = [
        trip("fuel", "van", fuel_used=50),
        trip("hours", "truck", arrived_at="2025-01-10 07:00"),
        trip("toll", "truck", toll_cost=-500),
        trip("other_cost", "van", other_cost=20_000),
    ]
    shipments = [
        *injected,
        *(trip(f"S{n}", rng.choice(["truck", "van"])) for n in range(200)),
    ]
    source = extract(
        vehicles=[("truck", "Truck"), ("van", "Van")],
        shipments=[*shipments, shipment("nothing known", None)],
        shipment_routes=[(row["shipment_id"], "T1") for row in shipments],
    )
    ranked = rows(
        anomalies.compute_anomaly_scores(source).orderBy(F.desc("anomaly_score")),
        "shipment_id",
        "main_factor",
    )
    assert_same_rows(ranked[:4], [(row["shipment_id"],) * 2 for row in injected])
    assert (len(ranked), ranked[-1]) == (205, ("nothing known", None))


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case extract with modified outcomes for holdout shipments."""
    tables = make_edge_case_tables(seed=1)
    for row in tables["shipments"]:
        if row["departed_at"] and row["departed_at"] >= at("2025-04-07"):
            row["arrived_at"] = row["arrived_at"] and row["arrived_at"] + (
                row["arrived_at"] - row["departed_at"]
            )
            row["fuel_cost"] = row["fuel_cost"] and row["fuel_cost"] * 3
            row |= {
                "fuel_used": 1,
                "toll_cost": 1,
                "other_cost": 1,
                "status": None,
                "notes": None,
            }
    tables["shipments"].append(
        shipment(
            "later",
            "2025-04-07 00:00",
            customer_id="K0",
            weight_tons="900",
            fuel_cost=0,
        )
    )
    tables["shipment_routes"].append(("later", "T0"))
    tables["shipment_cargo"].append(("later", "G3"))
    return write_extract(tmp_path_factory.mktemp("other-future"), **tables)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.trip_hours_model, ["shipment_id", "predicted_hours"]),
        (queries.late_arrival_model, ["shipment_id", "late_probability"]),
        (queries.fuel_cost_imputation, ["shipment_id", "estimated_cost"]),
        (
            queries.regional_tonnage_forecast,
            ["destination_region", "week_start", "forecast_tons"],
        ),
        (queries.cargo_recommendations, ["customer_id", "cargo_type_id", "score"]),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, other_future_dir, query, columns
):
    predictions = rows(query(spark, awkward_dir), *columns)
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)
    assert_same_rows(query(spark, other_future_dir).select(columns), predictions)


def test_models_handle_empty_training_data(spark, tmp_path):
    plan = {
        "planned_departure": "2025-05-01 08:00",
        "planned_arrival": "2025-05-01 10:00",
    }
    shipment_row = shipment(
        "S1", "2025-05-01 08:00", arrived_at="2025-05-01 11:00", weight_tons="1", **plan
    )
    folder = write_extract(
        tmp_path,
        **MASTER_DATA,
        shipments=[shipment_row],
        shipment_routes=[("S1", "T1")],
    )
    assert rows(queries.trip_hours_model(spark, folder)) == [("S1", 2.0, 3.0, 2.0)]
    assert rows(queries.late_arrival_model(spark, folder)) == [("S1", True, 0.0)]
    assert rows(queries.fuel_cost_imputation(spark, folder), "shipment_id") == [("S1",)]
    assert rows(queries.customer_segments(spark, folder)) == [("K1", 1, 1.0, 0, 0)]
    assert rows(queries.regional_tonnage_forecast(spark, folder)) == []
    assert rows(queries.cargo_recommendations(spark, folder)) == []
    assert rows(queries.driver_adjusted_pace(spark, folder)) == []
