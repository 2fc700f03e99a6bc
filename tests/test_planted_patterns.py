"""Tests that each model recovers a known pattern from a small synthetic dataset with outliers and edge cases."""

import math
from datetime import timedelta
from random import Random

import pytest

from haulhouse.learning import queries
from haulhouse.network.queries import delivery_territories
from tests.support.compare import rows
from tests.support.extracts import (
    MASTER_DATA,
    at,
    with_link_tables,
    shipment,
    write_extract,
)


@pytest.fixture
def folder(tmp_path):
    return lambda **tables: write_extract(tmp_path, **MASTER_DATA | tables)


def test_trip_models_learn_vehicle_type_and_route_effects(spark, folder):
    rng = Random(1)
    duration_factors = {"truck": 1.25, "van": 0.5, "T1": 1.0, "rough": 1.5}
    shipments, links = [], []
    for day in range(400):
        plate, route, start = (
            rng.choice(["truck", "van"]),
            rng.choice(["T1", "rough"]),
            at("2024-01-01 08:00"),
        )
        start += timedelta(days=day)
        schedule = {
            "planned_departure": start,
            "planned_arrival": start + timedelta(hours=4),
        }
        arrival = start + timedelta(
            hours=4 * duration_factors[plate] * duration_factors[route]
        )
        shipments.append(
            shipment(f"S{day}", start, arrived_at=arrival, plate=plate, **schedule)
        )
        links.append((f"S{day}", route))
    shipments[7]["arrived_at"] += timedelta(days=30)
    extract_dir = folder(
        vehicles=[("truck", "Truck"), ("van", "Van")],
        routes=[(route, "north", "south", None, 100, 4) for route in ("T1", "rough")],
        shipments=[
            *shipments,
            shipments[-1] | {"shipment_id": "stranger", "plate": "unknown"},
        ],
        shipment_routes=links,
    )

    predictions = {
        row.shipment_id: row
        for row in queries.trip_hours_model(spark, extract_dir).collect()
    }
    assert 0 < predictions.pop("stranger").predicted_hours < math.inf
    assert len(predictions) == 34
    assert all(
        row.predicted_hours == pytest.approx(row.actual_hours, rel=0.15)
        for row in predictions.values()
    )
    late_predictions = (
        queries.late_arrival_model(spark, extract_dir)
        .filter("shipment_id <> 'stranger'")
        .collect()
    )
    assert all((row.late_probability > 0.5) == row.is_late for row in late_predictions)


def test_fuel_estimates_capture_fuel_economy_and_price_trend(spark, folder):
    def compute_fuel_cost(plate: str, day: int) -> int:
        return round(100 / {"truck": 2, "van": 10}[plate] * 1000 * 1.001**day)

    trips = [(day, "truck" if day % 3 else "van") for day in range(0, 500, 5)]
    shipments = [
        shipment(
            f"{day}",
            at("2024-01-01") + timedelta(day),
            plate=plate,
            fuel_cost=compute_fuel_cost(plate, day),
        )
        for day, plate in trips
    ]
    for row, invalid_cost in zip(shipments, (None, 0, -5)):
        row["fuel_cost"] = invalid_cost
    extract_dir = folder(
        vehicles=[("truck", None, None, None, 2.0), ("van", "Van")],
        **with_link_tables(*shipments),
    )
    estimates = dict(
        rows(
            queries.fuel_cost_imputation(spark, extract_dir),
            "shipment_id",
            "estimated_cost",
        )
    )
    expected = {
        f"{day}": compute_fuel_cost(plate, day)
        for day, plate in trips
        if day == 0 or day >= 366
    }
    assert estimates == pytest.approx(expected, rel=0.01)


def test_forecast_captures_trend_and_seasonality(spark, folder):
    def compute_tons(week: int) -> int:
        return round(
            (2000 + 5 * week) * (1 + 0.3 * math.sin(2 * math.pi * week * 7 / 365.25))
        )

    base_ts = at("2025-04-09 08:00")
    weekly = [
        shipment(f"{n}", base_ts + timedelta(weeks=n), weight_tons=compute_tons(n))
        for n in range(-150, 12)
    ]
    outliers = [
        shipment("ancient", "1900-01-01 00:00", weight_tons=9),
        shipment("negative", base_ts, weight_tons=-900),
    ]
    forecast = queries.regional_tonnage_forecast(
        spark, folder(**with_link_tables(*weekly, *outliers))
    ).collect()
    assert len(forecast) == 12
    assert all(
        row.forecast_tons == pytest.approx(float(row.actual_tons), rel=0.01)
        for row in forecast
    )


def test_segmentation_recovers_five_customer_groups(spark, folder):
    groups = {
        "a": (1, 1, "2021"),
        "b": (2, 30, "2021"),
        "c": (4, 1, "2025"),
        "d": (8, 30, "2025"),
        "e": (30, 5, "2023"),
    }
    shipments = [
        shipment(
            f"{group}{member}-{n}",
            f"{year}-01-10 08:00",
            customer_id=f"{group}{member}",
            weight_tons=weight,
        )
        for group, (count, weight, year) in groups.items()
        for member in range(4)
        for n in range(count)
    ]
    extract_dir = folder(
        shipments=[
            *shipments,
            shipment("weightless"),
            shipment("undated", None, weight_tons=1),
        ]
    )
    segments = rows(
        queries.customer_segments(spark, extract_dir), "customer_id", "segment"
    )
    assert {(customer[0], segment) for customer, segment in segments} == set(
        zip(groups, range(5))
    )


def test_recommendations_rank_co_occurring_cargo_above_popular_cargo(spark, folder):
    sectors = {"grower": ["fruit", "crates"], "builder": ["sand", "bricks"]}
    shipped = {f"grower{n}": sectors["grower"] for n in range(3)} | {
        f"builder{n}": sectors["builder"] for n in range(9)
    }
    shipped |= {
        "newcomer": ["fruit", "not in the catalogue"],
        "has it all": sectors["grower"] + sectors["builder"],
    }
    extract_dir = folder(
        cargo_types=[(cargo,) for cargo in (*shipped["has it all"], "never shipped")],
        shipments=[
            shipment(customer, "2024-01-01 08:00", customer_id=customer)
            for customer in shipped
        ],
        shipment_cargo=[
            (customer, cargo) for customer, types in shipped.items() for cargo in types
        ],
    )
    recs = sorted(rows(queries.cargo_recommendations(spark, extract_dir)))
    assert [cargo for customer, _, cargo, _ in recs if customer == "newcomer"] == [
        "crates",
        "bricks",
        "sand",
    ]
    assert "has it all" not in {customer for customer, *_ in recs}


def test_territories_recover_two_communities_and_include_zero_traffic_neighbors(
    spark, folder
):
    legs_by_route = {
        "ab": 9,
        "bc": 9,
        "ca": 9,
        "xy": 9,
        "yz": 9,
        "zz": 9,
        "cx": 3,
        "zq": 0,
        "a?": 50,
    }
    extract_dir = folder(
        locations=[(location,) for location in "abcxyzq"],
        routes=[(route, *route) for route in legs_by_route],
        shipment_routes=[
            (f"S{n}", route)
            for route, legs in legs_by_route.items()
            for n in range(legs)
        ],
    )
    assert sorted(rows(delivery_territories(spark, extract_dir))) == [
        *((location, "a", 3, 30, 0.9) for location in "abc"),
        *((location, "q", 4, 27, 1.0) for location in "qxyz"),
    ]
