"""Tests for report edge cases and sort orders, using small datasets that can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest

from haulhouse.model.star import STAR_TABLES
from haulhouse.model.vocabulary import ASSISTANT, MAIN_DRIVER
from haulhouse.plans.refresh import build_partial_star
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.warehouse.calendar import Calendar
from tests.support.compare import rows
from tests.support.extracts import MASTER_DATA, with_link_tables, shipment


@pytest.fixture
def models(spark, extract):
    """Return a factory that builds the source model and the star schema.

    By default, each shipment is linked to the first route, cargo type and worker.
    """

    def build_models(shipments: list[dict], **tables):
        source = extract(**with_link_tables(*shipments) | tables)
        return source, build_partial_star(
            spark, source, Calendar(date(2025, 6, 30)), *STAR_TABLES
        )

    return build_models


def test_full_weight_is_counted_once_per_cargo_type_and_route(models):
    source, star = models(
        [
            shipment("S1", weight_tons="10", toll_cost=100),
            shipment("S2", weight_tons="1"),
            shipment("S3"),
        ],
        locations=[*MASTER_DATA["locations"], ("void", None, None, "")],
        cargo_types=[("G1", "Fruit"), ("G2", "Timber"), ("G3", "")],
        routes=[("T1", "north", "south"), ("T2", "north", "void")],
        shipment_routes=[
            ("S1", "T1"),
            ("S1", "T2"),
            ("S2", "T1"),
            ("S2", "T2"),
            ("S3", "T1"),
        ],
        shipment_cargo=[("S1", "G1"), ("S1", "G2"), ("S2", "G2"), ("S3", "G3")],
    )
    volumes = [("Timber", 11), ("Fruit", 10)]
    expected = [
        ("Sur", None, None),
        *((region, *volume) for region in ("Sur", None) for volume in volumes),
    ]
    assert rows(source_reports.cargo_volume(source)) == expected
    assert rows(star_reports.cargo_volume(star)) == expected
    assert rows(source_reports.cost_per_ton(source)) == [
        ("Depot", 200, 22, Decimal("9.09"))
    ]
    assert rows(star_reports.cost_per_ton(star)) == [
        ("Depot", 400, 42, Decimal("9.52"))
    ]


def test_two_customers_at_same_destination_cause_join_fan_out(models):
    source, star = models(
        [shipment("S1", weight_tons="10", toll_cost=750)],
        freight_customers=[("K1", "south"), ("K2", "south")],
    )
    assert rows(source_reports.cargo_volume(source)) == [("Sur", "Fruit", 10)]
    assert rows(star_reports.cargo_volume(star)) == [("Sur", "Fruit", 20)]
    assert rows(source_reports.monthly_tolls(source)) == [
        ("2025-Enero", "Cliente Final", "1500")
    ]
    assert rows(star_reports.monthly_tolls(star)) == [
        (2025, "Enero", "Cliente", "1500")
    ]
    assert rows(source_reports.top_routes(source)) == [
        ("2025-01", 1, "Down", "Alba", "Brisa", 1)
    ]
    assert (
        rows(star_reports.top_routes(star))
        == [(2025, "Enero", 1, "Down", "Alba", "Brisa", 1)] * 2
    )


def test_driver_averages_ignore_nulls_per_column_and_group_by_name(models):
    source, star = models(
        [shipment("S1", arrived_at="2025-01-10 12:50"), shipment("S2"), shipment("S3")],
        workers=[
            {"worker_id": "W1", "first_name": "Ana", "crew_role": MAIN_DRIVER},
            {
                "worker_id": "W2",
                "first_name": "Ana",
                "last_name": "",
                "crew_role": MAIN_DRIVER,
            },
            {"worker_id": "W3", "last_name": "Rey", "crew_role": ASSISTANT},
        ],
        routes=[*MASTER_DATA["routes"], ("T3", "north", "south", "Down", 100, 6)],
        shipment_routes=[("S1", "T1"), ("S2", "T3"), ("S3", "T2")],
        shipment_crew=[("S1", "W1"), ("S2", "W2"), ("S3", "W1"), ("S3", "W3")],
    )
    no_arrival_row = ("Ana ", "Up", 3.0, None, None)
    assert rows(source_reports.driver_performance(source)) == [
        no_arrival_row,
        ("Ana ", "Down", 4.0, 29 / 6, 17 / 6),
    ]
    assert rows(star_reports.driver_performance(star)) == [
        no_arrival_row,
        ("Ana ", "Down", 4.0, 4.83, 2.83),
    ]
    assert rows(source_reports.driver_performance(source, ASSISTANT), "driver") == [
        (" Rey",)
    ]
    assert rows(star_reports.driver_performance(star, ASSISTANT), "driver") == [
        (" Rey",)
    ]


def test_underused_vehicles_have_one_to_four_departure_days_per_month(models):
    days = [
        "01-01",
        "01-01",
        "01-02",
        "01-30",
        "01-31",
        *(f"03-0{day}" for day in range(1, 6)),
        "04-07",
    ]
    source, star = models(
        [
            shipment(f"S{n}", f"2025-{day} 10:00", arrived_at="2025-05-20 10:00")
            for n, day in enumerate(days)
        ],
        vehicles=[("P1", "Truck", ""), ("idle",)],
    )
    truck = ("P1", "Truck", None)
    chronological_rows = [(*truck, "2025", "Enero", 4), (*truck, "2025", "Abril", 1)]
    assert rows(source_reports.underused_vehicles(source)) == chronological_rows
    assert rows(star_reports.underused_vehicles(star)) == [
        (*truck, 2025, "Abril", 1),
        (*truck, 2025, "Enero", 4),
    ]


def test_cost_per_ton_handles_centers_without_weight_or_name(models):
    weights = {"zero": "0", "null": None, "unnamed": "4", "dear": "1"}
    source, star = models(
        [
            shipment(name, weight_tons=weight, fuel_cost=10)
            for name, weight in weights.items()
        ],
        locations=[*MASTER_DATA["locations"], *((name,) for name in weights)],
        centers=[(name, name, None if name == "unnamed" else name) for name in weights],
        routes=[(name, name, "south") for name in weights],
        shipment_routes=[(name, name) for name in weights],
    )
    assert rows(source_reports.cost_per_ton(source)) == [
        ("dear", 10, 1, 10),
        (None, 10, 4, 2.5),
        ("zero", 10, 0, 0),
    ]
    top_row, *tied_rows = rows(star_reports.cost_per_ton(star))
    assert (top_row, sorted(tied_rows)) == (
        ("dear", 10, 1, 10),
        [("null", 10, None, 0), ("zero", 10, 0, 0)],
    )


def test_source_and_star_toll_reports_differ_in_labels_order_and_empty_months(models):
    legs = [
        ("01-20", "to center", 300),
        ("01-05", "to nobody", 100),
        ("02-01", "to both", 0),
        ("04-01", "to both", None),
    ]
    source, star = models(
        [shipment(day, f"2025-{day} 10:00", toll_cost=toll) for day, _, toll in legs],
        centers=[("H1", "north"), ("H2", "office")],
        routes=[
            ("to center", "south", "north"),
            ("to nobody", "north", "south"),
            ("to both", "south", "office"),
        ],
        shipment_routes=[(day, route) for day, route, _ in legs],
    )
    assert rows(source_reports.monthly_tolls(source)) == [
        ("2025-Enero", "Centro de Distribucion", "300"),
        ("2025-Enero", "Otro / No identificado", "100"),
        ("2025-Febrero", "Cliente Final", "0"),
        ("2025-Abril", "Cliente Final", None),
    ]
    assert rows(star_reports.monthly_tolls(star)) == [
        (2025, "Enero", "Desconocido", "100"),
        (2025, "Enero", "Centro de Distribucion", "300"),
    ]


def test_top_routes_keep_ties_and_only_source_report_ranks_unknown_routes(models):
    jan_counts = {"ghost": 9, "a": 8, "b": 7, "c": 6, "d": 5, "e": 5, "f": 4}
    legs = [
        ("01", route, n) for route, count in jan_counts.items() for n in range(count)
    ] + [("04", "a", 99)]
    source, star = models(
        [shipment(f"{route}{n}", f"2025-{month}-10 10:00") for month, route, n in legs],
        routes=[(route, "north", "south") for route in "abcdef"],
        shipment_routes=[(f"{route}{n}", route) for _, route, n in legs],
    )
    columns = ("route_rank", "shipments")
    april_row = (1, 1)
    assert rows(source_reports.top_routes(source), *columns) == [
        (2, 8),
        (3, 7),
        (4, 6),
        (5, 5),
        (5, 5),
        april_row,
    ]
    assert rows(star_reports.top_routes(star), *columns) == [
        april_row,
        (1, 8),
        (2, 7),
        (3, 6),
        (4, 5),
        (4, 5),
    ]
