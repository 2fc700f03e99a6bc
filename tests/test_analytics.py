"""Tests for the analytics queries, using hand-checkable inputs with a focus on boundary conditions."""

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import pytest

from haulhouse.analytics import cargo, costs, customers, fleet, queries, schedule
from haulhouse.model.star import FACT_SHIPMENT
from haulhouse.operators.packing import pack
from haulhouse.plans.refresh import build_partial_star
from haulhouse.warehouse.calendar import Calendar
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import at, with_link_tables, shipment


def make_trip(shipment_id: str, departure: str, arrival: str, **columns) -> dict:
    return shipment(
        shipment_id, f"2025-{departure}", arrived_at=f"2025-{arrival}", **columns
    )


def test_utilization_counts_overlaps_once_and_includes_idle_months(extract):
    source = extract(
        shipments=[
            make_trip("long", "01-31 18:00", "02-02 00:00"),
            make_trip("in", "02-01 10:00", "02-01 12:00"),
        ]
    )
    assert_same_rows(
        fleet.compute_monthly_utilization(
            source, Calendar.between(date(2025, 1, 15), date(2025, 3, 1)), below_days=1
        ),
        [
            ("P1", "2025-01", 1, 6.0, False),
            ("P1", "2025-02", 1, 24.0, False),
            ("P1", "2025-03", 0, 0.0, True),
        ],
    )


def test_back_to_back_trips_are_not_concurrent_or_double_booked(extract):
    shipments = extract(
        shipments=[
            make_trip("c", "01-01 08:00", "01-04 00:00"),
            make_trip("b", "01-02 08:00", "01-02 10:00"),
            make_trip("a", "01-02 10:00", "01-02 12:00"),
            make_trip("backwards", "01-02 09:30", "01-02 09:00"),
        ]
    )["shipments"]
    peaks = fleet.compute_peak_concurrent_trips(
        shipments, Calendar(date(2025, 1, 4), days=3)
    )
    assert_same_rows(
        peaks.drop("calendar_date"),
        [(2, at("2025-01-02 08:00")), (1, at("2025-01-03")), (0, at("2025-01-04"))],
    )
    assert_same_rows(
        schedule.find_double_bookings(shipments).select("first_id", "second_id"),
        [("a", "c"), ("b", "c")],
    )


def test_empty_move_is_counted_when_origin_differs_from_previous_destination(extract):
    source = extract(
        shipments=[
            make_trip("down", "01-01 08:00", "01-01 10:00"),
            make_trip("up", "01-01 11:30", "01-01 15:00"),
            make_trip("up again", "01-01 14:00", "01-01 18:00"),
            make_trip("nowhere", "01-01 20:00", "01-01 21:00"),
        ],
        shipment_routes=[
            ("down", "T1"),
            ("up", "T2"),
            ("up again", "T2"),
            ("nowhere", "T9"),
        ],
    )
    assert rows(schedule.empty_moves(source)) == [("P1", 3, 3.5, 2, 1)]


def test_backhaul_departs_0_to_24_hours_after_arrival(extract):
    source = extract(
        shipments=[
            make_trip("down", "01-01 08:00", "01-01 10:00"),
            make_trip("early", "01-01 08:00", "01-01 09:59"),
            make_trip("up b", "01-02 10:00", "01-02 12:00"),
            make_trip("up a", "01-02 10:00", "01-02 12:01"),
            make_trip("last", "01-02 12:00", "01-02 14:00"),
        ],
        shipment_routes=[
            ("down", "T1"),
            ("early", "T1"),
            ("up a", "T2"),
            ("up b", "T2"),
            ("last", "T1"),
        ],
    )
    matched = (
        schedule.match_backhauls(source)
        .dropna()
        .select("shipment_id", "return_id", "wait_hours")
    )
    assert_same_rows(matched, [("down", "up a", 24.0), ("up b", "last", 0.0)])


def test_driver_hours_roll_over_seven_calendar_days_and_rest_day_resets_streak(extract):
    source = extract(
        **with_link_tables(
            *(
                make_trip(f"S{day}", f"01-0{day} 22:00", f"01-0{day + 1} 01:00")
                for day in (1, 2, 7, 8)
            )
        )
    )
    driver_hours = sorted(rows(schedule.compute_driver_rolling_hours(source)))
    assert [row[2:] for row in driver_hours] == [
        (3.0, 3.0, 1),
        (3.0, 6.0, 2),
        (3.0, 9.0, 1),
        (3.0, 9.0, 2),
    ]


def test_cargo_allocation_preserves_shipment_totals(extract):
    source = extract(
        shipments=[
            shipment("S1", weight_tons="10", toll_cost=100),
            shipment("bare", weight_tons="3"),
        ],
        shipment_routes=[("S1", "T1"), ("S1", "T2"), ("bare", "T1")],
        shipment_cargo=[("S1", "G1"), ("S1", "G2"), ("S1", "G9")],
    )
    equal_shares = [
        (region, name, 1, 2.5, 25.0)
        for region in ("Norte", "Sur")
        for name in ("Fruit", "Timber")
    ]
    assert_same_rows(
        cargo.allocate_cargo_volume(source), [*equal_shares, (None, None, 1, 3.0, 0.0)]
    )


def test_association_rule_thresholds_are_inclusive(extract):
    links = [(f"S{n}", "G1" if n < 90 else "G3") for n in range(9000)] + [
        (f"S{n}", "G2") for n in range(81, 98)
    ]
    source = extract(cargo_types=[("G1",), ("G2",), ("G3",)], shipment_cargo=links)
    assert_same_rows(
        cargo.mine_association_rules(source),
        [("G1", "G2", 9, 0.1, 900 / 17), ("G2", "G1", 9, 9 / 17, 900 / 17)],
    )


def test_cost_cube_counts_shipment_once_across_regions(spark, extract):
    source = extract(
        shipments=[shipment("S1", toll_cost=5)],
        shipment_routes=[("S1", "T1"), ("S1", "T2")],
    )
    cube = costs.cost_cube(
        build_partial_star(spark, source, Calendar(date(2025, 6, 30)), FACT_SHIPMENT)
    )
    assert_same_rows(
        cube.filter("rolled_up IN (4, 11)"),
        [
            (4, 2025, None, "Truck", "Shop", 2, 1, 10),
            (11, None, "Norte", None, None, 1, 1, 5),
            (11, None, "Sur", None, None, 1, 1, 5),
        ],
    )


def test_abc_class_ends_when_preceding_cumulative_share_reaches_threshold(extract):
    spend_by_customer = {"big": 80, "mid": 15, "small": 5, "free": 0}
    source = extract(
        shipments=[
            shipment(name, customer_id=name, fuel_cost=cost)
            for name, cost in spend_by_customer.items()
        ]
    )
    assert_same_rows(
        customers.assign_abc_classes(source["shipments"]),
        [
            ("big", 80, 1, 0.8, "A"),
            ("mid", 15, 2, 0.95, "B"),
            ("small", 5, 3, 1.0, "C"),
        ],
    )


WINDOW_AGGREGATE_QUERIES = [
    queries.vehicle_empty_moves,
    queries.backhaul_matches,
    queries.customer_abc,
    queries.fuel_outliers,
]


def test_load_factor_is_capacity_weighted_and_median_is_unweighted(extract):
    loads = [
        ("big", "20"),
        ("big", "4"),
        ("small", "3"),
        ("small", "0"),
        ("small", "-1"),
        ("unrated", "5"),
    ]
    source = extract(
        vehicles=[
            ("big", "Truck", None, "20"),
            ("small", "Truck", None, "2"),
            ("unrated", "Truck", None, "0"),
        ],
        shipments=[
            shipment(f"S{n}", plate=plate, weight_tons=tons)
            for n, (plate, tons) in enumerate(loads)
        ],
    )
    assert_same_rows(
        fleet.load_factor(source), [("Truck", "2025-01", 4, 1, 27 / 44, 0.6)]
    )


def test_fuel_outlier_is_more_than_five_median_absolute_deviations_above_median(
    extract,
):
    litres = [1, 19, 19, 20, 20, 21, 25, 26, 0]
    source = extract(
        **with_link_tables(
            *(
                shipment(f"S{n}", fuel_used=fuel_used)
                for n, fuel_used in enumerate(litres)
            )
        )
    )
    assert rows(fleet.find_fuel_outliers(source)) == [
        ("S7", "P1", "Truck", 260, 200, 10)
    ]


def test_lane_trend_compares_calendar_months_including_empty_ones(extract):
    tons = {"2024-03": "1", "2024-12": "2", "2025-01": "4", "2025-03": "8"}
    source = extract(
        **with_link_tables(
            *(
                shipment(month, f"{month}-05 08:00", weight_tons=tons[month])
                for month in tons
            )
        )
    )
    assert_same_rows(
        cargo.compute_lane_monthly_trend(source).drop(
            "origin_region", "destination_region", "legs"
        ),
        [
            ("2024-03", 1, 0, 0, 1),
            ("2024-12", 2, 0, 0, 3),
            ("2025-01", 4, 2, 0, 4),
            ("2025-03", 8, 0, 1, 12),
        ],
    )


def test_toll_variance_counts_only_single_route_shipments_with_recorded_tolls(extract):
    tables = with_link_tables(
        *(
            shipment(f"S{n}", toll_cost=toll)
            for n, toll in enumerate([9000, 500, 700, 450, None])
        )
    )
    tables["shipment_routes"].append(("S0", "T2"))
    assert_same_rows(
        costs.compute_toll_variance(extract(**tables)),
        [("T1", 2025, 3, 1, 1500, 1650, 0.1)],
    )


def test_on_time_delivery_includes_exact_arrival_and_groups_by_planned_year(extract):
    arrivals = [
        "2024-12-31 23:20",
        "2024-12-31 23:30",
        "2024-12-31 23:31",
        "2025-01-01 01:00",
        None,
    ]
    shipments = [
        shipment(f"S{n}", planned_arrival="2024-12-31 23:30", arrived_at=time)
        for n, time in enumerate(arrivals)
    ]
    assert rows(
        customers.compute_on_time_delivery(extract(shipments=shipments)["shipments"])
    ) == [("K1", 2024, 4, 2, 0.5, 0, 90)]


def test_cohort_retention_counts_each_customer_once_per_month(extract):
    activity = [
        ("A", "2024-11"),
        ("B", "2024-11"),
        ("A", "2025-01"),
        ("A", "2025-01"),
        ("C", "2025-01"),
    ]
    shipments = [
        shipment(f"S{n}", f"{month}-09 08:00", customer_id=customer)
        for n, (customer, month) in enumerate(activity)
    ]
    assert_same_rows(
        customers.compute_cohort_retention(
            extract(shipments=[*shipments, shipment("booked", None)])["shipments"]
        ),
        [
            ("2024-11", 0, 2, 2, 1.0),
            ("2024-11", 2, 1, 2, 0.5),
            ("2025-01", 0, 1, 1, 1.0),
        ],
    )


def test_plan_revision_uses_80th_percentile_duration_regardless_of_sample_size(extract):
    arrivals = ["09:00", "09:30", "10:00", "10:01", "20:00", "08:30"]
    trips = [
        shipment(f"S{n}", arrived_at=f"2025-01-10 {time}")
        for n, time in enumerate(arrivals)
    ]
    source = extract(
        shipments=trips,
        shipment_routes=[(f"S{n}", "T2" if n == 5 else "T1") for n in range(6)],
    )
    assert_same_rows(
        schedule.suggest_plan_revisions(source, Calendar(date(2025, 6, 30))),
        [("T1", 5, 2.0, 3, 2), ("T2", 1, 0.5, 1, 3)],
    )


def test_load_consolidation_respects_capacity_and_is_near_optimal(
    spark, large_sample_dir
):
    eligible_sql = """
        SELECT shipment_id, route_id, departed_at::DATE, weight_tons, capacity_tons
        FROM shipments JOIN vehicles USING (plate)
        JOIN (FROM shipment_routes QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1) USING (shipment_id)
        SEMI JOIN routes USING (route_id)
        WHERE departed_at NOTNULL AND weight_tons > 0 AND weight_tons <= capacity_tons"""
    eligible = {row[0]: row for row in sql_rows(large_sample_dir, eligible_sql)}
    packed = rows(queries.load_consolidation(spark, large_sample_dir))
    assert sorted(row[:4] for row in packed) == sorted(
        row[:4] for row in eligible.values()
    )

    loads = Counter()
    hosts = {row[0]: row[4] for row in packed}
    groups = defaultdict(list)
    for shipment_id, route_id, day, tons, host, _ in packed:
        loads[host] += tons
        groups[route_id, day].append(eligible[shipment_id][3:])
    for _, route_id, day, _, host, load in packed:
        assert (hosts[host], eligible[host][1:3], loads[host]) == (
            host,
            (route_id, day),
            load,
        ) and load <= eligible[host][4]

    def compute_min_hosts(weights, capacities):
        return 1 + sum(
            total_capacity < sum(weights)
            for total_capacity in accumulate(sorted(capacities, reverse=True))
        )

    min_hosts = sum(compute_min_hosts(*zip(*members)) for members in groups.values())
    assert len(packed) - len(loads) >= 0.9 * (len(packed) - min_hosts) > 100


def test_pooled_packing_of_large_group_is_near_optimal(spark):
    items = spark.range(3000).selectExpr(
        "'hot' AS route", "id", "1 + id % 9 AS weight", "20L AS capacity"
    )
    loads = dict(rows(pack(items, ["route"]), "host", "load"))
    assert sum(loads.values()) == sum(1 + item_id % 9 for item_id in range(3000))
    assert max(loads.values()) == 20 and len(loads) < 1.05 * sum(loads.values()) / 20
    assert pack(items.limit(0), ["route"]).isEmpty()
