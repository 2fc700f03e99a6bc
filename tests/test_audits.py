"""Tests that the audits detect injected data issues and that their predictions match the loaded star schema."""

from collections import Counter
from decimal import Decimal

from haulhouse.audits import queries
from haulhouse.model.star import BRIDGE_CARGO, FACT_SHIPMENT
from haulhouse.model.vocabulary import SOURCE_DESTINATIONS, STAR_DESTINATIONS
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.sources.extract import Extract
from tests.support.compare import assert_same_rows, rows
from tests.support.extracts import (
    MASTER_DATA,
    with_link_tables,
    shipment,
    write_extract,
)


def test_predicted_dropped_rows_and_fanout_match_built_star(spark, awkward_dir):
    star = build_star_from_extract(spark, awkward_dir, BRIDGE_CARGO)

    dropped = queries.audit_dropped_shipments(spark, awkward_dir).select("shipment_id")
    loaded = star["fact_shipment"].select("shipment_id").distinct()
    assert_same_rows(
        dropped.union(loaded),
        Extract(spark, awkward_dir)["shipments"].select("shipment_id"),
    )

    rows_per_route = Counter(route for (route,) in rows(star["dim_route"], "route_id"))
    fanout = queries.audit_route_fanout(spark, awkward_dir).select(
        "route_id", "dim_rows"
    )
    assert_same_rows(
        fanout, [(route, n) for route, n in rows_per_route.items() if n > 1]
    )

    reconciliation = queries.reconcile_cargo_volume(spark, awkward_dir).collect()
    assert all(
        row.star_tons == row.source_tons - row.dropped_tons + row.multiplied_tons
        for row in reconciliation
    )
    assert_same_rows(
        star_reports.cargo_volume(star).filter("total_tons <> 0"),
        [
            (row.destination_region, row.cargo_name, row.star_tons)
            for row in reconciliation
            if row.star_tons
        ],
    )


def test_predicted_tolls_and_underused_vehicles_match_built_star(spark, data_dir):
    star = build_star_from_extract(spark, data_dir, FACT_SHIPMENT)
    month_numbers = dict(rows(star["dim_date"], "month_name", "month"))
    reported_tolls = rows(star_reports.monthly_tolls(star))
    dest_type_map = dict(zip(STAR_DESTINATIONS, SOURCE_DESTINATIONS))
    predicted_tolls = queries.reconcile_monthly_tolls(spark, data_dir).filter(
        "star_tolls > 0"
    )
    assert_same_rows(
        predicted_tolls.select("year_month", "destination_type", "star_tolls"),
        [
            (
                f"{year}-{month_numbers[name]:02}",
                dest_type_map[dest_type],
                Decimal(tolls),
            )
            for year, name, dest_type, tolls in reported_tolls
        ],
    )

    reports = source_reports.underused_vehicles(
        Extract(spark, data_dir)
    ), star_reports.underused_vehicles(star)
    source_days, star_days = (
        {
            (plate, f"{int(year):04}-{month_numbers[name]:02}"): days
            for plate, _, _, year, name, days in rows(report)
        }
        for report in reports
    )
    mismatches = rows(queries.reconcile_underused_vehicles(spark, data_dir))
    assert {row[:2] for row in mismatches} == {
        key
        for key in source_days | star_days
        if source_days.get(key) != star_days.get(key)
    }
    assert all(
        star_days.get(row[:2]) == (None if row[4] == "source_only" else row[3])
        for row in mismatches
    )


def test_cost_per_ton_differs_for_shipments_with_multiple_or_no_cargo_types(
    spark, tmp_path
):
    tables = with_link_tables(
        shipment("S1", weight_tons="1", fuel_cost=400),
        shipment("S2", weight_tons="1", fuel_cost=100),
    )
    tables["shipments"] += (shipment("S3", weight_tons="2", fuel_cost=50),)
    tables["shipment_routes"].append(("S3", "T2"))
    tables["shipment_cargo"].append(("S1", "G2"))
    centers = [("H1", "north", "Depot"), ("H2", "south", "Yard")]
    assert_same_rows(
        queries.reconcile_cost_per_ton(
            spark,
            write_extract(tmp_path, **MASTER_DATA | tables | {"centers": centers}),
        ),
        [("Depot", 250, 300, 50, "different"), ("Yard", 25, None, None, "source_only")],
    )
