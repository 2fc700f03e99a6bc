"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulhouse.model.source import SOURCE_TABLES
from haulhouse.model.sql import DELIVERIES, LANES, LEGS, TRIPS, hours
from haulhouse.sketches import queries, summaries
from tests.support.compare import rows, sql_rows


def about(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_customer_reach_is_within_five_percent(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        f"""WITH {LEGS}, {DELIVERIES}
        SELECT destination_region, period, count(DISTINCT customer_id)
        FROM deliveries, unnest([strftime(departed_at, '%Y-%m'), strftime(departed_at, '%Y'), 'all']) AS periods(period)
        WHERE departed_at IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (region, period): n
        for region, period, n in rows(queries.approx_customer_reach(spark, data_dir))
    }
    assert estimates == {(region, period): about(n) for region, period, n in exact_rows}
    assert min(estimates.values()) >= 1


def test_trip_hour_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        f"""WITH {TRIPS}, {LANES}
        SELECT origin_region, destination_region, list_sort(list({hours("departed_at", "arrived_at")}))
        FROM trips JOIN shipment_routes USING (shipment_id) JOIN lanes USING (route_id) GROUP BY ALL""",
    )
    durations_by_lane = {
        (origin, destination): durations
        for origin, destination, durations in exact_rows
    }
    for origin, destination, leg_count, *estimates in rows(
        queries.approx_trip_hour_quantiles(spark, data_dir)
    ):
        durations = durations_by_lane.pop((origin, destination))
        assert leg_count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations, estimate - 1e-9) + 1,
                bisect_right(durations, estimate + 1e-9) + 1,
            )
            assert (
                min(abs(rank - quantile * leg_count) for rank in ranks)
                <= 1 + leg_count / 1000
            )
    assert not durations_by_lane


def assert_heavy_routes_within_bounds(
    actual_rows: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    estimates = {route: link_count for route, link_count, _ in actual_rows}
    assert {total_links for *_, total_links in actual_rows} == {total}
    assert set(estimates) >= {
        route
        for route, link_count in exact_counts.items()
        if link_count * 2000 >= total
    }
    for route, estimate in estimates.items():
        assert exact_counts[route] * 2500 >= total
        assert abs(estimate - exact_counts[route]) * 10_000 <= total


def test_heavy_routes_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        route for (route,) in sql_rows(data_dir, "SELECT route_id FROM shipment_routes")
    )
    assert_heavy_routes_within_bounds(
        rows(queries.approx_heavy_routes(spark, data_dir)), exact_counts
    )


def test_heavy_routes_are_within_error_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    # Route n has 2n + 1 links up to n = 299, and the other 310,000 links each have a unique route.
    route_id = F.when(F.col("id") < 90_000, F.floor(F.sqrt("id"))).otherwise(
        F.col("id")
    )
    links_df = (
        spark.range(400_000)
        .repartition(3)
        .select(route_id.cast("string").alias("route_id"))
    )
    exact_counts = Counter({str(n): 2 * n + 1 for n in range(300)}) + Counter(
        map(str, range(90_000, 400_000))
    )
    assert_heavy_routes_within_bounds(
        rows(summaries.find_heavy_hitter_routes(links_df)), exact_counts
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_source_profile_is_exact_except_for_distinct_counts(spark, request, data):
    extract_dir = request.getfixturevalue(f"{data}_dir")
    exact_rows = sql_rows(
        extract_dir,
        " UNION ALL ".join(
            f"""SELECT '{table.name}', '{field.name}', count(*), count(*) - count(value),
                       max(strlen(value)) FILTER ({field.is_text}), count(DISTINCT value)
                FROM (SELECT nullif({field.name}::VARCHAR, '') AS value FROM {table.name})"""
            for table in SOURCE_TABLES
            for field in table.fields
        ),
    )
    profile = {
        row[:-1]: row[-1]
        for row in rows(queries.approx_source_profile(spark, extract_dir))
    }
    assert profile == {row[:-1]: about(row[-1]) if row[-1] else 0 for row in exact_rows}
    assert len(profile) == 59


def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir):
    strata = sql_rows(
        data_dir,
        """SELECT nullif(vehicle_type, ''), year(departed_at), list_sort(list(shipment_id))
        FROM shipments LEFT JOIN vehicles USING (plate) GROUP BY ALL""",
    )
    sample = queries.audit_sample(spark, data_dir).collect()
    assert len(sample) == sum(min(len(ids), 100) for *_, ids in strata)
    for vehicle_type, year, ids in strata:
        sampled = [
            row
            for row in sample
            if (row.vehicle_type, row.year) == (vehicle_type, year)
        ]
        assert len({row.shipment_id for row in sampled} & set(ids)) == min(
            len(ids), 100
        )
        assert {(row.stratum_size, row.sample_weight) for row in sampled} == {
            (len(ids), len(ids) / len(sampled))
        }
        if len(ids) > 100:
            assert (
                25 <= sum(row.shipment_id < ids[len(ids) // 2] for row in sampled) <= 75
            )


def test_queries_return_no_rows_without_shipments(spark, empty_dir):
    sketch_queries = [
        queries.approx_customer_reach,
        queries.approx_trip_hour_quantiles,
        queries.approx_heavy_routes,
    ]
    for query in (*sketch_queries, queries.audit_sample):
        assert rows(query(spark, empty_dir)) == []
