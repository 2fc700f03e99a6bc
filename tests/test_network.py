"""Tests that compare the route network queries with reference graph algorithms."""

from collections import Counter

import pytest

from haulhouse.network import queries
from tests.support import graphs
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import MASTER_DATA, write_extract

KNOWN_ROUTES = """routes SEMI JOIN locations o ON o.location_id = origin_id
                         SEMI JOIN locations d ON d.location_id = destination_id"""


def locations(folder: str) -> list[str]:
    return [
        location
        for (location,) in sql_rows(folder, "SELECT location_id FROM locations")
    ]


def roads(folder: str) -> list[tuple]:
    return sql_rows(
        folder,
        f"SELECT origin_id, destination_id, distance_km FROM {KNOWN_ROUTES} WHERE distance_km > 0",
    )


def legs(folder: str) -> list[tuple]:
    join_sql = f"{KNOWN_ROUTES} JOIN shipment_routes USING (route_id)"
    return sql_rows(folder, f"SELECT origin_id, destination_id, 1 FROM {join_sql}")


def test_connected_components(spark, data_dir):
    edges = sql_rows(data_dir, f"SELECT origin_id, destination_id FROM {KNOWN_ROUTES}")
    components = graphs.reference_connected_components(locations(data_dir), edges)
    sizes = Counter(components.values())
    expected = [
        (node, components[node], sizes[components[node]]) for node in components
    ]
    assert_same_rows(queries.route_network_components(spark, data_dir), expected)


def test_hub_distances(spark, data_dir):
    edges = roads(data_dir)
    out_degrees = Counter(src for src, _, _ in edges)
    hub = min(out_degrees, key=lambda node: (-out_degrees[node], node))
    from_hub = graphs.dijkstra(edges, [(hub, hub)])
    to_hub = graphs.dijkstra([(dst, src, km) for src, dst, km in edges], [(hub, hub)])
    no_path = (None, None, None)
    assert_same_rows(
        queries.hub_shortest_distances(spark, data_dir),
        [
            (node, *from_hub.get(node, no_path)[::2], to_hub.get(node, no_path)[0])
            for node in locations(data_dir)
        ],
    )


def test_center_catchments(spark, data_dir):
    centers = sql_rows(
        data_dir,
        "SELECT location_id, center_id FROM centers SEMI JOIN locations USING (location_id)",
    )
    nearest = {
        node: (center, km)
        for node, (km, center, _) in graphs.dijkstra(roads(data_dir), centers).items()
    }
    customers = sql_rows(
        data_dir, "SELECT customer_id, location_id FROM freight_customers"
    )
    assert_same_rows(
        queries.center_catchments(spark, data_dir),
        [(customer, *nearest.get(node, (None, None))) for customer, node in customers],
    )


def test_location_pagerank(spark, data_dir):
    expected = graphs.exact_pagerank(locations(data_dir), legs(data_dir))
    assert dict(rows(queries.location_pagerank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-7
    )


def test_territories_keep_most_legs_internal_and_have_higher_modularity_than_regions(
    spark, sample_dir
):
    actual = queries.delivery_territories(spark, sample_dir).collect()
    edges = legs(sample_dir)
    assert sorted(row.location_id for row in actual) == sorted(locations(sample_dir))

    territories = {row.location_id: row.territory_id for row in actual}
    originating_legs = Counter(territories[src] for src, _, _ in edges)
    internal_legs = Counter(
        territories[src]
        for src, dst, _ in edges
        if territories[src] == territories[dst]
    )
    for row in actual:
        assert row.territory_legs == originating_legs[row.territory_id]
        assert (row.internal_share or 0) * row.territory_legs == pytest.approx(
            internal_legs[row.territory_id]
        )

    regions = dict(
        sql_rows(sample_dir, "SELECT location_id, region_name FROM locations")
    )
    assert internal_legs.total() > 0.8 * len(edges)
    assert graphs.modularity(territories, edges) > max(
        0.7, graphs.modularity(regions, edges)
    )


def test_queries_handle_network_without_routes(spark, tmp_path):
    folder = write_extract(tmp_path, **MASTER_DATA | {"routes": []})
    nodes = locations(folder)
    assert_same_rows(
        queries.route_network_components(spark, folder),
        [(node, node, 1) for node in nodes],
    )
    assert_same_rows(
        queries.hub_shortest_distances(spark, folder),
        [(node, None, None, None) for node in nodes],
    )
    assert_same_rows(queries.center_catchments(spark, folder), [("K1", None, None)])
    assert_same_rows(
        queries.location_pagerank(spark, folder), [(node, 1 / 3) for node in nodes]
    )
    assert_same_rows(
        queries.delivery_territories(spark, folder),
        [(node, node, 1, 0, None) for node in nodes],
    )
