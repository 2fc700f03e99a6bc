"""Route network analytics. Each route is a directed edge, included only if both of its locations are known."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.functions.amounts import zero_if_null
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.graph.chains import order_chains
from haulhouse.operators.graph.contraction import (
    detect_communities,
    connected_components,
)
from haulhouse.operators.graph.pagerank import pagerank
from haulhouse.operators.graph.shortest_paths import nearest_sources
from haulhouse.sources.scratch import materialize


def find_components(tables: Tables) -> DataFrame:
    """Return each location's weakly connected component, identified by its smallest location id, and its size."""
    clusters = connected_components(_nodes(tables), _edges(tables))
    components = clusters.groupBy("cluster").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        lookup_join(clusters, components, ["cluster"])
        .drop("cluster")
        .withColumnRenamed("node", "location_id")
    )


def hub_distances(tables: Tables) -> DataFrame:
    """Compute the shortest distance and leg count from the main hub to each location, and the return distance.

    The hub is the location with the most outgoing routes of positive length. Return distances are computed
    in the same search, on a second copy of the graph with every edge reversed.
    """

    def make_node(location_col: str, outbound: bool) -> Column:
        return record(location_id=location_col, outbound=F.lit(outbound))

    def make_edge(src: str, dst: str, outbound: bool) -> Column:
        return record(src=make_node(src, outbound), dst=make_node(dst, outbound))

    edges = materialize(_positive_length_edges(tables))
    hub = edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    paths = nearest_sources(
        edges.select(
            F.inline(
                F.array(make_edge("src", "dst", True), make_edge("dst", "src", False))
            ),
            "length",
        ),
        hub.select(
            alias_columns(
                node=F.explode(
                    F.array(make_node("src", True), make_node("src", False))
                ),
                source="src",
            )
        ),
    )
    outbound = F.col("node.outbound")
    distances = paths.groupBy("node.location_id").agg(
        F.min(F.when(outbound, F.col("distance"))).alias("km_from_hub"),
        F.min(F.when(outbound, F.col("legs"))).alias("legs_from_hub"),
        F.min(F.when(~outbound, F.col("distance"))).alias("km_to_hub"),
    )
    return (
        tables["locations"].select("location_id").join(distances, "location_id", "left")
    )


def center_catchments(tables: Tables) -> DataFrame:
    """Return the center with the shortest path to each customer, and the distance of that path."""
    centers = tables["centers"].join(tables["locations"], "location_id", "left_semi")
    paths = nearest_sources(
        _positive_length_edges(tables),
        centers.select(alias_columns(node="location_id", source="center_id")),
    )
    nearest_centers = paths.select(
        alias_columns(location_id="node", center_id="source", distance_km="distance")
    )
    customer_centers = tables["freight_customers"].join(
        nearest_centers, "location_id", "left"
    )
    return customer_centers.select("customer_id", "center_id", "distance_km")


def location_importance(tables: Tables) -> DataFrame:
    """Compute each location's PageRank, weighting routes by their number of shipment links."""
    return pagerank(_nodes(tables), _traffic_weighted_edges(tables)).withColumnRenamed(
        "node", "location_id"
    )


def assign_territories(tables: Tables, resolution: float = 1.0) -> DataFrame:
    """Cluster locations into territories so that most shipment legs stay within one territory.

    Each location gets its ``territory_id`` (the smallest location id in the territory), the territory's
    location count, the number of legs that start in it and the ``internal_share`` of those that also end in it.
    A location without traffic is assigned to an adjacent territory, if there is one. A ``resolution``
    above 1 produces smaller territories.
    """
    traffic = materialize(_traffic_weighted_edges(tables, "left"))
    # Give unused routes a weight too small to affect boundaries, but enough to attach otherwise isolated locations.
    clusters = detect_communities(
        _nodes(tables),
        traffic.withColumn("weight", zero_if_null("weight") * 100 + 1),
        resolution,
    )
    leg_counts = (
        traffic.join(clusters.toDF("src", "cluster"), "src")
        .join(clusters.toDF("dst", "far_cluster"), "dst")
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("legs"),
            F.sum(
                F.when(F.col("cluster") == F.col("far_cluster"), F.col("weight"))
            ).alias("internal_legs"),
        )
    )
    territories = clusters.groupBy("cluster").agg(
        F.min("node").alias("territory_id"), F.count("*").alias("territory_size")
    )
    return lookup_join(
        clusters, territories.join(leg_counts, "cluster", "left"), ["cluster"]
    ).select(
        F.col("node").alias("location_id"),
        "territory_id",
        "territory_size",
        zero_if_null("legs").alias("territory_legs"),
        (zero_if_null("internal_legs") / F.col("legs")).alias("internal_share"),
    )


def build_itineraries(tables: Tables) -> DataFrame:
    """Add travel order and cumulative distance to each shipment's known routes, if they form a single path."""
    routes = tables["routes"].select(
        "route_id",
        *alias_columns(
            src="origin_id", dst="destination_id", length=zero_if_null("distance_km")
        )
    )
    legs = (
        tables["shipment_routes"]
        .join(routes, "route_id")
        .join(tables["shipments"], "shipment_id", "left_semi")
    )
    return order_chains(legs, "shipment_id").select(
        "shipment_id",
        "route_id",
        F.isnotnull("position").alias("is_chain"),
        F.col("position").alias("leg_no"),
        F.col("total_length").alias("km_so_far"),
    )


def _nodes(tables: Tables) -> DataFrame:
    return tables["locations"].select(F.col("location_id").alias("node"))


def _edges(tables: Tables) -> DataFrame:
    edge_cols = alias_columns(
        src="origin_id", dst="destination_id", length="distance_km"
    )
    return views.routes_with_locations(tables).select("route_id", *edge_cols)


def _positive_length_edges(tables: Tables) -> DataFrame:
    return _edges(tables).filter(F.col("length") > 0).drop("route_id")


def _traffic_weighted_edges(tables: Tables, how: str = "inner") -> DataFrame:
    """Return edges weighted by shipment link count. A left join keeps unused routes with a null ``weight``."""
    link_counts = (
        tables["shipment_routes"].groupBy("route_id").agg(F.count("*").alias("weight"))
    )
    return (
        _edges(tables).join(link_counts, "route_id", how).select("src", "dst", "weight")
    )
