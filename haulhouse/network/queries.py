"""Graph analytics queries that run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.network import accounts, routes
from haulhouse.sources.extract import Extract


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network to identify disconnected locations."""
    return routes.find_components(Extract(spark, data_dir))


def hub_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances from the main hub to every location and back."""
    return routes.hub_distances(Extract(spark, data_dir))


def center_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest distribution center in the route network."""
    return routes.center_catchments(Extract(spark, data_dir))


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by PageRank over the shipment flow graph."""
    return routes.location_importance(Extract(spark, data_dir))


def delivery_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into operating territories so that most shipments stay within a single territory."""
    return routes.assign_territories(Extract(spark, data_dir))


def shipment_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's routes in travel order, flagging those that do not form a single path."""
    return routes.build_itineraries(Extract(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts into firms by shared tax id or phone number."""
    return accounts.identity_groups(Extract(spark, data_dir))
