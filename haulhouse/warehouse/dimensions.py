"""Master data dimensions. Surrogate keys are assigned in natural key order, so they are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.text import full_name, label
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.model.vocabulary import CREW_ROLES, STAR_DESTINATIONS
from haulhouse.operators.combine import spread
from haulhouse.operators.keys import with_dense_key

# A route to a heavily shared location fans out to many rows. To avoid skew, they are generated across tasks
# in chunks of this size.
_COPIES_PER_RUN = 10_000


def role_dimension(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the two crew roles. Workers in other roles are excluded from the crew bridge."""
    roles = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(CREW_ROLES))).alias("place", "role")
    )
    return roles.select((F.col("place") + 1).cast("long").alias("role_key"), "role")


def vehicle_dimension(source: Tables) -> DataFrame:
    """Build the vehicle dimension from all vehicles, regardless of status."""
    vehicles = source["vehicles"].select(
        "plate", label("vehicle_type"), label("model"), "capacity_tons"
    )
    return with_dense_key(vehicles, ["plate"], "vehicle_key")


def cargo_type_dimension(source: Tables) -> DataFrame:
    """Build the cargo type dimension, including types with no shipments."""
    return with_dense_key(
        views.cargo_names(source), ["cargo_type_id"], "cargo_type_key"
    )


def worker_dimension(source: Tables) -> DataFrame:
    """Build the worker dimension from all workers, with a non-null full name."""
    workers = source["workers"].select(
        "worker_id", full_name().alias("full_name"), label("license")
    )
    return with_dense_key(workers, ["worker_id"], "worker_key")


def customers_with_location(source: Tables) -> DataFrame:
    """Return customers that have a matching location, with its city and region."""
    return (
        source["freight_customers"]
        .join(source["locations"], "location_id")
        .select(
            "customer_id",
            label("customer_name"),
            label("customer_type"),
            label("city"),
            label("region_name", "region"),
        )
    )


def customer_dimension(source: Tables) -> DataFrame:
    """Build the customer dimension from :func:`customers_with_location`.

    Other customers and their shipments are excluded from the star schema.
    """
    return with_dense_key(
        customers_with_location(source), ["customer_id"], "customer_key"
    )


def route_dimension(source: Tables) -> DataFrame:
    """Build the route dimension with location attributes, origin center and destination type.

    Only routes with a known origin and destination are included.

    Centers and customers may share a location. A route then fans out to one row per combination of origin
    center, destination center and destination customer, and its shipments are counted once per row.
    ``audits.star_losses.find_route_fanout`` lists those routes.
    """
    origin_centers = source["centers"].select(
        F.col("location_id").alias("origin_id"),
        "center_id",
        label("center_name", "origin_center"),
    )
    chunks = views.routes_with_locations(
        source, origin_centers, views.destination_counts(source)
    ).select(
        "route_id",
        label("route_name"),
        "distance_km",
        "origin_center",
        "origin_city",
        "origin_region",
        "destination_city",
        "destination_zone",
        "destination_region",
        views.destination_type(STAR_DESTINATIONS).alias("destination_type"),
        "center_id",
        views.destination_multiplicity().alias("copies"),
        F.explode(
            F.sequence(
                F.lit(1), views.destination_multiplicity(), F.lit(_COPIES_PER_RUN)
            )
        ).alias("first"),
    )
    chunk_end = F.least(F.col("first") + _COPIES_PER_RUN - 1, "copies")
    exploded = spread(chunks, "route_id", "center_id", "first").withColumn(
        "copy", F.explode(F.sequence("first", chunk_end))
    )
    keyed_routes = with_dense_key(
        exploded.drop("copies", "first"), ["route_id", "center_id", "copy"], "route_key"
    )
    return keyed_routes.drop("center_id", "copy")
