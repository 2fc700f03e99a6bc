"""Table definitions for the carrier's normalised database and its shipment change feed."""

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from haulhouse.model.table import (
    Field,
    Table,
    decimal,
    moment,
    foreign_key,
    text,
    integer,
)

LOCATIONS = Table(
    "locations",
    key=("location_id",),
    fields=(
        text("location_id", max_bytes=6),
        text("address", max_bytes=100),
        text("city", max_bytes=50),
        text("region_name", max_bytes=50),
        text("zone_name", max_bytes=15),
        text("postal_code", max_bytes=15),
    ),
)

CENTERS = Table(
    "centers",
    key=("center_id",),
    fields=(
        text("center_id", max_bytes=6),
        foreign_key("location_id", LOCATIONS),
        text("center_name", max_bytes=50),
    ),
)

CARGO_TYPES = Table(
    "cargo_types",
    key=("cargo_type_id",),
    fields=(
        text("cargo_type_id", max_bytes=6),
        text("cargo_name", max_bytes=30),
        text("description", max_bytes=500),
    ),
)

CUSTOMERS = Table(
    "freight_customers",
    key=("customer_id",),
    fields=(
        text("customer_id", max_bytes=6),
        foreign_key("location_id", LOCATIONS),
        text("customer_name", max_bytes=50),
        text("tax_id", max_bytes=9),
        integer("phone", 15),
        text("customer_type", max_bytes=20),
    ),
)

VEHICLES = Table(
    "vehicles",
    key=("plate",),
    fields=(
        text("plate", max_bytes=6),
        text("vehicle_type", max_bytes=30),
        text("model", max_bytes=30),
        decimal("capacity_tons", 5),
        Field("fuel_rate", DoubleType()),
        text("status", max_bytes=30),
    ),
)

WORKERS = Table(
    "workers",
    key=("worker_id",),
    fields=(
        text("worker_id", max_bytes=9),
        text("first_name", max_bytes=30),
        text("last_name", max_bytes=30),
        text("license", max_bytes=3),
        integer("phone", 15),
        text("status", max_bytes=30),
        text("crew_role", max_bytes=20),
    ),
)

ROUTES = Table(
    "routes",
    key=("route_id",),
    fields=(
        text("route_id", max_bytes=6),
        foreign_key("origin_id", LOCATIONS),
        foreign_key("destination_id", LOCATIONS),
        text("route_name", max_bytes=50),
        integer("distance_km", 6),
        integer("planned_hours", 5),
        integer("planned_toll", 7),
        text("notes", max_bytes=500),
    ),
)

SHIPMENTS = Table(
    "shipments",
    key=("shipment_id",),
    fields=(
        text("shipment_id", max_bytes=6),
        foreign_key("customer_id", CUSTOMERS),
        foreign_key("plate", VEHICLES),
        moment("planned_departure"),
        moment("planned_arrival"),
        moment("departed_at"),
        moment("arrived_at"),
        decimal("weight_tons", 10),
        text("status", max_bytes=30),
        text("notes", max_bytes=500),
        integer("fuel_used", 5),
        integer("fuel_cost", 15),
        integer("toll_cost", 7),
        integer("other_cost", 10),
    ),
)


def _junction_table(name: str, parent: Table) -> Table:
    """Define a many-to-many junction table between shipments and ``parent``."""
    parent_key = parent.key[0]
    fields = (foreign_key("shipment_id", SHIPMENTS), foreign_key(parent_key, parent))
    return Table(name, key=("shipment_id", parent_key), fields=fields)


SHIPMENT_ROUTES = _junction_table("shipment_routes", ROUTES)
SHIPMENT_CARGO = _junction_table("shipment_cargo", CARGO_TYPES)
SHIPMENT_CREW = _junction_table("shipment_crew", WORKERS)

# Tables in dependency order: each level references only earlier levels.
LOAD_LEVELS = (
    (LOCATIONS, CARGO_TYPES, VEHICLES, WORKERS),
    (CENTERS, CUSTOMERS, ROUTES),
    (SHIPMENTS,),
    (SHIPMENT_ROUTES, SHIPMENT_CARGO, SHIPMENT_CREW),
)
SOURCE_TABLES = tuple(table for level in LOAD_LEVELS for table in level)

# Maps each junction table to the feed's array column that holds its rows.
FEED_LISTS = {
    SHIPMENT_ROUTES: "route_ids",
    SHIPMENT_CARGO: "cargo_type_ids",
    SHIPMENT_CREW: "worker_ids",
}

# Raw change records: shipment timestamps are strings, and nothing has been validated.
FEED = Table(
    "shipment_feed",
    key=("feed_id",),
    fields=(
        Field("feed_id", LongType()),
        moment("received_at", required=True),
        moment("changed_at", required=True),
        text("op"),
        text("shipment_id"),
        text("customer_id"),
        text("plate"),
        text("planned_departure"),
        text("planned_arrival"),
        text("departed_at"),
        text("arrived_at"),
        decimal("weight_tons", 10, 3),
        text("status"),
        text("notes"),
        Field("fuel_used", IntegerType()),
        Field("fuel_cost", LongType()),
        Field("toll_cost", IntegerType()),
        Field("other_cost", LongType()),
        *(Field(name, ArrayType(StringType())) for name in FEED_LISTS.values()),
    ),
)
