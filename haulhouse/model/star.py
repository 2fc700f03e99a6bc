"""The warehouse star schema: seven dimensions, the shipment fact table and two bridge tables.

String length limits are measured in characters.
"""

from pyspark.sql.types import DateType, LongType

from haulhouse.model.table import Field, Table, decimal, foreign_key, text, integer


def _surrogate_key_table(name: str, key: str, *fields: Field) -> Table:
    """Define a table whose first column is a surrogate key."""
    return Table(name, key=(key,), fields=(Field(key, LongType()), *fields))


DIM_DATE = _surrogate_key_table(
    "dim_date",
    "date_key",
    Field("date", DateType(), required=True),
    integer("year", 4, required=True),
    integer("month", 2, required=True),
    text("month_name", max_chars=20, required=True),
    integer("quarter", 1, required=True),
    text("weekday_name", max_chars=20, required=True),
)

DIM_CUSTOMER = _surrogate_key_table(
    "dim_customer",
    "customer_key",
    text("customer_id", max_chars=8, required=True),
    text("customer_name", max_chars=100),
    text("customer_type", max_chars=20),
    text("city", max_chars=100),
    text("region", max_chars=100),
)

DIM_VEHICLE = _surrogate_key_table(
    "dim_vehicle",
    "vehicle_key",
    text("plate", max_chars=8, required=True),
    text("vehicle_type", max_chars=30),
    text("model", max_chars=30),
    decimal("capacity_tons", 5),
)

DIM_WORKER = _surrogate_key_table(
    "dim_worker",
    "worker_key",
    text("worker_id", max_chars=9, required=True),
    text("full_name", max_chars=80),
    text("license", max_chars=3),
)

DIM_ROLE = _surrogate_key_table(
    "dim_role", "role_key", text("role", max_chars=50, required=True)
)

DIM_CARGO_TYPE = _surrogate_key_table(
    "dim_cargo_type",
    "cargo_type_key",
    text("cargo_type_id", max_chars=8, required=True),
    text("cargo_name", max_chars=30),
)

DIM_ROUTE = _surrogate_key_table(
    "dim_route",
    "route_key",
    text("route_id", max_chars=8, required=True),
    text("route_name", max_chars=50),
    integer("distance_km", 6),
    text("origin_center", max_chars=50),
    text("origin_city", max_chars=100),
    text("origin_region", max_chars=100),
    text("destination_city", max_chars=100),
    text("destination_zone", max_chars=100),
    text("destination_region", max_chars=100),
    text("destination_type", max_chars=50),
)

FACT_SHIPMENT = _surrogate_key_table(
    "fact_shipment",
    "shipment_key",
    foreign_key("date_key", DIM_DATE),
    foreign_key("customer_key", DIM_CUSTOMER),
    foreign_key("vehicle_key", DIM_VEHICLE),
    foreign_key("route_key", DIM_ROUTE),
    text("shipment_id", max_chars=8),
    decimal("planned_hours", 10),
    decimal("actual_hours", 10),
    decimal("planned_toll", 12),
    decimal("toll_cost", 12),
    decimal("fuel_cost", 12),
    decimal("other_cost", 12),
    decimal("total_cost", 12),
)

BRIDGE_CREW = Table(
    "bridge_crew",
    key=("shipment_key", "worker_key", "role_key"),
    fields=(
        foreign_key("shipment_key", FACT_SHIPMENT),
        foreign_key("worker_key", DIM_WORKER),
        foreign_key("role_key", DIM_ROLE),
    ),
)

BRIDGE_CARGO = Table(
    "bridge_cargo",
    key=("shipment_key", "cargo_type_key"),
    fields=(
        foreign_key("shipment_key", FACT_SHIPMENT),
        foreign_key("cargo_type_key", DIM_CARGO_TYPE),
        decimal("weight_tons", 10),
    ),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_VEHICLE,
    DIM_CARGO_TYPE,
    DIM_ROLE,
    DIM_WORKER,
    DIM_CUSTOMER,
    DIM_ROUTE,
)
BRIDGES = (BRIDGE_CREW, BRIDGE_CARGO)
STAR_TABLES = (*DIMENSIONS, FACT_SHIPMENT, *BRIDGES)
