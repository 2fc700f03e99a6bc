"""Build small test extracts. Each row is a tuple of the leading columns or a dict; omitted columns are null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from haulhouse.model.source import FEED, SOURCE_TABLES
from haulhouse.model.table import Field

Row = tuple | dict

# Master data referenced by the default IDs in `shipment` and `make_feed_record`. All names are fictional.
MASTER_DATA = {
    "locations": [
        ("north", None, "Alba", "Norte"),
        ("south", None, "Brisa", "Sur"),
        ("office", None, "Cima", "Este"),
    ],
    "centers": [("H1", "north", "Depot")],
    "cargo_types": [("G1", "Fruit"), ("G2", "Timber")],
    "freight_customers": [("K1", "office", "Acme", None, None, "Shop")],
    "vehicles": [("P1", "Truck", "T100", "20.00", 4.0)],
    "workers": [("W1", "Ana", "Soto", None, None, None, "Conductor Principal")],
    "routes": [
        ("T1", "north", "south", "Down", 100, 2, 500),
        ("T2", "south", "north", "Up", 100, 3, 500),
    ],
}


def write_extract(folder: Path, **tables: Iterable[Row]) -> str:
    """Write all twelve tables as Parquet; omitted tables are empty. Timestamps and decimals may be strings."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*SOURCE_TABLES, FEED):
        input_rows = (
            row if isinstance(row, dict) else dict(zip(table.columns, row))
            for row in tables.pop(table.name, ())
        )
        typed_rows = [
            {name: _cast_value(table[name], value) for name, value in row.items()}
            for row in input_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema)),
            folder / f"{table.name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def shipment(
    shipment_id: str, departed_at: str | datetime | None = "2025-01-10 08:00", **columns
) -> dict:
    return {
        "shipment_id": shipment_id,
        "customer_id": "K1",
        "plate": "P1",
        "departed_at": departed_at,
        **columns,
    }


def with_link_tables(*shipments: dict) -> dict:
    """Return the shipments and link tables that assign each shipment the first route, cargo type and worker."""
    default_ids = {
        "shipment_routes": "T1",
        "shipment_cargo": "G1",
        "shipment_crew": "W1",
    }
    link_tables = {
        name: [(row["shipment_id"], default_id) for row in shipments]
        for name, default_id in default_ids.items()
    }
    return {"shipments": shipments, **link_tables}


def make_feed_record(
    feed_id: int,
    op: str | None,
    shipment_id: str | None,
    changed_at: str = "2025-07-01 08:00",
    **columns,
) -> dict:
    """Build a change feed record. ``received_at`` defaults to ``changed_at``."""
    metadata = {
        "feed_id": feed_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return (
        metadata
        | {"shipment_id": shipment_id, "customer_id": "K1", "plate": "P1"}
        | columns
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _cast_value(field: Field, value: object) -> object:
    if isinstance(value, str) and field.is_time:
        return at(value)
    if value is not None and isinstance(field.data_type, DecimalType):
        return Decimal(value)
    return value
