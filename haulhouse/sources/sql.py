"""DuckDB reference queries for the read and write operations."""

from haulhouse.model.source import SOURCE_TABLES
from haulhouse.model.sql import TYPED_SHIPMENT

RAW_SHIPMENTS = "SELECT * FROM shipments"

TYPED_FEED_RECORDS = f"SELECT DISTINCT feed_id, {TYPED_SHIPMENT} FROM shipment_feed WHERE op IN ('I', 'U')"

STORED_SHIPMENTS = """
SELECT * REPLACE (
    nullif(shipment_id, '') AS shipment_id, nullif(customer_id, '') AS customer_id, nullif(plate, '') AS plate,
    nullif(status, '') AS status, nullif(notes, '') AS notes)
FROM shipments
"""

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in SOURCE_TABLES
)

SHIPMENTS_AFTER_CSV = f"""
SELECT * REPLACE (
    date_trunc('minute', planned_departure) AS planned_departure,
    date_trunc('minute', planned_arrival) AS planned_arrival,
    date_trunc('minute', departed_at) AS departed_at,
    date_trunc('minute', arrived_at) AS arrived_at)
FROM ({STORED_SHIPMENTS})
"""
