"""DuckDB reference queries for the expected output of the change-feed jobs."""

from haulhouse.model.source import SHIPMENTS
from haulhouse.model.sql import MERGED, VALID_FEED

MERGED_SHIPMENTS = f"WITH {MERGED} SELECT * FROM merged_shipments"

MERGED_LINKS = f"""
WITH {MERGED}
SELECT 'shipment_routes' AS link_table, shipment_id, route_id AS linked_id FROM merged_shipment_routes
UNION ALL SELECT 'shipment_cargo', * FROM merged_shipment_cargo
UNION ALL SELECT 'shipment_crew', * FROM merged_shipment_crew
"""

_COLUMN_DIFFS = ", ".join(
    f"if(coalesce(a.{column}::VARCHAR, '') <> coalesce(b.{column}::VARCHAR, ''), '{column}', NULL)"
    for column in SHIPMENTS.columns
)

SNAPSHOT_DIFF = f"""
WITH {MERGED}
SELECT * FROM (
    SELECT coalesce(a.shipment_id, b.shipment_id) AS shipment_id,
           if(a.shipment_id IS NULL, 'added', if(b.shipment_id IS NULL, 'removed', 'changed')) AS change_type,
           if(change_type = 'changed', concat_ws(',', {_COLUMN_DIFFS}), NULL) AS changed_columns
    FROM shipments a FULL JOIN merged_shipments b ON a.shipment_id = b.shipment_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

STATUS_HISTORY = f"""
WITH {VALID_FEED},
states AS (
    SELECT shipment_id, changed_at, op, nullif(status, '') AS status,
           if(op = 'D', 'gone', concat('is ', status)) AS state
    FROM usable QUALIFY feed_id = max(feed_id) OVER (PARTITION BY shipment_id, changed_at)),
turns AS (
    SELECT * FROM states QUALIFY state <> lag(state, 1, 'gone') OVER (PARTITION BY shipment_id ORDER BY changed_at)),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY shipment_id ORDER BY changed_at) AS valid_to FROM turns)
SELECT shipment_id, (row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at))::INT AS version_no,
       status, changed_at AS valid_from, valid_to
FROM periods
WHERE op <> 'D'
"""

DAILY_BACKLOG = f"""
WITH {VALID_FEED},
days AS (SELECT DATE '2025-07-01' + n::INT AS as_of_date FROM range(184) AS numbers(n)),
states AS (
    SELECT as_of_date, op, status, weight_tons FROM days JOIN usable ON changed_at::DATE <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, shipment_id ORDER BY changed_at DESC, feed_id DESC) = 1)
SELECT as_of_date, count(*) FILTER (status = 'Agendado') AS booked,
       count(*) FILTER (status = 'En Camino') AS under_way,
       coalesce(sum(weight_tons) FILTER (status = 'En Camino'), 0)::DECIMAL(20,3) AS under_way_tons
FROM days LEFT JOIN (SELECT * FROM states WHERE op <> 'D') USING (as_of_date)
GROUP BY ALL
"""
