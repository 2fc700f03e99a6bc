"""DuckDB SQL equivalents of each streaming job's output after the full feed has been processed."""

from haulhouse.model.sql import (
    LATEST_FEED,
    MERGED,
    VALID_FEED,
    hours,
    parsed_time,
    year_month,
)
from haulhouse.reports.sql import ROUTE_ENDS

_ON_TIME_PREDICATE = "received_at BETWEEN changed_at AND changed_at + INTERVAL 48 HOUR"
_BOOKING_CTES = f"{VALID_FEED}, booked AS (SELECT * FROM usable WHERE op = 'I' AND {_ON_TIME_PREDICATE})"
_BOOKING_AGGREGATES = (
    "count(*) AS bookings, coalesce(sum(weight_tons), 0)::DECIMAL(20,3) AS tons"
)

DAILY_INGESTION_SUMMARY = f"""
WITH {VALID_FEED},
lags AS (SELECT feed_id, {hours("changed_at", "received_at")} AS lag_hours FROM usable)
SELECT received_date, count(lag_hours) AS accepted, count(*) FILTER (lag_hours > 48) AS late,
       count(*) - count(lag_hours) AS quarantined, max(lag_hours) AS max_lag_hours
FROM (SELECT DISTINCT feed_id, received_at::DATE AS received_date FROM shipment_feed) LEFT JOIN lags USING (feed_id)
GROUP BY ALL
"""

SHIPMENT_STATE = f"""
WITH {LATEST_FEED}
SELECT shipment_id, feed_id, changed_at, customer_id, plate, nullif(status, '') AS status,
       {parsed_time("departed_at")} AS departed_at, {parsed_time("arrived_at")} AS arrived_at
FROM latest
WHERE op <> 'D'
"""

OVERDUE_ALERTS = f"""
WITH {VALID_FEED},
watches AS (
    SELECT shipment_id, plate, greatest({parsed_time("planned_arrival")}, received_at) + INTERVAL 2 HOUR AS deadline
    FROM usable
    WHERE op <> 'D' AND status = 'En Camino' AND {parsed_time("planned_arrival")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY received_at, feed_id) = 1),
closings AS (
    SELECT shipment_id, min(received_at) AS cleared_at FROM usable
    WHERE op = 'D' OR status IN ('Entregado', 'Anulado') GROUP BY ALL)
SELECT * FROM watches LEFT JOIN closings USING (shipment_id)
WHERE deadline < (SELECT max(received_at) FROM shipment_feed) AND (cleared_at IS NULL OR cleared_at > deadline)
"""

CURRENT_MONTHLY_TOLLS = f"""
WITH {MERGED}, {ROUTE_ENDS}
SELECT {year_month("departed_at")} AS year_month, destination_type, sum(toll_cost)::BIGINT AS total_tolls
FROM merged_shipments JOIN merged_shipment_routes USING (shipment_id) JOIN route_ends USING (route_id)
WHERE departed_at IS NOT NULL
GROUP BY ALL
"""

CURRENT_TOP_ROUTES = f"""
WITH {MERGED},
traffic AS (
    SELECT {year_month("departed_at")} AS year_month, route_id, count(*) AS shipments
    FROM merged_shipments JOIN merged_shipment_routes USING (shipment_id)
    WHERE departed_at IS NOT NULL GROUP BY ALL)
SELECT year_month, route_id, (rank() OVER (PARTITION BY year_month ORDER BY shipments DESC))::INT AS route_rank,
       shipments
FROM traffic
QUALIFY route_rank <= 5
"""

CURRENT_UNDERUSED_VEHICLES = f"""
WITH {MERGED}
SELECT plate, {year_month("departed_at")} AS year_month, nullif(vehicle_type, '') AS vehicle_type,
       count(DISTINCT departed_at::DATE) AS active_days
FROM merged_shipments JOIN vehicles USING (plate)
GROUP BY ALL
HAVING active_days BETWEEN 1 AND 4
"""

BOOKING_WINDOWS = f"""
WITH {_BOOKING_CTES}
SELECT time_bucket(INTERVAL 6 HOUR, changed_at) - INTERVAL 6 HOUR * back AS window_start,
       nullif(customer_type, '') AS customer_type, {_BOOKING_AGGREGATES}
FROM booked LEFT JOIN freight_customers USING (customer_id), range(4) AS slides(back)
GROUP BY ALL
"""

BOOKING_SESSIONS = f"""
WITH {_BOOKING_CTES},
gaps AS (
    SELECT *,
           changed_at > lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) + INTERVAL 4 HOUR AS opens
    FROM booked),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY changed_at) AS burst FROM gaps)
SELECT customer_id, min(changed_at) AS first_at, max(changed_at) AS last_at, {_BOOKING_AGGREGATES}
FROM numbered
GROUP BY customer_id, burst
"""

BOOKING_DEPARTURES = f"""
WITH timely AS (SELECT DISTINCT * FROM shipment_feed WHERE shipment_id <> '' AND {_ON_TIME_PREDICATE})
SELECT b.feed_id AS booking_feed_id, d.feed_id AS departure_feed_id, b.shipment_id,
       {hours("b.changed_at", "d.changed_at")} AS lead_hours
FROM timely b
LEFT JOIN timely d ON d.shipment_id = b.shipment_id AND d.op = 'U' AND d.status = 'En Camino'
                  AND d.changed_at BETWEEN b.changed_at AND b.changed_at + INTERVAL 7 DAY
WHERE b.op = 'I'
"""
