"""DuckDB reference SQL for the common lookup and aggregation queries."""

from haulhouse.model.sql import (
    CARGO,
    DELIVERIES,
    FACT,
    LANES,
    LEGS,
    TOTAL_COST,
    cost_per_ton,
    hours,
    month_name,
    parsed_time,
    rounded_ratio,
    weekday_name,
    year_month,
)
from haulhouse.reports.sql import ROUTE_ENDS

_DEPARTURES = "shipments WHERE departed_at IS NOT NULL"
_YEAR_MONTH = f"{year_month('departed_at')} AS year_month"
_TRIP_HOURS = hours("departed_at", "arrived_at")

ROUTE_SPEEDS = "SELECT route_id, distance_km AS km, distance_km / nullif(planned_hours, 0) AS planned_kmh FROM routes"

ROUTE_DESTINATION_TYPES = f"WITH {ROUTE_ENDS} SELECT DISTINCT * FROM route_ends"

ROUTE_LANES = (
    f"WITH {LANES} SELECT route_id, origin_region, destination_region FROM lanes"
)

ROUTE_ORIGIN_CENTERS = "SELECT route_id, center_id FROM routes LEFT JOIN centers ON location_id = origin_id"

CENTER_ADDRESSES = """
SELECT center_id, nullif(center_name, '') AS center_name, nullif(address, '') AS address, nullif(city, '') AS city
FROM centers JOIN locations USING (location_id)
"""

CENTER_NEIGHBOURS = """
SELECT center_id, nullif(customer_type, '') AS customer_type, count(*) AS customers
FROM centers JOIN freight_customers USING (location_id) GROUP BY ALL
"""

REGION_MONTHLY_RANKS = f"""
WITH {LEGS}, {DELIVERIES}
SELECT *, (rank() OVER (PARTITION BY year_month ORDER BY legs DESC))::INT AS region_rank
FROM (SELECT {_YEAR_MONTH}, destination_region, count(*) AS legs FROM deliveries WHERE departed_at NOTNULL GROUP BY ALL)
"""

SHIPMENTS_UNDER_WAY = """
SELECT shipment_id, plate, departed_at, planned_arrival FROM shipments WHERE status = 'En Camino'
"""

BOOKING_QUEUE = """
SELECT shipment_id, customer_id, plate FROM shipments WHERE status = 'Agendado'
ORDER BY planned_departure NULLS LAST, shipment_id
"""

WEIGHED_DEPARTURES = f"SELECT shipment_id, departed_at, weight_tons FROM {_DEPARTURES} AND weight_tons IS NOT NULL"

LIGHT_LOADS_PAYING_TOLLS = """
SELECT shipment_id, weight_tons, toll_cost FROM shipments WHERE weight_tons BETWEEN 0 AND 0.99 AND toll_cost > 0
"""

SHIPMENT_MANIFESTS = f"""
WITH {CARGO} SELECT shipment_id, customer_id, cargo_name FROM shipments JOIN cargo USING (shipment_id)
"""

PRINTED_WEIGHTS = """
SELECT shipment_id,
       if(weight_tons = 0, '0', if(weight_tons < 0, '-', '') || rtrim(trim(abs(weight_tons)::VARCHAR, '0'), '.'))
       AS weight
FROM shipments
"""

TRIP_DURATIONS = f"SELECT shipment_id, {_TRIP_HOURS} AS hours FROM shipments"

SHIPMENT_COSTS = (
    f"SELECT shipment_id, {TOTAL_COST}::DECIMAL(30,2) AS total_cost FROM shipments"
)

FUEL_PRICES = f"""
SELECT shipment_id, {rounded_ratio("fuel_cost", "fuel_used::BIGINT")}::DECIMAL(30,2) AS price_per_litre
FROM shipments WHERE fuel_used > 0
"""

SPARE_CAPACITY = """
SELECT shipment_id, ((capacity_tons - weight_tons) * 1000)::BIGINT AS spare_kg,
       100 * weight_tons::DOUBLE / nullif(capacity_tons, 0) AS percent_used
FROM shipments JOIN vehicles USING (plate)
"""

DEPARTURE_PERIODS = f"""
SELECT shipment_id, year(departed_at)::INT AS year, quarter(departed_at)::INT AS quarter,
       month(departed_at)::INT AS month
FROM {_DEPARTURES}
"""

DEPARTURE_DAY_NAMES = f"""
SELECT shipment_id, {weekday_name("departed_at")} AS weekday_name, {month_name("departed_at")} AS month_name
FROM {_DEPARTURES}
"""

WAREHOUSE_EXPIRY = f"""
SELECT shipment_id, departed_at::DATE + 1824 AS last_load_date, (last_load_date - DATE '2025-06-30')::INT AS days_left
FROM {_DEPARTURES}
"""

DAILY_DEPARTURES = f"SELECT departed_at::DATE AS departure_date, count(*) AS departures FROM {_DEPARTURES} GROUP BY ALL"

MONTHLY_DEPARTURES = f"""
SELECT {_YEAR_MONTH}, strftime(departed_at, '%Y%m') AS month_key, count(*) AS departures
FROM {_DEPARTURES} GROUP BY ALL
"""

DEPARTURES_BY_MONTH_NAME = f"""
SELECT year(departed_at)::INT AS year, {month_name("departed_at")} AS month_name, count(*) AS departures
FROM {_DEPARTURES} GROUP BY ALL ORDER BY year, month_name
"""

DEPARTURES_BY_WEEKDAY = f"""
SELECT year(departed_at)::INT AS year, {weekday_name("departed_at")} AS weekday_name, count(*) AS departures
FROM shipments WHERE departed_at::DATE BETWEEN DATE '2020-07-02' AND DATE '2025-06-30' GROUP BY ALL
"""

MONTHLY_PUNCTUALITY = f"""
SELECT {_YEAR_MONTH},
       CASE arrived_at > planned_arrival WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END AS outcome,
       count(*) AS departures
FROM {_DEPARTURES} GROUP BY ALL
"""

QUARTERLY_COSTS = f"""
WITH {FACT}
SELECT year(departed_at)::INT AS year, quarter(departed_at)::INT AS quarter, vehicle_type, customer_type,
       sum(total_cost)::DECIMAL(30,2) AS total_cost
FROM fact GROUP BY ALL
"""

FLEET_LIST = """
SELECT nullif(vehicle_type, '') AS vehicle_type, capacity_tons, plate FROM vehicles
ORDER BY 1 NULLS LAST, 2 DESC NULLS FIRST, 3
"""

VEHICLE_SPENDING = """
SELECT plate, sum(fuel_cost)::DECIMAL(30,2) AS fuel_cost, sum(toll_cost)::DECIMAL(30,2) AS toll_cost
FROM shipments GROUP BY ALL
"""

VEHICLE_MEAN_TRIP_HOURS = (
    f"SELECT plate, avg({_TRIP_HOURS}) AS mean_hours FROM shipments GROUP BY ALL"
)

VEHICLE_FIRST_DEPARTURES = (
    "SELECT plate, min(departed_at)::DATE AS first_day FROM shipments GROUP BY ALL"
)

STAFF_DIRECTORY = """
SELECT worker_id, concat(first_name, ' ', last_name) AS full_name, nullif(crew_role, '') AS crew_role FROM workers
"""

CUSTOMER_STATUS_COUNTS = """
SELECT customer_id, nullif(status, '') AS status, count(*) AS shipments FROM shipments GROUP BY ALL
"""

OCCASIONAL_CUSTOMERS = "SELECT customer_id, count(*) AS shipments FROM shipments GROUP BY ALL HAVING count(*) < 5"

CUSTOMER_RECEIPTS = """
SELECT customer_id, count(*) AS shipments, count(fuel_cost) AS fuel_receipts, count(toll_cost) AS toll_receipts
FROM shipments GROUP BY ALL
"""

CUSTOMER_SHIPPING_DAYS = """
SELECT customer_id, count(DISTINCT departed_at::DATE) AS shipping_days FROM shipments GROUP BY ALL
"""

CUSTOMER_COST_PER_TON = f"""
SELECT customer_id, {cost_per_ton(f"sum({TOTAL_COST})", "sum(weight_tons)")} AS cost_per_ton
FROM shipments GROUP BY customer_id
"""

CUSTOMERS_BY_SENIORITY = f"""
SELECT customer_id, count(*) AS departures FROM {_DEPARTURES} GROUP BY ALL ORDER BY min(departed_at), customer_id
"""

TOP_CUSTOMERS = f"""
SELECT *, (rank() OVER (PARTITION BY year_month ORDER BY departures DESC))::INT AS customer_rank
FROM (SELECT {_YEAR_MONTH}, customer_id, count(*) AS departures FROM {_DEPARTURES} GROUP BY ALL)
QUALIFY customer_rank <= 3
"""

REPORTED_DEPARTURES = f"""
SELECT DISTINCT feed_id, nullif(departed_at, '') AS sent_text, {parsed_time("departed_at")} AS departed_at
FROM shipment_feed
"""

BOOKINGS_BY_PLANNED_MONTH = f"""
SELECT year(due)::INT AS year, month(due)::INT AS month, count(DISTINCT feed_id) AS bookings
FROM (SELECT feed_id, {parsed_time("planned_departure")} AS due FROM shipment_feed WHERE op = 'I')
WHERE due IS NOT NULL GROUP BY ALL
"""
