"""DuckDB SQL definitions of the star schema tables. The fact's surrogate key is arbitrary, so it is omitted."""

from haulhouse.model.sql import (
    CARGO,
    CREW,
    FACT,
    LEGS,
    ROUTE_ROWS,
    TOTAL_COST,
    micros_between,
    month_name,
    rounded_ratio,
    weekday_name,
)

SHIPMENT_KEYS = "SELECT shipment_id, row_number() OVER (ORDER BY shipment_id) AS shipment_key FROM shipments"

_DATE_ATTRIBUTES_SELECT = f"""
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month,
       {month_name("d")} AS month_name, quarter(d)::INT AS quarter, {weekday_name("d")} AS weekday_name"""

DATE_DIMENSION = f"""{_DATE_ATTRIBUTES_SELECT}
FROM (SELECT unnest(generate_series(min(departed_at)::DATE, max(departed_at)::DATE, INTERVAL 1 DAY)) AS d
      FROM shipments)
"""

ROLE_DIMENSION = """
SELECT role_key::BIGINT AS role_key, role, (SELECT count(*) FROM workers WHERE crew_role = role) AS workers
FROM (VALUES (1, 'Conductor Principal'), (2, 'Acompañante')) AS roles(role_key, role)
"""

VEHICLE_DIMENSION = """
SELECT row_number() OVER (ORDER BY plate) AS vehicle_key, plate, nullif(vehicle_type, '') AS vehicle_type,
       nullif(model, '') AS model, capacity_tons
FROM vehicles
"""

CARGO_TYPE_DIMENSION = """
SELECT row_number() OVER (ORDER BY cargo_type_id) AS cargo_type_key, cargo_type_id,
       nullif(cargo_name, '') AS cargo_name
FROM cargo_types
"""

WORKER_DIMENSION = """
SELECT row_number() OVER (ORDER BY worker_id) AS worker_key, worker_id,
       concat(first_name, ' ', last_name) AS full_name, nullif(license, '') AS license
FROM workers
"""

CUSTOMER_DIMENSION = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       nullif(customer_name, '') AS customer_name, nullif(customer_type, '') AS customer_type,
       nullif(city, '') AS city, nullif(region_name, '') AS region
FROM freight_customers JOIN locations USING (location_id)
"""

ROUTE_DIMENSION = f"""
WITH {ROUTE_ROWS}
SELECT route_key, route_id, nullif(route_name, '') AS route_name, distance_km, origin_center, origin_city,
       origin_region, destination_city, destination_zone, destination_region, destination_type
FROM route_rows
"""

_MEASURES = f"""
       planned_hours::DECIMAL(10,2) AS planned_hours,
       {rounded_ratio(micros_between("departed_at", "arrived_at"), "3600000000")}::DECIMAL(10,2) AS actual_hours,
       planned_toll::DECIMAL(12,2) AS planned_toll, toll_cost::DECIMAL(12,2) AS toll_cost,
       fuel_cost::DECIMAL(12,2) AS fuel_cost, other_cost::DECIMAL(12,2) AS other_cost,
       {TOTAL_COST}::DECIMAL(12,2) AS total_cost"""

LEG_MEASURES = f"WITH {LEGS} SELECT shipment_id, route_id, {_MEASURES} FROM legs"

FACT_ROWS = f"""
WITH {FACT}
SELECT shipment_id, departed_at::DATE AS departure_date, customer_id, plate, route_id, origin_center, {_MEASURES}
FROM fact
"""

CREW_BRIDGE_ROWS = f"""
WITH {FACT}, {CREW}
SELECT shipment_id, route_id, worker_id, crew_role AS role FROM fact JOIN crew USING (shipment_id)
"""

CARGO_BRIDGE_ROWS = f"""
WITH {FACT}, {CARGO}
SELECT shipment_id, route_id, cargo_type_id, weight_tons FROM fact JOIN cargo USING (shipment_id)
"""

STAR_ROWS = {
    "dim_date": f"{_DATE_ATTRIBUTES_SELECT} FROM range(DATE '2020-07-02', DATE '2025-07-01', INTERVAL 1 DAY) AS days(d)",
    "dim_role": ROLE_DIMENSION,
    "dim_vehicle": VEHICLE_DIMENSION,
    "dim_cargo_type": CARGO_TYPE_DIMENSION,
    "dim_worker": WORKER_DIMENSION,
    "dim_customer": CUSTOMER_DIMENSION,
    "dim_route": ROUTE_DIMENSION,
    "fact_shipment": FACT_ROWS,
    "bridge_crew": CREW_BRIDGE_ROWS,
    "bridge_cargo": CARGO_BRIDGE_ROWS,
}
