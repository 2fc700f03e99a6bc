"""DuckDB reference queries for the twelve reports. Row order is tested separately."""

from haulhouse.model.sql import (
    CARGO,
    CREW,
    DELIVERIES,
    FACT,
    LANES,
    LEGS,
    TOTAL_COST,
    cost_per_ton,
    hours,
    month_name,
    year_month,
)


def _cargo_volume_sql(legs_table: str) -> str:
    return f"""
SELECT destination_region, cargo_name, sum(weight_tons)::DECIMAL(20,2) AS total_tons
FROM {legs_table} JOIN cargo USING (shipment_id)
GROUP BY ALL"""


def _driver_performance_sql(legs_table: str, actual_hours: str) -> str:
    return f"""
SELECT full_name AS driver, nullif(route_name, '') AS route_name, avg(planned_hours) AS avg_planned_hours,
       avg({actual_hours}) AS avg_actual_hours, avg({actual_hours} - planned_hours) AS avg_overrun_hours
FROM {legs_table} JOIN crew USING (shipment_id)
WHERE crew_role = 'Conductor Principal'
GROUP BY ALL"""


_COST_PER_TON = f"""
SELECT center_name, sum(cost)::DECIMAL(30,2) AS total_cost, sum(weight_tons)::DECIMAL(20,2) AS total_tons,
       {cost_per_ton("sum(cost)", "sum(weight_tons)")} AS cost_per_ton
FROM spending
GROUP BY center_name"""

# One row per route and customer-center pair at its destination.
ROUTE_ENDS = """route_ends AS (
    SELECT route_id,
           if(customer_id IS NULL, if(center_id IS NULL, 'Otro / No identificado', 'Centro de Distribucion'),
              'Cliente Final') AS destination_type
    FROM routes
    LEFT JOIN freight_customers c ON c.location_id = destination_id
    LEFT JOIN centers ON centers.location_id = destination_id)"""

SRC_CARGO_VOLUME = (
    f"WITH {LEGS}, {DELIVERIES}, {CARGO} {_cargo_volume_sql('deliveries')}"
)

SRC_DRIVER_PERFORMANCE = f"WITH {LEGS}, {CREW} {_driver_performance_sql('legs', hours('departed_at', 'arrived_at'))}"

SRC_UNDERUSED_VEHICLES = f"""
SELECT plate, nullif(vehicle_type, '') AS vehicle_type, nullif(model, '') AS model,
       strftime(departed_at, '%Y') AS year, {month_name("departed_at")} AS month_name,
       count(DISTINCT departed_at::DATE) AS active_days
FROM shipments JOIN vehicles USING (plate)
GROUP BY ALL
HAVING active_days BETWEEN 1 AND 4
"""

SRC_COST_PER_TON = f"""
WITH {LEGS},
spending AS (
    SELECT nullif(center_name, '') AS center_name, {TOTAL_COST} AS cost, weight_tons
    FROM legs JOIN centers ON location_id = origin_id
    WHERE weight_tons IS NOT NULL)
{_COST_PER_TON}
"""

SRC_MONTHLY_TOLLS = f"""
WITH {LEGS}, {ROUTE_ENDS}
SELECT strftime(departed_at, '%Y-') || {month_name("departed_at")} AS month_label, destination_type,
       sum(toll_cost)::VARCHAR AS total_tolls
FROM legs JOIN route_ends USING (route_id)
WHERE departed_at IS NOT NULL
GROUP BY ALL
"""

SRC_TOP_ROUTES = f"""
WITH {LANES},
traffic AS (
    SELECT {year_month("departed_at")} AS year_month, route_id, count(*) AS shipments
    FROM shipments JOIN shipment_routes USING (shipment_id)
    WHERE departed_at IS NOT NULL
    GROUP BY ALL),
leaders AS (
    SELECT *, (rank() OVER (PARTITION BY year_month ORDER BY shipments DESC))::INT AS route_rank
    FROM traffic QUALIFY route_rank <= 5)
SELECT year_month, route_rank, nullif(route_name, '') AS route_name, origin_city, destination_city, shipments
FROM leaders JOIN lanes USING (route_id)
"""

STAR_CARGO_VOLUME = f"WITH {FACT}, {CARGO} {_cargo_volume_sql('fact')}"

STAR_DRIVER_PERFORMANCE = (
    f"WITH {FACT}, {CREW} {_driver_performance_sql('fact', 'actual_hours')}"
)

STAR_UNDERUSED_VEHICLES = f"""
WITH {FACT}
SELECT plate, vehicle_type, model, year(departed_at)::INT AS year, {month_name("departed_at")} AS month_name,
       count(DISTINCT departed_at::DATE) AS active_days
FROM fact
GROUP BY ALL
HAVING active_days < 5
"""

STAR_COST_PER_TON = f"""
WITH {FACT}, {CARGO},
spending AS (
    SELECT origin_center AS center_name, total_cost AS cost, weight_tons
    FROM fact JOIN cargo USING (shipment_id)
    WHERE origin_center IS NOT NULL)
{_COST_PER_TON}
"""

STAR_MONTHLY_TOLLS = f"""
WITH {FACT}
SELECT year(departed_at)::INT AS year, {month_name("departed_at")} AS month_name, destination_type,
       sum(toll_cost)::VARCHAR AS total_tolls
FROM fact
WHERE toll_cost > 0
GROUP BY ALL
"""

STAR_TOP_ROUTES = f"""
WITH {FACT},
traffic AS (
    SELECT year(departed_at)::INT AS year, {month_name("departed_at")} AS month_name, route_key,
           nullif(route_name, '') AS route_name, origin_city, destination_city, count(*) AS shipments
    FROM fact
    GROUP BY ALL)
SELECT year, month_name, (rank() OVER (PARTITION BY year, month_name ORDER BY shipments DESC))::INT AS route_rank,
       route_name, origin_city, destination_city, shipments
FROM traffic
QUALIFY route_rank <= 5
"""
