"""DuckDB SQL reference queries for the analytics results."""

from haulhouse.model.sql import (
    CARGO,
    CREW,
    DELIVERIES,
    FACT,
    LANES,
    LEGS,
    TOTAL_COST,
    TRIPS,
    hours,
    micros_between,
    year_month,
)

_SINGLE_ROUTE_CTE = "sole_routes AS (SELECT * FROM shipment_routes QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1)"

MONTHLY_UTILIZATION = f"""
WITH {TRIPS},
days AS (
    SELECT opens, opens + INTERVAL 1 DAY AS closes
    FROM range(TIMESTAMP '2020-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) AS calendar(opens)),
steps AS (
    SELECT plate, opens, unnest([greatest(departed_at, opens), least(arrived_at, closes)]) AS moment,
           unnest([1, -1]) AS step
    FROM trips JOIN days ON departed_at < closes AND arrived_at > opens),
levels AS (
    SELECT plate, opens, moment, sum(step) OVER sweep AS level, lead(moment) OVER sweep AS next_moment
    FROM steps WINDOW sweep AS (PARTITION BY plate, opens ORDER BY moment)),
busy AS (
    SELECT plate, {year_month("opens")} AS year_month, count(DISTINCT opens) AS day_count,
           sum({hours("moment", "next_moment")}) AS hour_count
    FROM levels WHERE level > 0 GROUP BY ALL)
SELECT plate, year_month, coalesce(day_count, 0)::INT AS busy_days, coalesce(hour_count, 0) AS busy_hours,
       busy_days < 5 AS underused
FROM (SELECT plate, year_month FROM vehicles, (SELECT DISTINCT {year_month("opens")} AS year_month FROM days))
LEFT JOIN busy USING (plate, year_month)
"""

LOAD_FACTOR = f"""
SELECT nullif(vehicle_type, '') AS vehicle_type, {year_month("departed_at")} AS year_month, count(*) AS shipments,
       count(*) FILTER (weight_tons > capacity_tons) AS overloaded,
       sum(weight_tons)::DOUBLE / sum(capacity_tons)::DOUBLE AS load_factor,
       median(weight_tons::DOUBLE / capacity_tons::DOUBLE) AS median_load
FROM shipments JOIN vehicles USING (plate)
WHERE departed_at IS NOT NULL AND weight_tons >= 0 AND capacity_tons > 0
GROUP BY ALL
"""

PEAK_TRIPS = f"""
WITH {TRIPS},
steps AS (
    SELECT departed_at AS moment, 1 AS step FROM trips
    UNION ALL SELECT arrived_at, -1 FROM trips
    UNION ALL SELECT *, 0 FROM range(TIMESTAMP '2020-07-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)),
levels AS (SELECT moment, sum(step) OVER (ORDER BY moment) AS level FROM steps)
SELECT moment::DATE AS calendar_date, max(level)::BIGINT AS peak_trips,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
WHERE moment::DATE BETWEEN DATE '2020-07-02' AND DATE '2025-06-30'
GROUP BY ALL
"""

FUEL_OUTLIERS = """
WITH distances AS (
    SELECT shipment_id, sum(distance_km) AS km FROM shipment_routes LEFT JOIN routes USING (route_id)
    GROUP BY ALL HAVING min(coalesce(distance_km, 0)) > 0),
usage AS (
    SELECT shipment_id, plate, nullif(vehicle_type, '') AS vehicle_type,
           (1000 * fuel_used::BIGINT // km)::BIGINT AS ml_per_km
    FROM shipments JOIN distances USING (shipment_id) JOIN vehicles USING (plate)
    WHERE fuel_used > 0),
centered AS (SELECT *, quantile_disc(ml_per_km, 0.5) OVER (PARTITION BY vehicle_type) AS type_median FROM usage)
SELECT *, quantile_disc(abs(ml_per_km - type_median), 0.5) OVER (PARTITION BY vehicle_type) AS type_mad
FROM centered
QUALIFY ml_per_km > type_median + 5 * type_mad
"""

DOUBLE_BOOKINGS = f"""
WITH {TRIPS}
SELECT plate, a.shipment_id AS first_id, b.shipment_id AS second_id,
       greatest(a.departed_at, b.departed_at) AS overlap_start, least(a.arrived_at, b.arrived_at) AS overlap_end
FROM trips a JOIN trips b USING (plate)
WHERE a.shipment_id < b.shipment_id AND a.departed_at < b.arrived_at AND b.departed_at < a.arrived_at
"""

EMPTY_MOVES = f"""
WITH {TRIPS}, {LEGS},
ends AS (SELECT shipment_id, list(origin_id) AS origins, list(destination_id) AS destinations FROM legs GROUP BY ALL),
turnarounds AS (
    SELECT plate, departed_at, origins, lag(arrived_at) OVER in_order AS free_at,
           lag(destinations) OVER in_order AS stood_at
    FROM trips LEFT JOIN ends USING (shipment_id)
    WINDOW in_order AS (PARTITION BY plate ORDER BY departed_at, shipment_id))
SELECT plate, count(*) AS turnarounds, sum(greatest({hours("free_at", "departed_at")}, 0)) AS idle_hours,
       count(*) FILTER (origins NOTNULL AND stood_at NOTNULL) AS located,
       count(*) FILTER (origins NOTNULL AND stood_at NOTNULL AND NOT list_has_any(origins, stood_at)) AS empty_moves
FROM turnarounds
WHERE free_at IS NOT NULL
GROUP BY ALL
"""

BACKHAUL_MATCHES = f"""
WITH {TRIPS}, {LANES}, {_SINGLE_ROUTE_CTE},
hauls AS (
    SELECT * FROM trips JOIN sole_routes USING (shipment_id) JOIN lanes USING (route_id)
    WHERE origin_region <> destination_region)
SELECT a.shipment_id, a.origin_region, a.destination_region, b.shipment_id AS return_id,
       {hours("a.arrived_at", "b.departed_at")} AS wait_hours
FROM hauls a
LEFT JOIN hauls b ON b.origin_region = a.destination_region AND b.destination_region = a.origin_region
                 AND b.departed_at BETWEEN a.arrived_at AND a.arrived_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.shipment_id ORDER BY b.departed_at, b.shipment_id) = 1
"""

PLAN_REVISIONS = f"""
WITH {TRIPS}, {_SINGLE_ROUTE_CTE},
durations AS (
    SELECT route_id, planned_hours, {hours("departed_at", "arrived_at")} AS took
    FROM trips JOIN sole_routes USING (shipment_id) JOIN routes USING (route_id)
    WHERE departed_at::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-06-30')
SELECT route_id, count(*) AS trips, median(took) AS median_hours,
       ceil(list(took ORDER BY took)[(8 * count(*) + 9) // 10])::BIGINT AS suggested_hours, planned_hours
FROM durations
GROUP BY route_id, planned_hours
HAVING planned_hours IS DISTINCT FROM suggested_hours
"""

DRIVER_ROLLING_HOURS = f"""
WITH {TRIPS}, {CREW},
days AS (
    SELECT worker_id, departed_at::DATE AS work_date, sum({hours("departed_at", "arrived_at")}) AS day_hours
    FROM trips JOIN crew USING (shipment_id) WHERE crew_role = 'Conductor Principal' GROUP BY ALL),
runs AS (
    SELECT *, work_date - (row_number() OVER (PARTITION BY worker_id ORDER BY work_date))::INT AS run FROM days)
SELECT worker_id, work_date, day_hours,
       sum(day_hours) OVER (PARTITION BY worker_id ORDER BY work_date RANGE INTERVAL 6 DAY PRECEDING) AS week_hours,
       (row_number() OVER (PARTITION BY worker_id, run ORDER BY work_date))::INT AS streak_days
FROM runs
"""

ALLOCATED_VOLUME = f"""
WITH {LEGS}, {DELIVERIES}, {CARGO},
shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY shipment_id) AS share
    FROM shipments
    LEFT JOIN (SELECT shipment_id, destination_region, cargo_name FROM deliveries JOIN cargo USING (shipment_id))
    USING (shipment_id))
SELECT destination_region, cargo_name, count(DISTINCT shipment_id) AS shipments,
       sum(coalesce(weight_tons, 0) * share) AS allocated_tons, sum({TOTAL_COST} * share) AS allocated_cost
FROM shares
GROUP BY ALL
"""

_LANE_TONS = """SELECT coalesce(sum(b.tons), 0)::DECIMAL(20,2) FROM months b
        WHERE b.origin_region IS NOT DISTINCT FROM a.origin_region
          AND b.destination_region IS NOT DISTINCT FROM a.destination_region"""

LANE_MONTHLY_TREND = f"""
WITH {LANES},
months AS (
    SELECT origin_region, destination_region, date_trunc('month', departed_at) AS opens, count(*) AS legs,
           coalesce(sum(weight_tons), 0)::DECIMAL(20,2) AS tons
    FROM shipments JOIN shipment_routes USING (shipment_id) JOIN lanes USING (route_id)
    WHERE departed_at IS NOT NULL GROUP BY ALL)
SELECT origin_region, destination_region, {year_month("opens")} AS year_month, legs, tons,
       ({_LANE_TONS} AND b.opens + INTERVAL 1 MONTH = a.opens) AS previous_month_tons,
       ({_LANE_TONS} AND b.opens + INTERVAL 1 YEAR = a.opens) AS previous_year_tons,
       ({_LANE_TONS} AND year(b.opens) = year(a.opens) AND b.opens <= a.opens) AS year_to_date_tons
FROM months a
"""

CARGO_MIX_RULES = f"""
WITH RECURSIVE {CARGO},
subsets AS (
    SELECT shipment_id, [cargo_type_id] AS items FROM cargo
    UNION
    SELECT shipment_id, list_append(items, cargo_type_id) FROM subsets JOIN cargo USING (shipment_id)
    WHERE cargo_type_id > items[-1]),
counted AS (
    SELECT items, count(*) AS n, (SELECT count(DISTINCT shipment_id) FROM cargo) AS total
    FROM subsets GROUP BY items),
rules AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS premise, consequent, n, total
    FROM (SELECT *, unnest(items) AS consequent FROM counted WHERE n * 1000 >= total))
SELECT array_to_string(premise, ',') AS antecedent, consequent, rules.n AS baskets, rules.n / a.n AS confidence,
       confidence / (c.n / rules.total) AS lift
FROM rules JOIN counted a ON a.items = premise JOIN counted c ON c.items = [consequent]
WHERE rules.n * 10 >= a.n
"""

COST_CUBE = f"""
WITH {FACT}
SELECT grouping(year, origin_region, vehicle_type, customer_type)::INT AS rolled_up,
       year, origin_region, vehicle_type, customer_type, count(*) AS fact_rows,
       count(DISTINCT shipment_id) AS shipments, sum(total_cost)::DECIMAL(30,2) AS total_cost
FROM (SELECT *, year(departed_at)::INT AS year FROM fact)
GROUP BY CUBE (year, origin_region, vehicle_type, customer_type)
HAVING fact_rows > 0
"""

TOLL_VARIANCE = f"""
WITH {_SINGLE_ROUTE_CTE}
SELECT *, if(planned_total > 0, (actual_total - planned_total) / planned_total, NULL) AS variance_ratio
FROM (SELECT route_id, year(departed_at)::INT AS year, count(*) AS shipments,
             count(*) FILTER (toll_cost > planned_toll) AS over_plan, sum(planned_toll)::BIGINT AS planned_total,
             sum(toll_cost)::BIGINT AS actual_total
      FROM shipments JOIN sole_routes USING (shipment_id) JOIN routes USING (route_id)
      WHERE departed_at NOTNULL AND toll_cost NOTNULL AND planned_toll NOTNULL
      GROUP BY ALL)
"""

ON_TIME_DELIVERY = f"""
WITH delays AS (
    SELECT customer_id, year(planned_arrival)::INT AS year, {micros_between("planned_arrival", "arrived_at")} / 60e6 AS delay
    FROM shipments WHERE delay IS NOT NULL)
SELECT customer_id, year, count(*) AS deliveries, count(*) FILTER (delay <= 0) AS on_time,
       on_time / deliveries AS on_time_rate, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM delays
GROUP BY customer_id, year
"""

ABC_CLASSES = f"""
WITH totals AS (SELECT customer_id, sum({TOTAL_COST}) AS cost FROM shipments GROUP BY ALL HAVING cost > 0),
ranked AS (
    SELECT *, row_number() OVER in_order AS cost_rank, sum(cost) OVER in_order AS so_far, sum(cost) OVER () AS whole
    FROM totals WINDOW in_order AS (ORDER BY cost DESC, customer_id))
SELECT customer_id, cost::DECIMAL(30,2) AS total_cost, cost_rank, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - cost) * 100 < whole * 80 THEN 'A' WHEN (so_far - cost) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

COHORTS = f"""
WITH dated AS (
    SELECT customer_id, departed_at, min(departed_at) OVER (PARTITION BY customer_id) AS since
    FROM shipments WHERE departed_at IS NOT NULL),
sizes AS (
    SELECT {year_month("since")} AS cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
activity AS (
    SELECT {year_month("since")} AS cohort_month, date_diff('month', since, departed_at)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM dated GROUP BY ALL)
SELECT *, active_customers / cohort_size AS retention FROM activity JOIN sizes USING (cohort_month)
"""

# DuckDB's levenshtein() operates on bytes, so single-character edits are checked explicitly at each position.
NAME_MATCHES = """
WITH named AS (
    SELECT customer_id, location_id, trim(lower(customer_name), ' ') AS name FROM freight_customers WHERE name <> '')
SELECT a.customer_id AS first_id, b.customer_id AS second_id, (a.name <> b.name)::INT AS edit_distance,
       a.location_id = b.location_id AS same_location
FROM named a JOIN named b ON a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 1
WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or([
          left(a.name, i) = left(b.name, i)
          AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
               OR substr(a.name, i + 1) = substr(b.name, i + 2))
          FOR i IN range(length(a.name) + 1)]) END
"""
