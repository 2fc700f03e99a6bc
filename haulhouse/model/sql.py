"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

Those modules define a reference query for each Spark job, written for clarity rather than performance, over
views named after the extract's tables. The tests compare the Spark output against them.
"""

TOTAL_COST = "(coalesce(toll_cost, 0)::HUGEINT + coalesce(fuel_cost, 0) + coalesce(other_cost, 0))"


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def hours(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 3600e6)"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero to 2 decimals.

    The rounding uses integer arithmetic. ``divisor`` must be positive.
    """
    cents = f"sign({dividend}) * ((200 * abs({dividend})::HUGEINT + {divisor}) // (2 * {divisor}))"
    return f"(({cents})::DECIMAL(32,0) * 0.01)"


def cost_per_ton(cost: str, tons: str) -> str:
    """Return SQL for the rounded ratio of two 2-decimal amounts, or 0 if ``tons`` is null or not positive."""
    ratio = rounded_ratio(f"({cost} * 100)::HUGEINT", f"({tons} * 100)::HUGEINT")
    return f"(CASE WHEN {tons} > 0 THEN {ratio} ELSE 0 END)::DECIMAL(30,2)"


def year_month(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m')"


def month_name(timestamp: str) -> str:
    names = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
    return f"string_split('{names}', ' ')[month({timestamp})]"


def weekday_name(timestamp: str) -> str:
    return f"string_split('Lunes Martes Miércoles Jueves Viernes Sábado Domingo', ' ')[isodow({timestamp})]"


def parsed_time(text: str) -> str:
    """Return SQL that parses a timestamp string, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M')"
    is_valid = f"length({text}) = 16 AND year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M') = {text}"
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


TRIPS = "trips AS (SELECT * FROM shipments WHERE arrived_at > departed_at)"

LANES = """lanes AS (
    SELECT r.*, nullif(o.region_name, '') AS origin_region, nullif(d.region_name, '') AS destination_region,
           nullif(o.city, '') AS origin_city, nullif(d.city, '') AS destination_city,
           nullif(d.zone_name, '') AS destination_zone
    FROM routes r, locations o, locations d
    WHERE o.location_id = r.origin_id AND d.location_id = r.destination_id)"""

LEGS = """legs AS (
    SELECT s.*, r.* EXCLUDE (notes)
    FROM shipments s JOIN shipment_routes USING (shipment_id) JOIN routes r USING (route_id))"""

DELIVERIES = """deliveries AS (
    SELECT legs.*, nullif(region_name, '') AS destination_region
    FROM legs JOIN locations ON location_id = destination_id)"""

CARGO = """cargo AS (
    SELECT shipment_id, cargo_type_id, nullif(cargo_name, '') AS cargo_name
    FROM shipment_cargo JOIN cargo_types USING (cargo_type_id))"""

CREW = """crew AS (
    SELECT shipment_id, worker_id, crew_role, concat(first_name, ' ', last_name) AS full_name
    FROM shipment_crew JOIN workers USING (worker_id)
    WHERE crew_role IN ('Conductor Principal', 'Acompañante'))"""

VALID_FEED = """usable AS (
    SELECT DISTINCT * FROM shipment_feed
    WHERE shipment_id <> '' AND (op = 'D' OR op IN ('I', 'U') AND customer_id <> '' AND plate <> ''))"""

LATEST_FEED = f"""{VALID_FEED},
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, feed_id DESC) = 1)"""

TYPED_SHIPMENT = f"""
    nullif(shipment_id, '') AS shipment_id, nullif(customer_id, '') AS customer_id, nullif(plate, '') AS plate,
    {parsed_time("planned_departure")} AS planned_departure, {parsed_time("planned_arrival")} AS planned_arrival,
    {parsed_time("departed_at")} AS departed_at, {parsed_time("arrived_at")} AS arrived_at,
    round(weight_tons::DECIMAL(18,3), 2)::DECIMAL(10,2) AS weight_tons, nullif(status, '') AS status,
    nullif(notes, '') AS notes, fuel_used, fuel_cost, toll_cost, other_cost"""


def _merged_links(table: str, array_column: str) -> str:
    return f"""merged_{table} AS (
    SELECT * FROM {table} ANTI JOIN latest USING (shipment_id)
    UNION ALL
    SELECT DISTINCT shipment_id, entry FROM latest, unnest({array_column}) AS listed(entry)
    WHERE op <> 'D' AND entry <> '')"""


MERGED = f"""{LATEST_FEED},
merged_shipments AS (
    SELECT * FROM shipments ANTI JOIN latest USING (shipment_id)
    UNION ALL
    SELECT {TYPED_SHIPMENT} FROM latest WHERE op <> 'D'),
{_merged_links("shipment_routes", "route_ids")},
{_merged_links("shipment_cargo", "cargo_type_ids")},
{_merged_links("shipment_crew", "worker_ids")}"""

ROUTE_ROWS = f"""{LANES},
route_rows AS (
    SELECT row_number() OVER (ORDER BY route_id, at_origin.center_id) AS route_key, lanes.*,
           nullif(at_origin.center_name, '') AS origin_center,
           if(customer_id IS NULL, if(at_end.center_id IS NULL, 'Desconocido', 'Centro de Distribucion'),
              'Cliente') AS destination_type
    FROM lanes
    LEFT JOIN centers at_origin ON at_origin.location_id = origin_id
    LEFT JOIN centers at_end ON at_end.location_id = destination_id
    LEFT JOIN freight_customers c ON c.location_id = destination_id)"""


def fact(prefix: str = "", as_of: str = "2025-06-30") -> str:
    """Return CTEs that build fact rows with natural keys from the shipment tables whose names start with ``prefix``."""
    return f"""{ROUTE_ROWS},
fact AS (
    SELECT s.*, r.* EXCLUDE (notes), nullif(v.vehicle_type, '') AS vehicle_type, nullif(v.model, '') AS model,
           nullif(c.customer_type, '') AS customer_type, {TOTAL_COST} AS total_cost,
           {rounded_ratio(micros_between("departed_at", "arrived_at"), "3600000000")}::DECIMAL(10,2) AS actual_hours
    FROM {prefix}shipments s
    JOIN {prefix}shipment_routes USING (shipment_id)
    JOIN route_rows r USING (route_id)
    JOIN vehicles v USING (plate)
    JOIN freight_customers c USING (customer_id)
    WHERE c.location_id IN (SELECT location_id FROM locations)
      AND DATE '{as_of}' - departed_at::DATE BETWEEN 0 AND 1824)"""


FACT = fact()
