"""DuckDB SQL reference queries for the audit results."""

from haulhouse.model.source import FEED_LISTS, SHIPMENTS, SOURCE_TABLES
from haulhouse.model.sql import (
    CARGO,
    CREW,
    DELIVERIES,
    FACT,
    LEGS,
    ROUTE_ROWS,
    TOTAL_COST,
    parsed_time,
    year_month,
)
from haulhouse.model.star import STAR_TABLES
from haulhouse.model.table import Field, Table
from haulhouse.reports.sql import ROUTE_ENDS, SRC_COST_PER_TON, STAR_COST_PER_TON
from haulhouse.warehouse.sql import STAR_ROWS


def over_limit(field: Field) -> str:
    """Return a SQL predicate that matches values exceeding the field's character, byte or digit limit."""
    if field.max_chars:
        return f"length({field.name}) > {field.max_chars}"
    if field.max_bytes:
        return f"strlen({field.name}) > {field.max_bytes}"
    return (
        f"length(ltrim({field.name}::VARCHAR, '-')) > {field.max_digits}"
        if field.max_digits
        else "false"
    )


def _build_keys_sql(table: Table) -> str:
    keys_sql = f"SELECT '{table.name}', {table.key[0]}, {(*table.key, 'NULL')[1]} FROM {table.name}"
    if table in FEED_LISTS:
        entries_sql = f"pending, unnest({FEED_LISTS[table]}) AS listed(entry) WHERE entry IS NOT NULL"
        return f"{keys_sql} UNION ALL SELECT '{table.name}', shipment_id, entry FROM {entries_sql}"
    return (
        f"{keys_sql} UNION ALL SELECT 'shipments', shipment_id, NULL FROM pending"
        if table == SHIPMENTS
        else keys_sql
    )


DUPLICATE_KEYS = f"""
WITH pending AS (SELECT DISTINCT * FROM shipment_feed WHERE op = 'I'),
all_keys(table_name, key_1, key_2) AS ({" UNION ALL ".join(map(_build_keys_sql, SOURCE_TABLES))})
SELECT *, count(*) AS n FROM all_keys WHERE key_1 <> '' AND key_2 IS DISTINCT FROM '' GROUP BY ALL HAVING n > 1
"""

ORPHANS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS child_table, '{field.name}' AS child_column, {field.name} AS missing_value,
           '{field.parent.name}' AS parent_table, count(*) AS n
    FROM {table.name} WHERE {field.name} NOT IN (SELECT p.{field.parent.key[0]} FROM {field.parent.name} p)
    GROUP BY ALL""" for table in SOURCE_TABLES for field in table.references)

_AUDITED_TABLES = [
    *((table.name, table) for table in SOURCE_TABLES),
    ("shipment_feed", SHIPMENTS),
]

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS rows_checked,
           count(*) - count(nullif({field.name}, '')) AS n
    FROM {name} {"WHERE op IN ('I', 'U')" if name == "shipment_feed" else ""}"""
    for name, table in _AUDITED_TABLES
    for field in table.required
)


def _build_violations_sql(table_name: str, field: Field) -> str:
    rule = "too_long" if field.is_text else "too_large"
    condition = over_limit(field)
    if table_name == "shipment_feed" and field.is_time:
        rule = "unparsable"
        condition = f"{field.name} <> '' AND {parsed_time(field.name)} IS NULL"
    return f"""
    SELECT '{table_name}' AS table_name, '{field.name}' AS column_name, '{rule}' AS rule, count(*) AS n
    FROM {table_name} WHERE {condition} HAVING n > 0"""


DOMAIN_VIOLATIONS = " UNION ALL ".join(
    _build_violations_sql(name, field)
    for name, table in _AUDITED_TABLES
    for field in table.fields
)


def _build_star_scorecard_sql(table: Table) -> str:
    """Build a star table's scorecard query. The load generates the keys, so only copied values can violate a rule."""
    missing_sql = "".join(
        f" + count(*) FILTER ({field.name} = '')"
        for field in table.required
        if field.is_text
    )
    over_limit_sql = " + ".join(
        f"count(*) FILTER ({over_limit(field)})" for field in table.fields
    )
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, 0::BIGINT AS repeated_keys,
           0::BIGINT AS orphan_references, 0{missing_sql} AS missing_values, {over_limit_sql} AS domain_violations
    FROM ({STAR_ROWS[table.name]})"""


STAR_SCORECARD = " UNION ALL ".join(map(_build_star_scorecard_sql, STAR_TABLES))

IMPLAUSIBLE_SHIPMENTS = f"""
WITH {CREW}
SELECT shipment_id, 'arrival_not_after_departure' AS problem FROM shipments WHERE arrived_at <= departed_at
UNION ALL
SELECT shipment_id, 'arrival_without_departure' FROM shipments WHERE arrived_at NOTNULL AND departed_at ISNULL
UNION ALL
SELECT shipment_id, 'negative_amount' FROM shipments
WHERE weight_tons < 0 OR fuel_used < 0 OR fuel_cost < 0 OR toll_cost < 0 OR other_cost < 0
UNION ALL
SELECT shipment_id, 'overloaded' FROM shipments JOIN vehicles USING (plate) WHERE weight_tons > capacity_tons
UNION ALL
SELECT shipment_id, 'no_route' FROM shipments ANTI JOIN shipment_routes USING (shipment_id)
UNION ALL
SELECT shipment_id, 'no_cargo' FROM shipments ANTI JOIN shipment_cargo USING (shipment_id)
UNION ALL
SELECT shipment_id, 'no_main_driver' FROM shipments
WHERE shipment_id NOT IN (SELECT shipment_id FROM crew WHERE crew_role = 'Conductor Principal')
"""

ROUTE_FANOUT = f"""
WITH {ROUTE_ROWS},
multiplied AS (
    SELECT route_id, origin_id, destination_id, count(*) AS dim_rows FROM route_rows GROUP BY ALL HAVING dim_rows > 1)
SELECT *, links * (dim_rows - 1) AS surplus_rows
FROM (SELECT route_id,
             (SELECT count(*) FROM centers WHERE location_id = origin_id) AS origin_centers,
             (SELECT count(*) FROM centers WHERE location_id = destination_id) AS destination_centers,
             (SELECT count(*) FROM freight_customers WHERE location_id = destination_id) AS destination_customers,
             dim_rows,
             (SELECT count(*) FROM shipment_routes l WHERE l.route_id = m.route_id) AS links
      FROM multiplied m)
"""

DROPPED_SHIPMENTS = f"""
WITH {FACT}
SELECT shipment_id,
       CASE WHEN departed_at IS NULL THEN 'no_departure'
            WHEN departed_at::DATE < DATE '2020-07-02' THEN 'before_calendar'
            WHEN departed_at::DATE > DATE '2025-06-30' THEN 'after_calendar'
            WHEN customer_id NOT IN (SELECT customer_id FROM freight_customers JOIN locations USING (location_id))
                 THEN 'no_customer'
            WHEN plate NOT IN (SELECT plate FROM vehicles) THEN 'no_vehicle'
            ELSE 'no_route' END AS reason,
       {TOTAL_COST}::DECIMAL(30,2) AS total_cost
FROM shipments ANTI JOIN fact USING (shipment_id)
"""

CARGO_VOLUME_GAPS = f"""
WITH {FACT}, {LEGS}, {DELIVERIES}, {CARGO},
counted AS (SELECT shipment_id, route_id, count(*) AS n FROM fact GROUP BY ALL),
loads AS (
    SELECT destination_region, cargo_name, coalesce(weight_tons, 0) AS tons, coalesce(n, 0) AS copies
    FROM deliveries JOIN cargo USING (shipment_id) LEFT JOIN counted USING (shipment_id, route_id))
SELECT destination_region, cargo_name, sum(tons)::DECIMAL(20,2) AS source_tons,
       sum(tons * copies)::DECIMAL(20,2) AS star_tons, sum(if(copies = 0, tons, 0))::DECIMAL(20,2) AS dropped_tons,
       sum(tons * greatest(copies - 1, 0))::DECIMAL(20,2) AS multiplied_tons
FROM loads
GROUP BY ALL
"""

TOLL_GAPS = f"""
WITH {FACT}, {LEGS}, {ROUTE_ENDS},
in_star AS (SELECT shipment_id, route_id, sum(toll_cost) AS star FROM fact WHERE toll_cost > 0 GROUP BY ALL),
in_source AS (
    SELECT shipment_id, route_id, {year_month("departed_at")} AS year_month, destination_type,
           coalesce(sum(toll_cost), 0) AS source
    FROM legs JOIN route_ends USING (route_id) WHERE departed_at IS NOT NULL GROUP BY ALL)
SELECT year_month, destination_type, sum(source)::DECIMAL(30,2) AS source_tolls,
       coalesce(sum(star), 0)::DECIMAL(30,2) AS star_tolls, sum(least(source, 0))::DECIMAL(30,2) AS negative_tolls,
       sum(if(star IS NULL, greatest(source, 0), 0))::DECIMAL(30,2) AS dropped_tolls,
       coalesce(sum(star - source), 0)::DECIMAL(30,2) AS multiplied_tolls
FROM in_source LEFT JOIN in_star USING (shipment_id, route_id)
GROUP BY ALL
"""

_VEHICLE_DAYS = f"plate, {year_month('departed_at')} AS year_month, count(DISTINCT departed_at::DATE) AS days"

UNDERUSE_GAPS = f"""
WITH {FACT}
SELECT plate, year_month, a.days AS source_days, coalesce(b.days, 0) AS star_days,
       if(a.days >= 5, 'star_only', if(b.days IS NULL, 'source_only', 'different')) AS outcome
FROM (SELECT {_VEHICLE_DAYS} FROM shipments JOIN vehicles USING (plate) GROUP BY ALL) a
LEFT JOIN (SELECT {_VEHICLE_DAYS} FROM fact GROUP BY ALL) b USING (plate, year_month)
WHERE source_days <> star_days AND (a.days < 5 OR b.days < 5)
"""

COST_PER_TON_GAPS = f"""
SELECT center_name, a.cost_per_ton AS source_cost_per_ton, b.cost_per_ton AS star_cost_per_ton,
       (b.cost_per_ton - a.cost_per_ton)::DECIMAL(30,2) AS difference,
       CASE WHEN b.cost_per_ton IS NULL THEN 'source_only' WHEN a.cost_per_ton IS NULL THEN 'star_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS outcome
FROM ({SRC_COST_PER_TON}) a FULL JOIN ({STAR_COST_PER_TON}) b USING (center_name)
"""
