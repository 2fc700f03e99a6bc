"""DuckDB queries for graph results that are easy to express in SQL. The rest are tested against textbook algorithms."""

from haulhouse.model.sql import LEGS

ITINERARIES = f"""
WITH RECURSIVE {LEGS},
walks AS (
    SELECT shipment_id, [origin_id, destination_id] AS stops, [route_id] AS route_ids,
           [coalesce(distance_km, 0)::BIGINT] AS kms
    FROM legs WHERE origin_id <> destination_id
    UNION ALL
    SELECT shipment_id, list_append(stops, destination_id), list_append(route_ids, route_id),
           list_append(kms, kms[-1] + coalesce(distance_km, 0))
    FROM walks JOIN legs USING (shipment_id)
    WHERE origin_id = stops[-1] AND NOT list_contains(stops, destination_id)),
chains AS (
    SELECT * FROM walks JOIN (SELECT shipment_id, count(*) AS n FROM legs GROUP BY ALL) USING (shipment_id)
    WHERE len(route_ids) = n)
SELECT shipment_id, route_id, n IS NOT NULL AS is_chain, list_position(route_ids, route_id)::INT AS leg_no,
       kms[leg_no] AS km_so_far
FROM legs LEFT JOIN chains USING (shipment_id)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE ties AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM freight_customers a JOIN freight_customers b USING (tax_id) WHERE tax_id <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM freight_customers a JOIN freight_customers b USING (phone)),
reach AS (
    SELECT customer_id, customer_id AS reached FROM freight_customers
    UNION
    SELECT customer_id, other FROM reach JOIN ties ON one = reached),
firms AS (SELECT customer_id, min(reached) AS firm_id FROM reach GROUP BY ALL)
SELECT customer_id, firm_id, count(*) OVER firm AS firm_accounts,
       coalesce(sum(n) OVER firm, 0)::BIGINT AS firm_shipments
FROM firms LEFT JOIN (SELECT customer_id, count(*) AS n FROM shipments GROUP BY ALL) USING (customer_id)
WINDOW firm AS (PARTITION BY firm_id)
"""
