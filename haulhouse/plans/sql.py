"""DuckDB SQL reference queries for the results of the load jobs."""

from itertools import pairwise

from haulhouse.audits.sql import over_limit
from haulhouse.model.source import FEED_LISTS, SHIPMENTS, SOURCE_TABLES
from haulhouse.model.sql import FACT, MERGED, TOTAL_COST, fact, parsed_time, year_month
from haulhouse.model.table import Table
from haulhouse.reports import sql as reports
from haulhouse.warehouse import sql as warehouse


def _row_counts_sql(queries: dict[str, str], name_column: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {name_column}, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


def _with_distinct_links(query: str) -> str:
    """Wrap ``query`` in CTEs that shadow the extract's link tables with deduplicated versions."""
    distinct_ctes = ", ".join(
        f"distinct_{table.name} AS (SELECT DISTINCT * FROM {table.name})"
        for table in FEED_LISTS
    )
    shadowing_ctes = ", ".join(
        f"{table.name} AS (FROM distinct_{table.name})" for table in FEED_LISTS
    )
    return f"WITH {distinct_ctes} SELECT * FROM (WITH {shadowing_ctes} SELECT * FROM ({query}))"


def _missing_required_predicate(table: Table) -> str:
    return " OR ".join(f"coalesce({field.name}, '') = ''" for field in table.required)


def _validation_ctes(table: Table) -> str:
    key_cols = ", ".join(table.key)
    orphan_predicates = (
        f"{f.name} NOT IN (SELECT p.{f.parent.key[0]} FROM loaded_{f.parent.name} p)"
        for f in table.references
    )
    return f"""
screened_{table.name} AS (
    SELECT *, CASE WHEN {_missing_required_predicate(table)} THEN 'missing'
                   WHEN {" OR ".join(map(over_limit, table.fields))} THEN 'limit'
                   WHEN {" OR ".join(orphan_predicates) or "false"} THEN 'orphan' END AS fault
    FROM {table.name}),
checked_{table.name} AS MATERIALIZED (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(row_number() OVER (PARTITION BY fault, {key_cols}) > 1, 'repeated', NULL)) AS reason
    FROM screened_{table.name}),
loaded_{table.name} AS MATERIALIZED (SELECT * EXCLUDE (reason) FROM checked_{table.name} WHERE reason IS NULL)"""


_SOURCE_LOAD_CTES = ", ".join(map(_validation_ctes, SOURCE_TABLES))

SOURCE_LOAD_SUMMARY = f"WITH {_SOURCE_LOAD_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS rows_read, count(*) - count(reason) AS rows_loaded,
           count(*) FILTER (reason = 'missing') AS rejected_missing,
           count(*) FILTER (reason = 'limit') AS rejected_limit,
           count(*) FILTER (reason = 'orphan') AS rejected_orphan,
           count(*) FILTER (reason = 'repeated') AS rejected_repeated
    FROM checked_{table.name}""" for table in SOURCE_TABLES)

_INVALID_TIMESTAMP_PREDICATE = " OR ".join(
    f"{f.name} <> '' AND {parsed_time(f.name)} IS NULL"
    for f in SHIPMENTS.fields
    if f.is_time
)

BULK_LOAD_RESULTS = f"""
WITH records AS (SELECT DISTINCT * FROM shipment_feed WHERE op = 'I'),
orphaned AS (
    SELECT feed_id FROM records ANTI JOIN freight_customers USING (customer_id)
    UNION SELECT feed_id FROM records ANTI JOIN vehicles USING (plate)
    UNION SELECT feed_id FROM (SELECT feed_id, unnest(route_ids) AS id FROM records) ANTI JOIN routes ON id = route_id
    UNION SELECT feed_id FROM (SELECT feed_id, unnest(cargo_type_ids) AS id FROM records)
          ANTI JOIN cargo_types ON id = cargo_type_id
    UNION SELECT feed_id FROM (SELECT feed_id, unnest(worker_ids) AS id FROM records)
          ANTI JOIN workers ON id = worker_id),
screened AS (
    SELECT *, CASE WHEN {_missing_required_predicate(SHIPMENTS)} THEN 'missing'
                   WHEN {_INVALID_TIMESTAMP_PREDICATE} THEN 'bad_time'
                   WHEN {" OR ".join(map(over_limit, SHIPMENTS.fields))} THEN 'limit'
                   WHEN feed_id IN (SELECT feed_id FROM orphaned) THEN 'orphan'
                   WHEN shipment_id IN (SELECT shipment_id FROM shipments) THEN 'exists' END AS objection
    FROM records),
checked AS (
    SELECT *, coalesce(objection, if(feed_id = min(feed_id) OVER (PARTITION BY shipment_id, objection),
                                     'loaded', 'repeated')) AS verdict
    FROM screened)
SELECT feed_id, nullif(shipment_id, '') AS shipment_id, verdict,
       if(verdict = 'loaded', coalesce(list_unique(route_ids), 0) + coalesce(list_unique(cargo_type_ids), 0)
                              + coalesce(list_unique(worker_ids), 0), 0)::INT AS links
FROM checked
"""

STAR_ROW_COUNTS = _with_distinct_links(
    _row_counts_sql(warehouse.STAR_ROWS, "table_name")
)


def _monthly_totals_sql(prefix: str) -> str:
    return f""",
crew_sizes AS (
    SELECT shipment_id, count(*) AS crew_size FROM {prefix}shipment_crew JOIN workers USING (worker_id)
    WHERE crew_role IN ('Conductor Principal', 'Acompañante') GROUP BY ALL),
cargo_sizes AS (
    SELECT shipment_id, count(*) AS cargo_size FROM {prefix}shipment_cargo JOIN cargo_types USING (cargo_type_id)
    GROUP BY ALL)
SELECT {year_month("departed_at")} AS year_month, count(*) AS fact_rows, count(DISTINCT shipment_id) AS shipments,
       sum(total_cost)::DECIMAL(30,2) AS total_cost, coalesce(sum(crew_size), 0)::BIGINT AS crew_links,
       coalesce(sum(cargo_size), 0)::BIGINT AS cargo_links
FROM fact LEFT JOIN crew_sizes USING (shipment_id) LEFT JOIN cargo_sizes USING (shipment_id)
GROUP BY ALL"""


STAR_MONTHLY_TOTALS = _with_distinct_links(
    f"SELECT * EXCLUDE (shipments) FROM (WITH {FACT} {_monthly_totals_sql('')})"
)

ROLLED_STAR_MONTHLY_TOTALS = _with_distinct_links(
    f"WITH {MERGED}, {fact('merged_', '2025-12-31')} {_monthly_totals_sql('merged_')}"
)


def _fact_as_of_sql(as_of: str) -> str:
    """Build a point-in-time fact query, shadowing the feed with records received by ``as_of`` (none on day one)."""
    received_predicate = (
        f"received_at::DATE <= DATE '{as_of}' AND '{as_of}' > '2025-06-30'"
    )
    return _with_distinct_links(f"""
WITH received AS (SELECT * FROM shipment_feed WHERE {received_predicate})
SELECT * FROM (WITH shipment_feed AS (FROM received), {MERGED}, {fact("merged_", as_of)}
               SELECT {year_month("departed_at")} AS year_month, shipment_id, count(*) AS n, sum(total_cost) AS cost
               FROM fact GROUP BY ALL)""")


MONTHLY_RESTATEMENTS = " UNION ALL ".join(
    f"""
SELECT DATE '{as_of}' AS as_of, year_month, coalesce(sum(new.n), 0)::BIGINT AS fact_rows,
       coalesce(sum(new.cost), 0)::DECIMAL(30,2) AS total_cost, count(*) FILTER (old.n ISNULL) AS shipments_added,
       count(*) FILTER (new.n ISNULL) AS shipments_removed,
       (coalesce(sum(new.cost), 0) - coalesce(sum(old.cost), 0))::DECIMAL(30,2) AS cost_change
FROM ({_fact_as_of_sql(previous_as_of)}) old FULL JOIN ({_fact_as_of_sql(as_of)}) new USING (year_month, shipment_id)
GROUP BY year_month"""
    for previous_as_of, as_of in pairwise(
        f"2025-{day}" for day in "06-30 07-31 08-31 09-30 10-31 11-30 12-31".split()
    )
)


def _linked_ids_sql(table: str, column: str) -> str:
    return f"""(SELECT string_agg(DISTINCT {column}, ',' ORDER BY {column}) FROM {table} links
        WHERE links.shipment_id = shipments.shipment_id) AS {column}s"""


SHIPMENT_STORAGE_LOCATIONS = f"""
SELECT shipment_id, if(departed_at < DATE '2020-07-02', 'archive', 'live') AS stored_in, departed_at,
       {TOTAL_COST}::DECIMAL(30,2) AS total_cost, {_linked_ids_sql("shipment_routes", "route_id")},
       {_linked_ids_sql("shipment_cargo", "cargo_type_id")}, {_linked_ids_sql("shipment_crew", "worker_id")}
FROM shipments
"""

CUSTOMERS_WITH_PLACEHOLDERS = f"""
WITH known AS ({warehouse.CUSTOMER_DIMENSION}),
named AS (SELECT customer_id FROM shipments UNION SELECT customer_id FROM shipment_feed WHERE op IN ('I', 'U'))
SELECT *, false AS is_placeholder FROM known
UNION ALL BY NAME
SELECT (SELECT count(*) FROM known) + row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       true AS is_placeholder
FROM named ANTI JOIN known USING (customer_id)
WHERE customer_id <> ''
"""

SRC_REPORT_ROW_COUNTS = _row_counts_sql(
    {
        "src_cargo_volume": reports.SRC_CARGO_VOLUME,
        "src_driver_performance": reports.SRC_DRIVER_PERFORMANCE,
        "src_underused_vehicles": reports.SRC_UNDERUSED_VEHICLES,
        "src_cost_per_ton": reports.SRC_COST_PER_TON,
        "src_monthly_tolls": reports.SRC_MONTHLY_TOLLS,
        "src_top_routes": reports.SRC_TOP_ROUTES,
    },
    "report",
)

STAR_REPORT_ROW_COUNTS = _row_counts_sql(
    {
        "star_cargo_volume": reports.STAR_CARGO_VOLUME,
        "star_driver_performance": reports.STAR_DRIVER_PERFORMANCE,
        "star_underused_vehicles": reports.STAR_UNDERUSED_VEHICLES,
        "star_cost_per_ton": reports.STAR_COST_PER_TON,
        "star_monthly_tolls": reports.STAR_MONTHLY_TOLLS,
        "star_top_routes": reports.STAR_TOP_ROUTES,
    },
    "report",
)

# The inner CTEs shadow the extract's tables, so the star schema and the reports read only the loaded rows.
FULL_RUN_ROW_COUNTS = f"""
WITH {_SOURCE_LOAD_CTES}
SELECT * FROM (
    WITH {", ".join(f"{table.name} AS (SELECT * FROM loaded_{table.name})" for table in SOURCE_TABLES)}
    SELECT 'source' AS layer, *
    FROM ({_row_counts_sql({table.name: f"FROM {table.name}" for table in SOURCE_TABLES}, "output_name")})
    UNION ALL SELECT 'star', * FROM ({STAR_ROW_COUNTS})
    UNION ALL SELECT 'report', * FROM ({SRC_REPORT_ROW_COUNTS} UNION ALL {STAR_REPORT_ROW_COUNTS}))
"""
