"""Approximate distinct counts, quantiles and heavy hitters. Each task reduces its rows to a fixed-size sketch."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.model import views
from haulhouse.model.table import Field, Table, Tables

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_BITS = 14

# Number of tasks that partially merge the frequency sketches before the final merge.
_MERGE_TASKS = 256


def monthly_customer_sketches(source: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of ``customers`` for each ``destination_region`` and departure ``month``."""
    legs = source["shipment_routes"].join(views.route_destinations(source), "route_id")
    return (
        views.departures(source["shipments"])
        .join(legs, "shipment_id")
        .groupBy(
            "destination_region", clock.truncate_to_month("departed_at").alias("month")
        )
        .agg(F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS).alias("customers"))
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct customers by region for each month, year and ``all`` time."""
    periods = F.array(
        clock.year_month("month"), clock.format_year("month"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("destination_region", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    )


def trip_hour_quantiles(source: Tables, accuracy: int = 2500) -> DataFrame:
    """Estimate p50, p90 and p99 trip hours by lane. The maximum rank error is about ``legs / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        views.trips(source["shipments"])
        .select(
            "shipment_id",
            clock.elapsed_hours("departed_at", "arrived_at").alias("hours"),
        )
        .join(source["shipment_routes"], "shipment_id")
        .join(views.route_lanes(source), "route_id")
        .groupBy("origin_region", "destination_region")
        .agg(
            F.count("*").alias("legs"),
            *(quantiles[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_routes(
    links: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Return routes with at least ``min_share`` of all ``links``, with their estimated count and the exact total.

    Estimates never undercount, and overcount by at most ``max_error`` of the total. There are therefore no false
    negatives, and no route below ``min_share - max_error`` is returned. Memory usage depends only on ``max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError(
            "The error must be positive and below the share that is asked for."
        )
    top_k = math.ceil(1 / (min_share - max_error))
    # A Misra-Gries sketch with m counters overestimates by at most 3.5 / m of the total.
    num_counters = max(math.ceil(3.5 / max_error), top_k)

    return (
        links.groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(route_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches to combine.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("n").alias("total_links"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (route_id, links)",
            "total_links",
        )
        .filter(F.col("links") / F.col("total_links") >= min_share)
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return each column's row count, missing count, maximum string length in bytes and approximate distinct count."""

    def build_profile(field: Field) -> Column:
        value_expr = f"nullif({field.name}, '')" if field.is_text else field.name
        return F.expr(f"""struct(
                '{table.name}' AS table_name,
                '{field.name}' AS column_name,
                count(*) AS row_count,
                count(*) - count({value_expr}) AS missing,
                max(octet_length({value_expr if field.is_text else "NULL"})) AS max_bytes,
                hll_sketch_estimate(hll_sketch_agg(nvl2({value_expr}, xxhash64({field.name}), NULL), {_HLL_BITS}))
                    AS distinct_values)""")

    return df.agg(F.array(*map(build_profile, table.fields)).alias("profiles")).select(
        F.inline("profiles")
    )
