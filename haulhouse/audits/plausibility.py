"""Plausibility checks for shipments that satisfy the constraints but would still distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.operators.combine import union_all


def find_implausible_shipments(source: Tables) -> DataFrame:
    """Return one row per ``shipment_id`` and timestamp, amount or link ``problem``. Null comparisons are not flagged."""
    amount_columns = (
        "weight_tons",
        "fuel_used",
        "fuel_cost",
        "toll_cost",
        "other_cost",
    )
    checks = {
        "arrival_not_after_departure": F.col("arrived_at") <= F.col("departed_at"),
        "arrival_without_departure": F.isnotnull("arrived_at")
        & F.isnull("departed_at"),
        "negative_amount": F.least(*amount_columns) < 0,
        "overloaded": F.col("weight_tons") > F.col("capacity_tons"),
        "no_route": F.isnull("has_route"),
        "no_cargo": F.isnull("has_cargo"),
        "no_main_driver": F.isnull("has_main_driver"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return (
        source["shipments"]
        .join(source["vehicles"].select("plate", "capacity_tons"), "plate", "left")
        .join(_build_link_flags(source), "shipment_id", "left")
        .select("shipment_id", F.explode(failed_checks).alias("problem"))
    )


def _build_link_flags(source: Tables) -> DataFrame:
    """Return a true-or-null flag per link type for each linked shipment, computing all three in one shuffle."""
    links = {
        "has_route": source["shipment_routes"],
        "has_cargo": source["shipment_cargo"],
        "has_main_driver": views.main_driver_links(source),
    }
    tagged_links = union_all(
        df.select("shipment_id", F.lit(kind).alias("kind"))
        for kind, df in links.items()
    )
    return tagged_links.groupBy("shipment_id").agg(
        *(F.max(F.when(F.col("kind") == k, True)).alias(k) for k in links)
    )
